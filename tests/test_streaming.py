"""Incremental loan upsert: stopping, restarting and replaying a batch give
the table that a one-shot latest-row-per-key computation gives."""

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskframe.sources.tables import LOAN_BOOK
from riskframe.streaming.upsert import run_upsert


def _expected(book: pd.DataFrame) -> pd.DataFrame:
    return book.sort_values("loaded_at").groupby("loan_id").tail(1).set_index("loan_id")


def test_restart_and_replay_give_the_latest_row_per_loan(spark, odd_dir):
    arrow = pq.read_table(os.path.join(odd_dir, "loan_book.parquet"))
    book = arrow.to_pandas()
    # Late copies of some loans with a later load time and changed values.
    late = book.head(7).copy()
    late["loaded_at"] = late["loaded_at"] + pd.Timedelta(days=900)
    late["annual_income"] = late["annual_income"] * 2
    late.loc[late.index[0], "dti"] = np.nan
    rows = pd.concat([book, late]).sort_values("loaded_at", kind="stable").reset_index(drop=True)
    cut = np.linspace(0, len(rows), 5).astype(int)
    chunks = [rows.iloc[a:b] for a, b in zip(cut[:-1], cut[1:])]

    work = tempfile.mkdtemp(prefix="upsert-test-")
    source, table, ckpt = (os.path.join(work, d) for d in ("source", "table", "checkpoint"))
    os.makedirs(source)

    def add(i):
        pq.write_table(pa.Table.from_pandas(chunks[i], schema=arrow.schema, preserve_index=False),
                       os.path.join(source, f"part-{i}.parquet"))

    add(0)
    add(1)
    run_upsert(spark, source, table, ckpt, buckets=4).count()
    add(2)
    add(3)
    run_upsert(spark, source, table, ckpt, buckets=4).count()
    # Forget that the last batch was committed: the restart replays it.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    got = run_upsert(spark, source, table, ckpt, buckets=4).toPandas()

    assert [f.name for f in LOAN_BOOK.fields] == list(got.columns)
    assert got["loan_id"].is_unique
    expected = _expected(rows)
    assert set(got["loan_id"]) == set(expected.index)
    got = got.set_index("loan_id")
    latest = expected["loaded_at"].to_dict()
    assert all(got.loc[k, "loaded_at"] == v for k, v in latest.items())
    # Loans whose latest load time is unique carry that row's values, NaN as null.
    unique = rows.groupby("loan_id")["loaded_at"].apply(lambda s: (s == s.max()).sum() == 1)
    for k in unique[unique].index:
        for c in ("annual_income", "dti", "grade"):
            want, have = expected.loc[k, c], got.loc[k, c]
            if isinstance(want, float) and np.isnan(want):
                assert have is None or pd.isna(have)
            else:
                assert have == want
    shutil.rmtree(work)


def test_bucketed_merge_reads_latest_complete_versions_only(spark):
    from pyspark.sql import types as T

    from riskframe.streaming.common import merge_batch, read_table

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("t", T.LongType()),
                           T.StructField("val", T.StringType())])
    work = tempfile.mkdtemp(prefix="bucket-test-")
    table = os.path.join(work, "table")
    first = spark.createDataFrame([(k, 1, f"a{k}") for k in range(20)], schema)
    merge_batch(spark, first, table, 0, ["k"], ["t"], buckets=8)
    # A later batch touches two keys; one of them arrives with an older time.
    second = spark.createDataFrame([(3, 2, "b3"), (5, 0, "old5")], schema)
    merge_batch(spark, second, table, 1, ["k"], ["t"], buckets=8)
    touched = [d for d in os.listdir(os.path.join(table, "v=1")) if d.startswith("bucket=")]
    assert 1 <= len(touched) <= 2
    # A crashed write leaves a version without its _SUCCESS marker: never read.
    spark.createDataFrame([(k, 9, "torn") for k in range(20)], schema).write.parquet(
        os.path.join(table, "v=2", "bucket=0"))
    got = {r["k"]: (r["t"], r["val"]) for r in read_table(spark, table, schema).collect()}
    assert len(got) == 20
    assert got[3] == (2, "b3") and got[5] == (1, "a5")
    assert all(v == (1, f"a{k}") for k, v in got.items() if k not in (3,))
    # Names taken by the folder layout are refused.
    clash = spark.createDataFrame([(1, 1, "x")], "k long, t long, v string")
    with pytest.raises(ValueError):
        merge_batch(spark, clash, os.path.join(work, "other"), 0, ["k"], ["t"])
    shutil.rmtree(work)
