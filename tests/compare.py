"""Helpers to compare a job's result with a SQL statement run by DuckDB over
the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["loan_book", "lender_export", "model_runs", "model_scores", "holdout_scores", "attributions", "stress_scenarios"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)) if v is None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if (len(str(a)) == 10 or len(str(b)) == 10) else a == b
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key_columns=None, rel=1e-9):
    """Compare rows as multisets; floats within ``rel``; column names must match."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    keys = key_columns or [c for c in cols if not pd.api.types.is_float_dtype(got[c])]
    idx = [cols.index(k) for k in keys]
    g = sorted(_rows(got, cols), key=lambda r: (_key([r[i] for i in idx]), _key(r)))
    e = sorted(_rows(expected, cols), key=lambda r: (_key([r[i] for i in idx]), _key(r)))
    for rg, re in zip(g, e):
        for c, a, b in zip(cols, rg, re):
            assert _close(a, b, rel=rel), f"column {c}: {a!r} != {b!r} in row {rg} vs {re}"
