"""Streaming jobs take all new files of a run as one batch, so the table is written once, not once per file."""

import os

import pytest

from riskframe.plans import streams
from riskframe.sources.sinks import versions


@pytest.mark.parametrize("job, name, table", [(streams.loan_book_upsert, "loan_book", "table"),
                                              (streams.score_stream_ingest, "model_scores", "table"),
                                              (streams.score_drift_stream, "model_scores", "counts")])
def test_new_files_are_merged_in_one_batch(spark, small_dir, tmp_path, job, name, table):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(source)
    got = job(spark, small_dir, out, source)
    whole = job(spark, small_dir, str(tmp_path / "whole"))
    assert got.count() == whole.count() > 0
    assert len(versions(spark, f"{out}/{table}")) == 1


def test_drift_remembers_only_ids_of_test_scores(spark, small_dir, tmp_path):
    streams.score_drift_stream(spark, small_dir, str(tmp_path))
    checkpoint = f"{tmp_path}/checkpoint"
    known = {r.operatorName: r.operatorId for r in spark.read.format("state-metadata").load(checkpoint).collect()}
    held = spark.read.format("statestore").option("operatorId", known["dedupe"]).load(checkpoint).count()
    scores = spark.read.parquet(os.path.join(small_dir, "model_scores.parquet"))
    assert held == scores.filter("split = 'test' AND score IS NOT NULL AND NOT isnan(score)").select("score_id").distinct().count()
