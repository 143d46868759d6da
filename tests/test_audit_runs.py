"""Repeated audits, late loans and unknown loans; the altered rows are made up for the tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from riskframe.plans import conformal, drift, fairness


def test_second_audit_leaves_the_first_result(spark, small_dir, odd_dir):
    first = fairness.fairness_audit(spark, small_dir)
    count = first.count()
    fairness.fairness_audit(spark, odd_dir).count()
    assert first.count() == count


def test_sets_cover_scores_of_unknown_loans(spark, mid_dir):
    scores = spark.read.parquet(os.path.join(mid_dir, "model_scores.parquet"))
    loans = spark.read.parquet(os.path.join(mid_dir, "loan_book.parquet"))
    unknown = scores.where("split = 'test' AND score IS NOT NULL").join(loans, "loan_id", "left_anti").select("score_id").distinct()
    sets = conformal.conformal_sets(spark, mid_dir)
    assert unknown.count() == unknown.join(sets, "score_id").count() > 0
    assert dict(conformal.conformal_audit(spark, mid_dir).dtypes)["run_id"] == "bigint"


def test_late_baseline_loans_refresh_every_month(spark, small_dir, tmp_path):
    loans = spark.read.parquet(os.path.join(small_dir, "loan_book.parquet"))
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    cut = loans.agg(F.max("loaded_at")).first()[0]
    late = loans.where("issue_d <= '2017-06-30'").withColumn("fico", F.col("fico") - 100).withColumn("loan_id", -F.col("loan_id")).withColumn("loaded_at", F.lit(cut + datetime.timedelta(days=1)))
    for name, rows in (("before", loans), ("after", loans.unionByName(late))):
        rows.write.parquet(str(tmp_path / name / "loan_book.parquet"))
    drift.monthly_drift_monitor(spark, str(tmp_path / "before"), str(tmp_path / "out")).count()
    again = drift.monthly_drift_monitor(spark, str(tmp_path / "after"), str(tmp_path / "out")).collect()
    fresh = drift.monthly_drift_monitor(spark, str(tmp_path / "after"), str(tmp_path / "new")).collect()
    again, fresh = ({(r.month, r.feature): r for r in rows} for rows in (again, fresh))
    assert {k: r.status for k, r in again.items()} == {k: r.status for k, r in fresh.items()}
    # Spark adds doubles in varying order.
    assert {k: r.psi for k, r in again.items()} == pytest.approx({k: r.psi for k, r in fresh.items()}, rel=1e-9)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode
