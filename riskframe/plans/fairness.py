"""Fairness audits of scoring runs: group rates, parity ratios and the
four-fifths rule over test scores at each run's saved threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import fairness
from riskframe.operators.scoring import run_thresholds, scored_rows
from riskframe.plans.common import SCORED_SQL
from riskframe.session import run_path
from riskframe.sources.tables import LoanData


def _group_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    d = LoanData(spark, base_dir)
    rows = scored_rows(d.model_scores(), d.loan_book(), split="test", loan_columns=["protected_group"])
    rows = rows.join(run_thresholds(d.model_runs()), "run_id")
    return fairness.group_metrics(rows, ["run_id"], "protected_group", F.col("t"))


def group_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval, error and precision rates per protected group and run."""
    return _group_metrics(spark, base_dir)


GROUP_METRICS_CTE = f"""{SCORED_SQL},
rt AS (SELECT run_id, coalesce(threshold, 0.5e0) AS t FROM model_runs),
c AS (SELECT s.run_id, protected_group AS segment, count(*) AS n, avg(y) AS base_rate,
        count(*) FILTER (WHERE p < t) AS approved,
        count(*) FILTER (WHERE y = 1 AND p >= t) tp, count(*) FILTER (WHERE y = 0 AND p >= t) fp,
        count(*) FILTER (WHERE y = 1 AND p < t) fn, count(*) FILTER (WHERE y = 0 AND p < t) tn
      FROM scored s JOIN rt USING (run_id) WHERE split = 'test' GROUP BY s.run_id, protected_group),
gm AS (SELECT run_id, segment, n, base_rate, approved / n AS approval_rate, 1 - approved / n AS prediction_rate,
         tp / greatest(tp + fn, 1) AS tpr, fp / greatest(fp + tn, 1) AS fpr, fn / greatest(tp + fn, 1) AS fnr,
         tp / greatest(tp + fp, 1) AS ppv, tp, fp, fn, tn FROM c)"""

GROUP_METRICS_SQL = f"""WITH {GROUP_METRICS_CTE} SELECT * FROM gm"""


def parity_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each group's rates over those of the run's most approved group."""
    return fairness.parity_ratios(_group_metrics(spark, base_dir), ["run_id"])


PARITY_RATIOS_SQL = f"""WITH {GROUP_METRICS_CTE},
ref AS (SELECT run_id, arg_min(segment, (-approval_rate, segment IS NULL, segment)) AS reference,
          arg_min({{'a': approval_rate, 't': tpr, 'f': fpr, 'n': fnr, 'p': ppv}},
                  (-approval_rate, segment IS NULL, segment)) AS r
        FROM gm GROUP BY run_id)
SELECT gm.run_id, segment, reference,
  CASE WHEN r.a <> 0 THEN approval_rate / r.a END AS approval_ratio,
  CASE WHEN r.t <> 0 THEN tpr / r.t END AS tpr_ratio,
  CASE WHEN r.f <> 0 THEN fpr / r.f END AS fpr_ratio,
  CASE WHEN r.n <> 0 THEN fnr / r.n END AS fnr_ratio,
  CASE WHEN r.p <> 0 THEN ppv / r.p END AS ppv_ratio
FROM gm JOIN ref USING (run_id)"""


def four_fifths_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: whether the lowest group approval rate is at least 0.8 of the highest."""
    return fairness.four_fifths_rule(_group_metrics(spark, base_dir), ["run_id"])


FOUR_FIFTHS_RULE_SQL = f"""WITH {GROUP_METRICS_CTE},
g AS (SELECT run_id, min(approval_rate) lo, max(approval_rate) hi,
        arg_min(segment, (approval_rate, segment IS NULL, segment)) AS min_group,
        arg_min(segment, (-approval_rate, segment IS NULL, segment)) AS max_group
      FROM gm GROUP BY run_id)
SELECT run_id, CASE WHEN hi = 0 THEN true ELSE lo / hi >= 0.8 END AS passes,
  CASE WHEN hi = 0 THEN NULL ELSE lo / hi END AS ratio,
  CASE WHEN hi = 0 THEN NULL ELSE min_group END AS min_group,
  CASE WHEN hi = 0 THEN NULL ELSE max_group END AS max_group
FROM g"""


def fairness_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group rates, parity against the most approved group and the run's
    four-fifths verdict in one table, written per run and read back."""
    gm = _group_metrics(spark, base_dir).cache()
    parity = fairness.parity_ratios(gm, ["run_id"]).select("run_id", "segment", "approval_ratio")
    verdict = fairness.four_fifths_rule(gm, ["run_id"]).select("run_id", "passes", "ratio")
    # The segment may be null (its own group), so it is matched null-safely.
    report = gm.select("run_id", "segment", "n", "approval_rate", "tpr", "fpr").alias("g").join(
        parity.alias("q"), (F.col("g.run_id") == F.col("q.run_id")) & F.col("g.segment").eqNullSafe(F.col("q.segment")),
        "left").select("g.*", "q.approval_ratio").join(verdict, "run_id")
    path = out_dir or run_path(spark, "fairness_audit")
    report.write.mode("overwrite").partitionBy("run_id").parquet(path)
    gm.unpersist()
    written = spark.read.schema(report.schema).parquet(path)
    return written.select("run_id", "segment", "n", "approval_rate", "tpr", "fpr", "approval_ratio", "passes", "ratio")


FAIRNESS_AUDIT_SQL = f"""WITH {GROUP_METRICS_CTE},
ref AS (SELECT run_id, arg_min(approval_rate, (-approval_rate, segment IS NULL, segment)) AS ra,
          min(approval_rate) lo, max(approval_rate) hi FROM gm GROUP BY run_id)
SELECT run_id, segment, n, approval_rate, tpr, fpr,
  CASE WHEN ra <> 0 THEN approval_rate / ra END AS approval_ratio,
  CASE WHEN hi = 0 THEN true ELSE lo / hi >= 0.8 END AS passes,
  CASE WHEN hi = 0 THEN NULL ELSE lo / hi END AS ratio
FROM gm JOIN ref USING (run_id)"""
