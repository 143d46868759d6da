"""Conformal prediction audits: thresholds fitted on each run's validation
scores, prediction sets for its test scores, and their coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import conformal
from riskframe.operators.cumulative import small_side
from riskframe.operators.scoring import clean_scores, scored_rows
from riskframe.plans.common import SCORED_SQL
from riskframe.session import run_path
from riskframe.sources.tables import LoanData

ALPHA = 0.1
SWEEP_ALPHAS = (0.05, 0.10, 0.20)


def _rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    d = LoanData(spark, base_dir)
    rows = scored_rows(d.model_scores(), d.loan_book(), split=["validation", "test"],
                       loan_columns=["protected_group"])
    return rows.filter(F.col("split") == "validation"), rows.filter(F.col("split") == "test")


def _sets(spark: SparkSession, base_dir: str, alphas=(ALPHA,)) -> DataFrame:
    calibration, test = _rows(spark, base_dir)
    fit = conformal.conformal_fit(calibration, ["run_id"], alphas)
    return conformal.prediction_sets(test.join(small_side(fit.cache()), "run_id"))


def conformal_fit(spark: SparkSession, base_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Split-conformal threshold per run from its validation scores."""
    calibration, _ = _rows(spark, base_dir)
    return conformal.conformal_fit(calibration, ["run_id"], (alpha,))


_FIT_CTE = f"""{SCORED_SQL},
alphas AS (SELECT unnest([{{alphas}}]) AS alpha),
v AS (SELECT run_id, CASE WHEN y = 1 THEN 1 - p ELSE 1 - (1 - p) END AS s FROM scored WHERE split = 'validation'),
vr AS (SELECT run_id, s, row_number() OVER (PARTITION BY run_id ORDER BY s) AS rn,
              count(*) OVER (PARTITION BY run_id) AS n FROM v),
fit AS (SELECT run_id, alpha, s AS q_hat, n AS n_calibration FROM vr CROSS JOIN alphas
        WHERE rn = least(ceil((n + 1) * (1 - alpha)) + 1, n)),
sets AS (SELECT t.*, f.alpha, f.q_hat, p <= q_hat AS paid_in_set, 1 - p <= q_hat AS default_in_set,
                (p <= q_hat)::INT + (1 - p <= q_hat)::INT AS set_size
         FROM scored t JOIN fit f USING (run_id) WHERE t.split = 'test'),
cov AS (SELECT *, CASE WHEN y = 1 THEN default_in_set WHEN y = 0 THEN paid_in_set END AS covered FROM sets)"""


def _fit_cte(alphas: str = "0.1e0") -> str:
    return _FIT_CTE.format(alphas=alphas)


# The scored set and each run's threshold at an alpha of 0.1 (``fit``), as CTEs.
FIT_SQL = _fit_cte()

CONFORMAL_FIT_SQL = f"""WITH {FIT_SQL} SELECT run_id, q_hat, alpha, n_calibration FROM fit"""


def conformal_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction set per test score: is 'paid' plausible, is 'default', and the set size.

    A set needs no label, so scores of loans that are not in the book have one too.
    """
    test = clean_scores(LoanData(spark, base_dir).model_scores(), split="test").withColumnRenamed("score", "p")
    sets = conformal.prediction_sets(test.join(small_side(conformal_fit(spark, base_dir)), "run_id"))
    return sets.select("score_id", "run_id", "paid_in_set", "default_in_set", "set_size")


CONFORMAL_SETS_SQL = f"""WITH {_fit_cte()},
t AS (SELECT DISTINCT ON (score_id) score_id, run_id, score AS p FROM model_scores WHERE score IS NOT NULL AND split = 'test')
SELECT score_id, run_id, p <= q_hat AS paid_in_set, 1 - p <= q_hat AS default_in_set,
       (p <= q_hat)::INT + (1 - p <= q_hat)::INT AS set_size
FROM t JOIN fit USING (run_id)"""


def conformal_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: coverage of the true label and the shares of empty, single and double sets."""
    return conformal.coverage(_sets(spark, base_dir), ["run_id"])


_COVERAGE_COLUMNS = """count(*) AS n, avg(covered::DOUBLE) AS empirical_coverage, avg(set_size::DOUBLE) AS avg_set_size,
  avg((set_size = 1)::DOUBLE) AS pct_singleton, avg((set_size = 0)::DOUBLE) AS pct_empty,
  avg((set_size = 2)::DOUBLE) AS pct_uncertain"""

CONFORMAL_COVERAGE_SQL = f"""WITH {_fit_cte()} SELECT run_id, {_COVERAGE_COLUMNS} FROM cov GROUP BY run_id"""


def conformal_group_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformal coverage per run and protected group."""
    sets = _sets(spark, base_dir).withColumnRenamed("protected_group", "segment")
    return conformal.coverage(sets, ["run_id", "segment"])


CONFORMAL_GROUP_COVERAGE_SQL = f"""WITH {_fit_cte()}
SELECT run_id, protected_group AS segment, {_COVERAGE_COLUMNS} FROM cov GROUP BY run_id, protected_group"""


def conformal_alpha_sweep(spark: SparkSession, base_dir: str, alphas=SWEEP_ALPHAS) -> DataFrame:
    """Target and observed coverage, mean set size and q_hat per run and alpha,
    from one pass over the calibration counts and one over the test rows."""
    cov = conformal.coverage(_sets(spark, base_dir, alphas), ["run_id", "alpha", "q_hat"])
    return cov.select("run_id", "alpha", (F.lit(1.0) - F.col("alpha")).alias("target_coverage"),
                      "empirical_coverage", "avg_set_size", "q_hat")


CONFORMAL_ALPHA_SWEEP_SQL = f"""WITH {_fit_cte('0.05e0, 0.10e0, 0.20e0')}
SELECT run_id, alpha, 1 - alpha AS target_coverage, avg(covered::DOUBLE) AS empirical_coverage,
       avg(set_size::DOUBLE) AS avg_set_size, q_hat
FROM cov GROUP BY run_id, alpha, q_hat"""


def conformal_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit thresholds on validation, write the test prediction sets per run, and
    report coverage for the whole run (segment 'all') and per protected group."""
    sets = _sets(spark, base_dir)
    path = out_dir or run_path(spark, "conformal_sets")
    sets.select("score_id", "run_id", "loan_id", "p", "y", "protected_group", "q_hat", "paid_in_set",
                "default_in_set", "set_size").write.mode("overwrite").partitionBy("run_id").parquet(path)
    # The folders of a partitioned table don't tell the type of run_id.
    written = spark.read.parquet(path).withColumn("run_id", F.col("run_id").cast("long"))
    overall = conformal.coverage(written.withColumn("segment", F.lit("all")), ["run_id", "segment", "q_hat"])
    groups = conformal.coverage(written.withColumnRenamed("protected_group", "segment"), ["run_id", "segment", "q_hat"])
    cols = ["run_id", "segment", "n", "empirical_coverage", "avg_set_size", "q_hat"]
    return overall.select(*cols).unionByName(groups.select(*cols))


CONFORMAL_AUDIT_SQL = f"""WITH {_fit_cte()}
SELECT run_id, 'all' AS segment, count(*) AS n, avg(covered::DOUBLE) AS empirical_coverage,
       avg(set_size::DOUBLE) AS avg_set_size, q_hat FROM cov GROUP BY run_id, q_hat
UNION ALL
SELECT run_id, protected_group AS segment, count(*) AS n, avg(covered::DOUBLE) AS empirical_coverage,
       avg(set_size::DOUBLE) AS avg_set_size, q_hat FROM cov GROUP BY run_id, protected_group, q_hat"""
