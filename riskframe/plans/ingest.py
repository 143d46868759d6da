"""Ingest and publishing jobs: the lender export into typed loans, the scored
set and per-run reports written out and read back, and run thresholds
published into the run catalogue."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.calibration import brier_and_ece
from riskframe.operators.ranking import ranking_metrics
from riskframe.operators.scoring import scored_rows
from riskframe.operators.thresholds import cheapest, grid_counts
from riskframe.session import work_path
from riskframe.sources import export
from riskframe.sources.sinks import upsert_by_key, versions
from riskframe.sources.tables import LENDER_EXPORT, LoanData, read_loans_csv, table_path


def _out(spark: SparkSession, name: str, base_dir: str, out_dir: str | None) -> str:
    return out_dir or work_path(spark, f"{name}/{hashlib.md5(base_dir.encode()).hexdigest()[:12]}")


LOAN_SOURCES = ("csv", "export")


def load_loans(spark: SparkSession, source: str, path: str, cache_dir: str, regenerate: bool = False) -> DataFrame:
    """The typed loan table from a named source, cached as Parquet.

    ``source`` is ``"csv"`` (loan rows as CSV with a header, see
    :func:`read_loans_csv`) or ``"export"`` (a raw lender export, see
    :func:`export_ingest`); any other name is an error. The first call writes
    the cache under ``cache_dir``; later calls read the cache unless
    ``regenerate`` is set. A cache is used only once its write completed.
    """
    if source not in LOAN_SOURCES:
        raise ValueError(f"unknown loan source {source!r}; expected one of {', '.join(LOAN_SOURCES)}")
    cache = os.path.join(cache_dir, "v=0")
    if regenerate or 0 not in versions(spark, cache_dir):
        if source == "csv":
            loans = read_loans_csv(spark, path)
        else:
            loans = export_ingest(spark, "", out_dir=os.path.join(cache_dir, "export"), export_paths=[path])
        loans.write.mode("overwrite").parquet(cache)
    return spark.read.parquet(cache)


def export_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  export_paths: list[str] | None = None) -> DataFrame:
    """Raw lender export to the typed loan table: reads every export file with an
    all-text schema, keeps each loan's latest snapshot, quarantines rows with an
    unusable id or a missing required field, and writes the typed table."""
    paths = export_paths or [table_path(base_dir, "lender_export")]
    raw = spark.read.schema(LENDER_EXPORT).parquet(*paths)
    typed = export.typed_loans(export.latest_snapshots(raw)).cache()
    out = _out(spark, "export_ingest", base_dir, out_dir)
    bad = typed.filter(F.col("reason").isNotNull()).select(
        F.col("loan_id").cast("string").alias("id"), "reason")
    bad.unionByName(export.unparsable_ids(raw).select("id", "reason")).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine"))
    typed.filter(F.col("reason").isNull()).select(*export.LOAN_COLUMNS).write.mode("overwrite").parquet(
        os.path.join(out, "loans"))
    typed.unpersist()
    return spark.read.parquet(os.path.join(out, "loans")).select(*export.LOAN_COLUMNS)


EXPORT_INGEST_SQL = r"""WITH t AS (
  SELECT trim(id) AS id, trim(loan_amnt) AS loan_amnt, trim(term) AS term, trim(int_rate) AS int_rate,
    trim(grade) AS grade, trim(emp_length) AS emp_length, trim(emp_title) AS emp_title,
    trim(home_ownership) AS home_ownership, trim(annual_inc) AS annual_inc, trim(purpose) AS purpose,
    trim(dti) AS dti, trim(fico_range_low) AS fico_range_low, trim(fico_range_high) AS fico_range_high,
    trim(open_acc) AS open_acc, trim(revol_util) AS revol_util, trim(issue_d) AS issue_d,
    trim(loan_status) AS loan_status, trim("desc") AS "desc", export_date
  FROM lender_export),
k AS (SELECT *, TRY_CAST(id AS BIGINT) AS loan_id,
        md5(concat_ws('|', coalesce(id, ''), coalesce(loan_amnt, ''), coalesce(term, ''), coalesce(int_rate, ''),
          coalesce(grade, ''), coalesce(emp_length, ''), coalesce(emp_title, ''), coalesce(home_ownership, ''),
          coalesce(annual_inc, ''), coalesce(purpose, ''), coalesce(dti, ''), coalesce(fico_range_low, ''),
          coalesce(fico_range_high, ''), coalesce(open_acc, ''), coalesce(revol_util, ''), coalesce(issue_d, ''),
          coalesce(loan_status, ''), coalesce("desc", ''))) AS tie
      FROM t),
s AS (SELECT * FROM k WHERE loan_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY export_date DESC, tie DESC) = 1),
p AS (SELECT loan_id,
    TRY_CAST(nullif(regexp_extract(loan_amnt, '^([+-]?[0-9]*\.?[0-9]+)$', 1), '') AS DOUBLE) AS loan_amount,
    TRY_CAST(nullif(regexp_extract(term, '^([0-9]+)', 1), '') AS INTEGER) AS term,
    TRY_CAST(nullif(regexp_extract(int_rate, '^([+-]?[0-9]*\.?[0-9]+)\s*%?$', 1), '') AS DOUBLE) AS int_rate,
    grade,
    (CASE WHEN emp_length IS NULL OR emp_length IN ('n/a', 'N/A', 'na') OR starts_with(emp_length, '<') THEN 0
          WHEN starts_with(emp_length, '10') THEN 10
          ELSE coalesce(least(greatest(TRY_CAST(nullif(regexp_extract(emp_length, '([0-9]+)', 1), '') AS INTEGER), 0), 10), 0)
     END)::INTEGER AS emp_length,
    home_ownership,
    TRY_CAST(nullif(regexp_extract(annual_inc, '^([+-]?[0-9]*\.?[0-9]+)$', 1), '') AS DOUBLE) AS annual_income,
    purpose,
    TRY_CAST(nullif(regexp_extract(dti, '^([+-]?[0-9]*\.?[0-9]+)$', 1), '') AS DOUBLE) AS dti,
    TRY_CAST(nullif(regexp_extract(fico_range_low, '^([+-]?[0-9]*\.?[0-9]+)$', 1), '') AS DOUBLE) AS lo,
    TRY_CAST(nullif(regexp_extract(fico_range_high, '^([+-]?[0-9]*\.?[0-9]+)$', 1), '') AS DOUBLE) AS hi,
    TRY_CAST(nullif(regexp_extract(open_acc, '^([+-]?[0-9]*\.?[0-9]+)$', 1), '') AS INTEGER) AS open_acc,
    TRY_CAST(nullif(regexp_extract(revol_util, '^([+-]?[0-9]*\.?[0-9]+)\s*%?$', 1), '') AS DOUBLE) AS revol_util,
    CASE WHEN loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)') THEN 1 ELSE 0 END AS "default",
    CASE WHEN regexp_matches(issue_d, '^[A-Za-z]{3}-[0-9]{4}$')
              AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                lower(substr(issue_d, 1, 3))) IS NOT NULL
         THEN make_date(substr(issue_d, 5, 4)::INTEGER,
                        list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                      lower(substr(issue_d, 1, 3))), 1) END AS issue_d
  FROM s)
SELECT loan_id, loan_amount, term, int_rate, grade, emp_length, home_ownership, annual_income, purpose, dti,
  CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN (lo + hi) / 2 ELSE coalesce(lo, hi) END AS fico,
  open_acc, revol_util, 0.0e0 AS noise_1, 0.0e0 AS noise_2, "default", 'unknown' AS protected_group, issue_d
FROM p
WHERE coalesce(lo, hi) IS NOT NULL AND dti IS NOT NULL AND annual_income IS NOT NULL AND loan_amount IS NOT NULL
  AND issue_d IS NOT NULL"""

SCORED_TABLE = T.StructType([
    T.StructField("score_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("loan_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()), T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()), T.StructField("issue_d", T.DateType()),
    T.StructField("protected_group", T.StringType()), T.StructField("purpose", T.StringType()),
    T.StructField("grade", T.StringType()),
])


def scored_table_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each clean score with its loan's label, cohort and group, partitioned
    by split and model, and read it back with the declared schema."""
    d = LoanData(spark, base_dir)
    rows = scored_rows(d.model_scores(), d.loan_book(), loan_columns=["issue_d", "protected_group", "purpose", "grade"])
    table = rows.select("score_id", "run_id", "loan_id", "model", "split", F.col("y").alias("label"),
                        F.col("p").alias("score"), "issue_d", "protected_group", "purpose", "grade")
    path = _out(spark, "scored_table", base_dir, out_dir)
    table.write.mode("overwrite").partitionBy("split", "model").parquet(path)
    return spark.read.schema(SCORED_TABLE).parquet(path).select(*[f.name for f in SCORED_TABLE.fields])


SCORED_TABLE_SINK_SQL = """SELECT s.score_id, s.run_id, s.loan_id, s.model, s.split, l."default" AS label, s.score,
  l.issue_d, l.protected_group, l.purpose, l.grade
FROM (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE score IS NOT NULL) s JOIN loan_book l USING (loan_id)"""

RUN_REPORT = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("params", T.StringType()),
    T.StructField("n_test", T.LongType()), T.StructField("positives", T.LongType()),
    T.StructField("pr_auc", T.DoubleType()), T.StructField("roc_auc", T.DoubleType()),
    T.StructField("brier", T.DoubleType()),
])


def run_report_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One report row per run of the catalogue with its test-split ranking and
    calibration metrics, written as JSON and read back with a declared schema."""
    d = LoanData(spark, base_dir)
    rows = scored_rows(d.model_scores(), d.loan_book(), split="test")
    m = ranking_metrics(rows, ["run_id"]).join(
        rows.groupBy("run_id").agg(F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier")), "run_id")
    report = d.model_runs().select("run_id", "model", "threshold", "params").join(m, "run_id", "left").select(
        "run_id", "model", "threshold", "params", F.coalesce(F.col("n"), F.lit(0)).alias("n_test"),
        F.coalesce(F.col("positives"), F.lit(0)).alias("positives"), "pr_auc", "roc_auc", "brier")
    path = _out(spark, "run_report", base_dir, out_dir)
    report.write.mode("overwrite").json(path)
    return spark.read.schema(RUN_REPORT).json(path)


def _run_report_sql() -> str:
    from riskframe.plans.common import SCORED_SQL, ranking_sql
    return f"""WITH {SCORED_SQL}, src AS (SELECT * FROM scored WHERE split = 'test'), {ranking_sql('run_id')},
br AS (SELECT run_id, avg((p - y) * (p - y)) AS brier FROM src GROUP BY run_id)
SELECT r.run_id, r.model, r.threshold, r.params, coalesce(k.n, 0) AS n_test, coalesce(k.positives, 0) AS positives,
  k.pr_auc, k.roc_auc, br.brier
FROM model_runs r LEFT JOIN ranking k USING (run_id) LEFT JOIN br USING (run_id)"""


RUN_REPORT_SINK_SQL = _run_report_sql()


def run_threshold_policy(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's cost-optimal grid threshold under its own miss and false-alarm
    costs (the old threshold when it has no test rows), upserted into a copy of
    the run catalogue keyed by run_id."""
    d = LoanData(spark, base_dir)
    runs = d.model_runs()
    rows = scored_rows(d.model_scores(), d.loan_book(), split="test").join(
        runs.select("run_id", "fn_cost", "fp_cost"), "run_id")
    g = grid_counts(rows, ["run_id", "fn_cost", "fp_cost"])
    best = cheapest(g, ["run_id", "fn_cost", "fp_cost"], F.col("fn") * F.col("fn_cost") + F.col("fp") * F.col("fp_cost"))
    policy = runs.select("run_id", F.col("threshold").alias("old_threshold")).join(
        best.select("run_id", F.round("threshold", 2).alias("_best")), "run_id", "left").select(
        "run_id", "old_threshold", F.coalesce(F.col("_best"), F.col("old_threshold")).alias("new_threshold"))
    policy = policy.withColumn("changed", F.coalesce(F.col("old_threshold") != F.col("new_threshold"), F.lit(True)))
    catalogue = _out(spark, "run_catalogue", base_dir, out_dir)
    updates = runs.join(policy.select("run_id", "new_threshold"), "run_id").withColumn(
        "threshold", F.col("new_threshold")).drop("new_threshold")
    upsert_by_key(spark, updates.select(*runs.columns), catalogue, ["run_id"], seed=runs)
    return policy


RUN_THRESHOLD_POLICY_SQL = """WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE score IS NOT NULL AND split = 'test'),
src AS (SELECT s.run_id, s.score AS p, l."default" AS y FROM s JOIN loan_book l USING (loan_id)),
grid AS (SELECT i, i * ((0.95e0 - 0.05e0) / 90) + 0.05e0 AS t FROM range(91) r(i)),
gc AS (SELECT src.run_id, g.i, g.t, count(*) FILTER (WHERE y = 1 AND p < g.t) AS fn,
         count(*) FILTER (WHERE y = 0 AND p >= g.t) AS fp FROM src CROSS JOIN grid g GROUP BY ALL),
best AS (SELECT gc.run_id, round(arg_min(t, (fn * r.fn_cost + fp * r.fp_cost, i)), 2) AS b
         FROM gc JOIN model_runs r USING (run_id) GROUP BY gc.run_id)
SELECT r.run_id, r.threshold AS old_threshold, coalesce(b.b, r.threshold) AS new_threshold,
  coalesce(r.threshold <> coalesce(b.b, r.threshold), true) AS changed
FROM model_runs r LEFT JOIN best b USING (run_id)"""
