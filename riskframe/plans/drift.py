"""Population drift of the loan book: PSI of every loan column between the
training period and later loans, stress scenarios, and a monthly monitor."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import clip
from riskframe.functions.draws import uniform
from riskframe.operators.drift import categorical_psi, numeric_psi, status, to_long
from riskframe.session import work_path
from riskframe.sources.tables import LoanData

BASELINE_END = dt.date(2017, 6, 30)
CURRENT_START = dt.date(2018, 1, 1)
NUMERIC = ["loan_amount", "int_rate", "annual_income", "dti", "fico", "revol_util", "open_acc", "emp_length"]
CATEGORICAL = ["grade", "home_ownership", "purpose", "term"]
EXCLUDED = {"loan_id", "member_id", "default", "issue_d", "loaded_at"}
MAX_SCENARIO_ROWS = 10_000


def _periods(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    loans = LoanData(spark, base_dir).loan_book()
    return loans.filter(F.col("issue_d") <= F.lit(BASELINE_END)), loans.filter(F.col("issue_d") >= F.lit(CURRENT_START))


def report_columns(schema: T.StructType) -> tuple[list[str], list[str]]:
    """Split the report columns by type: numbers use decile bins, strings,
    booleans and dates are categories."""
    numeric, categorical = [], []
    for f in schema.fields:
        if f.name in EXCLUDED:
            continue
        if isinstance(f.dataType, T.NumericType):
            numeric.append(f.name)
        else:
            categorical.append(f.name)
    return numeric, categorical


def psi_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI of each numeric loan column, loans from 2018 against those through 2017-06."""
    base, cur = _periods(spark, base_dir)
    return numeric_psi(to_long(base, NUMERIC), to_long(cur, NUMERIC)).select("feature", "psi")


def psi_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI of each categorical loan column (term as a category) between the same periods."""
    base, cur = _periods(spark, base_dir)
    return categorical_psi(to_long(base, CATEGORICAL, as_type="string"),
                           to_long(cur, CATEGORICAL, as_type="string")).select("feature", "psi")


def _report(base: DataFrame, cur: DataFrame, by=()) -> DataFrame:
    numeric, categorical = report_columns(base.schema)
    parts = []
    if numeric:
        parts.append(numeric_psi(to_long(base, numeric), to_long(cur, numeric, keep=by), by)
                     .withColumn("kind", F.lit("numeric")))
    if categorical:
        parts.append(categorical_psi(to_long(base, categorical, as_type="string"),
                                     to_long(cur, categorical, keep=by, as_type="string"), by)
                     .withColumn("kind", F.lit("categorical")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", status(F.col("psi")))


def psi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift report over every loan column: PSI by column type and a status label, worst first."""
    base, cur = _periods(spark, base_dir)
    # One row per column: sorting inside a single partition avoids the sampling
    # pass (and re-execution of the whole plan) that a global sort would run.
    return _report(base, cur).select("feature", "kind", "psi", "status").coalesce(1).sortWithinPartitions(
        F.desc("psi"), "feature")


def shocked(loans: DataFrame, scenarios: list, seed: int = 42) -> DataFrame:
    """One copy of ``loans`` per scenario with its shocks applied: a 'shift' adds
    ``amount`` and clips to [lower, upper]; a 'reassign' moves a seeded share of
    rows to ``target``. Derived columns are not recomputed."""
    names = sorted({r["scenario"] for r in scenarios})
    out = loans.withColumn("scenario", F.explode(F.array(*[F.lit(n) for n in names])))
    for c in loans.columns:
        expr = F.col(c)
        for r in scenarios:
            if r["column_name"] != c:
                continue
            if r["action"] == "shift":
                moved = F.col(c) + F.lit(r["amount"] or 0.0)
                lo = r["lower"] if r["lower"] is not None else float("-inf")
                hi = r["upper"] if r["upper"] is not None else float("inf")
                new = clip(moved, lo, hi).cast(loans.schema[c].dataType)
            elif r["action"] == "reassign":
                u = uniform(seed, f"stress:{r['scenario']}:{c}", F.col("loan_id"))
                new = F.when(u < F.lit(r["share"] or 0.0), F.lit(r["target"])).otherwise(F.col(c))
            else:
                raise ValueError(f"unknown stress action {r['action']!r}")
            expr = F.when(F.col("scenario") == r["scenario"], new).otherwise(expr)
        out = out.withColumn(c, expr)
    return out


def drift_stress_test(spark: SparkSession, base_dir: str, top: int = 8) -> DataFrame:
    """Apply each stress scenario to the current loans and list the most drifted
    features against the unshocked training-period baseline."""
    d = LoanData(spark, base_dir)
    table = d.stress_scenarios()
    if table.limit(MAX_SCENARIO_ROWS + 1).count() > MAX_SCENARIO_ROWS:
        raise ValueError("stress scenario table is too large to be a scenario list")
    scenarios = [r.asDict() for r in table.collect()]
    base, cur = _periods(spark, base_dir)
    rep = _report(base, shocked(cur, scenarios), by=["scenario"])
    w = Window.partitionBy("scenario").orderBy(F.desc("psi"), "feature")
    return rep.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top).select(
        "scenario", "rank", "feature", "kind", "psi", "status")


def monthly_drift_monitor(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """PSI and status of every loan column for each issue month from 2018 against
    the training period, kept in a drift table partitioned by month.

    A run recomputes only the months that received loans since the previous run
    (by ``loaded_at``), so late loans refresh their own month, and late loans of the
    baseline period refresh all months; other partitions are left as written.
    """
    loans = LoanData(spark, base_dir).loan_book()
    path = out_dir or work_path(spark, "monthly_drift/" + hashlib.md5(base_dir.encode()).hexdigest()[:12])
    mark_path = f"{path}_watermark"
    try:
        mark = spark.read.parquet(mark_path).agg(F.max("loaded_at")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        mark = None  # first run: no table yet
    cur = loans.filter(F.col("issue_d") >= F.lit(CURRENT_START)).withColumn("month", F.date_format("issue_d", "yyyy-MM"))
    base = loans.filter(F.col("issue_d") <= F.lit(BASELINE_END))
    # Late loans of the baseline move it, and every month with it.
    if mark is not None and base.filter(F.col("loaded_at") > F.lit(mark)).isEmpty():
        touched = cur.filter(F.col("loaded_at") > F.lit(mark)).select("month").distinct()
        cur = cur.join(touched, "month")
    rep = _report(base, cur.drop("issue_d", "loaded_at"), by=["month"]).select("month", "feature", "psi", "status")
    rep.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    loans.agg(F.max("loaded_at").alias("loaded_at")).write.mode("overwrite").parquet(mark_path)
    return spark.read.parquet(path).select("month", "feature", "psi", "status")


def _unpivot_sql(where: str, columns: list[str], as_type: str) -> str:
    if as_type == "DOUBLE":
        cols = ", ".join(f"nullif({c}::DOUBLE, 'NaN'::DOUBLE) AS {c}" for c in columns)
    else:
        cols = ", ".join(f"{c}::VARCHAR AS {c}" for c in columns)
    return (f"(SELECT feature, value FROM (SELECT {cols} FROM loan_book WHERE {where}) "
            f"UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(columns)})))")


_BASE_WHERE = "issue_d <= DATE '2017-06-30'"
_CUR_WHERE = "issue_d >= DATE '2018-01-01'"


def _numeric_psi_sql(columns: list[str]) -> str:
    from riskframe.plans.common import edges_sql
    return f"""base AS (SELECT * FROM {_unpivot_sql(_BASE_WHERE, columns, 'DOUBLE')} WHERE value IS NOT NULL),
cur AS (SELECT * FROM {_unpivot_sql(_CUR_WHERE, columns, 'DOUBLE')} WHERE value IS NOT NULL),
{edges_sql('base', ['feature'], 'value')},
d AS (SELECT feature, list_sort(list_distinct(list(e))) AS dl FROM edges GROUP BY feature),
ed AS (SELECT feature, CASE WHEN len(dl) > 2 THEN list_slice(dl, 2, len(dl) - 1) ELSE []::DOUBLE[] END AS inner_e,
              greatest(len(dl) - 1, 1) AS nb FROM d),
bb AS (SELECT b.feature, len(list_filter(inner_e, lambda e: e <= b.value)) AS bin FROM base b JOIN ed USING (feature)),
cb AS (SELECT c.feature, len(list_filter(inner_e, lambda e: e <= c.value)) AS bin FROM cur c JOIN ed USING (feature)),
bins AS (SELECT feature, unnest(range(0, nb)) AS bin FROM ed),
bc AS (SELECT feature, bin, count(*) AS n FROM bb GROUP BY ALL),
cc AS (SELECT feature, bin, count(*) AS n FROM cb GROUP BY ALL),
bt AS (SELECT feature, count(*) AS n FROM base GROUP BY ALL),
ct AS (SELECT feature, count(*) AS n FROM cur GROUP BY ALL),
sh AS (SELECT bins.feature,
         CASE WHEN coalesce(bt.n, 0) = 0 OR coalesce(bc.n, 0) = 0 THEN 1e-6 ELSE bc.n / bt.n END AS p,
         CASE WHEN coalesce(ct.n, 0) = 0 OR coalesce(cc.n, 0) = 0 THEN 1e-6 ELSE cc.n / ct.n END AS q
       FROM bins LEFT JOIN bc USING (feature, bin) LEFT JOIN cc USING (feature, bin)
       LEFT JOIN bt ON bt.feature = bins.feature LEFT JOIN ct ON ct.feature = bins.feature),
npsi AS (SELECT feature, sum((q - p) * ln(q / p)) AS psi FROM sh GROUP BY feature)"""


def _categorical_psi_sql(columns: list[str]) -> str:
    return f"""cbase AS (SELECT * FROM {_unpivot_sql(_BASE_WHERE, columns, 'VARCHAR')}),
ccur AS (SELECT * FROM {_unpivot_sql(_CUR_WHERE, columns, 'VARCHAR')}),
cbc0 AS (SELECT feature, value, count(*) AS n FROM cbase GROUP BY feature, value),
ccc0 AS (SELECT feature, value, count(*) AS n FROM ccur GROUP BY feature, value),
cbc AS (SELECT *, sum(n) OVER (PARTITION BY feature) AS t FROM cbc0),
ccc AS (SELECT *, sum(n) OVER (PARTITION BY feature) AS t FROM ccc0),
csh AS (SELECT coalesce(b.feature, c.feature) AS feature,
          CASE WHEN coalesce(b.n, 0) = 0 THEN 1e-6 ELSE b.n / b.t END AS p,
          CASE WHEN coalesce(c.n, 0) = 0 THEN 1e-6 ELSE c.n / c.t END AS q
        FROM cbc b FULL OUTER JOIN ccc c ON b.feature = c.feature AND b.value IS NOT DISTINCT FROM c.value),
cpsi AS (SELECT feature, sum((q - p) * ln(q / p)) AS psi FROM csh GROUP BY feature)"""


PSI_NUMERIC_SQL = f"""WITH {_numeric_psi_sql(NUMERIC)} SELECT feature, psi FROM npsi"""

PSI_CATEGORICAL_SQL = f"""WITH {_categorical_psi_sql(CATEGORICAL)} SELECT feature, psi FROM cpsi"""

_REPORT_NUMERIC = ["loan_amount", "term", "int_rate", "emp_length", "annual_income", "dti", "fico", "open_acc",
                   "revol_util", "noise_1", "noise_2"]
_REPORT_CATEGORICAL = ["grade", "home_ownership", "purpose", "protected_group"]

PSI_REPORT_SQL = f"""WITH {_numeric_psi_sql(_REPORT_NUMERIC)}, {_categorical_psi_sql(_REPORT_CATEGORICAL)},
allp AS (SELECT feature, 'numeric' AS kind, psi FROM npsi UNION ALL SELECT feature, 'categorical' AS kind, psi FROM cpsi)
SELECT feature, kind, psi,
  CASE WHEN psi < 0.10 THEN 'stable' WHEN psi < 0.25 THEN 'moderate' ELSE 'significant' END AS status
FROM allp"""
