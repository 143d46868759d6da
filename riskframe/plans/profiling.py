"""Profiling reports of the loan book and the score feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import profile
from riskframe.operators.drift import to_long
from riskframe.operators.scoring import clean_scores
from riskframe.sources.tables import LOAN_BOOK, LoanData

CORRELATION_COLUMNS = ["loan_amount", "term", "int_rate", "emp_length", "annual_income", "dti", "fico", "open_acc",
                       "revol_util", "noise_1", "noise_2", "default"]
DENSITY_FEATURES = ["fico", "dti", "int_rate", "annual_income", "loan_amount", "revol_util"]
SEGMENT_COLUMNS = ["grade", "home_ownership", "purpose", "protected_group"]
HISTOGRAM_BINS = 40


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of loans per default label (null its own row)."""
    return profile.class_balance(LoanData(spark, base_dir).loan_book(), "default")


CLASS_BALANCE_SQL = """SELECT "default", count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM loan_book GROUP BY "default\""""


def missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of null values in every loan_book column, worst first."""
    return profile.missingness(LoanData(spark, base_dir).loan_book())


def _missing_sql_term(name: str, is_double: bool) -> str:
    cond = f"{name} IS NULL OR isnan({name})" if is_double else f"{name} IS NULL"
    return f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {cond}) AS null_count, " \
           f"count(*) FILTER (WHERE {cond}) / count(*) AS null_share FROM loan_book"


MISSINGNESS_SQL = "\nUNION ALL\n".join(
    _missing_sql_term(f'"{f.name}"' if f.name == "default" else f.name, f.dataType.typeName() == "double")
    .replace("SELECT '\"default\"'", "SELECT 'default'") for f in LOAN_BOOK.fields)


def density_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of each numeric loan feature per default class on a 200-point grid."""
    loans = LoanData(spark, base_dir).loan_book().filter(F.col("default").isNotNull())
    long = to_long(loans, DENSITY_FEATURES, keep=["default"])
    return profile.kernel_density(long, ["feature", "default"]).select("feature", "default", "point", "x", "density")


DENSITY_BY_CLASS_SQL = f"""WITH long AS (
  SELECT "default", feature, value FROM (
    SELECT "default", {", ".join(f"nullif({c}::DOUBLE, 'NaN'::DOUBLE) AS {c}" for c in DENSITY_FEATURES)}
    FROM loan_book WHERE "default" IS NOT NULL)
  UNPIVOT (value FOR feature IN ({", ".join(DENSITY_FEATURES)})) WHERE value IS NOT NULL),
st AS (SELECT feature, "default", count(*) AS n, stddev_samp(value) * pow(count(*)::DOUBLE, -0.2) AS h,
         min(value) AS mn, max(value) AS mx FROM long GROUP BY ALL),
g AS (SELECT feature, "default", n, h, mn - 3 * h AS lo, mx + 3 * h AS hi, unnest(range(0, 200)) AS point
      FROM st WHERE h > 0),
gx AS (SELECT *, CASE WHEN point = 199 THEN hi ELSE lo + point * ((hi - lo) / 199) END AS x FROM g)
SELECT gx.feature, gx."default", point::INTEGER AS point, x,
       sum(exp(-((x - l.value) / h) * ((x - l.value) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM gx JOIN long l ON l.feature = gx.feature AND l."default" = gx."default"
GROUP BY gx.feature, gx."default", point, x, n, h"""


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation between every pair of numeric loan columns and the label."""
    r = profile.correlations(LoanData(spark, base_dir).loan_book(), CORRELATION_COLUMNS)
    return r.select("col_a", "col_b", "r")


def _corr_sql() -> str:
    cols = CORRELATION_COLUMNS
    q = [f'"{c}"' if c == "default" else c for c in cols]
    vals = ", ".join(f"nullif({c}::DOUBLE, 'NaN'::DOUBLE) AS c{i}" for i, c in enumerate(q))
    parts = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            r = "1.0e0" if i == j else f"regr_sxy(c{hi}, c{lo}) / sqrt(regr_sxx(c{hi}, c{lo}) * regr_syy(c{hi}, c{lo}))"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS i, {j} AS j, "
                         f"CASE WHEN regr_count(c{hi}, c{lo}) >= 2 AND regr_sxx(c{hi}, c{lo}) > 0 "
                         f"AND regr_syy(c{hi}, c{lo}) > 0 THEN {r} END AS r FROM v")
    return f"WITH v AS (SELECT {vals} FROM loan_book), pairs AS (" + "\nUNION ALL\n".join(parts) + ")"


CORRELATION_MATRIX_SQL = _corr_sql() + " SELECT col_a, col_b, r FROM pairs"


def collinear_pairs(spark: SparkSession, base_dir: str, low: float = 0.8) -> DataFrame:
    """Pairs of numeric loan columns whose correlation is strong but not perfect."""
    r = profile.correlations(LoanData(spark, base_dir).loan_book(), CORRELATION_COLUMNS)
    return r.filter((F.col("i") < F.col("j")) & (F.abs("r") > low) & (F.abs("r") < 1)).select("col_a", "col_b", "r")


COLLINEAR_PAIRS_SQL = _corr_sql() + " SELECT col_a, col_b, r FROM pairs WHERE i < j AND abs(r) > 0.8 AND abs(r) < 1"


def segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, default rate and mean income per category of each segment column."""
    return profile.segment_profile(LoanData(spark, base_dir).loan_book(), SEGMENT_COLUMNS, "default", "annual_income")


SEGMENT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS segment, count(*) AS n, avg("default"::DOUBLE) AS default_rate,
  avg(annual_income) AS mean_income, (SELECT avg("default"::DOUBLE) FROM loan_book) AS overall_rate
FROM loan_book GROUP BY {c}""" for c in SEGMENT_COLUMNS)


def score_histogram(spark: SparkSession, base_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of each run's scores, from its lowest to its highest score."""
    s = clean_scores(LoanData(spark, base_dir).model_scores(), columns=["score_id", "run_id", "score"])
    rng = s.groupBy("run_id").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    raw = F.floor((F.col("score") - F.col("lo")) / width) + 1
    b = F.when(F.col("hi") == F.col("lo"), 1).when(raw > bins, bins).otherwise(raw).cast("int")
    counts = s.join(rng, "run_id").groupBy("run_id", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("run_id", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["run_id", "bin"], "left").select(
        "run_id", "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"))


SCORE_HISTOGRAM_SQL = """WITH s AS (SELECT DISTINCT ON (score_id) run_id, score FROM model_scores WHERE score IS NOT NULL),
r AS (SELECT run_id, min(score) lo, max(score) hi, (max(score) - min(score)) / 40 AS width FROM s GROUP BY run_id),
b AS (SELECT s.run_id, CASE WHEN hi = lo THEN 1 ELSE least(floor((score - lo) / width) + 1, 40) END::INTEGER AS bin
      FROM s JOIN r USING (run_id)),
c AS (SELECT run_id, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT run_id, lo, width, unnest(range(1, 41))::INTEGER AS bin FROM r)
SELECT g.run_id, g.bin, lo + (g.bin - 1) * width AS bin_low, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (run_id, bin)"""


def approx_score_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate score deciles per run in one pass (rank error at most n/accuracy);
    the ends are the exact minimum and maximum."""
    s = clean_scores(LoanData(spark, base_dir).model_scores(), columns=["score_id", "run_id", "score"])
    inner = [k / 10 for k in range(1, 10)]
    q = s.groupBy("run_id").agg(F.min("score").alias("_mn"), F.max("score").alias("_mx"),
                                F.percentile_approx("score", inner, accuracy).alias("_q"))
    edges = F.concat(F.array("_mn"), "_q", F.array("_mx"))
    return q.select("run_id", F.posexplode(edges).alias("k", "edge")).select(
        "run_id", F.col("k").cast("int").alias("k"), "edge")


def late_score_report(spark: SparkSession, base_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Per run: scores arriving more than a day after scoring, their share, the
    longest delay in hours, and scores without a value."""
    s = LoanData(spark, base_dir).model_scores()
    latest = s.groupBy("score_id").agg(F.max(F.struct("ingested_at", "scored_at", "run_id", "score")).alias("r"))
    s = latest.select("r.*")
    delay = F.timestamp_diff("MICROSECOND", F.col("scored_at"), F.col("ingested_at")) / F.lit(3.6e9)
    g = s.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(delay > late_hours).alias("late"),
        F.max(delay).alias("max_delay_hours"), F.count_if(F.col("score").isNull()).alias("null_scores"))
    return g.select("run_id", "n", "late", (F.col("late") / F.col("n")).alias("late_share"), "max_delay_hours",
                    "null_scores")


LATE_SCORE_REPORT_SQL = """WITH s AS (SELECT score_id, arg_max(run_id, ingested_at) AS run_id, max(ingested_at) AS ingested_at,
           arg_max(scored_at, ingested_at) AS scored_at, arg_max(score, ingested_at) AS score
         FROM model_scores GROUP BY score_id),
d AS (SELECT *, date_diff('microsecond', scored_at, ingested_at) / 3.6e9 AS h FROM s)
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE h > 24) AS late, count(*) FILTER (WHERE h > 24) / count(*) AS late_share,
       max(h) AS max_delay_hours, count(*) FILTER (WHERE score IS NULL) AS null_scores
FROM d GROUP BY run_id"""
