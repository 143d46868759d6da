"""Loan preparation jobs: grade bands, engineered features, out-of-time and
random splits, and preprocessing fitted on training-period loans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import prep, splits
from riskframe.operators.drift import to_long
from riskframe.operators.scoring import clean_scores
from riskframe.sources.tables import LoanData

FIT_END = dt.date(2017, 6, 30)
SEED = 42
IMPUTED = ["emp_length", "dti", "revol_util"]
SCALED = ["loan_amount", "int_rate", "annual_income", "dti", "fico", "revol_util"]
_FIT_WHERE = "issue_d <= DATE '2017-06-30'"


def _loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return LoanData(spark, base_dir).loan_book()


def _fitting(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("issue_d") <= F.lit(FIT_END))


def grade_banding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loan's grade from its FICO band, the grade's base rate, and whether it matches the book."""
    loans = _loans(spark, base_dir)
    band = prep.band_grade(F.col("fico"))
    return loans.select("loan_id", band.alias("band_grade"), prep.base_rate(band).alias("base_rate"),
                        (band == F.col("grade")).alias("grade_matches"))


GRADE_BANDING_SQL = """WITH b AS (SELECT loan_id, grade, CASE WHEN fico IS NULL THEN NULL WHEN fico >= 740 THEN 'A'
  WHEN fico >= 720 THEN 'B' WHEN fico >= 700 THEN 'C' WHEN fico >= 680 THEN 'D' WHEN fico >= 660 THEN 'E'
  WHEN fico >= 640 THEN 'F' ELSE 'G' END AS band_grade FROM loan_book)
SELECT loan_id, band_grade, CASE band_grade WHEN 'A' THEN 7.0e0 WHEN 'B' THEN 9.5e0 WHEN 'C' THEN 12.5e0
  WHEN 'D' THEN 15.5e0 WHEN 'E' THEN 19.0e0 WHEN 'F' THEN 23.0e0 WHEN 'G' THEN 27.0e0 END AS base_rate,
  band_grade = grade AS grade_matches FROM b"""


def engineer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan-to-income, amortised instalment, instalment-to-income and credit-age proxy per loan."""
    f = prep.engineer_features(_loans(spark, base_dir))
    return f.select("loan_id", "loan_to_income", "installment_estimate", "installment_to_income", "credit_age_proxy")


_FEATURES_CTE = """f AS (SELECT *, CASE WHEN int_rate / 1200 > 0
      THEN loan_amount * (int_rate / 1200) * pow(1 + int_rate / 1200, term) / (pow(1 + int_rate / 1200, term) - 1)
      ELSE loan_amount / term END AS installment_estimate FROM loan_book),
feat AS (SELECT *, CASE WHEN annual_income <> 0 THEN loan_amount / annual_income END AS loan_to_income,
      CASE WHEN annual_income / 12 <> 0 THEN installment_estimate / (annual_income / 12) END AS installment_to_income,
      (CASE WHEN home_ownership IN ('OWN', 'MORTGAGE') THEN emp_length ELSE 0 END)::INTEGER AS credit_age_proxy
    FROM f)"""

ENGINEER_FEATURES_SQL = f"""WITH {_FEATURES_CTE}
SELECT loan_id, loan_to_income, installment_estimate, installment_to_income, credit_age_proxy FROM feat"""


def _month_bounds(train_until: str, test_from: str) -> tuple[dt.date, dt.date]:
    y, m = (int(x) for x in train_until.split("-"))
    nxt = dt.date(y + (m // 12), m % 12 + 1, 1)
    last_train = nxt - dt.timedelta(days=1)
    y2, m2 = (int(x) for x in test_from.split("-"))
    first_test = dt.date(y2, m2, 1)
    if first_test <= last_train:
        raise ValueError(f"test period {test_from} overlaps training period up to {train_until}")
    return last_train, first_test


def temporal_split(spark: SparkSession, base_dir: str, train_until: str = "2017-06",
                   test_from: str = "2018-01") -> DataFrame:
    """Train, validation and test by origination month, both bounds inclusive."""
    last_train, first_test = _month_bounds(train_until, test_from)
    loans = _loans(spark, base_dir).filter(F.col("issue_d").isNotNull())
    d = F.col("issue_d")
    return loans.select("loan_id", F.when(d <= F.lit(last_train), "train").when(d >= F.lit(first_test), "test")
                        .otherwise("validation").alias("split"))


TEMPORAL_SPLIT_SQL = """SELECT loan_id, CASE WHEN issue_d <= DATE '2017-06-30' THEN 'train'
  WHEN issue_d >= DATE '2018-01-01' THEN 'test' ELSE 'validation' END AS split
FROM loan_book WHERE issue_d IS NOT NULL"""


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill numeric gaps with medians learnt on training-period loans only."""
    loans = _loans(spark, base_dir)
    fills = prep.fit_medians(_fitting(loans), IMPUTED)
    return prep.fill_from(loans.select("loan_id", *IMPUTED), fills, IMPUTED)


IMPUTE_MEDIAN_SQL = f"""WITH m AS (SELECT median(nullif(emp_length::DOUBLE, 'NaN'::DOUBLE)) AS e,
    median(nullif(dti, 'NaN'::DOUBLE)) AS d, median(nullif(revol_util, 'NaN'::DOUBLE)) AS r
  FROM loan_book WHERE {_FIT_WHERE})
SELECT loan_id, coalesce(nullif(emp_length::DOUBLE, 'NaN'::DOUBLE), m.e) AS emp_length,
  coalesce(nullif(dti, 'NaN'::DOUBLE), m.d) AS dti, coalesce(nullif(revol_util, 'NaN'::DOUBLE), m.r) AS revol_util
FROM loan_book, m"""


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill missing home ownership with the commonest training-period value."""
    loans = _loans(spark, base_dir)
    fill = prep.fit_mode(_fitting(loans), "home_ownership").first()
    value = fill["fill"] if fill is not None else None
    return loans.select("loan_id", F.coalesce(F.col("home_ownership"), F.lit(value)).alias("home_ownership"))


IMPUTE_MODE_SQL = f"""WITH c AS (SELECT home_ownership AS v, count(*) AS n FROM loan_book
  WHERE {_FIT_WHERE} AND home_ownership IS NOT NULL GROUP BY 1),
m AS (SELECT arg_min(v, (-n, v)) AS v FROM c)
SELECT loan_id, coalesce(home_ownership, m.v) AS home_ownership FROM loan_book, m"""


def _scaled(loans: DataFrame, fitting: DataFrame, columns) -> DataFrame:
    stats = {r["feature"]: (r["mean"], r["std"]) for r in prep.fit_scaler(fitting, columns).collect()}
    out = []
    for c in columns:
        mean, std = stats.get(c, (None, None))
        x = F.col(c).cast("double")
        x = F.when(F.isnan(x), F.lit(None)).otherwise(x)
        out.append(((x - F.lit(mean)) / F.lit(std)).alias(c))
    return loans.select("loan_id", *out)


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardise numeric loan columns with training-period mean and population deviation."""
    loans = _loans(spark, base_dir)
    return _scaled(loans, _fitting(loans), SCALED)


STANDARD_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg(nullif({c}, 'NaN'::DOUBLE)) AS m_{c}, CASE WHEN stddev_pop(nullif({c}, 'NaN'::DOUBLE)) = 0 THEN 1.0e0 "
    f"ELSE stddev_pop(nullif({c}, 'NaN'::DOUBLE)) END AS s_{c}" for c in SCALED) + \
    f" FROM loan_book WHERE {_FIT_WHERE}) SELECT loan_id, " + ", ".join(
    f"(nullif({c}, 'NaN'::DOUBLE) - m_{c}) / s_{c} AS {c}" for c in SCALED) + " FROM loan_book, s"


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator per training-period category of grade, home ownership and purpose."""
    loans = _loans(spark, base_dir)
    vocab = prep.fit_vocabulary(_fitting(loans), prep.CATEGORICAL_FEATURES)
    return prep.one_hot_long(loans, vocab, prep.CATEGORICAL_FEATURES)


def _onehot_sql(src: str, value_of) -> str:
    parts = []
    for c in prep.CATEGORICAL_FEATURES:
        parts.append(f"""SELECT l.loan_id, '{c}_' || v.value AS feature,
  coalesce(({value_of(c)} = v.value)::INTEGER, 0) AS indicator
FROM {src} l JOIN (SELECT DISTINCT {c} AS value FROM loan_book WHERE {_FIT_WHERE} AND {c} IS NOT NULL) v ON true""")
    return "\nUNION ALL\n".join(parts)


ONE_HOT_ENCODE_SQL = _onehot_sql("loan_book", lambda c: f"l.{c}")


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input per loan in long form: 15 median-filled numeric features and
    one-hot categories (gaps filled with the training mode), all fitted on
    training-period loans."""
    loans = prep.engineer_features(_loans(spark, base_dir))
    fitting = _fitting(loans)
    filled = prep.fill_from(loans, prep.fit_medians(fitting, prep.NUMERIC_FEATURES), prep.NUMERIC_FEATURES)
    # One row per categorical column reaches the driver.
    modes = {r["feature"]: r["fill"] for r in prep.fit_modes(fitting, prep.CATEGORICAL_FEATURES).collect()}
    filled = filled.withColumns({c: F.coalesce(F.col(c), F.lit(modes.get(c))) for c in prep.CATEGORICAL_FEATURES})
    vocab = prep.fit_vocabulary(fitting, prep.CATEGORICAL_FEATURES)
    numeric = to_long(filled, prep.NUMERIC_FEATURES, keep=["loan_id"])
    onehot = prep.one_hot_long(filled, vocab, prep.CATEGORICAL_FEATURES).select(
        "loan_id", "feature", F.col("indicator").cast("double").alias("value"))
    return numeric.unionByName(onehot)


def _design_sql() -> str:
    nums = prep.NUMERIC_FEATURES
    med = ", ".join(f"median(nullif({c}::DOUBLE, 'NaN'::DOUBLE)) AS m_{c}" for c in nums)
    modes = ", ".join(
        f"(SELECT arg_min(v, (-n, v)) FROM (SELECT {c} AS v, count(*) AS n FROM feat WHERE {_FIT_WHERE} "
        f"AND {c} IS NOT NULL GROUP BY 1)) AS mode_{c}" for c in prep.CATEGORICAL_FEATURES)
    num_parts = "\nUNION ALL\n".join(
        f"SELECT loan_id, '{c}' AS feature, coalesce(nullif({c}::DOUBLE, 'NaN'::DOUBLE), m_{c}) AS value FROM feat, med"
        for c in nums)
    filled = "filled AS (SELECT feat.loan_id, " + ", ".join(
        f"coalesce(feat.{c}, modes.mode_{c}) AS {c}" for c in prep.CATEGORICAL_FEATURES) + " FROM feat, modes)"
    onehot = _onehot_sql("filled", lambda c: f"l.{c}").replace("coalesce((", "coalesce((").replace(
        "AS indicator", "AS indicator_i")
    onehot = "\nUNION ALL\n".join(
        f"SELECT loan_id, feature, indicator_i::DOUBLE AS value FROM ({p})" for p in onehot.split("\nUNION ALL\n"))
    return (f"WITH {_FEATURES_CTE}, med AS (SELECT {med} FROM feat WHERE {_FIT_WHERE}), modes AS (SELECT {modes}), "
            f"{filled}\n{num_parts}\nUNION ALL\n{onehot}")


DESIGN_MATRIX_SQL = _design_sql()


def encoding_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neural encoding fitted on training-period loans: numbered sorted vocabularies
    and per-column mean and population deviation."""
    fitting = _fitting(_loans(spark, base_dir))
    vocab = prep.fit_vocabulary(fitting, prep.CATEGORICAL_FEATURES).select(
        "column_name", F.lit("category").alias("kind"), "value", F.col("code").cast("int").alias("code"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("std"))
    scale = prep.fit_scaler(fitting, prep.ENCODED_NUMERIC).select(
        F.col("feature").alias("column_name"), F.lit("numeric").alias("kind"), F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("int").alias("code"), "mean", "std")
    return vocab.unionByName(scale)


ENCODING_SPEC_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS column_name, 'category' AS kind, value, row_number() OVER (ORDER BY value)::INTEGER AS code,
  NULL::DOUBLE AS mean, NULL::DOUBLE AS std
FROM (SELECT DISTINCT {c}::VARCHAR AS value FROM loan_book WHERE {_FIT_WHERE} AND {c} IS NOT NULL)"""
     for c in prep.CATEGORICAL_FEATURES]
    + [f"""SELECT '{c}' AS column_name, 'numeric' AS kind, NULL AS value, NULL::INTEGER AS code,
  avg(nullif({c}::DOUBLE, 'NaN'::DOUBLE)) AS mean,
  CASE WHEN stddev_pop(nullif({c}::DOUBLE, 'NaN'::DOUBLE)) = 0 THEN 1.0e0
       ELSE stddev_pop(nullif({c}::DOUBLE, 'NaN'::DOUBLE)) END AS std
FROM loan_book WHERE {_FIT_WHERE}""" for c in prep.ENCODED_NUMERIC])


def encode_loans(loans: DataFrame, fitting: DataFrame) -> DataFrame:
    """Per loan: standardised numerics (gaps 0) as floats, category codes (unseen 0), label."""
    stats = {r["feature"]: (r["mean"], r["std"]) for r in prep.fit_scaler(fitting, prep.ENCODED_NUMERIC).collect()}
    vocab = prep.fit_vocabulary(fitting, prep.CATEGORICAL_FEATURES)
    out = loans
    for c in prep.CATEGORICAL_FEATURES:
        v = vocab.filter(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(v, F.col(c).cast("string") == F.col(f"_v_{c}"), "left")
    nums = []
    for c in prep.ENCODED_NUMERIC:
        mean, std = stats.get(c, (0.0, 1.0))
        x = F.col(c).cast("double")
        z = (x - F.lit(mean)) / F.lit(std)
        nums.append(F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(z).cast("float"))
    cats = [F.coalesce(F.col(f"_c_{c}"), F.lit(0)).cast("long") for c in prep.CATEGORICAL_FEATURES]
    return out.select("loan_id", F.array(*nums).alias("numerics"), F.array(*cats).alias("categories"),
                      F.col("default").alias("label"))


def index_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every loan for neural models with the spec fitted on training-period loans."""
    loans = _loans(spark, base_dir)
    return encode_loans(loans, _fitting(loans))


def stratified_split(spark: SparkSession, base_dir: str, seed: int = SEED, test_fraction: float = 0.2) -> DataFrame:
    """Random 80/20 split keeping each default class's share exact, reproducible from the seed."""
    loans = _loans(spark, base_dir).select("loan_id", "default")
    return splits.stratified_split(loans, "default", "loan_id", seed, test_fraction).select("loan_id", "split")


def stratified_folds(spark: SparkSession, base_dir: str, seed: int = SEED, k: int = 5) -> DataFrame:
    """Shuffled, class-balanced cross-validation folds."""
    loans = _loans(spark, base_dir).select("loan_id", "default")
    return splits.stratified_folds(loans, "default", "loan_id", seed, k).select("loan_id", "fold")


def holdout_halves(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Split each run's test scores at random into a calibration and an evaluation half."""
    s = clean_scores(LoanData(spark, base_dir).model_scores(), split="test", columns=["score_id", "run_id", "split", "score"])
    return splits.halves(s, ["run_id"], "score_id", seed).select("score_id", "run_id", "half")


def sample_exact(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) loans without replacement, reproducible from the seed."""
    return splits.sample_exact(_loans(spark, base_dir).select("loan_id"), "loan_id", n, seed)
