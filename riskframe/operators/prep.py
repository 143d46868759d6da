"""Loan preparation: grade bands, engineered features, and preprocessing
fitted on training rows only (medians, modes, scaling, one-hot vocabularies
and the neural encoding spec) then applied to every loan.

Fitted state is always a small table (one row per column or per category) that
is joined back to the loans; Spark broadcasts it when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import ratio_or_null
from riskframe.operators.cumulative import small_side
from riskframe.operators.drift import to_long

# FICO score bands of the letter grades, left-closed lower bounds (G below 640).
GRADE_BANDS = [("A", 740), ("B", 720), ("C", 700), ("D", 680), ("E", 660), ("F", 640)]
# Base interest rate (percent) of each grade.
GRADE_BASE_RATE = {"A": 7.0, "B": 9.5, "C": 12.5, "D": 15.5, "E": 19.0, "F": 23.0, "G": 27.0}

NUMERIC_FEATURES = ["loan_amount", "term", "int_rate", "emp_length", "annual_income", "dti", "fico", "open_acc",
                    "revol_util", "noise_1", "noise_2", "loan_to_income", "installment_estimate",
                    "installment_to_income", "credit_age_proxy"]
CATEGORICAL_FEATURES = ["grade", "home_ownership", "purpose"]
ENCODED_NUMERIC = NUMERIC_FEATURES[:11]


def band_grade(fico: Column) -> Column:
    expr = F.when(fico.isNull(), F.lit(None))
    for grade, lower in GRADE_BANDS:
        expr = expr.when(fico >= lower, F.lit(grade))
    return expr.otherwise(F.lit("G"))


def base_rate(grade: Column) -> Column:
    mapping = F.create_map(*[x for g, r in GRADE_BASE_RATE.items() for x in (F.lit(g), F.lit(r))])
    return mapping[grade]


def monthly_installment(amount: Column, rate_pct: Column, term: Column) -> Column:
    """Amortised payment; a zero or missing rate repays the principal evenly."""
    r = rate_pct / 1200.0
    growth = F.pow(F.lit(1.0) + r, term)
    return F.when(r > 0, amount * r * growth / (growth - 1)).otherwise(amount / term)


def engineer_features(loans: DataFrame) -> DataFrame:
    """Add loan_to_income, installment_estimate, installment_to_income and credit_age_proxy."""
    inst = monthly_installment(F.col("loan_amount"), F.col("int_rate"), F.col("term"))
    income = F.col("annual_income")
    owner = F.col("home_ownership").isin("OWN", "MORTGAGE")
    return loans.withColumns({
        "loan_to_income": ratio_or_null(F.col("loan_amount"), income),
        "installment_estimate": inst,
        "installment_to_income": ratio_or_null(inst, income / 12.0),
        "credit_age_proxy": F.when(owner, F.col("emp_length")).otherwise(F.lit(0)).cast("int"),
    })


def fit_medians(fitting: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """(feature, fill) with the exact median of each column's non-null (non-NaN) values.

    ``fitting`` is read three times, so cache it when it is costly: for
    approximate quantiles on both sides of each median, for the number of values
    below them, and for the few values between them, which alone are ranked.
    """
    value = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    margin = 3 / accuracy
    found = fitting.agg(*[F.struct(F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
                                   F.percentile_approx(v, [0.5 - margin, 0.5 + margin], accuracy).alias("near")).alias(c) for c, v in value.items()]).first()
    # With few values the quantiles would be closer than two ranks; all are ranked then.
    near = {c: (found[c].min, found[c].max) if found[c].n <= accuracy else tuple(found[c].near) for c in columns if found[c].n}
    spark = fitting.sparkSession
    if not near:
        return spark.createDataFrame([], "feature string, fill double")
    below = fitting.agg(*[F.count(F.when(value[c] < low, 1)).alias(c) for c, (low, _) in near.items()]).first()
    sizes = F.broadcast(spark.createDataFrame([(c, found[c].n, below[c]) for c in near], "feature string, n long, below long"))
    between = F.array(*[F.struct(F.lit(c).alias("feature"), F.when(value[c].between(low, high), value[c]).alias("v")) for c, (low, high) in near.items()])
    counts = fitting.select(F.explode(F.filter(between, lambda x: x["v"].isNotNull())).alias("x")).groupBy("x.feature", "x.v").agg(F.count(F.lit(1)).alias("w"))
    end = F.col("below") + F.sum("w").over(Window.partitionBy("feature").orderBy("v"))  # ranks from 0, end excluded
    ranked = counts.join(sizes, "feature").withColumn("end", end)
    middle = lambda rank: F.max(F.when((rank < F.col("end")) & (rank >= F.col("end") - F.col("w")), F.col("v")))
    low, high = middle(F.floor((F.col("n") - 1) / 2)), middle(F.floor(F.col("n") / 2))
    fill = F.coalesce(low + (high - low) * 0.5, F.raise_error(F.lit("an approximate quantile is further off than its accuracy allows")).cast("double"))
    return ranked.groupBy("feature").agg(fill.alias("fill"))


def fill_from(df: DataFrame, fills: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls (and NaN) of ``columns`` by per-column fill values.

    The fitted values (one per column) are the only data brought to the
    driver; they return to the plan as literals.
    """
    values = {r["feature"]: r["fill"] for r in fills.collect()}
    out = df
    for c in columns:
        x = F.col(c).cast("double")
        fill = F.lit(values.get(c)).cast("double")
        out = out.withColumn(c, F.when(x.isNull() | F.isnan(x), fill).otherwise(x))
    return out


def fit_mode(fitting: DataFrame, column: str) -> DataFrame:
    """One row: the most frequent non-null value (ties to the smallest)."""
    counts = fitting.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min(F.struct((-F.col("n")).alias("n"), F.col(column).alias("v"))).alias("m")).select(
        F.col("m.v").alias("fill"))


def fit_modes(fitting: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, fill): per text column, the most frequent non-null value (ties
    to the smallest), for all columns in one grouped aggregate."""
    long = to_long(fitting, columns, as_type="string").filter(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("feature").agg(
        F.min(F.struct((-F.col("n")).alias("n"), F.col("value").alias("v"))).alias("m")).select(
        "feature", F.col("m.v").alias("fill"))


def fit_scaler(fitting: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, mean, std): population deviation over non-null values, 0 replaced by 1."""
    long = to_long(fitting, columns).filter(F.col("value").isNotNull())
    stats = long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    return stats.withColumn("std", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def fit_vocabulary(fitting: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, code): distinct non-null values per column, numbered
    from 1 in sorted order; 0 is left for unseen values."""
    long = to_long(fitting, columns, as_type="string").filter(F.col("value").isNotNull()).select(
        F.col("feature").alias("column_name"), "value").distinct()
    # The window spans one column's vocabulary, never the loans.
    return long.withColumn("code", F.row_number().over(Window.partitionBy("column_name").orderBy("value")))


def one_hot_long(df: DataFrame, vocab: DataFrame, columns: Sequence[str], key: str = "loan_id") -> DataFrame:
    """(key, feature, indicator) for every loan and vocabulary entry, feature
    named '<column>_<value>'; unseen or null values give 0 everywhere."""
    long = to_long(df, columns, keep=[key], as_type="string").withColumnRenamed("feature", "column_name")
    # Joined on the column name alone: a handful of keys, so the vocabulary
    # is broadcast once its size is checked.
    j = long.join(small_side(vocab.withColumnRenamed("value", "_v").cache()), "column_name")
    return j.select(key, F.concat_ws("_", "column_name", "_v").alias("feature"),
                    F.coalesce((F.col("value") == F.col("_v")).cast("int"), F.lit(0)).alias("indicator"))
