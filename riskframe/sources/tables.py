"""Declared schemas of the loan-risk tables and readers for them.

Every read names its schema, so a malformed file fails at the scan rather than
deep inside a job, and Catalyst can prune columns and push filters into the
Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAN_BOOK = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("term", T.IntegerType()),
    T.StructField("int_rate", T.DoubleType()),
    T.StructField("grade", T.StringType()),
    T.StructField("emp_length", T.IntegerType()),
    T.StructField("home_ownership", T.StringType()),
    T.StructField("annual_income", T.DoubleType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("dti", T.DoubleType()),
    T.StructField("fico", T.DoubleType()),
    T.StructField("open_acc", T.IntegerType()),
    T.StructField("revol_util", T.DoubleType()),
    T.StructField("noise_1", T.DoubleType()),
    T.StructField("noise_2", T.DoubleType()),
    T.StructField("default", T.IntegerType()),
    T.StructField("protected_group", T.StringType()),
    T.StructField("issue_d", T.DateType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LENDER_EXPORT_TEXT = [
    "id", "loan_amnt", "term", "int_rate", "grade", "emp_length", "emp_title", "home_ownership",
    "annual_inc", "purpose", "dti", "fico_range_low", "fico_range_high", "open_acc", "revol_util",
    "issue_d", "loan_status", "desc",
]
LENDER_EXPORT = T.StructType(
    [T.StructField(c, T.StringType()) for c in LENDER_EXPORT_TEXT]
    + [T.StructField("export_date", T.DateType())]
)

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("split_kind", T.StringType()),
    T.StructField("train_until", T.StringType()),
    T.StructField("test_from", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("fn_cost", T.DoubleType()),
    T.StructField("fp_cost", T.DoubleType()),
    T.StructField("params", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

ATTRIBUTIONS = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("feature_value", T.DoubleType()),
    T.StructField("attribution", T.DoubleType()),
])

STRESS_SCENARIOS = T.StructType([
    T.StructField("scenario", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("target", T.StringType()),
    T.StructField("share", T.DoubleType()),
])

SCHEMAS = {
    "loan_book": LOAN_BOOK,
    "lender_export": LENDER_EXPORT,
    "model_runs": MODEL_RUNS,
    "model_scores": MODEL_SCORES,
    "holdout_scores": MODEL_SCORES,
    "attributions": ATTRIBUTIONS,
    "stress_scenarios": STRESS_SCENARIOS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


# CSV text forms of dates and timestamps; microseconds are kept so a loan
# table survives a write and read unchanged.
CSV_DATE = "yyyy-MM-dd"
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _csv_formats(io):
    return (io.option("header", True).option("dateFormat", CSV_DATE)
            .option("timestampFormat", CSV_TIMESTAMP).option("timestampNTZFormat", CSV_TIMESTAMP))


def read_loans_csv(spark: SparkSession, path: str) -> DataFrame:
    """Loan rows from CSV files with a header line, typed by the declared loan
    schema. A value that does not parse fails the read instead of turning
    into a null."""
    return _csv_formats(spark.read.schema(LOAN_BOOK)).option("mode", "FAILFAST").option(
        "enforceSchema", False).csv(path)


def write_loans_csv(loans: DataFrame, path: str) -> None:
    """Write a loan table as CSV files with a header, in the text forms that
    :func:`read_loans_csv` reads."""
    _csv_formats(loans.write.mode("overwrite")).csv(path)


class LoanData:
    """The tables of one loan-risk data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def loan_book(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "loan_book")

    def lender_export(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "lender_export")

    def model_runs(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "model_runs")

    def model_scores(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "model_scores")

    def holdout_scores(self) -> DataFrame:
        """Scores of loans that no base model was trained on, with the columns of ``model_scores``."""
        return read_table(self.spark, self.base_dir, "holdout_scores")

    def attributions(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "attributions")

    def stress_scenarios(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "stress_scenarios")
