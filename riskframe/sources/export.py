"""Ingest of the raw lender export: every field arrives as text.

Rules (all malformed values become null, never an error):

* every text field is trimmed first;
* ``term``: the leading integer of e.g. '36 months';
* ``int_rate``, ``revol_util``: the number before an optional '%';
* ``emp_length``: null, 'n/a', 'N/A', 'na' or a leading '<' give 0, a leading
  '10' gives 10, otherwise the first run of digits clipped to 0..10, else 0;
* ``fico``: the mean of whichever of the range's low and high ends is present;
* ``issue_d``: 'Mon-YYYY' with an English month abbreviation, as the first day;
* the default label is 1 for 'Charged Off', 'Default' and 'Late (31-120 days)'.

Each loan keeps its latest snapshot; rows lacking a required field are set
aside in a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.tables import LENDER_EXPORT_TEXT

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Loan statuses that count as a default.
DEFAULT_STATUSES = ["Charged Off", "Default", "Late (31-120 days)"]
# Textual forms of an unknown employment length.
UNKNOWN_EMPLOYMENT = ["n/a", "N/A", "na"]
REQUIRED = ["fico", "dti", "annual_income", "loan_amount", "issue_d"]
NUMBER = r"^([+-]?[0-9]*\.?[0-9]+)$"
PERCENT = r"^([+-]?[0-9]*\.?[0-9]+)\s*%?$"

LOAN_COLUMNS = ["loan_id", "loan_amount", "term", "int_rate", "grade", "emp_length", "home_ownership",
                "annual_income", "purpose", "dti", "fico", "open_acc", "revol_util", "noise_1", "noise_2",
                "default", "protected_group", "issue_d"]


def _number(c: Column, pattern: str = NUMBER, to: str = "double") -> Column:
    return F.regexp_extract(c, pattern, 1).try_cast(to)


def parse_term(c: Column) -> Column:
    return F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("int")


def parse_percent(c: Column) -> Column:
    return _number(c, PERCENT)


def parse_emp_length(c: Column) -> Column:
    digits = F.regexp_extract(c, r"([0-9]+)", 1).try_cast("int")
    clipped = F.when(digits > 10, 10).when(digits < 0, 0).otherwise(digits)
    return (F.when(c.isNull() | c.isin(*UNKNOWN_EMPLOYMENT) | c.startswith("<"), F.lit(0))
             .when(c.startswith("10"), F.lit(10))
             .otherwise(F.coalesce(clipped, F.lit(0)))).cast("int")


def parse_month(c: Column) -> Column:
    """'Dec-2014' to 2014-12-01; anything else to null."""
    m = F.regexp_extract(c, r"^([A-Za-z]{3})-([0-9]{4})$", 1)
    y = F.regexp_extract(c, r"^([A-Za-z]{3})-([0-9]{4})$", 2)
    month = F.array_position(F.array(*[F.lit(x) for x in MONTHS]), F.lower(m))
    return F.when((month > 0) & (y != ""), F.make_date(y.try_cast("int"), month.cast("int"), F.lit(1)))


def fico_mid(low: Column, high: Column) -> Column:
    lo, hi = _number(low), _number(high)
    return F.when(lo.isNotNull() & hi.isNotNull(), (lo + hi) / 2).otherwise(F.coalesce(lo, hi))


def latest_snapshots(raw: DataFrame) -> DataFrame:
    """Trim every text field and keep one row per parsable id from its latest
    export_date. Exact repeats collapse; among distinct rows of the same date
    the one with the greatest content hash wins, so reruns agree."""
    trimmed = raw.select(*[F.trim(F.col(c)).alias(c) for c in LENDER_EXPORT_TEXT], "export_date")
    trimmed = trimmed.withColumn("loan_id", F.col("id").try_cast("bigint"))
    tie = F.md5(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in LENDER_EXPORT_TEXT]))
    keyed = trimmed.filter(F.col("loan_id").isNotNull())
    best = keyed.groupBy("loan_id").agg(F.max(F.struct(F.col("export_date").alias("_d"), tie.alias("_t"),
                                                       *[F.col(c) for c in LENDER_EXPORT_TEXT + ["export_date"]]))
                                        .alias("_r"))
    return best.select("loan_id", *[F.col(f"_r.{c}").alias(c) for c in LENDER_EXPORT_TEXT + ["export_date"]])


def typed_loans(snap: DataFrame) -> DataFrame:
    """Parse a latest-snapshot frame into the loan schema plus a ``reason``
    (null when the row is complete)."""
    c = F.col
    typed = snap.select(
        "loan_id",
        _number(c("loan_amnt")).alias("loan_amount"),
        parse_term(c("term")).alias("term"),
        parse_percent(c("int_rate")).alias("int_rate"),
        c("grade"),
        parse_emp_length(c("emp_length")).alias("emp_length"),
        c("home_ownership"),
        _number(c("annual_inc")).alias("annual_income"),
        c("purpose"),
        _number(c("dti")).alias("dti"),
        fico_mid(c("fico_range_low"), c("fico_range_high")).alias("fico"),
        _number(c("open_acc"), to="int").alias("open_acc"),
        parse_percent(c("revol_util")).alias("revol_util"),
        F.lit(0.0).alias("noise_1"), F.lit(0.0).alias("noise_2"),
        F.when(c("loan_status").isin(*DEFAULT_STATUSES), 1).otherwise(0).alias("default"),
        F.lit("unknown").alias("protected_group"),
        parse_month(c("issue_d")).alias("issue_d"),
    )
    reason = F.lit(None).cast("string")
    for r in reversed(REQUIRED):
        reason = F.when(c(r).isNull(), F.lit(f"missing_{r}")).otherwise(reason)
    return typed.withColumn("reason", reason)


def unparsable_ids(raw: DataFrame) -> DataFrame:
    """Raw rows whose id is not a number, tagged for the quarantine."""
    return raw.filter(F.trim(F.col("id")).try_cast("bigint").isNull()).withColumn("reason", F.lit("bad_id"))
