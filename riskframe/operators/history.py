"""What was known when: status spells of loans across exports, and a borrower's
earlier loans as of the month in which a new one is issued."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\f\v"


def snapshots(export: DataFrame) -> DataFrame:
    """(loan_id, status, seen): one status per loan and export date, the greatest of several.

    Rows with an id that is no number, a blank status or no date are passed over."""
    trimmed = lambda c: F.trim(F.col(c), F.lit(WHITE_SPACE))
    rows = export.select(trimmed("id").try_cast("bigint").alias("loan_id"), trimmed("loan_status").alias("status"), F.col("export_date").alias("seen"))
    return rows.filter("loan_id IS NOT NULL AND status <> '' AND seen IS NOT NULL").groupBy("loan_id", "seen").agg(F.max("status").alias("status"))


def status_changes(new: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(loan_id, status, valid_from) for every snapshot in ``new`` whose status differs from the loan's one before.

    ``known`` are changes found earlier; only each loan's latest one counts, and
    snapshots of a loan up to its date are passed over. A window spans the
    snapshots of one loan in ``new``."""
    rows = new.select("loan_id", F.col("seen").alias("valid_from"), "status", F.lit(True).alias("_new"))
    if known is not None:
        latest = known.groupBy("loan_id").agg(F.max(F.struct("valid_from", "status")).alias("_l"))
        rows = rows.unionByName(latest.select("loan_id", "_l.valid_from", "_l.status", F.lit(False).alias("_new")))
    loan = Window.partitionBy("loan_id")
    taken = F.max(F.when(~F.col("_new"), F.col("valid_from"))).over(loan)
    rows = rows.withColumn("_taken", taken).filter(~F.col("_new") | F.col("_taken").isNull() | (F.col("valid_from") > F.col("_taken")))
    before = F.lag("status").over(loan.orderBy("valid_from"))
    return rows.withColumn("_before", before).filter(F.col("_new") & ~F.col("status").eqNullSafe(F.col("_before"))).select("loan_id", "status", "valid_from")


def spells(changes: DataFrame) -> DataFrame:
    """Each status with the dates from which and until which it held; the current one has no end."""
    following = F.lead("valid_from").over(Window.partitionBy("loan_id").orderBy("valid_from"))
    return changes.withColumn("valid_to", following).select("loan_id", "status", "valid_from", "valid_to", F.isnull("valid_to").alias("is_current"))


def calendar_month(date: Column) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date)


def borrower_history(loans: DataFrame, resolved_after: int = 12) -> DataFrame:
    """Per loan, the borrower's loans of earlier months: how many, their amount, months since the last, and how the resolved ones ended.

    An outcome is known ``resolved_after`` months after a loan's month of issue.
    Loans are first summed up per borrower and month, so a window spans no more
    rows than there are months, however many loans a borrower has."""
    rows = loans.withColumn("_month", calendar_month(F.col("issue_d")))
    monthly = rows.groupBy("member_id", "_month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("loan_amount").alias("_amount"), F.count_if(F.col("default") == 1).alias("_bad"))
    member = Window.partitionBy("member_id").orderBy("_month")
    earlier, resolved = (member.rangeBetween(Window.unboundedPreceding, -gap) for gap in (1, resolved_after))
    known = monthly.select(
        "member_id", "_month", F.sum("_n").over(earlier).alias("prior_loans"), F.sum("_amount").over(earlier).alias("prior_amount"),
        (F.col("_month") - F.max("_month").over(earlier)).cast("int").alias("months_since_last"),
        F.sum("_n").over(resolved).alias("resolved_loans"), F.sum("_bad").over(resolved).alias("resolved_defaults"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return rows.select("loan_id", "member_id", "_month").join(known, ["member_id", "_month"], "left").select(
        "loan_id", zero("prior_loans"), zero("prior_amount"), "months_since_last", zero("resolved_loans"), zero("resolved_defaults"))
