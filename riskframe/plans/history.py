"""Jobs that keep or look up history: loan statuses across exports and borrowers' earlier loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import history
from riskframe.session import run_path
from riskframe.sources.tables import LoanData

_CHANGES = "loan_id bigint, status string, valid_from date"


def take_export(export: DataFrame, folder: str) -> None:
    """Add the status changes of a further ``export`` to the history in ``folder``.

    Only the history is read, not the exports before. Exports must come in the
    order of their dates; one that was taken in already changes nothing. Each call appends
    files of its own."""
    spark = export.sparkSession
    history.status_changes(history.snapshots(export), spark.read.schema(_CHANGES).parquet(folder)).write.mode("append").parquet(folder)


def start_history(export: DataFrame, folder: str) -> None:
    """Begin a history in the new ``folder`` with one or several exports at once."""
    history.status_changes(history.snapshots(export)).write.parquet(folder)


def loan_status_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every loan's status spells: what it was, from when, until when, and whether it still holds.

    The history begins with all exports but the newest, which is then taken in as a further one."""
    export = LoanData(spark, base_dir).lender_export().select("id", "loan_status", "export_date")
    folder = out_dir or run_path(spark, "status_history")
    newest = F.lit(export.agg(F.max("export_date")).first()[0]).cast("date")
    start_history(export.filter(F.col("export_date") < newest), folder)
    take_export(export.filter(F.col("export_date") == newest), folder)
    return history.spells(spark.read.schema(_CHANGES).parquet(folder))


LOAN_STATUS_HISTORY_SQL = r"""WITH t AS (
  SELECT TRY_CAST(trim(id, e' \t\n\r\f\v') AS BIGINT) AS loan_id, trim(loan_status, e' \t\n\r\f\v') AS status, export_date FROM lender_export
), s AS (
  SELECT loan_id, export_date, max(status) AS status FROM t WHERE loan_id IS NOT NULL AND status <> '' AND export_date IS NOT NULL GROUP BY loan_id, export_date
), c AS (
  SELECT *, lag(status) OVER (PARTITION BY loan_id ORDER BY export_date) AS earlier FROM s
), f AS (
  SELECT loan_id, status, export_date AS valid_from, lead(export_date) OVER (PARTITION BY loan_id ORDER BY export_date) AS valid_to
  FROM c WHERE status IS DISTINCT FROM earlier
)
SELECT *, valid_to IS NULL AS is_current FROM f"""


def borrower_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known of each loan's borrower when it was issued: earlier loans, their amount and how the resolved ones ended."""
    return history.borrower_history(LoanData(spark, base_dir).loan_book())


BORROWER_HISTORY_FEATURES_SQL = """WITH l AS (
  SELECT loan_id, member_id, loan_amount, "default" AS y, year(issue_d) * 12 + month(issue_d) AS m FROM loan_book
)
SELECT l.loan_id, count(e.loan_id) AS prior_loans, coalesce(sum(e.loan_amount), 0) AS prior_amount, (l.m - max(e.m))::INTEGER AS months_since_last,
  count(*) FILTER (WHERE e.m <= l.m - 12) AS resolved_loans, count(*) FILTER (WHERE e.m <= l.m - 12 AND e.y = 1) AS resolved_defaults
FROM l LEFT JOIN l e ON e.member_id = l.member_id AND e.m < l.m GROUP BY l.loan_id, l.m"""
