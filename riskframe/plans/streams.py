"""Streaming jobs over a loan-risk data folder: curated loan upserts, clean
score ingest with quarantine, and daily score drift. Checkpoints and output
tables live under the session's checkpoint folder unless paths are given."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.scoring import clean_scores
from riskframe.session import work_path
from riskframe.sources.tables import LoanData, table_path
from riskframe.streaming import score_drift, score_ingest, upsert


def _root(spark: SparkSession, name: str, base_dir: str, out_dir: str | None) -> str:
    return out_dir or work_path(spark, f"{name}/{hashlib.md5(base_dir.encode()).hexdigest()[:12]}")


def loan_book_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     source: str | None = None) -> DataFrame:
    """Curated loan table keyed by loan_id, loaded incrementally from the book."""
    root = _root(spark, "loan_book_upsert", base_dir, out_dir)
    return upsert.run_upsert(spark, source or table_path(base_dir, "loan_book"), f"{root}/table", f"{root}/checkpoint")


def score_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        source: str | None = None) -> DataFrame:
    """Clean score table from the score feed: one row per score_id, with
    redeliveries collapsed and bad rows quarantined."""
    root = _root(spark, "score_stream_ingest", base_dir, out_dir)
    loans = LoanData(spark, base_dir).loan_book()
    return score_ingest.run_ingest(spark, source or table_path(base_dir, "model_scores"), loans, f"{root}/table",
                                   f"{root}/quarantine", f"{root}/checkpoint")


SCORE_STREAM_INGEST_SQL = """WITH s AS (SELECT score_id, arg_max(run_id, ingested_at) AS run_id, arg_max(loan_id, ingested_at) AS loan_id,
    arg_max(model, ingested_at) AS model, arg_max(split, ingested_at) AS split, arg_max(score, ingested_at) AS score,
    arg_max(scored_at, ingested_at) AS scored_at, max(ingested_at) AS ingested_at
  FROM model_scores GROUP BY score_id)
SELECT s.* FROM s WHERE score IS NOT NULL AND NOT isnan(score) AND score BETWEEN 0 AND 1
  AND loan_id IN (SELECT loan_id FROM loan_book)"""


def score_drift_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       source: str | None = None) -> DataFrame:
    """PSI of each run's test scores per UTC day of scoring against its validation scores."""
    root = _root(spark, "score_drift_stream", base_dir, out_dir)
    validation = clean_scores(LoanData(spark, base_dir).model_scores(), split="validation",
                              columns=["score_id", "run_id", "split", "score"]).filter(~F.isnan("score"))
    return score_drift.run_drift(spark, source or table_path(base_dir, "model_scores"), validation,
                                 f"{root}/counts", f"{root}/checkpoint")


def _upsert_sql() -> str:
    from riskframe.sources.tables import LOAN_BOOK
    cols = ", ".join(f"nullif({f.name}, 'NaN'::DOUBLE) AS {f.name}" if f.dataType.typeName() == "double"
                     else (f'"{f.name}"' if f.name == "default" else f.name) for f in LOAN_BOOK.fields)
    return f"""SELECT {cols} FROM loan_book
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) = 1"""


LOAN_BOOK_UPSERT_SQL = _upsert_sql()
