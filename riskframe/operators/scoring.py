"""The scored set: one row per model score, with the loan's label attached."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_COLUMNS = ["score_id", "run_id", "loan_id", "model", "split", "score", "scored_at", "ingested_at"]


def clean_scores(scores: DataFrame, *, split: str | Sequence[str] | None = None,
                 columns: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Scores with a value, one row per ``score_id``.

    Redelivered rows are identical copies, so any one of them stands for the
    score. The split filter and the null filter reach the Parquet scan. The
    de-duplication shuffles on ``score_id``, which is unique per score and so
    never skewed.
    """
    s = scores.filter(F.col("score").isNotNull())
    if split is not None:
        s = s.filter(F.col("split").isin(*([split] if isinstance(split, str) else list(split))))
    return s.select(*columns).dropDuplicates(["score_id"])


def scored_rows(scores: DataFrame, loans: DataFrame, *, split: str | Sequence[str] | None = None,
                loan_columns: Sequence[str] = (), score_columns: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Clean scores inner-joined to the loan book: ``y`` is the loan's default
    label and ``p`` the score.

    Both sides grow with the data, so this is a shuffle join on ``loan_id``;
    adaptive execution turns it into a broadcast when the loan side is small
    and splits a skewed loan key if one appears.
    """
    s = clean_scores(scores, split=split, columns=score_columns)
    loans = loans.select("loan_id", F.col("default").alias("y"), *loan_columns)
    return s.join(loans, "loan_id").withColumnRenamed("score", "p")


def run_thresholds(runs: DataFrame, default: float = 0.5) -> DataFrame:
    """Per run: its saved decision threshold (``default`` when unset) and costs."""
    return runs.select(
        "run_id",
        F.coalesce(F.col("threshold"), F.lit(default)).alias("t"),
        F.col("fn_cost"), F.col("fp_cost"),
    )
