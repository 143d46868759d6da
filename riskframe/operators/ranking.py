"""Ranking metrics over a scored table: average precision, ROC-AUC, PR curves.

Rows are first reduced to one row per (group, distinct score) with positive
and negative counts (a partial aggregate, so a hot group is combined map-side);
running totals over descending scores then come from the two-level scheme of
:mod:`riskframe.operators.cumulative`.

Definitions, over distinct scores in descending order with per-score counts
``pos``/``neg``, inclusive running totals TP/FP and class totals P/N:

* AP  = sum(pos / P * TP / (TP + FP)), null when P = 0; tied scores are one step.
* ROC = sum(neg * (TP - pos / 2)) / (P * N), null when P or N is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.cumulative import running_totals


def score_counts(scored: DataFrame, keys: Sequence[str], *, label: str = "y", score: str = "p") -> DataFrame:
    """One row per group and distinct score: ``pos``, ``neg`` and ``rows``."""
    return scored.groupBy(*keys, F.col(score).alias("p")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
        F.count(F.lit(1)).alias("rows"),
    )


def cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add inclusive running ``tp``/``fp`` and class totals ``total_pos``/``total_neg``
    in descending score order."""
    r = running_totals(counts, keys, "p", ["pos", "neg"], descending=True, bounds=(0.0, 1.0))
    return r.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")


def ranking_metrics(scored: DataFrame, keys: Sequence[str], *, label: str = "y", score: str = "p") -> DataFrame:
    """Per group: ``n``, ``positives``, ``negatives``, ``pr_auc``, ``roc_auc``."""
    c = cumulative_counts(score_counts(scored, keys, label=label, score=score), keys)
    return c.groupBy(*keys).agg(
        F.sum("rows").alias("n"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_roc"),
    ).select(
        *keys, "n", "positives", "negatives",
        F.when(F.col("positives") > 0, F.col("_ap") / F.col("positives")).alias("pr_auc"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_roc") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"),
    )


def pr_curve(scored: DataFrame, keys: Sequence[str], *, label: str = "y", score: str = "p") -> DataFrame:
    """Per group with positives, one row per distinct score: tp, fp, precision, recall."""
    c = cumulative_counts(score_counts(scored, keys, label=label, score=score), keys)
    return c.filter(F.col("total_pos") > 0).select(
        *keys, F.col("p").alias("score"), "tp", "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("total_pos")).alias("recall"),
    )


def brier(scored: DataFrame, keys: Sequence[str], *, label: str = "y", score: str = "p") -> DataFrame:
    return scored.groupBy(*keys).agg(F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"))
