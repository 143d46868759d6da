"""Split-conformal prediction sets for a binary classifier.

Nonconformity of a calibration row is ``1 - p`` for a default and
``1 - (1 - p)`` for a repaid loan (kept in that floating-point form). With n
calibration rows and k = ceil((n + 1)(1 - alpha)), the threshold q_hat is the
min(k + 1, n)-th smallest score - the "higher" empirical quantile at k/n, one
rank above the textbook choice. The order statistic is found from running
counts per (group, distinct score), never by sorting a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.cumulative import running_totals


def nonconformity(label: str = "y", score: str = "p"):
    p = F.col(score)
    return F.when(F.col(label) == 1, F.lit(1.0) - p).otherwise(F.lit(1.0) - (F.lit(1.0) - p))


def conformal_fit(calibration: DataFrame, keys: Sequence[str], alphas: Sequence[float] = (0.1,), *,
                  label: str = "y", score: str = "p") -> DataFrame:
    """Per group and alpha: ``q_hat`` and ``n_calibration``."""
    keys = list(keys)
    counts = calibration.select(*keys, nonconformity(label, score).alias("s")).groupBy(*keys, "s").agg(
        F.count(F.lit(1)).alias("w"))
    r = running_totals(counts, keys, "s", ["w"], descending=False, bounds=(0.0, 1.0))
    r = r.withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas])))
    n = F.col("total_w")
    k = F.ceil((n + 1).cast("double") * (F.lit(1.0) - F.col("alpha")))
    rank = F.least(k + 1, n)
    hit = r.filter((F.col("cum_w") >= rank) & (F.col("cum_w") - F.col("w") < rank))
    return hit.select(*keys, F.col("s").alias("q_hat"), "alpha", n.alias("n_calibration"))


def prediction_sets(rows: DataFrame, score: str = "p") -> DataFrame:
    """Add ``paid_in_set``, ``default_in_set`` and ``set_size`` given a ``q_hat`` column."""
    p, q = F.col(score), F.col("q_hat")
    paid = p <= q
    default = (F.lit(1.0) - p) <= q
    return rows.withColumn("paid_in_set", paid).withColumn("default_in_set", default).withColumn(
        "set_size", paid.cast("int") + default.cast("int"))


def coverage(sets: DataFrame, keys: Sequence[str], label: str = "y") -> DataFrame:
    """Per group: n, coverage of the true label, mean set size and set-size shares."""
    y = F.col(label)
    covered = ((y == 1) & F.col("default_in_set")) | ((y == 0) & F.col("paid_in_set"))
    size = F.col("set_size")
    return sets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(covered.cast("double")).alias("empirical_coverage"),
        F.avg(size.cast("double")).alias("avg_set_size"),
        F.avg((size == 1).cast("double")).alias("pct_singleton"),
        F.avg((size == 0).cast("double")).alias("pct_empty"),
        F.avg((size == 2).cast("double")).alias("pct_uncertain"),
    )
