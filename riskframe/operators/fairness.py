"""Group fairness at a decision threshold: rates per group, parity against a
reference group and the four-fifths rule.

A loan is *approved* when it is predicted to repay (p < t). Rate denominators
use ``max(denominator, 1)`` so an empty cell gives 0 rather than an error.
Groups are ordered by name with null last when a tie has to be broken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import ratio_or_null


def _rate(num: str, den: Column) -> Column:
    return F.col(num) / F.greatest(den, F.lit(1))


def group_metrics(scored: DataFrame, keys: Sequence[str], segment: str, threshold: Column,
                  *, label: str = "y", score: str = "p") -> DataFrame:
    """Per group: n, base rate, approval/prediction rates, TPR, FPR, FNR, PPV and counts."""
    y, hit = F.col(label), F.col(score) >= threshold
    c = scored.groupBy(*keys, F.col(segment).alias("segment")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y.cast("double")).alias("base_rate"),
        F.count_if(~hit).alias("_approved"),
        F.count_if((y == 1) & hit).alias("tp"), F.count_if((y == 0) & hit).alias("fp"),
        F.count_if((y == 1) & ~hit).alias("fn"), F.count_if((y == 0) & ~hit).alias("tn"),
    )
    approval = F.col("_approved") / F.col("n")
    return c.select(
        *keys, "segment", "n", "base_rate",
        approval.alias("approval_rate"), (F.lit(1.0) - approval).alias("prediction_rate"),
        _rate("tp", F.col("tp") + F.col("fn")).alias("tpr"),
        _rate("fp", F.col("fp") + F.col("tn")).alias("fpr"),
        _rate("fn", F.col("tp") + F.col("fn")).alias("fnr"),
        _rate("tp", F.col("tp") + F.col("fp")).alias("ppv"),
        "tp", "fp", "fn", "tn",
    )


RATES = ["approval_rate", "tpr", "fpr", "fnr", "ppv"]


def parity_ratios(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each group's rates over those of the most approved group of its run
    (ties to the first segment in sorted order, null last)."""
    pick = F.min(F.struct(
        (-F.col("approval_rate")).alias("a"), F.col("segment").isNull().alias("z"), F.col("segment").alias("s"),
        *[F.col(r).alias(r) for r in RATES]))
    ref = metrics.groupBy(*keys).agg(pick.alias("_r")).select(
        *keys, F.col("_r.s").alias("reference"), *[F.col(f"_r.{r}").alias(f"_ref_{r}") for r in RATES])
    j = metrics.join(ref, list(keys))
    names = {"approval_rate": "approval_ratio", "tpr": "tpr_ratio", "fpr": "fpr_ratio", "fnr": "fnr_ratio",
             "ppv": "ppv_ratio"}
    return j.select(*keys, "segment", "reference",
                    *[ratio_or_null(F.col(r), F.col(f"_ref_{r}")).alias(names[r]) for r in RATES])


def four_fifths_rule(metrics: DataFrame, keys: Sequence[str], cutoff: float = 0.8) -> DataFrame:
    """Per run: lowest over highest approval rate, the groups holding them and
    whether the ratio reaches ``cutoff``. Nobody approved anywhere passes."""
    lo = F.min(F.struct(F.col("approval_rate").alias("a"), F.col("segment").isNull().alias("z"),
                        F.col("segment").alias("s")))
    hi = F.min(F.struct((-F.col("approval_rate")).alias("a"), F.col("segment").isNull().alias("z"),
                        F.col("segment").alias("s")))
    g = metrics.groupBy(*keys).agg(lo.alias("_lo"), hi.alias("_hi"))
    top = -F.col("_hi.a")
    none_approved = top == 0
    ratio = F.when(none_approved, F.lit(None).cast("double")).otherwise(F.col("_lo.a") / top)
    return g.select(
        *keys,
        F.when(none_approved, F.lit(True)).otherwise(ratio >= cutoff).alias("passes"),
        ratio.alias("ratio"),
        F.when(none_approved, F.lit(None)).otherwise(F.col("_lo.s")).alias("min_group"),
        F.when(none_approved, F.lit(None)).otherwise(F.col("_hi.s")).alias("max_group"),
    )
