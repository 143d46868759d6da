"""Column expressions shared by the operators. All stay inside Spark's
code-generated expression engine; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sigmoid(x: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(x)))


def logit(p: str | Column) -> Column:
    p = col(p)
    return F.log(p / (F.lit(1.0) - p))


def clip(x: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi] keeping nulls null (``least``/``greatest`` skip nulls)."""
    x = col(x)
    return F.when(x.isNull(), F.lit(None)).when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den, 0 when the denominator is 0 (precision, recall, F1 rule)."""
    num, den = col(num), col(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """num / den, null when the denominator is 0 or null."""
    num, den = col(num), col(den)
    return F.when((den == 0) | den.isNull(), F.lit(None).cast("double")).otherwise(num.cast("double") / den)


def f1(precision: str | Column, recall: str | Column) -> Column:
    p, r = col(precision), col(recall)
    return F.when(p + r == 0, F.lit(0.0)).otherwise(2.0 * p * r / (p + r))


def nan_to_null(x: str | Column) -> Column:
    x = col(x)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)
