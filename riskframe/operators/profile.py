"""Profiling aggregates of a loan table: class balance, missingness, kernel
densities, correlations and segment profiles. Each is one or two grouped
aggregates over the table; wide statistics are unpivoted afterwards."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KDE_POINTS = 200
# Beyond 39 bandwidths exp(-d^2/2) underflows to exactly 0 in double precision,
# so skipping those grid points leaves every density bit-for-bit unchanged.
KDE_REACH = 39.0


def class_balance(df: DataFrame, label: str) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The grouped result has one row per label value, so an unpartitioned window is tiny.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def missingness(df: DataFrame) -> DataFrame:
    """Null count and share per column (NaN counts as null), worst first."""
    def missing(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(missing(f)).alias(f.name) for f in df.schema.fields])
    names = [f.name for f in df.schema.fields]
    long = wide.unpivot(["_n"], names, "column_name", "null_count")
    # One row per column: a single-partition sort needs no sampling pass.
    return long.select("column_name", "null_count",
                       (F.col("null_count") / F.col("_n")).alias("null_share")).coalesce(1).sortWithinPartitions(
        F.desc("null_share"), "column_name")


def kernel_density(long: DataFrame, keys: Sequence[str], points: int = KDE_POINTS) -> DataFrame:
    """Gaussian KDE per group of a long table (keys..., value) on an even grid
    from min - 3h to max + 3h, h = sample std * n^(-1/5) (Scott's rule).

    Values are reduced to distinct values with counts, and each contributes
    only to the grid points within reach of its kernel.
    """
    keys = list(keys)
    v = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("mn"), F.max("value").alias("mx"))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("h", h).filter(F.col("h").isNotNull() & (F.col("h") > 0)).select(
        *keys, "n", "h", (F.col("mn") - 3 * F.col("h")).alias("lo"), (F.col("mx") + 3 * F.col("h")).alias("hi"))
    stats = stats.withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    grid_x = F.when(F.col("point") == points - 1, F.col("hi")).otherwise(
        F.col("lo") + F.col("point") * F.col("step"))
    distinct = v.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("w")).join(stats, keys)
    first = F.greatest(F.ceil((F.col("value") - KDE_REACH * F.col("h") - F.col("lo")) / F.col("step")), F.lit(0))
    last = F.least(F.floor((F.col("value") + KDE_REACH * F.col("h") - F.col("lo")) / F.col("step")), F.lit(points - 1))
    contrib = distinct.filter(first <= last).select(
        *keys, "value", "w", "h", "lo", "hi", "step",
        F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"))
    z = (grid_x - F.col("value")) / F.col("h")
    sums = contrib.groupBy(*keys, "point").agg(F.sum(F.col("w") * F.exp(-z * z / 2.0)).alias("_k"))
    grid = stats.select(*keys, "n", "h", "lo", "hi", "step",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return grid.join(sums, [*keys, "point"], "left").select(
        *keys, "point", grid_x.alias("x"), (F.coalesce(F.col("_k"), F.lit(0.0)) / norm).alias("density"))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, diagonal included, over rows
    where both are non-null; null with fewer than 2 rows or a constant side.
    One pass computes the co-moments of all pairs."""
    cols = list(columns)
    x = {c: F.col(c).cast("double") for c in cols}
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"{i}_{cols.index(b)}"
            aggs += [F.regr_count(x[b], x[a]).alias(f"n_{tag}"), F.regr_sxy(x[b], x[a]).alias(f"sxy_{tag}"),
                     F.regr_sxx(x[b], x[a]).alias(f"sxx_{tag}"), F.regr_syy(x[b], x[a]).alias(f"syy_{tag}")]
    wide = df.select(*[F.when(F.isnan(x[c]), F.lit(None)).otherwise(x[c]).alias(c) for c in cols]).agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            tag = f"{lo}_{hi}"
            n, sxy, sxx, syy = (F.col(f"{p}_{tag}") for p in ("n", "sxy", "sxx", "syy"))
            defined = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if i == j else sxy / F.sqrt(sxx * syy)
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.lit(i).alias("i"),
                                    F.lit(j).alias("j"), F.when(defined, r).alias("r")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def segment_profile(df: DataFrame, segments: Sequence[str], label: str, income: str) -> DataFrame:
    """Per segment column and value: size, default rate and mean income, beside
    the overall default rate (one unpivot and one grouped aggregate)."""
    long = df.select(F.col(label).cast("double").alias("_y"), F.col(income).alias("_inc"),
                     *[F.col(c).cast("string").alias(c) for c in segments]).unpivot(
        ["_y", "_inc"], list(segments), "column_name", "segment")
    g = long.groupBy("column_name", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("default_rate"), F.avg("_inc").alias("mean_income"),
        F.sum("_y").alias("_sy"), F.count("_y").alias("_cy"))
    per_column = Window.partitionBy("column_name")  # spans one column's distinct values
    return g.select("column_name", "segment", "n", "default_rate", "mean_income",
                    (F.sum("_sy").over(per_column) / F.sum("_cy").over(per_column)).alias("overall_rate"))
