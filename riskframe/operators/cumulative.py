"""Running totals, ranks and exact quantiles without single-task windows.

A window ordered over a whole group (``Window.partitionBy(run).orderBy(score)``)
puts the group in one task: a run holding a third of the table becomes one
straggler. Here every running total is computed in two levels instead:

1. the order value is cut into ``buckets`` contiguous ranges per group;
2. per-bucket totals (a small table: groups x buckets) give each bucket the sum
   of all buckets before it;
3. a window partitioned by (group, bucket) adds the running sum inside the
   bucket to that offset.

The work is spread over groups x buckets tasks and the only cross-bucket data
is the small table of bucket totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
_ONE_KEY = "_all"
# A per-group table (one row per run, feature or column) is broadcast to every
# task only when a count shows it holds at most this many rows.
MAX_BROADCAST_ROWS = 100_000


def _keys_or_constant(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    keys = list(keys)
    if keys:
        return df, keys, False
    return df.withColumn(_ONE_KEY, F.lit(0)), [_ONE_KEY], True


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equi-join on ``keys`` where null matches null (a null group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    Tables keyed by a handful of groups are joined to long tables on that
    group key; planned as a shuffle join, each group would land in one task.
    The row count is checked (reading at most ``max_rows + 1`` rows, so cache
    ``df`` first when it is costly); beyond the bound the join stays a shuffle
    join and adaptive execution splits the skewed keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Sequence[str],
    *,
    descending: bool = True,
    bounds: tuple[float, float] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum in order) and ``total_<c>`` per group.

    ``order`` must be non-null. ``bounds`` fixes the value range used to cut
    buckets (e.g. (0, 1) for probabilities); without it the per-group min and
    max are computed first. Values outside the bounds fall in the end buckets,
    so bounds only affect balance, never results.
    """
    original = df.columns
    df, keys, constant = _keys_or_constant(df, keys)
    v = F.col(order).cast("double")
    if bounds is None:
        rng = df.groupBy(*keys).agg(F.min(order).cast("double").alias("_lo"), F.max(order).cast("double").alias("_hi"))
        df = join_on_keys(df, rng, keys)
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        lo, hi = F.lit(float(bounds[0])), F.lit(float(bounds[1]))
    width = hi - lo
    raw = F.when(width > 0, F.floor((v - lo) / width * buckets)).otherwise(F.lit(0))
    b = F.when(raw < 0, 0).when(raw > buckets - 1, buckets - 1).otherwise(raw).cast("int")
    if descending:
        b = F.lit(buckets - 1) - b
    d = df.withColumn("_b", b)
    totals = d.groupBy(*keys, "_b").agg(*[F.sum(c).alias(c) for c in sums])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys, "_b",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(c).over(whole).alias(f"total_{c}") for c in sums],
    )
    d = join_on_keys(d, offsets, keys + ["_b"])
    ordered = F.col(order).desc() if descending else F.col(order).asc()
    inside = Window.partitionBy(*keys, "_b").orderBy(ordered, *tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return d.select(
        *original,
        *[(F.sum(c).over(inside) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums],
        *[F.col(f"total_{c}") for c in sums],
    )


def hash_rank(df: DataFrame, strata: Sequence[str], hash_col: str, key: str,
              buckets: int = DEFAULT_BUCKETS, hash_range: float = 2.0 ** 52) -> DataFrame:
    """Add ``rank`` (0-based order of ``hash_col`` then ``key`` within strata)
    and ``stratum_n`` (rows in the stratum)."""
    d = df.withColumn("_one", F.lit(1).cast("long"))
    r = running_totals(d, strata, hash_col, ["_one"], descending=False, bounds=(0.0, hash_range),
                       buckets=buckets, tiebreak=[F.col(key).asc()])
    return r.withColumn("rank", F.col("cum__one") - 1).withColumnRenamed("total__one", "stratum_n").drop(
        "_one", "cum__one")


def exact_quantile_edges(df: DataFrame, keys: Sequence[str], value: str, bins: int = 10,
                         accuracy: int = 10_000) -> DataFrame:
    """Linearly interpolated quantiles at k/bins, k = 0..bins, per group.

    Position k(n-1)/bins is split into an integer rank and a remainder so the
    interpolation weight is exact: edge = v[lo] + (v[lo+1] - v[lo]) * rem/bins.
    Returns one row per group: keys, ``n`` and ``edges`` (array of bins+1
    doubles, ascending). Nulls are ignored.

    Approximate quantiles first give two values around each wanted one. Rows
    between these brackets are only counted; values inside them, a few
    thousandths of all, are ranked. An outlier therefore can't crowd all other
    values into one task, as it would in ranges of equal width.
    """
    base, keys, constant = _keys_or_constant(df.filter(F.col(value).isNotNull()), keys)
    # Read twice: for the brackets and for the counts.
    base = base.select(*keys, F.col(value).cast("double").alias("_v")).persist(StorageLevel.MEMORY_AND_DISK)
    margin = 3 / accuracy
    low = [max(k / bins - margin, 0.0) for k in range(bins + 1)]
    high = [min(k / bins + margin, 1.0) for k in range(bins + 1)]
    found = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", low + high, accuracy).alias("_q"),
                                    F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    # In a group this small the brackets would be narrower than two ranks; it is ranked as a whole.
    small = F.col("n") <= accuracy
    brackets = small_side(found.select(
        *keys, "n", F.when(small, F.array_repeat("_min", bins + 1)).otherwise(F.concat(F.array("_min"), F.slice("_q", 2, bins))).alias("_low"),
        F.when(small, F.array_repeat("_max", bins + 1)).otherwise(F.concat(F.slice("_q", bins + 2, bins), F.array("_max"))).alias("_high")).cache())
    v = F.col("_v")
    bracket = sum(((F.col("_high")[k] < v).cast("int") for k in range(bins)), F.lit(0))
    counts = join_on_keys(base, brackets, keys).withColumn("_b", bracket).groupBy(
        *keys, "n", "_b", F.when(v >= F.col("_low")[F.col("_b")], v).alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy(*keys, "_b").agg(F.sum("_w").alias("_s")).select(*keys, "_b", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, "_b").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = join_on_keys(counts, offsets, keys + ["_b"]).withColumn("_end", F.col("_off") + F.sum("_w").over(inside) - 1).filter("_v IS NOT NULL")
    n, end = F.col("n"), F.col("_end")
    start = end - F.col("_w") + 1
    # Ranks needed by quantile k: k(n-1) div bins, and the one after it when there is a remainder.
    ks = F.sequence(F.lit(0), F.lit(bins))
    rank = lambda k: F.floor((k * (n - 1)) / F.lit(bins))
    held = lambda r: (r >= start) & (r <= end)
    sides = F.transform(F.filter(ks, lambda k: held(rank(k)) | held(rank(k) + 1)), lambda k: F.struct(
        k.alias("k"), F.when(held(rank(k)), F.col("_v")).alias("lo"), F.when(held(rank(k) + 1), F.col("_v")).alias("hi")))
    picked = ranked.select(*keys, "n", F.explode(sides).alias("_p")).groupBy(*keys, "n", "_p.k").agg(F.max("_p.lo").alias("_lo"), F.max("_p.hi").alias("_hi"))
    rem = (F.col("k") * (n - 1)) % bins
    edge = F.when(rem == 0, F.col("_lo")).otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (rem.cast("double") / F.lit(float(bins))))
    # A wanted value outside its bracket would be missing here; better no result than a wrong one.
    edge = F.coalesce(edge, F.raise_error(F.lit("an approximate quantile is further off than its accuracy allows")).cast("double"))
    out = picked.groupBy(*keys, "n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("k"), edge.alias("e")))), lambda s: s["e"]).alias("edges"))
    return out.drop(_ONE_KEY) if constant else out
