"""Population stability index (PSI) between a baseline and current tables.

PSI = sum over bins of (q - p) * ln(q / p), with baseline shares p and current
shares q; a share of exactly 0 becomes 1e-6 (no renormalising).

* Numeric columns: bins are cut at the distinct interpolated deciles of the
  baseline, with the outer edges replaced by -inf and +inf; bins are
  left-closed. Nulls are ignored. At most two distinct deciles give one bin,
  hence PSI 0.
* Categorical columns: every value seen on either side is a bin; null is a
  value of its own.

Inputs are long tables ``(feature, value)`` so all columns are handled by one
grouped aggregate. ``by`` adds grouping keys to the current side (a month, a
scenario, a day) against one shared baseline. For categories, baseline values
absent from a current group are accounted for by a per-feature total of their
terms, so no baseline x group cross product is ever built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.cumulative import exact_quantile_edges, small_side

EPS = 1e-6


def _share(count, total):
    s = F.when(total > 0, count / total).otherwise(F.lit(0.0))
    return F.when(s == 0, F.lit(EPS)).otherwise(s)


def _term(q, p):
    return (q - p) * F.log(q / p)


def status(psi) -> F.Column:
    return F.when(psi < 0.10, "stable").when(psi < 0.25, "moderate").otherwise("significant")


def numeric_psi(baseline: DataFrame, current: DataFrame, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """PSI per (by..., feature) for long tables with a double ``value``."""
    by = list(by)
    edges = exact_quantile_edges(baseline, ["feature"], "value", bins).select(
        "feature", F.array_distinct("edges").alias("_d"))
    edges = edges.select(
        "feature",
        F.when(F.size("_d") > 2, F.slice("_d", 2, F.size("_d") - 2)).otherwise(F.array().cast("array<double>")).alias("_inner"),
        F.greatest(F.size("_d") - 1, F.lit(1)).alias("_nb"),
    ).cache()  # one row per feature, read by three branches below
    edges = small_side(edges)

    def binned(df: DataFrame) -> DataFrame:
        v = F.col("value")
        return df.filter(v.isNotNull()).join(edges, "feature").withColumn(
            "bin", F.size(F.filter("_inner", lambda e: e <= v)))

    base = binned(baseline).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("_bc"))
    base_tot = base.groupBy("feature").agg(F.sum("_bc").alias("_bt"))
    cur = binned(current).groupBy(*by, "feature", "bin").agg(F.count(F.lit(1)).alias("_cc"))
    groups = current.select(*by, "feature").distinct().join(edges, "feature").select(
        *by, "feature", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("bin"))
    cur_tot = cur.groupBy(*by, "feature").agg(F.sum("_cc").alias("_ct"))
    j = (groups.join(cur, [*by, "feature", "bin"], "left").join(base, ["feature", "bin"], "left")
               .join(cur_tot, [*by, "feature"], "left").join(base_tot, "feature", "left"))
    p = _share(F.coalesce(F.col("_bc"), F.lit(0)), F.coalesce(F.col("_bt"), F.lit(0)))
    q = _share(F.coalesce(F.col("_cc"), F.lit(0)), F.coalesce(F.col("_ct"), F.lit(0)))
    return j.groupBy(*by, "feature").agg(F.sum(_term(q, p)).alias("psi"))


def categorical_psi(baseline: DataFrame, current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """PSI per (by..., feature) for long tables with a string ``value`` (null a category)."""
    by = list(by)
    base = baseline.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_bc"))
    # One row per baseline category: the window spans a feature's categories only.
    base = base.withColumn("_p", _share(F.col("_bc"), F.sum("_bc").over(Window.partitionBy("feature"))))
    # Sum of terms if every baseline value were absent from the current side.
    missing_all = base.groupBy("feature").agg(F.sum(_term(F.lit(EPS), F.col("_p"))).alias("_miss"))
    cur = current.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("_cc"))
    cur_tot = cur.groupBy(*by, "feature").agg(F.sum("_cc").alias("_ct"))
    c = cur.join(cur_tot, [*by, "feature"]).alias("c")
    b = base.alias("b")
    j = c.join(b, (F.col("c.feature") == F.col("b.feature")) & F.col("c.value").eqNullSafe(F.col("b.value")), "left")
    q = _share(F.col("c._cc"), F.col("c._ct"))
    p = F.coalesce(F.col("b._p"), F.lit(EPS))
    present = F.col("b._p").isNotNull()
    per = j.groupBy(*[F.col(f"c.{k}") for k in by], F.col("c.feature").alias("feature")).agg(
        F.sum(_term(q, p)).alias("_seen"),
        F.sum(F.when(present, _term(F.lit(EPS), F.col("b._p"))).otherwise(0.0)).alias("_seen_missing"))
    out = per.join(missing_all, "feature", "left")
    return out.select(*by, "feature",
                      (F.col("_seen") + F.coalesce(F.col("_miss"), F.lit(0.0)) - F.col("_seen_missing")).alias("psi"))


def to_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), as_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into (keep..., feature, value) with value cast to ``as_type``."""
    if not columns:
        raise ValueError("no columns to unpivot")
    def cast(c):
        x = F.col(c).cast(as_type)
        return F.when(F.isnan(x), F.lit(None)).otherwise(x) if as_type == "double" else x

    return df.select(*keep, *[cast(c).alias(c) for c in columns]).unpivot(
        list(keep), list(columns), "feature", "value")
