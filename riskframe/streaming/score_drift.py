"""Streaming drift check of each run's daily test scores against its
validation scores, by population stability index.

The baseline is static: per run, the distinct interpolated deciles of its
validation scores (outer edges infinite, bins left-closed) and the validation
share of each bin. The stream drops null scores and repeated score_ids
(state keyed by the score_id of test scores), bins each test score against its run's edges and
keeps per (run, UTC day, bin) counts as streaming state in update mode, so a
late row updates its own day. Every batch merges the changed counts into a
small counts table; PSI per (run, day) is computed from that table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.cumulative import exact_quantile_edges, small_side
from riskframe.operators.drift import EPS, status
from riskframe.sources.tables import MODEL_SCORES
from riskframe.streaming.common import merge_batch, read_table, stream_source


def baseline(validation: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges per run, baseline share per run and bin) from validation scores."""
    e = exact_quantile_edges(validation, ["run_id"], "score").select("run_id", F.array_distinct("edges").alias("_d"))
    edges = e.select("run_id",
                     F.when(F.size("_d") > 2, F.slice("_d", 2, F.size("_d") - 2))
                      .otherwise(F.array().cast("array<double>")).alias("inner"),
                     F.greatest(F.size("_d") - 1, F.lit(1)).alias("nb"))
    binned = validation.join(edges, "run_id").withColumn("bin", F.size(F.filter("inner", lambda x: x <= F.col("score"))))
    counts = binned.groupBy("run_id", "bin").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("run_id").agg(F.sum("c").alias("t"))
    shares = edges.select("run_id", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bin")).join(
        counts, ["run_id", "bin"], "left").join(totals, "run_id").select(
        "run_id", "bin", (F.coalesce(F.col("c"), F.lit(0)) / F.col("t")).alias("p"))
    return edges, shares


def psi_by_day(counts: DataFrame, shares: DataFrame) -> DataFrame:
    days = counts.select("run_id", "day").distinct()
    totals = counts.groupBy("run_id", "day").agg(F.sum("n").alias("_t"))
    full = days.join(shares, "run_id").join(counts, ["run_id", "day", "bin"], "left").join(totals, ["run_id", "day"])
    q = F.coalesce(F.col("n"), F.lit(0)) / F.col("_t")
    q = F.when(q == 0, F.lit(EPS)).otherwise(q)
    p = F.when(F.col("p") == 0, F.lit(EPS)).otherwise(F.col("p"))
    out = full.groupBy("run_id", "day").agg(F.sum((q - p) * F.log(q / p)).alias("psi"), F.first("_t").alias("n"))
    return out.select("run_id", "day", F.col("n").cast("long").alias("n"), "psi", status(F.col("psi")).alias("status"))


def run_drift(spark: SparkSession, source: str, validation: DataFrame, table: str, checkpoint: str,
              files_per_batch: int | None = None) -> DataFrame:
    validation = validation.select("run_id", "score").persist(StorageLevel.MEMORY_AND_DISK)  # read for the edges and for the shares
    edges, shares = baseline(validation)
    edges, shares = small_side(edges.cache()), small_side(shares.cache())
    validation.unpersist()
    stream = stream_source(spark, source, MODEL_SCORES, files_per_batch)
    # Copies of a score share its split, so only ids of test scores need remembering.
    s = stream.filter((F.col("split") == "test") & F.col("score").isNotNull() & ~F.isnan("score")).select(
        "score_id", "run_id", "score", "scored_at").dropDuplicates(["score_id"])
    binned = s.join(edges, "run_id").withColumn("bin", F.size(F.filter("inner", lambda x: x <= F.col("score"))))
    counts = binned.groupBy("run_id", F.to_date("scored_at").alias("day"), "bin").agg(F.count(F.lit(1)).alias("n"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch.withColumn("_batch", F.lit(batch_id)), table, batch_id,
                    ["run_id", "day", "bin"], ["_batch"], buckets=4)

    q = (counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    stored = T.StructType([counts.schema[c] for c in ("run_id", "day", "bin", "n")])
    result = psi_by_day(read_table(spark, table, stored), shares)
    edges.unpersist()
    return result
