"""Streaming ingest of model scores into a clean score table.

Per micro-batch: repeated deliveries collapse to the copy with the latest
``ingested_at``; rows with a null score, a score outside [0, 1] or an unknown
loan go to a quarantine with the reason (the loan book is a static side of a
stream-static join); the rest are merged by score_id into the score table,
partitioned by run and split. Late arrivals are kept: nothing is dropped for
lateness, so no watermark is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.tables import MODEL_SCORES
from riskframe.streaming.common import latest_per_key, merge_batch, read_table, stream_source

COLUMNS = [f.name for f in MODEL_SCORES.fields]


def classify(batch: DataFrame, loans: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a clean row) to de-duplicated score rows."""
    known = loans.select("loan_id").distinct().withColumn("_known", F.lit(True))
    j = batch.join(known, "loan_id", "left")
    s = F.col("score")
    reason = (F.when(s.isNull() | F.isnan(s), "null_score")
               .when((s < 0) | (s > 1), "out_of_range")
               .when(F.col("_known").isNull(), "unknown_loan"))
    return j.withColumn("reason", reason).drop("_known")


def run_ingest(spark: SparkSession, source: str, loans: DataFrame, table: str, quarantine: str,
               checkpoint: str, files_per_batch: int | None = None, buckets: int = 4) -> DataFrame:
    """Process everything available in ``source`` into ``table`` and return it.

    The table is partitioned by run and split; ``buckets`` key buckets inside
    each of those partitions bound what a micro-batch rewrites. A run takes all
    new files as one batch, unless ``files_per_batch`` says otherwise."""
    stream = stream_source(spark, source, MODEL_SCORES, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = classify(latest_per_key(batch, ["score_id"], ["ingested_at"]), loans).cache()
        rows.filter(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite").parquet(f"{quarantine}/batch={batch_id}")
        merge_batch(spark, rows.filter(F.col("reason").isNull()).select(*COLUMNS), table, batch_id,
                    ["score_id"], ["ingested_at"], partition_by=["run_id", "split"], buckets=buckets)
        rows.unpersist()

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_table(spark, table, MODEL_SCORES)
