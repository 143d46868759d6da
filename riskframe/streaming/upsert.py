"""Incremental load of the loan book into a curated table keyed by loan_id.

The book is read as a file stream; each micro-batch is merged so that every
loan keeps the row with the greatest ``loaded_at``. A run takes all new files
as one batch, as each batch rewrites the parts of the table that it touches. Loans arriving years after issue are merged
like any other. The stream checkpoint plus versioned merges make a stop and
restart at any point finish with the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.tables import LOAN_BOOK
from riskframe.streaming.common import merge_batch, nan_to_null, read_table, stream_source

COLUMNS = [f.name for f in LOAN_BOOK.fields]


def run_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
               files_per_batch: int | None = None, buckets: int = 64) -> DataFrame:
    """Process everything available in ``source`` into ``table`` and return it."""
    stream = stream_source(spark, source, LOAN_BOOK, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, nan_to_null(batch), table, batch_id, ["loan_id"], ["loaded_at"], buckets=buckets)

    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_table(spark, table, LOAN_BOOK)
