"""Helpers shared by the streaming jobs: stream sources over table paths and
idempotent per-batch merges into hash-bucketed, versioned Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.sinks import bucket_versions


def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None):
    """A file stream over a table folder, or over one Parquet file (through a
    glob, since a stream source must list a directory)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not os.path.isdir(path):
        head, tail = os.path.split(path)
        path = os.path.join(head, tail[: -len(".parquet")] + "[.]parquet")
    return reader.parquet(path)


def nan_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[
        (F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
         if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name))
        for f in df.schema.fields])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` columns."""
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in cols])
    return df.groupBy(*keys).agg(F.max(packed).alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


BUCKET = "bucket"
DEFAULT_BUCKETS = 64


def key_bucket(keys: Sequence[str], buckets: int) -> F.Column:
    """The hash bucket of a key, in [0, buckets)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def merge_batch(spark: SparkSession, batch: DataFrame, path: str, batch_id: int, keys: Sequence[str],
                order: Sequence[str], partition_by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one micro-batch into the table at ``path``, keeping per key the
    row with the greatest ``order``.

    The table is split into ``buckets`` hash buckets of the key, stored as
    ``<path>/v=<batch>/bucket=<b>/``. A batch rewrites only the buckets its keys
    fall in: each touched bucket's latest earlier version plus the batch rows
    of that bucket. A replayed batch rewrites the same version from the same
    inputs, so restarts neither lose nor repeat rows; a version without its
    ``_SUCCESS`` marker is never read. Column names ``v`` and ``bucket`` are
    taken by the folder layout and rejected.
    """
    clash = {"v", BUCKET} & set(batch.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} clash with the table's version and bucket folders")
    batch = batch.persist()
    # At most ``buckets`` values reach the driver.
    touched = sorted(r[0] for r in batch.select(key_bucket(keys, buckets).alias(BUCKET)).distinct().collect())
    if not touched:
        batch.unpersist()
        return
    latest = bucket_versions(spark, path, below=batch_id, column=BUCKET)
    prior = [f"{path}/v={latest[b]}/{BUCKET}={b}" for b in touched if b in latest]
    combined = batch
    if prior:
        old = spark.read.option("basePath", path).parquet(*prior)
        combined = old.select(*[F.col(f.name).cast(f.dataType) for f in batch.schema.fields]).unionByName(batch)
    merged = latest_per_key(combined, keys, order).withColumn(BUCKET, key_bucket(keys, buckets))
    if partition_by:  # else every task writes a file into every folder
        merged = merged.hint("rebalance", BUCKET, *partition_by)
    merged.write.mode("overwrite").partitionBy(BUCKET, *partition_by).parquet(f"{path}/v={batch_id}")
    batch.unpersist()


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current table: every bucket at its latest complete version, with
    the columns and types of ``schema`` (empty before the first merge)."""
    latest = bucket_versions(spark, path, column=BUCKET)
    if not latest:
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", path).parquet(*[f"{path}/v={v}/{BUCKET}={b}" for b, v in sorted(latest.items())])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
