"""Table sinks with upsert semantics on plain Parquet folders.

A keyed table is stored as numbered versions ``<path>/v=<n>``; an upsert
writes version n+1 = (version n without the updated keys) + the updates, and
a reader takes the highest complete version. Re-running a failed write simply
rewrites the same new version, so a crash never leaves a half-merged table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions (with a _SUCCESS marker) under ``path``, ascending."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            try:
                out.append(int(name[2:]))
            except ValueError:
                continue
    return sorted(out)


def bucket_versions(spark: SparkSession, path: str, below: int | None = None,
                    column: str = "bucket") -> dict[int, int]:
    """For a table stored as ``<path>/v=<n>/<column>=<b>/``, the latest complete
    version holding each bucket: ``{bucket: version}``, versions < ``below``."""
    fs, root = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    out: dict[int, int] = {}
    for v in versions(spark, path):
        if below is not None and v >= below:
            continue
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(root, f"v={v}")):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{column}="):
                out[int(name[len(column) + 1:])] = v
    return out


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    v = versions(spark, path)
    return spark.read.parquet(f"{path}/v={v[-1]}") if v else None


def upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
                  seed: DataFrame | None = None) -> int:
    """Merge ``updates`` into the versioned table at ``path`` by ``keys``; an
    empty table starts from ``seed`` when given. Returns the new version."""
    current = read_latest(spark, path)
    if current is None and seed is not None:
        current = seed
    keys = list(keys)
    merged = updates if current is None else current.join(
        updates.select(*keys).distinct(), keys, "left_anti").unionByName(updates)
    v = versions(spark, path)
    new = (v[-1] + 1) if v else 0
    merged.write.mode("overwrite").parquet(f"{path}/v={new}")
    return new
