"""Exact ranks over a whole table by parallel sorting with regular sampling.

1. Each task sorts its rows in runs of bounded size and takes evenly spaced
   rows of each run as samples.
2. The sorted samples give splitters, which cut the order of all rows into
   segments. Because the samples are evenly spaced, no segment can be much
   larger than the others.
3. Each segment goes to one task, which merges what it gets.
4. How many rows lie in the segments before is known from their counts, so each
   task numbers its rows on its own.

Splitters also tell apart rows that are equal in all that counts, by where the
rows came from: a value that a third of all rows share is spread over segments.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import saved

RUN_ROWS = 1 << 18
SAMPLES_PER_RUN = 256
MOST_SAMPLES = 1 << 20  # on the driver, of 24 bytes each

_ORDER = ("_turned", "_key", "_row")


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[np.ndarray]]]:
    """Sorted runs of at most about RUN_ROWS rows, each with its three sort columns."""
    held: list[pa.RecordBatch] = []

    def run() -> tuple[pa.Table, list[np.ndarray]]:
        table = pa.Table.from_batches(held)
        columns = [table.column(name).to_numpy() for name in _ORDER]
        order = np.lexsort(columns[::-1])
        return table.take(order), [c[order] for c in columns]

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= RUN_ROWS:
            yield run()
            held = []
    if sum(map(len, held)):
        yield run()


def splitters(rows: DataFrame, segments: int, total: int) -> list[tuple[int, int, int]]:
    """``segments`` - 1 sort keys at most that part ``rows`` evenly, from regular samples of sorted runs."""
    each = max(1, min(SAMPLES_PER_RUN, MOST_SAMPLES * RUN_ROWS // max(total, 1)))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, columns in _sorted_runs(batches):
            n = len(columns[0])
            ends = np.unique(np.arange(1, each + 1) * n // each)
            ends = ends[ends > 0]
            # A sample stands for the rows up to it since the one before.
            yield pa.RecordBatch.from_arrays([*[pa.array(c[ends - 1]) for c in columns], pa.array(np.diff(ends, prepend=0))], [*_ORDER, "stands_for"])

    samples = sorted(map(tuple, rows.select(*_ORDER).mapInArrow(sample, "_turned long, _key long, _row long, stands_for long").collect()))
    reached = np.cumsum([s[3] for s in samples])
    at = np.searchsorted(reached, np.arange(1, segments) * total / segments)
    return [samples[i][:3] for i in np.unique(at[at < len(samples) - 1]).tolist()]


def ranked(rows: DataFrame, score: str, key: str, most: int | None = None) -> DataFrame:
    """``rows`` with a column ``rank``: 1 for the highest ``score``, equal scores by the smaller ``key``.

    ``score`` and ``key`` are whole numbers without nulls. Rows that are equal in
    both get different ranks. With ``most``, ranks beyond it are null, and
    segments that lie wholly beyond it are not moved. ``rows`` must not
    have columns whose names begin with an underscore.
    """
    spark = rows.sparkSession
    numbered = saved(rows.withColumns({"_turned": -F.col(score).cast("long"), "_key": F.col(key).cast("long"), "_row": F.monotonically_increasing_id()}), "to-rank")
    total = numbered.count()
    segments = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = spark.sparkContext.broadcast(splitters(numbered, segments, total))

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, columns in _sorted_runs(batches):
            at = [0, *(bisect_right(range(len(table)), cut, key=lambda i: tuple(int(c[i]) for c in columns)) for cut in cuts.value), len(table)]
            segment = pa.array(np.repeat(np.arange(len(at) - 1, dtype=np.int32), np.diff(at)))
            yield from table.append_column("_segment", segment).to_batches()

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema)
    parted = saved(numbered.mapInArrow(part, f"{names}, _segment int"), "parted")
    counts = np.zeros(segments + 1, np.int64)
    for segment, n in parted.groupBy("_segment").count().collect():  # one row for each segment
        counts[segment + 1] = n
    before = np.cumsum(counts)
    moved = segments if most is None else int(np.searchsorted(before, most))
    start = spark.sparkContext.broadcast(before)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            if len(batch):
                rank = start.value[batch.column("_segment")[0].as_py()] + seen + np.arange(1, len(batch) + 1)
                seen += len(batch)
                yield batch.append_column("rank", pa.array(rank, mask=rank > most if most is not None else None))

    merged = parted.where(F.col("_segment") < moved).repartitionById(max(1, moved), F.col("_segment")).sortWithinPartitions(*_ORDER)
    first = merged.mapInArrow(number, f"{names}, _segment int, rank long").select(*rows.columns, "rank")
    return first.union(parted.where(F.col("_segment") >= moved).select(*rows.columns, F.lit(None).cast("long").alias("rank")))
