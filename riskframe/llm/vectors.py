"""Link and group near-equal vectors with an epsilon grid order join.

Vectors of length 1 whose cosine is at least c lie no farther apart than
epsilon = sqrt(2 - 2c). Turned so that the leading dimensions are those in which
the vectors differ most, they are sorted by the cells of a grid with that edge
length. Two stretches of this order are joined by halving them again and again
and skipping halves whose bounding boxes are farther apart than epsilon; what
is left is compared as matrices.

Spark cuts the order into blocks, finds the pairs of blocks with boxes near
enough, and brings each such pair into one task. Equal vectors are merged
before. Links are counted and joined into groups where they are found, and
never written out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import Forest, components, saved, whole_units
from riskframe.operators.cumulative import small_side

# Vectors from which the leading dimensions are estimated. Any choice gives the
# same links; a good one skips more.
SAMPLE_VECTORS = 4096
LEADING = 6
BLOCK_ROWS, LEAF_ROWS = 4096, 256
MARGIN = 1e-9  # for rounding when boxes are compared


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The vectors scaled to length 1 in double precision; shorter ones are filled up with zeros."""
    sizes = pa.compute.list_value_length(column).to_numpy()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(sizes.max(initial=0))
    if len(flat) == width * len(sizes):
        out = flat.reshape(len(sizes), width)
    else:
        out = np.zeros((len(sizes), width))
        out[np.arange(width) < sizes[:, None]] = flat
    out = out / np.abs(out).max(1, keepdims=True)  # squares of very large or small numbers stay finite
    return out / np.sqrt((out * out).sum(1, keepdims=True))


def leading_dimensions(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal directions of greatest variance, as columns."""
    return np.linalg.eigh(np.cov(vectors.T).reshape(vectors.shape[1], -1))[1][:, ::-1][:, :LEADING]


class GridJoin:
    """Joins stretches of grid-ordered vectors; collects numbers of links and groups."""

    def __init__(self, vectors: np.ndarray, leading: np.ndarray, weights: np.ndarray, cosine: float):
        self.vectors, self.leading, self.weights, self.cosine = vectors, leading, weights, cosine
        self.reach = 2 - 2 * cosine + MARGIN
        self.links = np.zeros(len(vectors), np.int64)
        self.forest = Forest(len(vectors))

    def join(self, a: int, b: int, c: int, d: int) -> None:
        """Join stretch a..b with c..d, which lies behind it or is the same."""
        if a == b or c == d:
            return
        if a != c:
            one, two = self.leading[a:b], self.leading[c:d]
            gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
            if (gap * gap).sum() > self.reach:
                return
        if max(b - a, d - c) <= LEAF_ROWS:
            self._compare(a, b, c, d)
        elif a == c:
            m = (a + b) // 2
            self.join(a, m, a, m)
            self.join(a, m, m, b)
            self.join(m, b, m, b)
        elif b - a >= d - c:
            m = (a + b) // 2
            self.join(a, m, c, d)
            self.join(m, b, c, d)
        else:
            m = (c + d) // 2
            self.join(a, b, c, m)
            self.join(a, b, m, d)

    def _compare(self, a: int, b: int, c: int, d: int) -> None:
        near = self.vectors[a:b] @ self.vectors[c:d].T >= self.cosine
        if a == c:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.links[a:b] += near @ self.weights[c:d]
        if a != c:
            self.links[c:d] += self.weights[a:b] @ near
        # Each row links to its first partner; columns of one row belong together.
        rows = np.flatnonzero(near.any(1))
        first = near[rows].argmax(1)
        for i, j in zip(rows.tolist(), first.tolist()):
            self.forest.join(a + i, c + j)
        roots = lambda start, end: np.fromiter(map(self.forest.find, range(start, end)), np.int64, end - start)
        while True:  # links between what is still apart
            i, j = np.nonzero(near & (roots(a, b)[:, None] != roots(c, d)))
            if not len(i):
                return
            _, once = np.unique(i, return_index=True)
            for x, y in zip(i[once].tolist(), j[once].tolist()):
                self.forest.join(a + x, c + y)


def _joined_blocks(rows: DataFrame, cosine: float) -> DataFrame:
    """(id, links, root) from pairs of blocks: ``rows`` are (unit, side, cells, id, copies, leading, vector)."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in whole_units(batches):
            ids = unit.column("id").to_numpy()
            leading = unit.column("leading").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            work = GridJoin(unit_vectors(unit.column("vector").combine_chunks()), leading, unit.column("copies").to_numpy(), cosine)
            side = unit.column("side").to_numpy()
            cut = int(np.searchsorted(side, 1))
            # A unit has two blocks, or one that is joined with itself.
            work.join(0, cut, cut, len(ids)) if cut < len(ids) else work.join(0, cut, 0, cut)
            found = np.flatnonzero(work.links)
            roots = np.fromiter((work.forest.find(x) for x in found.tolist()), np.int64, len(found))
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(work.links[found]), pa.array(ids[roots])], ["id", "links", "root"])

    return (rows.repartition("unit").sortWithinPartitions("unit", "side", "cells", "id")
            .select("unit", "side", "id", "copies", "leading", "vector").mapInArrow(join, "id long, links long, root long"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per row of ``vectors``: key, n_links, component_id and kept.

    n_links counts the other rows with a cosine of at least ``cosine``;
    component_id is the smallest key reachable by links; kept marks the row that
    stands for its group. Vectors that are null, empty, all zero or hold a null
    or non-finite component link with nothing. Equal vectors link with each
    other. Other columns are left out.
    """
    x = F.col("vector")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    sound = F.coalesce(F.forall(x, finite) & F.exists(x, lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(sound, x))
    distinct = saved(rows.where(x.isNotNull()).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    sample = distinct.select("vector").limit(SAMPLE_VECTORS).toArrow()
    if not sample.num_rows:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    basis = leading_dimensions(unit_vectors(sample.column("vector").combine_chunks()))
    reach = float(np.sqrt(2 - 2 * cosine)) + MARGIN

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = unit_vectors(batch.column("vector"))
                shared = min(units.shape[1], len(basis))
                leading = units[:, :shared] @ basis[:shared]
                lists = lambda a, kind: pa.array(list(a), pa.list_(kind))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists(leading, pa.float64()), lists(np.floor(leading / reach).astype(np.int32), pa.int32())], [*batch.schema.names, "leading", "cells"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Blocks of consecutive rows, named by the id of their first.
        count, block = 0, None
        for batch in batches:
            ids, blocks = batch.column("id").to_pylist(), []
            for i in ids:
                block = i if count % BLOCK_ROWS == 0 else block
                count += 1
                blocks.append(block)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int64())], [*batch.schema.names, "block"])

    kind = distinct.schema["vector"].dataType.simpleString()
    schema = f"vector {kind}, id long, copies long, leading array<double>, cells array<int>"
    # The id is part of the order, so that one very full cell can be cut as well.
    ordered = distinct.mapInArrow(place, schema).repartitionByRange("cells", "id").sortWithinPartitions("cells", "id")
    placed = saved(ordered.mapInArrow(number, f"{schema}, block long"), "grid-order")

    sides = [f(F.col("leading")[d]).alias(f"{n}{d}") for d in range(basis.shape[1]) for n, f in (("low", F.min), ("high", F.max))]
    boxes = saved(placed.groupBy("block").agg(*sides), "boxes")
    cell = lambda c: F.floor(F.col(c) / reach)
    left = boxes.withColumn("cell", F.explode(F.sequence(cell("low0") - 1, cell("high0") + 1)))
    right = boxes.select(F.col("block").alias("other"), F.explode(F.sequence(cell("low0"), cell("high0"))).alias("cell"),
                         *[F.col(f"{n}{d}").alias(f"other_{n}{d}") for d in range(basis.shape[1]) for n in ("low", "high")])
    gaps = [F.greatest(F.lit(0.0), F.col(f"low{d}") - F.col(f"other_high{d}"), F.col(f"other_low{d}") - F.col(f"high{d}")) for d in range(basis.shape[1])]
    near = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= 2 - 2 * cosine + MARGIN
    partners = saved(left.join(right, "cell").where(near).select("block", "other").distinct(), "near-blocks")

    units = placed.join(small_side(partners), "block").select(
        F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias("unit"), (F.col("block") > F.col("other")).cast("int").alias("side"),
        "cells", "id", "copies", "leading", "vector")
    found = saved(_joined_blocks(units, cosine), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("root").alias("a"), F.col("id").alias("b")))
    named = (distinct.join(links, "id", "left").join(groups, "id", "left")
             .select(F.col("vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return rows.join(named, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
