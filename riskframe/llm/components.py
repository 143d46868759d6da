"""What several operators need: written tables, groups of links, and rows brought together in units."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared checkpoint folder, and read back.

    A written table outlives lost executors and cuts the plan that led to it.
    """
    path = work_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Forest:
    """Union-find over positions 0..n-1; the smallest position names its set."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
        return a != b


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each batch of links, stars from the smallest node of each component: fewer links, same components."""
    for links in batches:
        nodes, at = np.unique(np.concatenate((links.column("a").to_numpy(), links.column("b").to_numpy())), return_inverse=True)
        forest = Forest(len(nodes))
        for a, b in at.reshape(2, -1).T.tolist():
            forest.join(a, b)
        roots = np.fromiter(map(forest.find, range(len(nodes))), np.int64, len(nodes))
        keep = roots != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[roots[keep]]), pa.array(nodes[keep])], ["a", "b"])


# Rounds in which links lead to smaller ids. Most groups are stars or nearly so, and end within these.
ROUNDS_BY_ID = 3


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b: long); a component is named by its smallest id.

    Each round maps every node to one of its neighbours or itself and carries
    the links over to those, until none is left between different nodes. At
    first that is the node with the smallest id. A long chain of rising ids
    would lose only its last node in such a round, so later rounds take the node with the smallest
    hash, another hash each time, which leaves a fixed share of a chain. In every
    other one of them a node with a single neighbour goes to that, which ends stars.
    The number of rounds so grows with the logarithm of the longest path. Only
    minima are aggregated, so a node with very many links is no hot spot.
    """
    schema = "a long, b long"
    links = saved(links.select("a", "b").where("a <> b").mapInArrow(_thinned, schema).distinct(), "links")
    layers = []
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        turn = len(layers) - ROUNDS_BY_ID
        order = lambda node: F.struct((F.col(node) if turn < 0 else F.xxhash64(node, F.lit(turn))).alias("place"), F.col(node).alias("node"))
        nearest = both.groupBy(F.col("a").alias("id")).agg(F.min(order("b")).alias("near"), F.count(F.lit(1)).alias("links"))
        to = F.least("near", order("id"))["node"]
        if turn >= 0 and turn % 2:
            to = F.when(F.col("links") == 1, F.col("near.node")).otherwise(to)
        step = saved(nearest.select("id", to.alias("to")), "step")
        layers.append(step)
        side = lambda name: step.select(F.col("id").alias(name), F.col("to").alias(f"to_{name}"))
        links = saved(links.join(side("a"), "a").join(side("b"), "b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                      .where("a <> b").mapInArrow(_thinned, schema).distinct(), "links")
    if not layers:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))

    def followed(labels: DataFrame, step: DataFrame) -> DataFrame:
        return (labels.join(step.select(F.col("id").alias("component"), "to"), "component", "left")
                .select("id", F.coalesce("to", "component").alias("component")))

    labels = layers[0].select("id", F.col("to").alias("component"))
    for step in layers[1:]:
        labels = followed(labels, step)
    if len(layers) > ROUNDS_BY_ID:
        labels = saved(labels, "labels")
        labels = followed(labels, labels.groupBy(F.col("component").alias("id")).agg(F.min("id").alias("to")))
    return labels


def whole_units(batches: Iterator[pa.RecordBatch], unit: str = "unit") -> Iterator[pa.Table]:
    """The rows of each unit as one table, from batches that are sorted by the column ``unit``."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        of = table.column(unit).to_numpy()
        starts = np.concatenate(([0], np.flatnonzero(of[1:] != of[:-1]) + 1, [len(of)])) if len(of) else np.zeros(1, int)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if held and held[-1].column(unit)[-1].as_py() != of[a]:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)
