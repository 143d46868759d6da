"""Group documents whose sets of word n-grams overlap strongly (exact Jaccard join).

The join has three steps, none of which compares all documents with all:

1. *Keys.* Each set is dealt into more parts than the number of n-grams in
   which similar sets can differ, so similar sets agree in whole parts. The
   contents of a part, as a hash, are a key; documents that share a key are
   candidates. A sentence or line that many documents repeat rarely fills a
   part, so it makes few candidates. Equal sets are merged before, so a text copied a
   million times is compared once.
2. *Signature trees.* Candidates that hang together are brought into one task,
   in blocks of bounded size: large groups first as bitmaps alone, and what
   these can't tell apart as texts. There each set becomes a bitmap. A tree node
   holds the OR of the bitmaps below it and their range of set sizes, and the
   tree is joined with itself from the root down: a pair of nodes whose bitmaps
   and sizes cannot give enough common n-grams is dropped with all below it.
   The pairs of documents left are compared n-gram by n-gram.
3. *Components.* The links are merged into groups named by their smallest id.

Step 2 skips pairs that are already in one group, as such a link changes
nothing; each text still meets every group that it may belong to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.components import Forest, components, saved, whole_units
from riskframe.llm.words import NOT_SPACE, mixed, sequence_hashes, slices, small_batches, word_hashes
from riskframe.operators.cumulative import small_side

# Candidates of one block; two blocks at a time are held in a task.
BLOCK_ROWS = 1024
LEAF, FANOUT = 16, 8
MOST_BITS = 1 << 16  # of a set's bitmap, which has two to four bits for each n-gram
KEYS_AT_ONCE = 1 << 20
BUCKETS, SLAB = 1 << 20, 1 << 10  # of the table of n-gram counts: 4 MB, added up in slabs
MAX_BROADCAST_ROWS = 1_000_000  # of (id, group, block): about 24 MB


def ngram_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its word n-grams; a shorter text is one n-gram."""
    for first, end, data, offsets in slices(column):
        _, _, hashes, at = word_hashes(data, offsets, NOT_SPACE)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            grams = np.sort(sequence_hashes(hashes[a:b], min(width, max(1, b - a))))
            yield grams[np.concatenate(([True], grams[1:] != grams[:-1]))] if len(grams) else grams


def ngram_counts(docs: DataFrame, width: int, text: str = "text") -> np.ndarray:
    """In how many rows of ``docs`` the n-grams of each of ``BUCKETS`` hash buckets occur, added up.

    The table has the same size for any number of documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            counts += np.bincount(_bucket(np.concatenate(list(ngram_sets(batch.column(0), width)))), minlength=BUCKETS)
        if counts.any():
            yield packed(dict(enumerate(counts.reshape(-1, SLAB))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slab, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[slab] = sums.get(slab, 0) + np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)
        if sums:
            yield packed(sums)

    def packed(slabs: dict[int, np.ndarray]) -> pa.RecordBatch:
        rows = [np.minimum(x, 0xFFFFFFFF).astype("<u4").tobytes() for x in slabs.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(slabs), pa.int32()), pa.array(rows, pa.binary())], ["slab", "counts"])

    schema = "slab int, counts binary"
    slabs = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, schema).repartition("slab").mapInArrow(add, schema)
    table = np.zeros((BUCKETS // SLAB, SLAB), np.uint32)
    for slab, counts in slabs.collect():  # BUCKETS numbers in all
        table[slab] = np.frombuffer(counts, "<u4")
    return table.ravel()


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(BUCKETS - 1)).astype(np.int64)


def set_keys(grams: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """Keys of a set of sorted n-grams; two different sets as similar as ``percent`` share at least one.

    Similar sets differ in at most d n-grams. Dealt by their hash into more than
    d parts, they agree in whole parts, so a key stands for all n-grams of
    a part. Sets that merely share a sentence seldom agree in one. How many
    parts there are depends on the size of a set, in classes that double; a set
    that may have partners in the class below has keys for that, too. In one
    common order, with parts of rare n-grams by ``counts`` first, the first d + 1 parts suffice.
    """
    differ = len(grams) * (100 - percent) // percent
    if not differ:
        return np.zeros(0, np.uint64)
    often, scrambled, keys = counts[_bucket(grams)], mixed(grams), []
    above = len(grams).bit_length()
    for size_class in (above, above - 1):
        if size_class < above and -(-len(grams) * percent // 100) >= 1 << size_class:
            continue
        most = ((1 << size_class) - 1) * (100 - percent) // percent  # n-grams in which a pair with a set of this class can differ
        if not most:
            continue
        part = (grams >> np.uint64(32)) * np.uint64(most + most // 10 + 2) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        rarest = np.minimum.reduceat(often, first)
        token = mixed(np.add.reduceat(scrambled, first) + np.uint64(size_class))
        fullness = np.minimum(np.diff(np.append(first, len(grams))), 255).astype(np.uint64)
        place = np.frexp(rarest)[1].astype(np.uint64) << np.uint64(58) | (np.uint64(255) - fullness) << np.uint64(50) | token >> np.uint64(14)
        last = min(differ, most)
        if last >= len(first):  # so few parts have n-grams that all could differ
            keys += [token, _rarest(grams, percent, often)]
        else:
            # An n-gram alone in its bucket is in no other document. Ties at the border all count, so that the order is the same for every set.
            keys.append(token[(place <= np.partition(place, last)[last]) & (rarest > 1)])
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def _rarest(grams: np.ndarray, percent: int, often: np.ndarray) -> np.ndarray:
    """The rarest n-grams of a set, of which any similar set has at least one."""
    place = often.astype(np.uint64) << np.uint64(32) | grams >> np.uint64(32)
    last = len(grams) * (100 - percent) // 100
    return grams[(place <= np.partition(place, last)[last]) & (often > 1)]


def _described(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Per document: id, set size, two hashes of the whole set, its keys and its bitmap."""
    counts = docs.sparkSession.sparkContext.broadcast(ngram_counts(docs, width, text))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, one, two, keys, bits = [], [], [], [], []
            for grams in ngram_sets(batch.column(1), width):
                sizes.append(len(grams))
                one.append(mixed(grams).sum(dtype=np.uint64))
                two.append(mixed(grams ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64))
                keys.append(set_keys(grams, percent, counts.value).view(np.int64))
                bits.append(bitmap(grams, min(max(64, 1 << (2 * len(grams)).bit_length()), MOST_BITS)).tobytes())
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            long = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), long(one), long(two), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(bits, pa.binary())],
                ["id", "n", "h1", "h2", "keys", "bits"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        describe, "id long, n long, h1 long, h2 long, keys array<long>, bits binary")


def _candidate_links(distinct: DataFrame) -> DataFrame:
    """(a, b) ids of sets that share a key: each with the smallest id of the key.

    A task first links the holders of a key among its own rows and passes on one
    of them, so that a key of very many sets does not end up in one task.
    """
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def combined(ids: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
            ids, keys = np.concatenate(ids), np.concatenate(keys)
            order = np.lexsort((ids, keys))
            ids, keys = ids[order], keys[order]
            first = np.concatenate(([True], keys[1:] != keys[:-1]))
            least = ids[first][np.cumsum(first) - 1]
            # Links found here travel under a hash of their own.
            own = mixed(ids.view(np.uint64) * np.uint64(3) + keys.view(np.uint64)).view(np.int64)
            fresh = first | (ids != least)
            return pa.RecordBatch.from_arrays([pa.array(np.where(first, keys, own)[fresh]), pa.array(least[fresh]), pa.array(ids[fresh])], ["key", "a", "b"])

        ids, keys, size = [], [], 0
        for batch in batches:
            lists = batch.column(1)
            ids.append(np.repeat(batch.column(0).to_numpy(), pa.compute.list_value_length(lists).to_numpy()))
            keys.append(lists.flatten().to_numpy())
            size += len(keys[-1])
            if size >= KEYS_AT_ONCE:
                yield combined(ids, keys)
                ids, keys, size = [], [], 0
        if size:
            yield combined(ids, keys)

    held = distinct.select("id", "keys").where(F.size("keys") > 0).mapInArrow(combine, "key long, a long, b long")
    least = F.min("a").over(Window.partitionBy("key"))
    return (held.withColumn("least", least)
            .select(F.explode(F.array(F.struct(F.col("least").alias("a"), "b"), F.struct("a", "b"))).alias("link")).select("link.*")
            .where("a < b").distinct())


class SignatureTree:
    """Bitmaps of sets under nodes that hold their OR and range of sizes."""

    def __init__(self, maps: list[np.ndarray], sizes: list[int], percent: int):
        self.percent, self.sizes = percent, np.array(sizes, np.int64)
        self.maps = _of_one_width(maps)
        set_bits = np.bitwise_count(self.maps).sum(1, dtype=np.int64)
        # Per level, from the sets up: OR, smallest and largest size, most n-grams hidden by shared bits.
        self.levels = [(self.maps, self.sizes, self.sizes, self.sizes - set_bits)]
        step = LEAF
        while len(self.levels[-1][0]) > 1:
            maps, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(maps), step)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))
            step = FANOUT

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below nodes ``a`` and ``b`` can be similar enough."""
        maps, low, high, hidden = self.levels[level]
        ok = (low[b] * self.percent <= high[a] * 100) & (low[a] * self.percent <= high[b] * 100)
        at = np.flatnonzero(ok)
        for part in np.array_split(at, len(at) // 8192 + 1):
            i, j = a[part], b[part]
            # n-grams in common lie in common bits, but for those that share a bit within their own set.
            most = np.bitwise_count(maps[i] & maps[j]).sum(1, dtype=np.int64) + np.minimum(hidden[i], hidden[j])
            ok[part] = most * (100 + self.percent) >= self.percent * (low[i] + low[j])
        return ok

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions a < b that the bitmaps can't rule out, from the root pair down."""
        waiting = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, a, b = waiting.pop()
            if not level:
                yield a, b
                continue
            width, below = (LEAF if level == 1 else FANOUT), len(self.levels[level - 1][0])
            i = (a[:, None, None] * width + np.arange(width)[:, None]) + np.zeros((1, 1, width), np.int64)
            j = (b[:, None, None] * width + np.arange(width)) + np.zeros((1, width, 1), np.int64)
            i, j = i.ravel(), j.ravel()
            real = (i < below) & (j < below) & ((i < j) if level == 1 else (i <= j))
            i, j = i[real], j[real]
            ok = self._possible(level - 1, i, j)
            i, j = i[ok], j[ok]
            waiting.extend((level - 1, x, y) for x, y in zip(np.array_split(i, len(i) // 65536 + 1), np.array_split(j, len(i) // 65536 + 1)) if len(x))


def bitmap(grams: np.ndarray, bits: int) -> np.ndarray:
    """A set as ``bits`` bits (a power of two from 64), each for the n-grams with the same last digits."""
    flags = np.zeros(bits, np.uint8)
    flags[(grams & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(flags, bitorder="little").view(np.uint64)


def _of_one_width(maps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows of a table: the wider ones are folded to the width of the narrowest."""
    width = min(map(len, maps))
    return np.array([np.bitwise_or.reduce(x.reshape(-1, width), axis=0) for x in maps])


def possible_links(tree: SignatureTree) -> Iterator[tuple[int, int]]:
    """Links that join all sets which the bitmaps can't rule out as similar."""
    forest, roots = Forest(len(tree.sizes)), np.arange(len(tree.sizes))
    for a, b in tree.pairs():
        apart = roots[a] != roots[b]
        if apart.any():
            for x, y in zip(a[apart].tolist(), b[apart].tolist()):
                if forest.join(x, y):
                    yield x, y
            roots = np.fromiter(map(forest.find, range(len(roots))), np.int64, len(roots))


def similar_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all similar sets into their groups."""
    sizes = np.array([len(s) for s in sets], np.int64)
    bits = min(1 << max(9, int(sizes.mean() * 4).bit_length()), 1 << 15)
    tree, forest = SignatureTree([bitmap(s, bits) for s in sets], sizes, percent), Forest(len(sets))
    flat, codes = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.concatenate(([0], np.cumsum(sizes)))
    flags = np.zeros(len(flat), np.int64)
    for a, b in tree.pairs():
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        for x, partners in zip(a[np.concatenate(([True], a[1:] != a[:-1]))].tolist(), np.split(b, np.flatnonzero(a[1:] != a[:-1]) + 1)):
            root = forest.find(x)
            partners = [y for y in partners.tolist() if forest.find(y) != root]
            if not partners:
                continue
            own = codes[at[x] : at[x + 1]]
            flags[own] = 1
            for y in partners:
                if forest.find(y) == forest.find(x):
                    continue
                common = int(flags[codes[at[y] : at[y + 1]]].sum())
                if common * 100 >= percent * (len(own) + int(sizes[y]) - common):
                    forest.join(x, y)
                    yield x, y
            flags[own] = 0


def _links_of(rows: pa.Table, found: Iterator[tuple[int, int]]) -> pa.RecordBatch:
    ids, at = rows.column("id").to_numpy(), np.array(list(found), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[at].min(1)), pa.array(ids[at].max(1))], ["a", "b"])


def _possible_in_blocks(candidates: DataFrame, percent: int) -> DataFrame:
    """Links among ``candidates`` (unit, id, n, bits) that their bitmaps allow."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in whole_units(batches):
            maps = [np.frombuffer(x.as_buffer(), np.uint64) for x in unit.column("bits")]
            yield _links_of(unit, possible_links(SignatureTree(maps, unit.column("n").to_pylist(), percent)))

    return candidates.repartition("unit").sortWithinPartitions("unit", "n", "id").select("unit", "id", "n", "bits").mapInArrow(join, "a long, b long")


def _links_in_blocks(candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among ``candidates`` (unit, id, text), found unit by unit."""
    def linked(rows: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(rows)
        sets = list(ngram_sets(table.column("text"), width))
        return _links_of(table, similar_links(sets, percent))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Units come one after another; small ones share a tree, and none is torn apart.
        held: list[pa.Table] = []
        for unit in whole_units(batches):
            if sum(map(len, held)) + len(unit) > BLOCK_ROWS // 2 and held:
                yield linked(held)
                held = []
            held.append(unit)
        if held:
            yield linked(held)

    return candidates.repartition("unit").sortWithinPartitions("unit", "n", "id").select("unit", "id", "text").mapInArrow(join, "a long, b long")


def _placed(candidates: DataFrame, percent: int) -> DataFrame:
    """(id, units) for ``candidates`` (id, component, n): any two that can be similar share a unit.

    A component of more than ``BLOCK_ROWS`` sets is cut into classes of set
    size, and those into blocks by a hash of the id. Similar sets are of one
    class or of two next to each other, so only such blocks meet in a unit.
    """
    whole = candidates.groupBy("component").agg((F.count(F.lit(1)) > BLOCK_ROWS).alias("large"))
    # Classes are slightly wider than the sizes can differ, so that rounding parts no pair.
    size_class = F.floor(F.log("n") / math.log(101 / percent))
    sized = candidates.join(whole, "component").select("id", "component", F.when(F.col("large"), size_class).otherwise(0).alias("class"))
    blocks = sized.groupBy("component", "class").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    codes = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: F.shiftleft("class", 32) + block)
    near = blocks.select("component", F.explode(F.array(F.col("class") - 1, "class", F.col("class") + 1)).alias("near"), "class", "blocks", codes.alias("codes"))
    # Three classes at most come together in a row.
    met = (near.groupBy("component", F.col("near").alias("class"))
           .agg(F.max(F.when(F.col("near") == F.col("class"), F.col("blocks"))).alias("blocks"), F.flatten(F.collect_list("codes")).alias("others"))
           .where("blocks IS NOT NULL"))
    own = F.shiftleft("class", 32) + F.pmod(F.xxhash64("id"), "blocks")
    # A block that meets others needs no unit of its own.
    others = F.when(F.size("others") > 1, F.array_remove("others", F.col("own"))).otherwise(F.col("others"))
    return (sized.join(met, ["component", "class"]).withColumn("own", own)
            .select("id", F.transform(others, lambda other: F.xxhash64("component", F.least("own", other), F.greatest("own", other))).alias("units")))


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when intersection / union of their sets of ``width``-word
    n-grams is at least ``percent`` / 100; component_id is the smallest id
    reachable by links. Words are split at ASCII white space, and A-Z count as
    a-z. A text of fewer words is one n-gram. Null and empty texts and those of
    white space alone have no n-grams and link with nothing. Repeated ids give
    repeated rows. Other columns are left out.
    """
    described = saved(_described(docs, key, text, width, percent), "sets")
    same = ["h1", "h2", "n"]
    # One set for all equal ones, with the smallest id. The keys stay where they were written.
    distinct = saved(described.where("n > 0").groupBy(*same).agg(F.min("id").alias("id")), "distinct")
    first = described.join(small_side(distinct.select("id"), MAX_BROADCAST_ROWS), "id", "left_semi")
    candidates = components(_candidate_links(first))
    sizes = distinct.select("id", "n")
    whole = candidates.groupBy("component").agg((F.count(F.lit(1)) > BLOCK_ROWS).alias("large"))
    candidates = saved(candidates.join(whole, "component").join(sizes, "id").select("id", "component", "n", "large"), "candidates")
    # Chance n-grams tie many sets into a few large groups. Their bitmaps tell apart most of them, at a tenth of the size of the texts.
    large = saved(_placed(candidates.where("large").drop("large"), percent), "large")
    maps = first.select("id", "n", "bits").join(small_side(large, MAX_BROADCAST_ROWS), "id").select("id", "n", "bits", F.explode("units").alias("unit"))
    possible = components(_possible_in_blocks(maps, percent)).join(sizes, "id").select("id", "component", "n")
    placed = saved(_placed(candidates.where("NOT large").select("id", "component", "n").union(possible), percent), "placed")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).join(
        small_side(placed, MAX_BROADCAST_ROWS), "id")
    units = texts.select("id", "text", F.length("text").alias("n"), F.explode("units").alias("unit"))
    groups = components(saved(_links_in_blocks(units, width, percent), "similar"))
    named = (distinct.select(*same, "id").join(groups, "id", "left")
             .select(*same, F.coalesce("component", "id").alias("component_id")))
    return (described.select("id", *same).join(named, same, "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
