"""Draw the documents of a corpus that look most like a target set (importance resampling with hashed n-grams).

Words and word pairs are counted in a fixed number of hash buckets, once over
the whole corpus and once over the target texts. The log of how much more often
a bucket occurs in the target is its *gain*; a document's weight is the mean
gain of its n-grams. Gumbel noise, fixed by a seed and the document's id, is
added to the weights: the documents with the highest sums are then a sample
without replacement, drawn in proportion to their weights.

Gains are integers (thousandths), so weights don't depend on how Spark adds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import saved
from riskframe.llm.sample_sort import ranked
from riskframe.llm.words import ALPHANUMERIC, slices, small_batches, word_bounds

BUCKETS = 10_000
LEAST_WORDS = 20
LONG_WORD = 48

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _crc_table() -> np.ndarray:
    """The CRC-32 remainder of each byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ 0xEDB88320, table >> 1).astype(np.uint32)
    return table


_REMAINDERS = _crc_table()


def running_crc(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of something with the checksums ``before``, followed by the given ranges of ``data``."""
    sizes = ends - starts
    order = np.argsort(-np.minimum(sizes, LONG_WORD + 1), kind="stable")  # ranges that end early come last
    starts, sizes, out = starts[order], sizes[order], ~before[order]
    left = np.cumsum(np.bincount(np.minimum(sizes, LONG_WORD + 1), minlength=LONG_WORD + 2)[::-1])[::-1]  # ranges of k bytes or more
    for k in range(int(min(sizes.max(initial=0), LONG_WORD))):
        now = out[: left[k + 1]]
        out[: left[k + 1]] = _REMAINDERS[(now ^ data[starts[: left[k + 1]] + k]) & np.uint32(255)] ^ now >> np.uint32(8)
    back = np.empty_like(out)
    back[order] = ~out
    for place, i in enumerate(order[: left[LONG_WORD + 1]].tolist()):
        back[i] = zlib.crc32(data[starts[place] : ends[i]], int(before[i]))
    return back


def feature_buckets(column: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slice by slice: (first row, end row, words of each row, buckets of all features, the row of each feature).

    A text's features are its words and its pairs of neighbouring words, joined by one space.
    """
    for first, end, data, offsets in slices(column):
        starts, ends, at = word_bounds(data, offsets, ALPHANUMERIC)
        data, sizes = _LOWER[data], np.diff(at)
        row = np.repeat(np.arange(end - first), sizes)
        words = running_crc(np.zeros(len(starts), np.uint32), data, starts, ends)
        paired = np.flatnonzero(row[1:] == row[:-1])
        state = ~words[paired]
        spaced = ~(_REMAINDERS[(state ^ np.uint32(0x20)) & np.uint32(255)] ^ state >> np.uint32(8))
        pairs = running_crc(spaced, data, starts[paired + 1], ends[paired + 1])
        yield first, end, sizes, np.concatenate((words, pairs)) % np.uint32(buckets), np.concatenate((row, row[paired]))


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often the features of each bucket occur in all texts; the size of the result is fixed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in small_batches(batches):
            for _, _, _, features, _ in feature_buckets(batch.column(0), buckets):
                counts += np.bincount(features, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, in thousandths, the log of its share of the target over its share of the corpus, with one added to each count."""
    raised = (target + 1.0) * float(corpus.sum() + len(corpus)) / ((corpus + 1.0) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(raised)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, n_words, n_features and weight, the mean gain of its features rounded down (0 without any)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for first, end, words, features, row in feature_buckets(batch.column(1), len(shared.value)):
                # Whole numbers of this size are exact as doubles.
                total = np.bincount(row, shared.value[features], end - first).astype(np.int64)
                count = np.bincount(row, minlength=end - first)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(words), pa.array(count), pa.array(total // np.maximum(count, 1))],
                                                 [key, "n_words", "n_features", "weight"])

    kept = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    return kept.mapInArrow(score, f"`{key}` {kept.schema[0].dataType.simpleString()}, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths, the same for a key and seed in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(part)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Per row of ``docs``: key, n_features, weight, score and rank (1, 2, ... for the drawn rows, else null).

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred
    (rounded down) with the highest scores are drawn; equal scores go by the
    smaller key. Null and empty texts have no features and weight 0. Rows with a
    null key have no score and are never drawn; they don't count as candidates.
    Repeated rows are candidates each. Other columns are left out; join the
    result with ``docs`` for the drawn texts.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    scored = saved(weigh(docs, gains, key, text).withColumn("score", F.col("weight") + gumbel_noise(F.col(key), seed)), "scored")
    candidate = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.where(candidate).count() * percent // 100
    out = [key, "n_features", "weight", "score", "rank"]
    rest = scored.where(~candidate).withColumn("rank", F.lit(None).cast("long"))
    return ranked(scored.where(candidate), "score", key, drawn).select(*out).union(rest.select(*out))
