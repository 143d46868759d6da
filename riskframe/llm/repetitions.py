"""Find stretches of a text in which the same words come again and again, and cut them down to one round.

A *run* is a stretch of words that repeats itself at a distance, its period,
and goes on for as long as it does. Loops of a text generator, mirrored lines
and pasted tables show up as runs.

Runs are caught while words are appended. The words seen so far are divided
into blocks of 1, 2, 4, 8, ... words, and each completed block is a *catcher*:
it waits for its own words to come again between one and two block lengths
further on. Each new word completes one suffix of every length, which is
compared with the one catcher that is in reach, by a hash. A catch at
distance p says that the block belongs to a square of period p. As a run of
three or more rounds covers whole blocks of the length that goes with its
period, no run is missed. Neighbouring catches at the same distance merge, and
their two ends are followed word by word.

The words of many texts are appended as one array, so that the comparisons of
all suffixes of one length are one array operation. Words carry the number of
their text in their hash, and no run leaves its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.words import EXACT_BYTES, NOT_SPACE, mixed, slices, small_batches, word_hashes

ROUNDS = 4
LEAST_WORDS = 6

RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _agreeing(words: np.ndarray, at: int, end: int, period: int) -> np.ndarray:
    """For each position from ``at`` to ``end`` whether the same word stands ``period`` words further on."""
    end = max(at, min(end, len(words) - period))
    return words[at:end] == words[at + period : end + period]


def runs_in(words: np.ndarray, longest: int | None = None, rounds: int = ROUNDS, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Rows of (start, length, period), in order, for all runs in an array of word hashes.

    A run has at least ``rounds`` (three or more) times its smallest period and
    ``least_words`` words. ``longest`` is the length of the longest text in ``words``.
    """
    if rounds < 3:
        raise ValueError("runs of fewer than three rounds need not cover a whole block")
    longest = len(words) if longest is None else longest
    found: dict[tuple[int, int], int] = {}
    # For each word the run that covers it and goes furthest, so that multiples of its period are not followed again.
    covered_to, covered_by = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    suffixes, block = words, 1  # suffixes[i]: hash of the ``block`` words from i on
    while rounds * block <= longest and len(suffixes) > block:
        later, whole = suffixes[block:], (len(suffixes) - block) // block * block
        caught = np.empty(len(later), bool)
        np.equal(later[:whole].reshape(-1, block), suffixes[:whole:block, None], out=caught[:whole].reshape(-1, block))
        np.equal(later[whole:], suffixes[whole], out=caught[whole:])
        at = np.flatnonzero(caught)
        catcher, period = at - at % block, at % block + block
        known = (covered_to[catcher] >= catcher + period + block) & (period % covered_by[catcher] == 0)
        catcher, period = catcher[~known], period[~known]
        order = np.lexsort((catcher, period))
        catcher, period = catcher[order], period[order]
        fresh = np.flatnonzero(np.concatenate(([True], (period[1:] != period[:-1]) | (catcher[1:] != catcher[:-1] + block)))) if len(catcher) else np.zeros(0, np.int64)
        blocks = np.diff(np.append(fresh, len(catcher)))
        enough = blocks >= ((rounds - 1) * period[fresh] + 1) // block - 1
        for start, step, end in zip(catcher[fresh][enough].tolist(), period[fresh][enough].tolist(), (catcher[fresh] + blocks * block)[enough].tolist()):
            before = _agreeing(words, max(0, start - block), start, step)[::-1]
            behind = _agreeing(words, end, end + block, step)
            start -= len(before) if before.all() else int(before.argmin())
            end += step + (len(behind) if behind.all() else int(behind.argmin()))
            if end - start >= rounds * step:
                found.setdefault((start, end), step)
                inside = slice(start, end)
                further = covered_to[inside] < end
                covered_to[inside][further], covered_by[inside][further] = end, step
        suffixes = _doubled(suffixes, block)
        block *= 2
    rows = sorted((start, end - start, step) for (start, end), step in found.items() if end - start >= least_words)
    return np.array(rows, np.int64).reshape(-1, 3)


def _doubled(suffixes: np.ndarray, block: int) -> np.ndarray:
    """Hashes of twice as many words each, from those of neighbouring blocks."""
    return mixed(suffixes[:-block] * np.uint64(0x9E3779B97F4A7C15) + suffixes[block:])


def collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text joined by single spaces."""
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at))[keep]
    starts, ends = starts[keep], ends[keep]
    last = np.concatenate((rows[1:] != rows[:-1], [True])) if len(rows) else np.zeros(0, bool)
    # The byte behind a word that others follow is white space; it becomes the space between them.
    data = data.copy()
    data[ends[~last]] = 0x20
    edges = np.zeros(len(data) + 2, np.int8)
    edges[starts] += 1
    edges[ends + ~last] -= 1
    taken = np.cumsum(edges[: len(data)], dtype=np.int8).astype(bool)
    bounds = np.concatenate(([0], np.cumsum(taken)))[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data[taken]))


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", rounds: int = ROUNDS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Per row of ``docs``: its key, ``runs`` and ``collapsed_text``.

    ``runs`` lists (start, length, period) in words, numbered from 0, by start
    and then period. The collapsed text keeps the first round of each run and
    all words outside of runs, joined by single spaces. Words are split at
    ASCII white space, and only identical words are equal, capitals included.
    Null and empty texts have no runs and an empty collapsed text. Repeated rows
    give repeated results; other columns are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for first, end, data, offsets in slices(batch.column(1)):
                starts, ends, hashes, at = word_hashes(data, offsets, NOT_SPACE, EXACT_BYTES)
                sizes = np.diff(at)
                own = mixed(np.arange(1, end - first + 1, dtype=np.uint64))
                found = runs_in(mixed(hashes ^ np.repeat(own, sizes)), int(sizes.max()), rounds, least_words)
                row = np.searchsorted(at, found[:, 0], "right") - 1
                drop = np.zeros(len(starts) + 1, np.int32)
                np.add.at(drop, found[:, 0] + found[:, 2], 1)
                np.add.at(drop, found[:, 0] + found[:, 1], -1)
                fields = [pa.array(found[:, 0] - at[row]), pa.array(found[:, 1]), pa.array(found[:, 2])]
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32)),
                                                pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                text_left = collapsed(data, starts, ends, at, offsets, np.cumsum(drop[:-1]) == 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), runs, text_left], [key, "runs", "collapsed_text"])

    kept = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    return kept.mapInArrow(find, f"`{key}` {kept.schema[0].dataType.simpleString()}, runs {RUN_TYPE}, collapsed_text string")
