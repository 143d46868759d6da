"""Vectorised word hashing over Arrow string columns.

Arrow keeps a string column as one buffer of UTF-8 bytes and a list of
offsets. The helpers below find the words of all rows of such a buffer at once
and give each word a 64-bit hash, so that no Python loop touches single words.
Which bytes belong to words is a table of 256 flags; bytes from 0x80 on are
parts of characters outside ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is hashed in slices of about this many bytes, so that the working arrays
# stay small; a longer single text forms a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

# Words split at ASCII white space only.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
# Words of ASCII digits and letters and of all characters outside ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit values scrambled so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


# A value for each byte. In the second table capital ASCII letters share that of the small ones.
EXACT_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
FOLDED_BYTES = EXACT_BYTES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        def table(base: np.uint64) -> np.ndarray:
            out = np.full(n, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        _powers, _inverses = table(_BASE), table(_BASE_INVERSE)
    return _powers, _inverses


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive slices; null texts count as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def small_batches(batches: Iterator[pa.RecordBatch], column: int = -1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of one slice of text each, so that results are passed on before the next slice.

    Arrow keeps the memory of earlier batches for later ones; it is given back, so that a worker stays small.
    """
    for batch in batches:
        for first, end, _, _ in slices(batch.column(column % batch.num_columns)):
            yield batch.slice(first, end - first)
        pa.default_memory_pool().release_unused()


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each row's words begin (rows + 1 numbers); words never run on from one row into the next."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, byte_values: np.ndarray = FOLDED_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, and where each row's words begin (rows + 1 numbers).

    Capital ASCII letters count as small ones unless ``byte_values`` tells them apart.
    """
    starts, ends, at = word_bounds(data, offsets, in_word)
    powers, inverses = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values[data] * powers[: len(data)], out=sums[1:])
    return starts, ends, mixed((sums[ends] - sums[starts]) * inverses[starts]), at


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive values; the order within a run counts."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        out = out * _BASE + hashes[k : len(hashes) - width + 1 + k]
    return mixed(out)
