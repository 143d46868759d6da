"""Split texts into the pieces on which byte-level BPE works, and tokenise each distinct piece once.

Byte-level BPE merges only inside pieces: words with the space before them,
numbers, runs of signs, white space and the English contractions. ``PATTERN``
defines them. ``split_pieces`` finds the same pieces for a whole slice of texts
with array operations, from a table of character classes. The same words come
again and again, so ``PieceCodes`` hands each distinct piece to the tokeniser
once and puts the token ids of the texts together from the remembered ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from riskframe.llm.words import mixed, power_tables, slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE, LETTER, NUMBER, SIGN = range(4)
# Remembered pieces per Python worker, about 40 bytes each. Beyond that the later half is
# forgotten: what comes often comes early.
MOST_REMEMBERED = 400_000


def character_ranges() -> Iterator[str]:
    """All characters in order, in strings of bounded size (a worker's memory counts)."""
    for start in range(0, 0x110000, 1 << 14):
        codes = np.arange(start, start + (1 << 14), dtype="<u4")
        yield codes[(codes < 0xD800) | (codes > 0xDFFF)].tobytes().decode("utf-32-le")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    out = np.full(0x110000, SIGN, np.uint8)
    for characters in character_ranges():
        for kind, name in ((SPACE, "White_Space"), (LETTER, "L"), (NUMBER, "N")):
            found = "".join(regex.findall(rf"\p{{{name}}}+", characters))
            out[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return out


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """(all texts as one string, piece bounds in it, piece hashes, first piece of each row and the end)."""
    text = data.tobytes().decode()
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(codes)
    if n == len(data):
        rows = offsets
    else:
        heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        rows = heads[offsets]
    if not n:
        return text, np.zeros(1, np.int64), np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    kind = character_classes()[codes]
    cut = np.zeros(n + 4, bool)
    cut[rows] = True
    cut[n:] = True
    start = cut[: n + 4].copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last of several white-space characters stands alone, or leads the next piece if it is a blank.
    led = np.flatnonzero(start[1:n] & (kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~cut[1:n]) + 1
    start[led - 1] = True
    start[led] = codes[led - 1] != 0x20
    # Contractions take one or two letters from the word behind them.
    quote = np.flatnonzero((codes == 0x27) & start[:n])
    if len(quote):
        ahead = np.concatenate((codes, np.zeros(3, np.uint32)))
        one, two = np.where(cut[quote + 1], 0, ahead[quote + 1]), np.where(cut[quote + 1] | cut[quote + 2], 0, ahead[quote + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        start[quote[short | long] + 1] = False
        start[quote[short] + 2] = True
        start[quote[long] + 3] = True
    bounds = np.append(np.flatnonzero(start[:n]), n)
    powers, inverses = power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[:n], out=sums[1:])
    return text, bounds, mixed((sums[bounds[1:]] - sums[bounds[:-1]]) * inverses[bounds[:-1]]), np.searchsorted(bounds[:-1], rows)


class PieceCodes:
    """Token ids of texts, with each distinct piece tokenised once by ``encode``."""

    def __init__(self, encode: Callable[[Sequence[str]], Sequence[np.ndarray]]):
        self.encode = encode
        # Per remembered piece, in order of the hash: the hash, and where in ``codes`` its token ids begin and end.
        self.hashes, self.begins, self.ends = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.codes = np.zeros(0, np.uint32)

    @classmethod
    def of(cls, encoder: object) -> PieceCodes:
        """The memory that goes with ``encoder`` (with a method ``encode_pieces``), made at its first use.

        A broadcast encoder stays in the Python worker from task to task, and its memory with it.
        """
        if "codes" not in vars(encoder):
            vars(encoder)["codes"] = cls(encoder.encode_pieces)
        return vars(encoder)["codes"]

    def _remember(self, hashes: np.ndarray, codes: Sequence[np.ndarray]) -> None:
        ends = len(self.codes) + np.cumsum(np.fromiter(map(len, codes), np.int64, len(codes)))
        at = np.searchsorted(self.hashes, hashes)
        self.begins = np.insert(self.begins, at, np.concatenate(([len(self.codes)], ends[:-1])))
        self.ends = np.insert(self.ends, at, ends)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.codes = np.concatenate([self.codes, *codes], dtype=np.uint32)

    def _forget(self) -> None:
        last = np.partition(self.ends, MOST_REMEMBERED // 2)[MOST_REMEMBERED // 2]
        early = self.ends <= last
        self.hashes, self.begins, self.ends = self.hashes[early], self.begins[early], self.ends[early]
        self.codes = self.codes[:last].copy()

    def ids(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text (unsigned 32-bit); null and empty texts have none."""
        for first, end, data, offsets in slices(column):
            text, bounds, hashes, at = split_pieces(data, offsets)
            distinct, where, back = np.unique(hashes, return_index=True, return_inverse=True)
            new = np.searchsorted(self.hashes, distinct) == np.searchsorted(self.hashes, distinct, "right")
            if new.any():
                self._remember(distinct[new], self.encode([text[bounds[w] : bounds[w + 1]] for w in where[new].tolist()]))
            piece = np.searchsorted(self.hashes, distinct)[back]
            begins, counts = self.begins[piece], (self.ends - self.begins)[piece]
            ends = np.concatenate(([0], np.cumsum(counts)))
            ids = self.codes[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])]
            if len(self.hashes) > MOST_REMEMBERED:
                self._forget()
            cuts = ends[at].tolist()
            for row in range(end - first):
                yield ids[cuts[row] : cuts[row + 1]]
