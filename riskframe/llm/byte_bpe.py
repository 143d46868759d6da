"""Byte-level BPE encoding and decoding from a table of token ranks.

Plain BPE merges the best neighbouring pair again and again. The encoder here
gives the same tokens in one pass over each piece: an Aho-Corasick automaton
(over the bytes, written as Latin-1 characters) names the longest token at each
position, and a token is taken if BPE would leave it and the one before it side
by side. If no token fits, the last one is shortened. Whether two tokens can be
neighbours depends on those two alone, so the answers are remembered.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.pieces import PieceCodes
from riskframe.llm.words import small_batches

# No byte is written as this character, so no token reaches over it.
BETWEEN = "Ā"
# Remembered answers about pairs of tokens, 8 bytes each; a later pair takes the place of an earlier one.
PAIR_SLOTS = 262_139
# Pieces encoded at once: a slice of new words would otherwise take tens of MB for its positions.
PIECES_AT_ONCE = 2048


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class BytePairCodec:
    """Encode pieces to token ids as BPE by ``ranks`` does, and decode them."""

    def __init__(self, ranks: Mapping[bytes, int]):
        size = max(ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = ahocorasick.Automaton()
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: list[tuple[int, int]] = [(i, i) for i in range(size)]
        self.shorter = [-1] * size
        self.fits = array("q", [-1]) * PAIR_SLOTS
        for rank, token in enumerate(self.tokens):
            if not token:
                continue
            self.longest.add_word(token.decode("latin-1"), (len(token) - 1, rank))
            self.shorter[rank] = next((r for k in range(len(token) - 1, 0, -1) if (r := ranks.get(token[:k])) is not None), -1)
            # Of the ways to cut the token in two, BPE comes by the one whose parts can be neighbours.
            for k in range(1, len(token)):
                pair = ranks.get(token[:k], size), ranks.get(token[k:], size)
                if max(pair) < rank and self._neighbours(*pair):
                    self.merged[pair] = rank
                    self.halves[rank] = pair
                    break
        self.longest.make_automaton()

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side.

        Undo the merges that made them, latest first. If a pair across the
        border could have merged before the merge just undone, BPE would have
        merged that pair instead.
        """
        before = len(self.tokens)
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            left_whole, right_whole = self.halves[left][1] == left, self.halves[right][0] == right
            if left_whole and right_whole:
                return True
            if right_whole or not left_whole and left > right:
                before, left = left, self.halves[left][1]
            else:
                # Of equal ranks the left pair merges first, so one across the border may still tie.
                before, right = right + 1, self.halves[right][0]

    def _can_follow(self, left: int, right: int) -> bool:
        pair = left * len(self.tokens) + right
        slot = pair % PAIR_SLOTS
        if self.fits[slot] >> 1 != pair:
            self.fits[slot] = pair << 1 | self._neighbours(left, right)
        return bool(self.fits[slot] & 1)

    def encode_pieces(self, pieces: Sequence[str]) -> list[np.ndarray]:
        """Token ids of each piece."""
        return [ids for first in range(0, len(pieces), PIECES_AT_ONCE) for ids in self._encoded(pieces[first : first + PIECES_AT_ONCE])]

    def _encoded(self, pieces: Sequence[str]) -> list[np.ndarray]:
        raw = [p.encode() for p in pieces]
        best: dict[int, int] = {}
        for end, (reach, rank) in self.longest.iter(BETWEEN.join(x.decode("latin-1") for x in raw)):
            best[end - reach] = rank  # longer ones come later
        out, at = [], 0
        for piece in raw:
            out.append(np.array(self._tokens(best, at, at + len(piece)), np.uint32))
            at += len(piece) + 1
        return out

    def _tokens(self, best: Mapping[int, int], at: int, end: int) -> list[int]:
        taken: list[int] = []
        dead: set[int] = set()
        token = best[at] if at < end else -1
        while at < end:
            behind = at + len(self.tokens[token])
            if behind not in dead and (not taken or self._can_follow(taken[-1], token)):
                taken.append(token)
                at = behind
                token = best.get(at, -1)
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:  # nothing fits here: shorten the token before
                dead.add(at)
                token = taken.pop()
                at -= len(self.tokens[token])
        return taken

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, ranks: Mapping[bytes, int], key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Per row of ``docs``: key, n_tokens, SHA-256 of the ids (unsigned 32-bit, little-endian) and of the decoded bytes.

    With ``keep_ids`` the ids follow as an array. Null and empty texts have no
    tokens. Repeated rows give repeated results; other columns are left out.
    The table of ranks is a tokeniser's vocabulary, and so of bounded size.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = PieceCodes.of(codec.value)
        for batch in small_batches(batches):
            counts, digests, decoded, lists = [], [], [], []
            for ids in codes.ids(batch.column(1)):
                counts.append(len(ids))
                digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(codec.value.decode(ids)).hexdigest())
                if keep_ids:
                    lists.append(ids.astype(np.int32))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(lists, pa.list_(pa.int32()))] * keep_ids, names)

    names = [key, "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(encode, schema)
