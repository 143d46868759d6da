"""Token ids in binary files, each id in the fewest bits that the vocabulary needs.

A file holds the ids of consecutive documents, in four parts:

* the blocks: each id takes ``bits`` bits, lowest first, and each block starts
  on a byte of its own;
* the offset of each block in the file;
* the key of each document, then the number of ids up to the end of each;
* a trailer of eight 64-bit numbers (little-endian, as all numbers here):
  ``MAGIC``, bits per id, ids per block, ids, documents, and where the block
  offsets, the document keys and the document ends begin.

A reader finds any document from the end of the file and reads only the blocks
that hold it. Blocks are unpacked with array operations.

Every task writes the documents of one key range to a file of its own with a
fresh name. Spark records the names of files that finished in a manifest, so a
task that is run again leaves at most a file that nobody reads.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.components import saved
from riskframe.llm.pieces import PieceCodes
from riskframe.llm.words import small_batches

MAGIC = int.from_bytes(b"packedid", "little")
BLOCK_IDS = 4096
TRAILER_BYTES = 64
READ_IDS = 1 << 21
NO_KEY = -(1 << 63)  # stands for a null key


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits(np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    flags = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[: count * bits].reshape(count, bits)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = flags
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)


class TokenFileWriter:
    """Write documents one after another to one file."""

    def __init__(self, sink, bits: int):
        self.sink, self.bits = sink, bits
        self.rest: list[np.ndarray] = []
        self.waiting = self.count = 0
        self.offsets, self.keys, self.ends = [], [], []
        self.at = 0

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.offsets.append(self.at)
        self.sink.write(data)
        self.at += len(data)

    def add(self, key: int, ids: np.ndarray) -> None:
        self.rest.append(ids)
        self.waiting += len(ids)
        self.count += len(ids)
        self.keys.append(key)
        self.ends.append(self.count)
        if self.waiting >= 64 * BLOCK_IDS:
            self._flush(self.waiting // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate([*self.rest, np.zeros(0, np.uint32)])
        for start in range(0, count, BLOCK_IDS):
            self._block(ids[start : min(start + BLOCK_IDS, count)])
        self.rest, self.waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._flush(self.waiting)
        parts = [np.array(x, "<i8").tobytes() for x in (self.offsets, self.keys, self.ends)]
        starts = np.cumsum([self.at, *map(len, parts)])[:3].tolist()
        self.sink.write(b"".join([*parts, np.array([MAGIC, self.bits, BLOCK_IDS, self.count, len(self.keys), *starts], "<u8").tobytes()]))
        self.sink.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self.source = source
        end = source.size() - TRAILER_BYTES
        magic, self.bits, self.block, self.count, documents, blocks_at, keys_at, ends_at = np.frombuffer(source.read_at(TRAILER_BYTES, end), "<u8").tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        part = lambda at, n: np.frombuffer(source.read_at(8 * n, at), "<i8")
        self.offsets = np.append(part(blocks_at, -(-self.count // self.block)), blocks_at)
        self.keys, self.ends = part(keys_at, documents), part(ends_at, documents)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end``; only the blocks that hold them are read."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, -(-end // self.block)
        at = self.offsets[first : last + 1]
        data = self.source.read_at(int(at[-1] - at[0]), int(at[0]))
        if self.block * self.bits % 8 == 0:  # blocks follow each other without a gap
            ids = unpack(data, self.bits, min(last * self.block, self.count) - first * self.block)
        else:
            ids = np.concatenate([unpack(data[a - at[0] : b - at[0]], self.bits, min(self.block, self.count - (first + i) * self.block)) for i, (a, b) in enumerate(zip(at[:-1], at[1:]))])
        return ids[start - first * self.block : end - first * self.block]

    def document(self, row: int) -> np.ndarray:
        return self.ids(int(self.ends[row - 1]) if row else 0, int(self.ends[row]))


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, out_dir: str, encoder: object,
                      vocabulary: int, end_id: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token ids of all ``docs`` under ``out_dir`` in ascending key order; return the manifest.

    ``encoder`` has a method ``encode_pieces`` from pieces (see ``pieces``) to
    their ids, and is sent to every task. ``end_id`` closes each document. The manifest
    has a row per file: path, first_key, n_docs, n_ids, start (ids in all files
    before). Null and empty texts have only the end id; a null key comes first;
    documents that share a key are all written. ``out_dir`` must be a folder
    that all executors share.
    """
    bits = max(1, (vocabulary - 1).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, writer = PieceCodes.of(shared.value), None
        for batch in small_batches(batches):
            keys = batch.column(0).fill_null(NO_KEY).to_pylist()
            if keys and writer is None:
                files, folder = _opened(out_dir)
                files.create_dir(folder, recursive=True)
                name = f"{uuid.uuid4().hex}.ids"
                writer = TokenFileWriter(files.open_output_stream(f"{folder}/{name}"), bits)
            for at, ids in zip(keys, codes.ids(batch.column(1))):
                writer.add(at, ids if end_id is None else np.append(ids, np.uint32(end_id)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{out_dir}/{name}", "first_key": writer.keys[0], "n_docs": len(writer.keys), "n_ids": writer.count}])

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    manifest = saved(ordered.mapInArrow(write, "path string, first_key long, n_docs long, n_ids long"), "token-files")
    # One row per file: few enough to be put in order by one task.
    before = F.sum("n_ids").over(Window.orderBy("first_key", "path").rowsBetween(Window.unboundedPreceding, -1))
    return manifest.withColumn("start", F.coalesce(before, F.lit(0)))


def read_token_files(manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document in the files of ``manifest``: key, start, n_tokens and the CRC-32 of its ids as unsigned 32-bit numbers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((row["path"], row["start"]) for batch in batches for row in batch.to_pylist()):
            files, name = _opened(path)
            with files.open_input_file(name) as source:
                tokens = TokenFile(source)
                begins = np.concatenate(([0], tokens.ends[:-1])).astype(np.int64)
                a = 0
                while a < len(begins):
                    b = max(a + 1, int(np.searchsorted(tokens.ends, begins[a] + READ_IDS, "right")))
                    ids = tokens.ids(int(begins[a]), int(tokens.ends[b - 1])).astype("<u4")
                    sums = [zlib.crc32(ids[s - begins[a] : e - begins[a]]) for s, e in zip(begins[a:b].tolist(), tokens.ends[a:b].tolist())]
                    keys = pa.array(tokens.keys[a:b].astype(np.int64), mask=tokens.keys[a:b] == NO_KEY)
                    yield pa.RecordBatch.from_arrays([keys, pa.array(begins[a:b] + start), pa.array(tokens.ends[a:b] - begins[a:b]), pa.array(sums, pa.int64())], [key, "start", "n_tokens", "ids_crc32"])
                    a = b

    # One file per partition, as far as there are cores for it.
    files = manifest.select("path", "start").repartition(manifest.sparkSession.sparkContext.defaultParallelism, "path")
    return files.mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids_crc32 long")


class LibraryEncoder:
    """Encodes pieces with the ``tokenizers`` library and a tokeniser's JSON definition."""

    def __init__(self, definition: str):
        self.definition = definition

    def encode_pieces(self, pieces: Sequence[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self._tokenizer.encode_batch_fast(list(pieces), add_special_tokens=False)]

    @cached_property
    def _tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores with tasks
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        return tokenizer
