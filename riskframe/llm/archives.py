"""Write web pages as Zstandard-compressed WARC archives, and read such archives with all records checked.

An archive begins with a skippable frame that holds the compression
dictionary, as plain bytes or itself compressed. Each record follows as a
frame of its own, so a reader never holds more than one record, and a tool that
knows a record's place can read it alone. Short pages compress well only with
a dictionary, since each frame starts anew.

Pages with the same payload are stored once: one becomes a ``response``, the
others are ``revisit`` records that name it and keep only its HTTP headers.

Every task writes files of its own with fresh names, which Spark collects in a
manifest. A task that is run again leaves at most a file that nobody reads.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import saved
from riskframe.operators.cumulative import small_side

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame at the start
ZSTANDARD_FRAME = (0xFD2FB528).to_bytes(4, "little")
ARCHIVE_BYTES = 1 << 30  # a task begins a new file beyond this size
CHUNK = 1 << 16

# The dictionary is fitted on the first SAMPLE_CHARACTERS of about SAMPLE_PAGES pages.
DICTIONARY_BYTES, SAMPLE_PAGES, SAMPLE_CHARACTERS = 1 << 16, 500, 8192

PAGE_ID = re.compile(r"<urn:page:(-?\d+)>")
MANDATORY = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes
    errors: list[str]


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload as upper-case base32."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record: version, headers, block and two line ends. Line breaks and other controls in values are percent-encoded."""
    clean = lambda value: re.sub(r"[\x00-\x1F\x7F]", lambda m: f"%{ord(m[0]):02X}", value)
    lines = [VERSION, *(f"{name}: {clean(value)}" for name, value in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    """The record in ``data``, with everything that is wrong with its headers or lengths."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    errors = [] if re.fullmatch(r"WARC/1\.[01]", version) else ["version"]
    errors += [] if gap else ["no end of headers"]
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not re.fullmatch(r"\S+", name) or name in headers and name != "WARC-Concurrent-To":
            errors.append(f"header {name[:40]}")
        headers[name] = value.strip()
    errors += [f"no {name}" for name in MANDATORY if name not in headers]
    length = headers.get("Content-Length", "")
    if not re.fullmatch(r"[0-9]+", length) or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        errors.append("length")
        return Record(headers, rest, errors)
    return Record(headers, rest[:-4], errors)


def write_dictionary(sink: BinaryIO, dictionary: bytes) -> None:
    """Start an archive with ``dictionary`` in a skippable frame."""
    sink.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive, one frame at a time. Frames that can't be decoded raise an error, as what follows them can't be found."""
    rest = source.read(8)
    dictionary = None
    if rest[:4] == DICTIONARY_FRAME.to_bytes(4, "little"):
        dictionary, rest = source.read(int.from_bytes(rest[4:], "little")), b""
        if dictionary[:4] == ZSTANDARD_FRAME:
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        dictionary = zstandard.ZstdCompressionDict(dictionary)
    context = zstandard.ZstdDecompressor(dict_data=dictionary)
    while rest := rest or source.read(CHUNK):
        frame, parts = context.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            rest = frame.unused_data
            if frame.eof:
                break
            rest = source.read(CHUNK)
            if not rest:
                raise ValueError("the archive ends within a record")
        yield parse_record(b"".join(parts))


class ArchiveWriter:
    """Write pages one after another to one archive."""

    def __init__(self, sink: BinaryIO, dictionary: bytes | None):
        self.sink, self.bytes, self.records = sink, 0, 0
        if dictionary:
            write_dictionary(sink, dictionary)
        self.context = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def add(self, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> None:
        """Add a page; with ``refers_to`` it is a revisit of that page and its payload is left out."""
        name = f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"
        headers = {
            "WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": name,
            "WARC-Date": datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
            "WARC-Target-URI": name[1:-1] if url is None else url,
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Content-Type": "application/http; msgtype=response",
        }
        if refers_to is not None:
            headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        frame = self.context.compress(record_bytes(headers, http + (payload if refers_to is None else b"")))
        self.sink.write(frame)
        self.bytes += len(frame)
        self.records += 1


def page_of(record: Record) -> dict:
    """What a record says about its page. ``errors`` lists what is wrong with it, its HTTP headers or its payload."""
    headers, errors = record.headers, list(record.errors)
    http, gap, payload = record.block.partition(b"\r\n\r\n")
    length = re.search(rb"\r\nContent-Length: *([0-9]+)", http, re.IGNORECASE)
    kind, digest = headers.get("WARC-Type"), headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    if not gap or not length:
        errors.append("HTTP headers")
    elif kind != "revisit" and int(length[1]) != len(payload):
        errors.append("payload length")
    if kind != "revisit" and digest != payload_digest(payload):
        errors.append("payload digest")
    number = lambda name: int(m[1]) if (m := PAGE_ID.fullmatch(headers.get(name, ""))) else None
    url = headers.get("WARC-Target-URI")
    return {
        "page_id": number("WARC-Record-ID"), "url": None if url and f"<{url}>" == headers.get("WARC-Record-ID") else url, "payload": None if kind == "revisit" else payload,
        "payload_bytes": int(length[1]) if length else None, "payload_digest": digest, "record_type": kind, "refers_to": number("WARC-Refers-To"), "errors": errors,
    }


def fit_dictionary(pages: DataFrame, html: str = "html") -> bytes | None:
    """A compression dictionary fitted on a bounded sample of pages, or None if there are too few."""
    part = 2**32 * SAMPLE_PAGES // max(1, pages.count())
    drawn = pages.where((F.length(html) > 0) & (F.crc32(F.col(html).cast("binary")) < part)).select(F.substring(html, 1, SAMPLE_CHARACTERS)).limit(2 * SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in drawn]).as_bytes()
    except zstandard.ZstdError:  # the library's way to say that the sample is too small
        return None


def write_archives(pages: DataFrame, out_dir: str, least_bytes: int = 0, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write all ``pages`` as archives under ``out_dir``; return the manifest (path, n_records, n_bytes).

    Among pages with equal payloads of ``least_bytes`` or more, the one with the
    largest key is a response and the others revisit it. Null payloads are
    empty ones. Rows that repeat the largest key are responses too, and so
    are pages without a key that no page with a key equals. ``out_dir`` must be
    a folder that all executors share. Other columns are left out.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), payload.alias("html"))
    digested = rows.withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary"))))
    # Copies are few beside all pages; their table is small unless a corpus is full of them.
    copied = (digested.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("key").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1 AND first IS NOT NULL").select("digest", "first"))
    joined = digested.join(small_side(saved(copied, "copied-pages")), "digest", "left").select("key", "url", "html", F.when(F.col("key").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("refers_to"))
    dictionary = fit_dictionary(rows)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, path, files = None, "", None

        def closed() -> pa.RecordBatch:
            writer.sink.close()
            return pa.RecordBatch.from_pylist([{"path": path, "n_records": writer.records, "n_bytes": writer.bytes}])

        for batch in batches:
            for page_id, address, text, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if writer is None:
                    files, folder = fs.FileSystem.from_uri(out_dir)
                    files.create_dir(folder, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    path, writer = f"{out_dir}/{name}", ArchiveWriter(files.open_output_stream(f"{folder}/{name}"), dictionary)
                writer.add(page_id, address, text.encode(), refers_to)
                if writer.bytes >= ARCHIVE_BYTES:
                    yield closed()
                    writer = None
        if writer:
            yield closed()

    return saved(joined.mapInArrow(write, "path string, n_records long, n_bytes long"), "archives")


PAGE_TYPE = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long, errors array<string>"


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The pages in the archives that the column ``path`` of ``manifest`` names, one row per record.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload also
    for revisits, whose own ``payload`` is null. ``errors`` lists what is wrong
    with a record and is empty for a sound one. Without ``payloads`` that column
    is null throughout.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            files, name = fs.FileSystem.from_uri(path)
            with files.open_input_stream(name) as source:
                held, size = [], 0
                for record in read_records(source):
                    page = page_of(record)
                    held.append(page if payloads else page | {"payload": None})
                    size += len(record.block) if payloads else 1 << 10
                    if size >= 1 << 22:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("errors", pa.list_(pa.string()))])
    files = manifest.select("path").repartition(manifest.sparkSession.sparkContext.defaultParallelism, "path")
    return files.mapInArrow(read, PAGE_TYPE)
