"""WARC archives: round trips, and archives that other tools could have written; all pages are made up for the tests."""

import io

import pytest
import zstandard

from riskframe.llm.archives import ArchiveWriter, page_of, parse_record, payload_digest, read_archives, read_records, record_bytes, write_archives, write_dictionary

PAGES = [b"<p>page %d</p>" % i * 9 for i in range(2000)]


def test_pages_come_back(spark, tmp_path):
    html = ["<p>same</p>", "<p>same</p>", "", None, "é\r\n\r\nß", "<p>own</p>" * 200_000, "<p>same</p>"]
    rows = [(i, f"http://a.example/{i}", text, "x") for i, text in enumerate(html)] + [(6, None, "<p>same</p>", "x"), (None, "http://b.example/\r\nX: y", "<p>same</p>", "x"), (None, "u", "alone", "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    manifest = write_archives(table, str(tmp_path / "archives"))
    got = read_archives(manifest).collect()
    assert manifest.agg({"n_records": "sum"}).first()[0] == len(rows) == len(got) and not any(r.errors for r in got)
    first = {"<p>same</p>": 6, "": 3}
    want = {(i, None if u is None else u.replace("\r\n", "%0D%0A"), len((t or "").encode()), payload_digest((t or "").encode()), None if first.get(t or "", i) == i else first[t or ""]) for i, u, t, _ in rows}
    assert {(r.page_id, r.url, r.payload_bytes, r.payload_digest, r.refers_to) for r in got} == want
    assert all((r.record_type == "revisit") == (r.refers_to is not None) == (r.payload is None) for r in got)
    assert {r.payload.decode() for r in got if r.payload is not None} == {t or "" for t in [*html, "alone"]}


def test_short_payloads_are_not_shared(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    got = read_archives(write_archives(table, str(tmp_path / "archives"), least_bytes=3), payloads=False).collect()
    assert {r.page_id: r.refers_to for r in got} == {1: None, 2: None, 3: 4, 4: None}
    assert read_archives(write_archives(table.limit(0), str(tmp_path / "none"))).collect() == []


@pytest.mark.parametrize("packed", [False, True])
def test_dictionary_comes_from_the_leading_frame(packed):
    dictionary, file = zstandard.train_dictionary(4096, PAGES).as_bytes(), io.BytesIO()
    write_dictionary(file, zstandard.compress(dictionary) if packed else dictionary)
    writer = ArchiveWriter(file, None)
    writer.context = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    for i, page in enumerate(PAGES):
        writer.add(i, "u", page, None)
    file.seek(0)
    assert [page_of(r)["payload"] for r in read_records(file)] == PAGES
    assert writer.bytes < sum(len(zstandard.compress(page)) for page in PAGES) + 400 * len(PAGES)


def test_cut_archives_raise_an_error():
    file = io.BytesIO()
    ArchiveWriter(file, None).add(1, "u", PAGES[0], None)
    with pytest.raises(ValueError, match="within a record"):
        list(read_records(io.BytesIO(file.getvalue()[:-5])))
    assert list(read_records(io.BytesIO())) == []


def test_faulty_records_are_named():
    good = {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Date": "2024-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{payload_digest(b'abc')}"}
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\nabc"
    sound = record_bytes(good, http)
    assert page_of(parse_record(sound))["errors"] == []
    assert parse_record(sound[:-1]).errors == ["length"]
    assert parse_record(sound.replace(b"WARC/1.1", b"WARC/9")).errors == ["version"]
    assert parse_record(sound.replace(b"WARC-Date:", b"WARC-Date")).errors == ["header WARC-Date 2024-01-01T00", "no WARC-Date"]
    assert page_of(parse_record(record_bytes(good, http[:-1] + b"d")))["errors"] == ["payload digest"]
    assert page_of(parse_record(record_bytes(good, http + b"d")))["errors"] == ["payload length", "payload digest"]
