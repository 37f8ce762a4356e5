"""Web archives: an exact round trip of pages, and archives as other tools write them. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib

from ledgerlens.llm import web_archive

PAGES = "page_id long, url string, html string, header string"


def expected(rows):
    payload = {i: (html or "").encode() for i, _, html, _ in rows}
    first = {p: max(i for i in payload if payload[i] == p) for p in payload.values()}
    return {(i, len(p), hashlib.sha1(p).hexdigest(), *(("revisit", first[p]) if len(p) >= 1000 and first[p] != i else ("response", None))) for i, p in payload.items()}


def test_pages_come_back_from_their_archive(spark, tmp_path):
    quoted = "<pre>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0\r\n\r\n</pre>"
    texts = [None, "", "short", "short", "é" * 499, "é" * 500, "é" * 500, "x" * 1000, quoted, quoted * 20, quoted * 20, "\r\n\r\n", "a\r\n\r\n", "y" * 3_000_000]
    rows = [(i, [None, "http://a.b/c d?x=1\r\ny", "no address"][i % 3], t, "own") for i, t in enumerate(texts)]
    rows += [(100 + i, "http://copies/", "z" * 2000, "") for i in range(300)]
    pages = spark.createDataFrame(rows + rows[:9], PAGES).repartition(3)
    web_archive.write_archive(pages, str(tmp_path / "a"))
    records = web_archive.read_records(spark, str(tmp_path / "a")).checkpoint()
    assert records.where("whole").count() == 3 * (len(rows) + 9)
    found = [tuple(r) for r in web_archive.page_payloads(records).collect()]
    assert len(found) == len(rows) and set(found) == expected(rows)
    by_address = web_archive.assemble(records).where("uri = 'http://a.b/c%20d?x=1%20%20y' and payload = cast(repeat('x', 1000) as binary)").first()
    assert bytes(by_address.requests[0].payload) == b"GET /c%20d?x=1%20%20y HTTP/1.1\r\nHost: a.b\r\n\r\n"


def test_no_pages(spark, tmp_path):
    web_archive.write_archive(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert web_archive.page_payloads(web_archive.read_records(spark, str(tmp_path / "none"))).count() == 0


def test_archives_of_other_tools(spark, tmp_path):
    def record(kind, name, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Length: {len(block)}", *more]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    http = "Content-Type: application/http"
    made = [record("warcinfo", "i", b"software: x\r\n"), record("request", "q", b"GET / HTTP/1.1\r\n\r\n", http),
            record("response", "r", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00body", http, "WARC-Concurrent-To: <q>"),
            record("metadata", "m", b"fetchTimeMs: 1\r\n", "WARC-Concurrent-To: <q>"), record("metadata", "n", b"alone", "WARC-Concurrent-To: <gone>")]
    broken = gzip.compress(gzip.decompress(record("response", "cut", b"HTTP/1.1 200 OK\r\n\r\n" + b"z" * 90, http))[:-50])
    (tmp_path / "one.warc.gz").write_bytes(b"".join(made))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(made[1:3]) + broken)
    rows = {r.record_id: r for r in web_archive.assemble(web_archive.read_records(spark, str(tmp_path))).collect()}
    assert set(rows) == {"<r>", "<cut>", None}
    assert bytes(rows["<r>"].payload) == b"\xff\x00body" and [m.record_id for m in rows["<r>"].metadata] == ["<m>"]
    assert len(rows["<r>"].requests) == 1 and rows["<r>"].whole
    assert not rows["<cut>"].whole and bytes(rows["<cut>"].payload) == b"z" * 44
    assert bytes(rows[None].metadata[0].payload) == b"alone"
