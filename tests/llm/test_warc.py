"""Pages come back from their archives exactly, and damaged archives are noticed."""

from __future__ import annotations

import gzip
import random
from hashlib import sha256

import pytest

from starflux.llm.warc import chunked, read_archives, unchunked, write_archives


def test_chunks_round_trip():
    for size in (0, 1, 4095, 4096, 4097, 20000):
        payload = random.Random(size).randbytes(size)
        assert unchunked(chunked(payload)) == payload
    assert unchunked(b"3;x=1\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_pages_round_trip(spark, tmp_path):
    rng = random.Random(1)
    html = {i: "".join(rng.choices("é<p>\r\n\U0001f600 WARC/1.1", k=rng.choice([0, 20, 99, 100, 3000, 30000])))
            for i in range(60)}
    html |= {60: None, 61: "", 62: "WARC/1.1\r\n\r\n" * 30, -3: "x" * 99, 64: "x" * 99}
    for copy in range(100, 130):
        html[copy] = html[rng.randrange(60)]
    rows = [(i, rng.choice([None, "http://a.example/é b\r\nX: 1?q=%20"]), h, "clash") for i, h in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archives(pages.repartition(4), str(tmp_path / "a"), segment=700, records_per_file=40)
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert got.keys() == html.keys()
    first: dict[bytes, int] = {}
    for i in sorted(html):
        raw = (html[i] or "").encode()
        earlier = first.setdefault(raw, i) if len(raw) >= 100 else i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), sha256(raw).hexdigest())
        assert got[i].record_type == ("response" if earlier == i else "revisit")
        assert got[i].refers_to == (None if earlier == i else earlier)
        assert got[i].payload is None if earlier != i else bytes(got[i].payload) == raw


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    page = (1, "u", "long " * 999)
    pages = spark.createDataFrame([page, page], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "twice"), segment=100)
    assert [r.payload_bytes for r in read_archives(spark, str(tmp_path / "twice")).collect()] == [4995]
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    """A made-up archive with one gzip member per record, foreign ids and digests, and records that hold no page."""
    def record(kind, name, block, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", *fields, f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    parts = [record("warcinfo", "0", b"software: made up\r\n")]
    parts += [record("response", str(i), answer + b"page %d" % i, "WARC-Payload-Digest: sha1:ABC") for i in range(1, 6)]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(parts))
    found = {r.record_id: (r.page_id, bytes(r.payload)) for r in read_archives(spark, str(tmp_path)).collect()}
    assert found == {f"<urn:uuid:{i}>": (None, b"page %d" % i) for i in range(1, 6)}
