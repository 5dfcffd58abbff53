"""Web pages in WARC archives: writing with revisit records, and reassembly on reading.

A page becomes a ``response`` record holding a chunked HTTP response. Where that is
longer than a segment, ``continuation`` records carry on. A page whose payload was
stored before becomes a ``revisit`` that names the earlier record. The reader groups
segments by the record they began in, orders them by number, compares their total
length with the stated one, undoes the chunks and checks the payload's digest.
"""

from __future__ import annotations

import gzip
import re
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.session import work_dir
from starflux.sources.tables import read_table

END = b"\r\n\r\n"
CHUNK = 4096
PAGE_TYPES = ("response", "revisit", "continuation")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunks."""
    parts = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of an HTTP body in chunks; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part, at = body[line + 2:line + 2 + size], line + 4 + size
        if len(part) < size or body[at - 2:at] != b"\r\n":
            raise ValueError("an HTTP chunk is cut off")
        parts.append(part)


def _record(kind: str, name: str, block: bytes, **fields: object) -> bytes:
    named = {"WARC-Type": kind, "WARC-Record-ID": name, **{k.replace("_", "-"): v for k, v in fields.items()},
             "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in named.items() if v is not None).encode() + END + block


def page_records(page: int, url: str | None, payload: bytes, first: int | None, date: str, segment: int) -> list[bytes]:
    """The records of one page; ``first`` is an earlier page with the same payload."""
    name = f"<urn:page:{page}>"
    common = {"WARC_Date": date, "WARC_Target_URI": quote(url, safe=":/?&=#%+,;@") if url else None,
              "WARC_Payload_Digest": f"sha256:{sha256(payload).hexdigest()}",
              "Content_Type": "application/http;msgtype=response"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        head = status + b"Content-Length: %d" % len(payload) + END
        return [_record("revisit", name, head, WARC_Refers_To=f"<urn:page:{first}>", WARC_Profile=REVISIT, **common)]
    block = status + b"Transfer-Encoding: chunked" + END + chunked(payload)
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    if len(parts) == 1:
        return [_record("response", name, block, **common)]
    records = [_record("response", name, parts[0], WARC_Segment_Number=1, **common)]
    for number, part in enumerate(parts[1:], 2):
        records.append(_record("continuation", f"<urn:page:{page}:{number}>", part, WARC_Date=date,
                               WARC_Segment_Number=number, WARC_Segment_Origin_ID=name,
                               WARC_Segment_Total_Length=len(block) if number == len(parts) else None))
    return records


def _write_records(date: str, segment: int):
    def work(batches):
        for batch in batches:
            for page, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                records = page_records(page, url, html.encode(), first, date, segment)
                yield pa.record_batch([pa.array(records, pa.binary())], ["value"])
    return work


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", segment: int = 8192,
                   records_per_file: int = 5000, least_revisit: int = 100) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as compressed WARC files under ``path``.

    Of pages with equal payloads of ``least_revisit`` bytes or more, the one with
    the smallest id keeps the payload. A null ``html`` is an empty payload; rows
    without an id are left out. Record size and count bound the size of a file.
    """
    rows = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    held = (rows.where(F.octet_length("html") >= least_revisit).groupBy("digest")
            .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last"))
    dealt = rows.join(held, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("first"))
    (dealt.mapInArrow(_write_records(date, segment), "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _parse(batches):
    for batch in batches:
        for content in batch.column(0):
            data, at, rows = gzip.decompress(content.as_py()), 0, []
            while at < len(data):
                end = data.index(END, at)
                version, *lines = data[at:end].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"no WARC record begins at byte {at}")
                fields = dict(line.split(": ", 1) for line in lines)
                at = end + len(END) + int(fields["Content-Length"])
                if fields["WARC-Type"] not in PAGE_TYPES:
                    at += len(END)
                    continue
                rows.append({
                    "record": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
                    "number": int(fields.get("WARC-Segment-Number", 1)), "block": data[end + len(END):at],
                    "total": int(fields["WARC-Segment-Total-Length"]) if "WARC-Segment-Total-Length" in fields else None,
                    "kind": None if fields["WARC-Type"] == "continuation" else fields["WARC-Type"],
                    "url": unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
                    "refers_to": fields.get("WARC-Refers-To"), "digest": fields.get("WARC-Payload-Digest")})
                at += len(END)
            yield pa.RecordBatch.from_pylist(rows, _PARSED)


_PARSED = pa.schema([("record", pa.string()), ("number", pa.int32()), ("block", pa.binary()), ("total", pa.int64()),
                     ("kind", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("digest", pa.string())])


def _page(name: str | None) -> int | None:
    own = re.fullmatch("<urn:page:(-?[0-9]+)>", name or "")
    return int(own[1]) if own else None


def _assemble(batches):
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            parts = sorted(r["segments"], key=lambda s: s["number"])
            block = b"".join(p["block"] for p in parts)
            whole = r["total"] is not None or len(parts) == 1
            if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or not whole or r["total"] not in (
                    None, len(block)):
                raise ValueError(f"segments of {r['record']} are missing or cut off")
            head, body = block.split(END, 1)
            stated = (r["digest"] or "").removeprefix("sha256:") if (r["digest"] or "").startswith("sha256:") else None
            fields = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
            if r["kind"] == "revisit":
                payload, digest = None, stated
                size = int(fields[b"content-length"]) if b"content-length" in fields else None
            else:
                payload = unchunked(body) if b"chunked" in fields.get(b"transfer-encoding", b"") else body
                size, digest = len(payload), sha256(payload).hexdigest()
                if stated not in (None, digest):
                    raise ValueError(f"the payload of {r['record']} doesn't match its digest")
            rows.append({"page_id": _page(r["record"]), "url": r["url"], "record_type": r["kind"], "payload": payload,
                         "payload_bytes": size, "payload_digest": digest, "refers_to": _page(r["refers_to"]),
                         "record_id": r["record"]})
        yield pa.RecordBatch.from_pylist(rows, _PAGES)


_PAGES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("refers_to", pa.int64()), ("record_id", pa.string())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages back from the WARC files under ``path``.

    Returns ``page_id, url, record_type, payload, payload_bytes, payload_digest,
    refers_to, record_id``. Archives of other writers are read too, also with one gzip member per record;
    their records have no page id, and records that hold no page are skipped. A revisit has no payload of its own, but the size and digest of the
    one it refers to. A page written twice comes back once. A missing segment, a
    wrong length or digest raises an error.
    """
    parsed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
              .mapInArrow(_parse, "record string, number int, block binary, total long, kind string, url string, "
                                  "refers_to string, digest string"))
    records = parsed.groupBy("record").agg(
        F.collect_set(F.struct("number", "block")).alias("segments"),
        *(F.max(c).alias(c) for c in ("total", "kind", "url", "refers_to", "digest")))
    return records.mapInArrow(_assemble, "page_id long, url string, record_type string, payload binary, "
                                         "payload_bytes long, payload_digest string, refers_to long, record_id string")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a new folder under the shared checkpoint folder, and read them back."""
    path = work_dir(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
