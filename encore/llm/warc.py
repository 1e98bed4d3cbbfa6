"""Web archives (WARC 1.1) with segmented records.

Pages are written as HTTP responses in chunked framing.  A block longer than a
segment continues in further records; a page whose payload is already in the
archive becomes a revisit record.  Reading puts segments back in order, checks
their total length and undoes the framing.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.rows import KEY, stored, with_row_key

SEGMENT = 1 << 15
CHUNK = 1 << 13
END_OF_RECORD = "\r\n\r\n"
#: Bytes of a compressed archive unpacked at a time.
READ = 1 << 16
_RECORD = ("record_id string, record_type string, refers_to string, digest string, origin_id string, "
           "segment int, total_length bigint, block binary")
_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                     ("origin_id", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary())])


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(payload[i:i + CHUNK]), payload[i:i + CHUNK]) for i in range(0, len(payload), CHUNK)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """Undo chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[line + 2:line + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk is cut short")
        at = line + 4 + size


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records: list[bytes] = []
        for page, url, payload, first in zip(*(batch.column(c).to_pylist() for c in ("record", "url", "payload", "first"))):
            revisit = first is not None and first != page
            fields = {
                "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{page}>",
                "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
                "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response"}
            if revisit:
                fields |= {"WARC-Refers-To": f"<{first}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                records.append(_record(fields, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)))
                continue
            block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
            if len(block) <= SEGMENT:
                records.append(_record(fields, block))
                continue
            records.append(_record(fields | {"WARC-Segment-Number": 1}, block[:SEGMENT]))
            for n, start in enumerate(range(SEGMENT, len(block), SEGMENT), 2):
                records.append(_record({
                    "WARC-Type": "continuation", "WARC-Record-ID": f"<{page}:{n}>", "WARC-Date": "1970-01-01T00:00:00Z",
                    "WARC-Segment-Origin-ID": f"<{page}>", "WARC-Segment-Number": n,
                    "WARC-Segment-Total-Length": len(block) if start + SEGMENT >= len(block) else None}, block[start:start + SEGMENT]))
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = 0,
                  id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write one WARC record per page (more if segmented) to gzipped archives in ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the largest ID (NULL smallest, then the first stored row) is a
    response and the others are revisits of it.  NULL payloads and URLs count
    as empty.  Record IDs are ``urn:x-page:`` and the page's ID and place.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    record = F.concat_ws(":", F.lit("urn:x-page"), F.coalesce(F.col(id_column).cast("string"), F.lit("")), *(F.hex(k) for k in KEY))
    pages = with_row_key(pages).select(
        F.col(id_column).cast("bigint").alias("page_id"), *KEY, record.alias("record"),
        F.coalesce(F.col(url_column), F.lit("")).alias("url"), payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    best = F.max_by("record", F.struct(F.col("page_id"), -F.col(KEY[0]), -F.col(KEY[1])))
    repeated = stored(pages.where(F.length("payload") >= least_revisit_bytes).groupBy("sha1")
                      .agg(best.alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    (pages.join(repeated, "sha1", "left").select("record", "url", "payload", F.when(F.length("payload") >= least_revisit_bytes, F.col("first")).alias("first"))
     .mapInArrow(_write_records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(path))


def _unpacked(content: memoryview) -> Iterator[bytes]:
    """A file's bytes, some at a time; gzip members are unpacked."""
    if bytes(content[:2]) != b"\x1f\x8b":
        yield from (bytes(content[i:i + READ]) for i in range(0, len(content), READ))
        return
    member, at, rest = zlib.decompressobj(31), 0, b""
    while at < len(content) or rest:
        data, at = (rest, at) if rest else (bytes(content[at:at + READ]), at + READ)
        yield member.decompress(data)
        rest = member.unused_data
        if member.eof:
            member = zlib.decompressobj(31)


def parse_records(content: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive."""
    source, held = _unpacked(content), bytearray()

    def fill(enough) -> bool:
        while not enough():
            more = next(source, None)
            if more is None:
                return False
            held.extend(more)
        return True

    while True:
        fill(lambda: held.lstrip(b"\r\n"))
        del held[:len(held) - len(held.lstrip(b"\r\n"))]
        if not held:
            return
        if not fill(lambda: b"\r\n\r\n" in held):
            raise ValueError("a record's header is cut short")
        end = held.index(b"\r\n\r\n")
        lines = held[:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError("not a WARC record")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        size = int(fields["content-length"])
        if not fill(lambda: len(held) >= end + 4 + size):
            raise ValueError("a record's block is cut short")
        yield fields, bytes(held[end + 4:end + 4 + size])
        del held[:end + 4 + size]


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)

    rows, held = [], 0
    for batch in batches:
        for content in batch.column("content"):
            for fields, block in parse_records(memoryview(content.as_buffer())):
                bare = {k: fields.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to", "warc-segment-origin-id")}
                total = fields.get("warc-segment-total-length")
                rows.append((bare["warc-record-id"], fields["warc-type"], bare["warc-refers-to"],
                             fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, bare["warc-segment-origin-id"],
                             int(fields.get("warc-segment-number", 0)), int(total) if total else None, block))
                held += len(block)
                if held > 1 << 23:
                    yield batch_of(rows)
                    rows, held = [], 0
    if rows:
        yield batch_of(rows)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length, digest and bytes of each block's payload."""
    for batch in batches:
        sizes, digests, payloads = [], [], []
        for kind, digest, block in zip(batch.column("record_type").to_pylist(), batch.column("digest").to_pylist(), batch.column("block")):
            head, _, body = block.as_py().partition(b"\r\n\r\n")
            fields = {n.strip().lower(): v.strip().lower() for n, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
            if kind == "revisit":
                payloads.append(None)
                sizes.append(int(fields[b"content-length"]))
                digests.append(digest)
                continue
            payloads.append(unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body)
            sizes.append(len(payloads[-1]))
            digests.append(payload_digest(payloads[-1]))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("record_id", "record_type", "refers_to")), pa.array(sizes, pa.int64()),
             pa.array(digests, pa.string()), pa.array(payloads, pa.binary())],
            ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of all archives in ``path``, one row each.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (base-32 SHA-1) and ``payload`` (NULL for revisits).
    Segments are joined by their origin's ID in order of their number; missing
    segments or a wrong total length are an error.  One task reads an archive,
    which may hold up to 2 GB; only segmented records are shuffled.
    """
    records = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
               .mapInArrow(_read_records, _RECORD).where("record_type in ('response', 'revisit', 'continuation')"))
    whole = records.where("segment = 0").select("record_id", "record_type", "refers_to", "digest", "block")
    part = F.struct("segment", "block")
    origin = F.col("segment") == 1
    joined = (records.where("segment > 0").groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
              .agg(F.max(F.when(origin, F.col("record_type"))).alias("record_type"), F.max(F.when(origin, F.col("refers_to"))).alias("refers_to"),
                   F.max(F.when(origin, F.col("digest"))).alias("digest"), F.max("total_length").alias("total"),
                   F.sort_array(F.collect_list(part)).alias("parts")))
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")  # the same bytes, in one pass
    joined = joined.withColumn("block", block).select("record_id", "record_type", "refers_to", "digest", F.when(
        F.length("block") == F.col("total"), F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments missing of "), "record_id"))).alias("block"))
    return whole.unionByName(joined).mapInArrow(
        _payloads, "record_id string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary")


def page_of(record_id: Column | str) -> Column:
    """The page ID in a record ID of :func:`write_archive`; NULL if the page has none."""
    return F.nullif(F.split(record_id, ":")[2], F.lit("")).cast("bigint")
