r"""Web archives: writing pages as WARC 1.1, reading them and archives of other versions back.

Archives are written and read as Spark text files, split at the
version line of the records, so they live wherever Spark can write, and a lost
task is simply done again. Payloads are HTTP messages in chunked transfer
framing. A record above a size limit is cut into segments: the first carries
the headers, continuation records the rest. Reading groups these by their
origin, orders them by segment number, verifies the total length and decodes
the framing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CHUNK_CHARS = 16_384
_SEGMENT_CHARS = 65_536
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("record_id string, type string, uri string, refers_to string, digest string, "
           "origin string, segment int, total_length long, block binary")


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a binary column, as WARC headers state it."""
    digits = F.sha1(payload)
    # 40 bits are 10 hexadecimal and 8 base32 digits.
    parts = [F.lpad(F.conv(F.substring(digits, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """One header line; nothing for null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _chunked(payload: Column) -> Column:
    """Chunked transfer framing. Chunks also end inside any text that looks like a boundary."""
    parts = F.flatten(F.transform(F.split(payload, r"(?<=W)(?=ARC/1\.)", -1),
                                  lambda p: F.regexp_extract_all(p, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"),
                                                                 F.lit(0))))
    framed = F.transform(parts, lambda c: F.concat(F.hex(F.octet_length(c)), F.lit("\r\n"), c,
                                                   F.lit("\r\n")))
    return F.concat(F.array_join(framed, ""), F.lit("0\r\n\r\n"))


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = 0,
                  segment_chars: int = _SEGMENT_CHARS, date: str = "2024-05-06T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped archives under ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the largest page_id is written in full and the others as revisits
    of it. Null html is an empty payload; a null url has no target header.
    page_id must not be null. Rows that repeat a page_id each get a record, but
    those cut into segments must have ids of their own, by which segments meet.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        payload_digest(payload.cast("binary")).alias("digest"))
    known = rows.where(F.octet_length("payload") >= least_revisit_bytes).select("page_id", "digest")
    full = known.groupBy("digest").agg(F.max("page_id").alias("full_id"), F.count("*").alias("n"))
    revisits = (known.join(full.where("n > 1").drop("n"), "digest").where("page_id < full_id")
                .select("page_id", "digest", "full_id").distinct())
    rows = rows.join(revisits, ["page_id", "digest"], "left")

    revisit = F.col("full_id").isNotNull()
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n")
    size = F.octet_length("payload").cast("string")
    block = F.when(revisit, F.concat(http, F.lit("Content-Length: "), size, F.lit("\r\n\r\n"))).otherwise(
        F.concat(http, F.lit("Transfer-Encoding: chunked\r\n\r\n"), _chunked(F.col("payload"))))
    segments = F.regexp_extract_all("block", F.lit(f"(?s).{{1,{segment_chars}}}"), F.lit(0))
    rows = (rows.select("page_id", "url", "digest", "full_id", block.alias("block"))
            .select("page_id", "url", "digest", "full_id", F.octet_length("block").alias("total"),
                    segments.alias("segments"))
            .select("*", F.size("segments").alias("n"), F.posexplode("segments").alias("at", "part"))
            .drop("segments"))

    first, page, position = F.col("at") == 0, F.col("page_id"), F.col("at") + 1
    kind = F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    headers = F.concat(
        _header("WARC-Type", kind),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Record-ID", F.when(first, _name(page)).otherwise(_name(page, F.col("at")))),
        _header("WARC-Target-URI", F.when(first, url)),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        _header("WARC-Refers-To", F.when(revisit, _name(F.col("full_id")))),
        _header("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _header("WARC-Segment-Origin-ID", F.when(~first, _name(page))),
        _header("WARC-Segment-Number", F.when(F.col("n") > 1, position.cast("string"))),
        _header("WARC-Segment-Total-Length",
                F.when((F.col("n") > 1) & (position == F.col("n")), F.col("total").cast("string"))),
        _header("Content-Type", F.when(first, F.lit("application/http; msgtype=response"))),
        _header("Content-Length", F.octet_length("part").cast("string")))
    record = F.concat(F.lit("WARC/1.1\r\n"), headers, F.lit("\r\n"), "part")
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path, compression="gzip")


def _name(page_id: Column, segment: Column | None = None) -> Column:
    """A record id: of a page, or of one of its continuation records."""
    tail = [F.lit(":"), segment.cast("string")] if segment is not None else []
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), *tail, F.lit(">"))


def _parse_record(raw: bytes) -> dict[str, object]:
    """One record without its version line: its named headers and its block."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    length = int(headers.get("content-length", -1))
    if length < 0 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"WARC record {headers.get('warc-record-id')}: "
                         f"{len(rest) - 4} bytes where {length} are announced")
    segment, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
    return {"record_id": headers.get("warc-record-id"), "type": headers.get("warc-type"),
            "uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
            "digest": headers.get("warc-payload-digest"), "origin": headers.get("warc-segment-origin-id"),
            "segment": int(segment) if segment else None, "total_length": int(total) if total else None,
            "block": rest[:length]}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "type", "uri", "refers_to", "digest", "origin")]
                       + [("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary())])
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch["value"].slice(i, 500)
            yield pa.RecordBatch.from_pylist([_parse_record(v.as_py()) for v in part], schema=schema)


def decode_http(message: bytes) -> tuple[bytes, int]:
    """The body of an HTTP message without chunked framing, and its announced or actual length."""
    head, _, body = message.partition(b"\r\n\r\n")
    lines = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    if b"chunked" not in lines.get(b"transfer-encoding", b""):
        return body, int(lines.get(b"content-length", len(body)))
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            break
        if body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("chunk without its end")
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    payload = b"".join(parts)
    return payload, len(payload)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decoded = [decode_http(block.as_py()) for block in batch["block"]]
        yield pa.record_batch({**{n: batch[n] for n in ("record_id", "type", "uri", "refers_to", "digest")},
                               "payload": pa.array([p for p, _ in decoded], pa.binary()),
                               "payload_bytes": pa.array([n for _, n in decoded], pa.int64())})


def read_archive(spark: SparkSession, path: str, version: str = "1.1") -> DataFrame:
    """``record_id, type, uri, refers_to, digest, payload, payload_bytes`` of all HTTP records.

    ``version`` is the one that the archives' records state. Records that hold
    no HTTP message, such as descriptions of the crawl, are left out.
    Revisits have an empty payload and the length that their headers state. A
    record cut short, or one whose segments don't add up to the stated total
    length, fails the read. No archives give an empty result.
    """
    # Nothing stands before the first version line of a file. A separator that began with the
    # line ends before it would be missed now and then where a read buffer ends.
    raw = spark.read.option("lineSep", f"WARC/{version}\r\n").text(path).where("value <> ''").select(
        F.col("value").cast("binary").alias("value"),
        F.substring_index("value", "\r\n\r\n", 1).contains("\r\nWARC-Segment-Number:").alias("cut"))
    whole = raw.where("NOT cut").select("value").mapInArrow(_parse, _RECORD)
    parts = raw.where("cut").select("value").mapInArrow(_parse, _RECORD)
    first = F.col("segment") == 1
    joined = (parts.groupBy(F.coalesce("origin", "record_id").alias("record_id"))
              .agg(*[F.max(F.when(first, F.col(n))).alias(n) for n in ("type", "uri", "refers_to", "digest")],
                   F.max("total_length").alias("total_length"),
                   F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"))
              .withColumn("block", F.expr("aggregate(parts, X'', (b, p) -> concat(b, p.block))")))
    complete = F.octet_length("block") == F.col("total_length")
    joined = joined.withColumn("block", F.when(complete, F.col("block")).otherwise(F.raise_error(
        F.concat(F.lit("WARC segments missing of "), F.col("record_id"))).cast("binary")))
    columns = ["record_id", "type", "uri", "refers_to", "digest", "block"]
    http = F.col("type").isin("response", "revisit", "request")
    return whole.select(*columns).union(joined.select(*columns)).where(http).mapInArrow(
        _decode, "record_id string, type string, uri string, refers_to string, digest string, "
                 "payload binary, payload_bytes long")
