"""Writing web captures to WARC archives and assembling them again.

A capture is three records: the request, the response (or a revisit, if an
earlier capture already stored the same payload) and metadata. The request and
the metadata name the response in ``WARC-Concurrent-To``; reading joins the
three on it, wherever in the archives they are.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Smaller payloads are always stored: a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
MARK = b"WARC/1."        # what every record begins with
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes long, payload binary")


def _record(kind: str | Column, record_id: Column, headers: dict[str, Column], content_type: str, block: Column) -> Column:
    """Text of one record without its last line feed; headers without a value are left out."""
    lines = [F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
             *[F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()],
             F.lit(f"Content-Type: {content_type}"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_captures(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", records_per_file: int = 30_000) -> None:
    """Write three records per page to gzipped archives in a new folder.

    The payload is the html in UTF-8 (null: empty). Among pages with equal
    payloads of LEAST_REVISIT_BYTES or more, the one with the smallest id is
    the response and the others are revisits that refer to it. ``date`` is the
    time of capture (ISO 8601). A page without a url gets no target URI. Page
    ids should be unique and not null: rows that repeat an id are assembled
    into one capture, and rows with a null id are not written.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                        F.regexp_replace(url_col, "[\r\n]", "%0A").alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html")).where("id is not null")
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    repeated = (rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("order").cast("string").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(repeated, "digest", "left")

    name = lambda kind, page: F.concat(F.lit(f"urn:capture:{kind}:"), page)
    linked = lambda page: F.concat(F.lit("<"), name("response", page), F.lit(">"))
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    size = F.octet_length("html").cast("string")
    uri, when = F.col("url"), F.lit(date)
    get = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size,
                      F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    digest = F.concat(F.lit("sha256:"), F.col("digest"))
    records = F.array(
        _record("request", name("request", F.col("id")),
                {"WARC-Date": when, "WARC-Target-URI": uri, "WARC-Concurrent-To": linked(F.col("id"))},
                "application/http;msgtype=request", get),
        _record(F.when(revisit, "revisit").otherwise("response"), name("response", F.col("id")),
                {"WARC-Date": when, "WARC-Target-URI": uri, "WARC-Payload-Digest": digest,
                 "WARC-Refers-To": F.when(revisit, linked(F.col("first")))},
                "application/http;msgtype=response", answer),
        _record("metadata", name("metadata", F.col("id")),
                {"WARC-Date": when, "WARC-Concurrent-To": linked(F.col("id"))},
                "application/warc-fields", F.concat(F.lit("page: "), F.col("id"), F.lit("\r\n"))))
    # The text writer ends each value with the line feed that ends the record.
    (rows.select(F.explode(records).alias("value")).write.option("compression", "gzip").option("lineSep", "\n")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream: io.BufferedIOBase, with_payload: bool) -> Iterator[dict]:
    """The records of one archive, in order, one in memory at a time."""
    while (version := stream.readline()):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        own = _headers(stream)
        length = int(own.get("content-length", 0))
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends inside a record")
        kind, size = own.get("warc-type"), None
        digest = own.get("warc-payload-digest", "").removeprefix("sha256:") or None
        if "application/http" in own.get("content-type", ""):
            http = io.BytesIO(block)
            http.readline()
            declared = _headers(http).get("content-length")
            block = block[http.tell():]
            if kind == "revisit":
                size = int(declared) if declared else None
            else:
                size, digest = len(block), hashlib.sha256(block).hexdigest()
        strip = lambda key: own[key].strip("<>") if key in own else None
        yield {"record_id": strip("warc-record-id"), "type": kind, "concurrent_to": strip("warc-concurrent-to"),
               "refers_to": strip("warc-refers-to"), "target_uri": own.get("warc-target-uri"),
               "payload_digest": digest, "payload_bytes": size, "payload": block if with_payload else None}


SCHEMA = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                    for n, t in (c.split() for c in RECORD.split(", "))])


def _in_batches(records: Iterator[dict], batch_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for record in records:
        held.append(record)
        size += 500 + len(record["payload"] or b"")
        if size >= batch_bytes:
            yield pa.RecordBatch.from_pylist(held, SCHEMA)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, SCHEMA)


def _parse_archives(with_payload: bool):
    """Records of archives that arrive whole."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for content in batch.column(0):
                yield from read_records(io.BytesIO(content.as_buffer()), with_payload)
    return lambda batches: _in_batches(records(batches))


def _parse_pieces(with_payload: bool):
    """Records of archives that arrive in order, cut wherever MARK stands: before each record, and maybe inside one."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        archive, held, size, needed = None, [], 0, None
        for batch in batches:
            for path, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
                piece = piece.as_py()
                if path != archive:
                    if held:
                        raise ValueError(f"{archive} ends inside a record")
                    if piece.strip():
                        raise ValueError(f"{path} does not begin with a WARC record")
                    archive = path
                    continue
                held += [MARK, piece]
                size += len(MARK) + len(piece)
                if needed is None:
                    head, end, _ = b"".join(held).partition(b"\r\n\r\n")
                    if not end:
                        continue
                    length = re.search(rb"(?i)\ncontent-length:\s*(\d+)", head)
                    needed = len(head) + len(end) + int(length[1] if length else 0)
                if size >= needed:
                    yield from read_records(io.BytesIO(b"".join(held)), with_payload)
                    held, size, needed = [], 0, None
        if held:
            raise ValueError(f"{archive} ends inside a record")
    return lambda batches: _in_batches(records(batches))


def read_captures(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One nested row per capture in the archives of a folder, plain or gzipped.

    ``response``, ``request`` and ``metadata`` are records (see RECORD);
    ``response`` may be of type ``revisit``, whose ``payload_digest`` and
    ``payload_bytes`` are those of the payload that it refers to. A record
    that a capture lacks is null. Of several records in one role the one with
    the smallest record id stays. Without ``with_payload`` the payloads are
    measured and hashed but not returned.

    Gzipped archives (``*.gz``) may have any size: they are unpacked as a
    stream, and a task holds a few records at a time. Plain ones are read
    whole, up to 2 GB each.
    """
    packed = (spark.read.option("pathGlobFilter", "*.gz").option("lineSep", MARK.decode()).text(path)
              .select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(_parse_pieces(with_payload), RECORD))
    plain = (spark.read.format("binaryFile").option("pathGlobFilter", "*[!z]").load(path).select("content")
             .mapInArrow(_parse_archives(with_payload), RECORD))
    records = packed.unionByName(plain)
    # A response carries no link of its own: the others of its capture name it.
    capture = F.coalesce("concurrent_to", "record_id").alias("capture_id")
    is_response = F.col("type").isin("response", "revisit")
    whole = F.struct(*records.columns)
    role = lambda found: F.min(F.when(found, whole))
    return (records.where(is_response | F.col("type").isin("request", "metadata"))
            .groupBy(capture).agg(role(is_response).alias("response"),
                                  role(F.col("type") == "request").alias("request"),
                                  role(F.col("type") == "metadata").alias("metadata")))
