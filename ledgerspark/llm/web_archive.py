"""Web captures as WARC archives, written and read by Spark, and put together again.

A capture is written as three records: the request, the response (or a revisit,
if an equal payload is stored already) and metadata. Request and metadata name
the response in WARC-Concurrent-To; reading joins the records through it and
gives one nested row per capture. Archives are plain WARC 1.1 text in gzip
files, so Spark's own writer and reader handle them on any storage, record by
record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources import storage

MIN_REVISIT_BYTES = 100
RECORD_END = "\r\n\r\n"
# Records are told apart at this text; a payload that holds it is put together again by its length.
RECORD_START = "\nWARC/1."
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
READ_SCHEMA = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
    "head string, payload binary, payload_bytes long, payload_digest string"
)


def write_archives(pages: DataFrame, path: str, captured_at: str) -> None:
    """Write a request, a response or revisit, and a metadata record for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not read.
    Of equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the
    smallest ``page_id`` is stored and the others revisit it. A null ``html``
    is an empty payload, a null ``url`` an empty address.
    """
    html = F.coalesce("html", F.lit(""))
    payloads = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.octet_length(html).alias("n"))
    payloads = payloads.withColumn("digest", F.sha2("html", 256))
    stored = payloads.where(F.col("n") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("stored_as"), F.count("*").alias("copies"))
    known = payloads.join(stored.where("copies > 1").drop("copies"), "digest", "left")

    again = F.coalesce(F.col("stored_as") != F.col("page_id"), F.lit(False))
    response = _capture_id("page_id", "response")
    uri = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    date = F.lit(captured_at)
    digest = F.concat(F.lit("sha256:"), "digest")
    path_part = F.regexp_replace(uri, r"^[a-zA-Z]+://[^/?#]*|#.*$", "")
    get = F.concat(F.lit("GET "), F.when(path_part.startswith("/"), path_part).otherwise(F.concat(F.lit("/"), path_part)), F.lit(" HTTP/1.1\r\nHost: "))
    get = F.concat(get, F.regexp_extract(uri, r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit("\r\n\r\n"))
    records = [
        _record("request", _capture_id("page_id", "request"), date, uri, "application/http;msgtype=request", get, concurrent_to=response),
        F.when(
            again,
            _record("revisit", response, date, uri, "application/http;msgtype=response", F.lit(HTTP_HEAD), refers_to=_capture_id("stored_as", "response"), digest=digest),
        ).otherwise(
            _record("response", response, date, uri, "application/http;msgtype=response", F.concat(F.lit(HTTP_HEAD), "html"), digest=digest)
        ),
        _record("metadata", _capture_id("page_id", "metadata"), date, uri, "application/warc-fields", F.concat(F.lit("payload-bytes: "), F.col("n"), F.lit("\r\n")), concurrent_to=response),
    ]
    lines = known.select(F.explode(F.array(*records)).alias("value"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _capture_id(page_id: str, part: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(page_id).cast("string"), F.lit("none")), F.lit(f":{part}>"))


def _record(kind: str, record_id: Column, date: Column, uri: Column, content: str, block: Column, **links: Column) -> Column:
    names = {"concurrent_to": "WARC-Concurrent-To", "refers_to": "WARC-Refers-To", "digest": "WARC-Payload-Digest"}
    fields = {"WARC-Type": F.lit(kind), "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": uri}
    fields |= {names[k]: v for k, v in links.items()} | {"Content-Type": F.lit(content), "Content-Length": F.octet_length(block)}
    lines = [part for name, value in fields.items() for part in (F.lit(f"{name}: "), value, F.lit("\r\n"))]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), block)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``.

    ``head`` is the HTTP head of a request or response or the whole block of
    other records; ``payload`` is what follows the HTTP head. Length and SHA-256
    are those of the payload as read, or the digest that a revisit declares.
    With ``payloads`` off the payload itself is left out. An archive that ends
    within a record raises an error.
    """
    pieces = spark.read.option("lineSep", RECORD_START).text(path)
    pieces = pieces.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, open_record = None, b""
        for batch in batches:
            rows = []
            for name, value in zip(batch.column("file").to_pylist(), batch.column("value")):
                if open_record and name != file:
                    raise ValueError(f"{file} ends within a record")
                part = value.as_py()
                if name != file:
                    part = part.removeprefix(b"WARC/1.")
                file = name
                open_record = open_record + RECORD_START.encode() + part if open_record else part
                record = _parse(open_record, payloads)
                if record:
                    rows.append(record)
                    open_record = b""
            yield pa.RecordBatch.from_pylist(rows, schema)
        if open_record:
            raise ValueError(f"{file} ends within a record")

    text, number = pa.string(), pa.int64()
    schema = pa.schema(
        [(n, text) for n in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "head")]
        + [("payload", pa.binary()), ("payload_bytes", number), ("payload_digest", text)]
    )
    return pieces.mapInArrow(parsed, READ_SCHEMA)


def _parse(raw: bytes, payloads: bool) -> dict | None:
    """The record, or None if its block is not complete."""
    top, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in top.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    length = int(fields.get("Content-Length", 0))
    if len(block) < length:
        return None
    block = block[:length]
    http = fields.get("Content-Type", "").startswith("application/http")
    head, _, payload = block.partition(b"\r\n\r\n") if http else (block, b"", b"")
    revisit = fields.get("WARC-Type") == "revisit"
    return {
        "record_id": fields.get("WARC-Record-ID"),
        "type": fields.get("WARC-Type"),
        "concurrent_to": fields.get("WARC-Concurrent-To"),
        "refers_to": fields.get("WARC-Refers-To"),
        "target_uri": fields.get("WARC-Target-URI"),
        "head": head.decode("utf-8", "replace"),
        "payload": payload if payloads else None,
        "payload_bytes": None if revisit else len(payload),
        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
    }


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested ``response``, ``request`` and ``metadata`` records.

    A record belongs to the capture that it names in ``concurrent_to``, and a
    response or revisit to its own. A part that is missing is null, a record
    that repeats with the same id counts once.
    """
    parts = {"response": ("response", "revisit"), "request": ("request",), "metadata": ("metadata",)}
    nested = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    tables = [
        records.where(F.col("type").isin(*types))
        .select((F.col("record_id") if name == "response" else F.col("concurrent_to")).alias("capture_id"), nested.alias(name))
        .groupBy("capture_id")
        .agg(F.first(name).alias(name))
        for name, types in parts.items()
    ]
    response, request, metadata = tables
    return response.join(request, "capture_id", "full").join(metadata, "capture_id", "full")


def archived_payloads(pages: DataFrame, captured_at: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Writes the pages to archives, reads them back and reports each capture's payload and record type.

    ``page_id`` is expected to be unique and not null; rows that repeat it are
    one capture. ``refers_to`` is the page whose stored payload a revisit names.
    """
    spark = pages.sparkSession
    path = storage.new_run_dir(spark, "archives")
    write_archives(pages, path, captured_at)
    captures = assemble_captures(read_archives(spark, path, payloads=False).drop("payload"))

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:capture:(-?\d+):", 1).try_cast("long")

    counted = F.regexp_extract("metadata.head", r"payload-bytes: (\d+)", 1).try_cast("long")
    return captures.where("response IS NOT NULL").select(
        page("capture_id").alias("page_id"),
        F.coalesce("response.payload_bytes", counted).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        page("response.refers_to").alias("refers_to"),
        F.col("response.target_uri").alias("target_uri"),
    )
