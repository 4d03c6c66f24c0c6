"""Web archives (WARC 1.1): writing captures, and reading them back as nested rows.

A capture is a transaction of several records: the request, the response (or
a revisit, which refers to an earlier response with the same payload) and
metadata.  The side records name the response through WARC-Concurrent-To;
joining on that puts each capture together again.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, block binary"
)


def base32_sha1(content: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32, as archives write it."""
    digest = F.sha1(content)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), DIGITS32, BASE32)


def _record(kind: Column, record_id: Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    """One record up to its closing blank lines; header fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields]
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        kind,
        F.lit("\r\nWARC-Record-ID: "),
        record_id,
        F.lit("\r\n"),
        *(F.coalesce(line, F.lit("")) for line in lines),
        F.lit("Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
    )


def _record_id(page: Column, part: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), page.cast("string"), F.lit(f":{part}>"))


def page_of(record_id: Column) -> Column:
    """The page number in a record id that ``write_captures`` made."""
    return F.regexp_extract(record_id, "^<urn:capture:(-?[0-9]+):", 1).cast("long")


def write_captures(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "2000-01-01T00:00:00Z",
    least_revisit_bytes: int = 0,
    records_per_file: int = 15_000,
) -> None:
    """Write a request, a response or revisit, and a metadata record for every page.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest id is stored and the others revisit it.  A null html
    is an empty payload; a null url is left out.  Ids must be unique and not
    null.  Files are compressed whole; ``records_per_file`` bounds their size.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    digests = stored(
        pages.select(
            F.col(id_col).alias("id"), base32_sha1(html).alias("digest"), F.octet_length(html).alias("bytes")
        ),
        "payload-digests",
    )
    first = (
        digests.where(F.col("bytes") >= least_revisit_bytes)
        .groupBy("digest", "bytes")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = digests.join(first, ["digest", "bytes"]).where("id != first_id").select("id", "first_id")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html")).join(
        revisits, "id", "left"
    )

    revisit = F.col("first_id").isNotNull()
    response_id = _record_id(F.col("id"), "response")
    url = F.regexp_replace("url", r"\s", "")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    shared = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", url)]
    beside = [*shared, ("WARC-Concurrent-To", response_id)]
    request = _record(
        F.lit("request"),
        _record_id(F.col("id"), "request"),
        [*beside, ("Content-Type", F.lit("application/http;msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")),
    )
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        response_id,
        [
            *shared,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
            ("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id"), "response"))),
            ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
            ("Content-Type", F.lit("application/http;msgtype=response")),
        ],
        F.when(revisit, http).otherwise(F.concat(http, F.col("html"))),
    )
    metadata = _record(
        F.lit("metadata"),
        _record_id(F.col("id"), "metadata"),
        [*beside, ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page: "), F.col("id").cast("string"), F.lit("\r\n")),
    )
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file
    ).text(path)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with lower-case names, and block of every record in a stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no record begins with {line[:40]!r}")
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _row(fields: dict[str, str], block: bytes) -> tuple:
    size = None
    kind = fields.get("warc-type")
    if kind in ("response", "revisit"):
        head, _, body = block.partition(b"\r\n\r\n")
        lengths = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        size = int(lengths[0]) if kind == "revisit" and lengths else len(body)
        block = body
    return (
        fields.get("warc-record-id"),
        kind,
        fields.get("warc-concurrent-to"),
        fields.get("warc-refers-to"),
        fields.get("warc-target-uri"),
        (fields.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
        size,
        block,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder.

    ``block`` is a response's payload without its HTTP header, and the whole
    block of other records.  A file is read by one task.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_buffer())
                rows: list[tuple] = []
                size = 0
                for fields, block in parse_records(gzip.GzipFile(fileobj=raw)):
                    rows.append(_row(fields, block))
                    size += len(block)
                    if size > 8 << 20:
                        yield _as_batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _as_batch(rows, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)


def _as_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string()] * 6 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``request`` and ``metadata`` lists.

    ``response`` also holds revisits.  Side records whose response is missing
    come back with a null ``response``.  Records of other types are left out.
    """
    main = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture"),
        F.struct(
            "record_id", "record_type", "refers_to", "target_uri", "payload_digest", "payload_bytes", "block"
        ).alias("response"),
    )
    side = F.struct("record_id", "block")
    beside = (
        records.where(F.col("record_type").isin("request", "metadata"))
        .groupBy(F.col("concurrent_to").alias("capture"))
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("record_type") == "request", side))).alias("request"),
            F.array_sort(F.collect_list(F.when(F.col("record_type") == "metadata", side))).alias("metadata"),
        )
    )
    return main.join(beside, "capture", "full_outer")
