"""Write pages to WARC archives, and put the transactions of an archive together.

Each page becomes three records: a response (or a revisit of an equal payload
that is stored elsewhere), its request and its metadata. Request and metadata
name the response through ``WARC-Concurrent-To``. Reading joins the records of
a transaction by that name, wherever they lie, and gives one nested row per
capture.

Null html is an empty payload, and a null url an empty one. Payloads are equal
when their bytes are. Among equal payloads of at least 100 bytes, the smallest
``page_id`` is stored and the others revisit it; rows repeated with that same
id are all stored. Null ids come last. A response whose request or metadata is
missing has null there. An empty table gives an archive without records. Other
columns are not stored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.session import materialize, work_dir

REVISIT_BYTES = 100  # smaller payloads are stored again instead of referred to
ARCHIVE_BYTES = 32_000_000  # about the size of one file, which one task reads whole
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 6
INFO = END.join([
    "WARC/1.1", "WARC-Type: warcinfo", "WARC-Date: 2000-01-01T00:00:00Z",
    "WARC-Record-ID: <urn:uuid:00000000-0000-4000-8000-000000000000>",
    "Content-Type: application/warc-fields", "Content-Length: 0", "", ""])

RECORD_SCHEMA = """type string, record_id string, concurrent_to string, target_uri string,
    warc_date string, payload_sha256 string, payload_bytes long, head string, payload binary"""


def lines(*parts) -> Column:
    """Header lines with CRLF ends; parts are (name, value) pairs or plain text."""
    made = [F.concat(F.lit(f"{p[0]}: "), p[1], F.lit(END)) if isinstance(p, tuple)
            else F.lit(p + END) for p in parts]
    return F.concat(*made)


def record(kind: Column, record_id: Column, headers: list, block: Column) -> Column:
    return F.concat(
        lines("WARC/1.1", ("WARC-Type", kind), ("WARC-Record-ID", record_id), *headers,
              ("Content-Length", F.octet_length(block).cast("string"))),
        F.lit(END), block)


def member(text: str) -> bytes:
    """One record, closed and compressed by itself, as archive readers expect it."""
    return gzip.compress((text + END + END).encode(), GZIP_LEVEL, mtime=0)


@F.arrow_udf(T.BinaryType())
def compressed(transactions: pa.Array) -> pa.Array:
    return pa.array([b"".join(map(member, records)) for records in transactions.to_pylist()],
                    pa.binary())


def write_pages(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files below ``path``."""
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "").alias("url"),
        html.alias("html"), F.sha2(html, 256).alias("digest"),
        F.octet_length(html).alias("size"))
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url"))
    equal = materialize(rows.groupBy("digest", "size")
                        .agg(first.alias("first"), F.count("*").alias("pages")), "payloads")
    volume = equal.agg(F.sum("pages"), F.sum(F.col("size") * F.col("pages"))).first()
    per_file = int(ARCHIVE_BYTES * (volume[0] or 0) / max(volume[1] or 0, 1)) + 1

    stored = (equal.where((F.col("size") >= REVISIT_BYTES) & (F.col("pages") > 1))
              .select("digest", F.col("first.page_id").alias("first_id"),
                      F.col("first.url").alias("first_url")))
    ids = {name: F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
           for name in ("request_id", "response_id", "metadata_id")}
    known = rows.join(stored, "digest", "left").withColumns(ids).withColumn(
        "revisit", F.col("first_url").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")))

    place = F.regexp_extract("url", r"^[a-z]+://([^/?#]*)([^#]*)", 1)
    target = F.regexp_extract("url", r"^[a-z]+://([^/?#]*)([^#]*)", 2)
    common = [("WARC-Target-URI", F.col("url")),
              ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    joined = [*common, ("WARC-Concurrent-To", F.col("response_id"))]
    request = F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target),
                       F.lit(" HTTP/1.1" + END), lines(("Host", place)), F.lit(END))
    head = F.concat(lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                          ("Content-Length", F.col("size").cast("string"))), F.lit(END))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))
    again = [*common, digest, ("WARC-Profile", F.lit(PROFILE)),
             ("WARC-Refers-To-Target-URI", F.col("first_url"))]
    response = F.when(F.col("revisit"), record(F.lit("revisit"), F.col("response_id"), again, head)) \
        .otherwise(record(F.lit("response"), F.col("response_id"), [*common, digest],
                          F.concat(head, "html")))
    fields = lines(("page-id", F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    records = F.array(record(F.lit("request"), F.col("request_id"), joined, request), response,
                      record(F.lit("metadata"), F.col("metadata_id"), joined, fields))
    # Spark's text writer puts its separator behind each row, on any store. Here that is a
    # record too, so that every gzip member of the archive is a whole one.
    (known.select(compressed(records).cast("string").alias("value")).write
        .option("lineSep", member(INFO).decode("latin-1")).option("encoding", "ISO-8859-1")
        .option("maxRecordsPerFile", per_file).text(path))


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, each block split into its HTTP head and its payload."""
    at = archive.find(b"WARC/")
    while 0 <= at < len(archive):
        start = archive.index(b"\r\n\r\n", at) + 4
        raw = archive[at:start].decode("utf-8", "replace")
        headers = {k.lower(): v.strip() for k, v in re.findall(r"([^\r\n:]+):([^\r\n]*)", raw)}
        end = start + int(headers["content-length"])
        block, kind = archive[start:end], headers["warc-type"]
        head, payload = b"", block
        if kind in ("request", "response", "revisit"):
            cut = block.find(b"\r\n\r\n") + 4
            head, payload = block[:cut], block[cut:]
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if kind == "revisit":  # the payload lies elsewhere; the headers tell its size and digest
            size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
            digest = headers["warc-payload-digest"].removeprefix("sha256:")
        yield {"type": kind, "record_id": headers["warc-record-id"],
               "concurrent_to": headers.get("warc-concurrent-to"),
               "target_uri": headers.get("warc-target-uri"), "warc_date": headers.get("warc-date"),
               "payload_sha256": digest, "payload_bytes": size,
               "head": head.decode("utf-8", "replace"), "payload": payload}
        at = archive.find(b"WARC/", end)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``. A task holds one archive file at a time."""
    names = ["type", "record_id", "concurrent_to", "target_uri", "warc_date", "payload_sha256",
             "payload_bytes", "head", "payload"]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                # Read as a file: gzip.decompress copies all that follows after every member.
                with gzip.open(io.BytesIO(content.as_py())) as archive:
                    found = parse_records(archive.read())
                yield pa.RecordBatch.from_pylist(list(found), schema)

    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInArrow(parse, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit with its request and metadata."""
    def side(kind: str) -> DataFrame:
        return records.where(F.col("type") == kind).select(
            F.col("concurrent_to").alias("record_id"),
            F.struct("record_id", "head", "payload").alias(kind))

    response = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id", "target_uri", "warc_date", F.struct(
            "type", "payload_sha256", "payload_bytes", "head", "payload").alias("response"))
    return (response.join(side("request"), "record_id", "left")
            .join(side("metadata"), "record_id", "left"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each page was stored."""
    path = f"{work_dir(spark, 'archives')}/warc"
    write_pages(spark.read.parquet(f"{tables}/pages.parquet"), path)
    page_id = F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1)
    # Reading takes each page's size and digest; only the metadata are looked at after that.
    records = read_records(spark, path).withColumn(
        "payload", F.when(F.col("type") == "metadata", F.col("payload")))
    pages = materialize(captures(materialize(records, "records")).select(
        page_id.try_cast("long").alias("page_id"), F.col("response.payload_bytes"),
        F.col("response.payload_sha256").alias("payload_digest"),
        F.col("response.type").alias("record_type")), "captures")
    revisited = materialize(
        pages.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= REVISIT_BYTES))
        .groupBy("payload_digest").agg(F.min("page_id").alias("original")), "responses")
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original"))
    return (pages.join(revisited, "payload_digest", "left")
            .select("page_id", "payload_bytes", "payload_digest", "record_type",
                    refers_to.alias("refers_to")))
