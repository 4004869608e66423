"""WARC archives in which repeated payloads are stored once.

Only headers (id, address, digest, size) are shuffled to find the original of
each payload.  Records that repeat an original become revisit records: fresh
headers that name the original, without the payload.  Archives are written by
Spark's text writer, one record a row, so they land in the shared store like
any other table and a lost task is simply written again.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"  # ends the header block, and each record
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, url string, payload_digest string, payload_bytes long, "
           "refers_to string, payload string")


def with_originals(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int) -> DataFrame:
    """``pages`` with ``_digest``, ``_bytes`` and ``_original``, the id that a revisit refers to (else null).

    The original of a payload of at least ``min_bytes`` is the row with the
    smallest id; only larger ids revisit it, and rows without an id.  A payload
    that only occurs without ids has no original.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    hashed = pages.withColumns({"_digest": F.sha2(payload.cast("binary"), 256),
                                "_bytes": F.octet_length(payload).cast("long")})
    headers = hashed.filter(F.col("_bytes") >= min_bytes).select("_digest", F.col(id_col).alias("_id"))
    repeated = headers.groupBy("_digest").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = repeated.filter("_n > 1 and _first is not null").select("_digest", "_first")
    joined = hashed.join(repeated, "_digest", "left")
    revisits = F.col("_first").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("_first"))
    return joined.withColumn("_original", F.when(revisits, F.col("_first"))).drop("_first")


def _record(id_col: str, url_col: str, payload_col: str, date: str) -> Column:
    """One WARC record as text, without the line ends that close it."""
    revisit = F.col("_original").isNotNull()
    url = F.regexp_replace(F.col(url_col).cast("string"), r"[\x00-\x20\x7F]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("_bytes"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.coalesce(F.col(payload_col).cast("string"), F.lit(""))))

    def uri(identity: str) -> Column:
        return F.concat(F.lit("<urn:record:"), F.coalesce(F.col(identity).cast("string"), F.lit("")), F.lit(">"))

    head = F.concat_ws(  # leaves out the fields that are null
        "\r\n", F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), uri(id_col)),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("_digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri("_original"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    return F.concat(head, F.lit(END), block)


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = 100, file_bytes: int = 16 << 20) -> str:
    """Write every row of ``pages`` as a WARC record under the new folder ``path``.

    ``date`` stamps the fresh headers, as 2025-01-31T00:00:00Z.  Ids are
    numbers or text without line ends.  Null payloads are empty, records
    without an address have no target field, other columns are ignored.  Files
    hold about ``file_bytes`` of payload, more if a single page is longer.
    """
    pages = pages.select(id_col, url_col, payload_col)
    sizes = pages.agg(F.count(F.lit(1)), F.sum(F.octet_length(payload_col))).first()
    per_file = max(1, int(file_bytes * sizes[0] / max(sizes[1] or 0, 1)))
    records = with_originals(pages, id_col, payload_col, min_bytes).select(
        _record(id_col, url_col, payload_col, date).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", END).option("maxRecordsPerFile", min(per_file, 1_000_000)).text(path)
    return path


def _parse(data: bytes) -> Iterator[tuple]:
    """The records of one archive, found by their stated lengths."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(re.findall(rb"^([\w-]+): (.*?)\r$", data[at:body - 2], re.M))
        end = body + int(fields[b"Content-Length"])
        payload = data.index(b"\r\n\r\n", body) + 4
        length = int(re.search(rb"Content-Length: (\d+)", data[body:payload])[1])
        kind, digest = fields[b"WARC-Type"].decode(), fields[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
        content = data[payload:end] if kind == "response" else None
        if content is not None and (len(content) != length or hashlib.sha256(content).hexdigest() != digest):
            raise ValueError(f"damaged record {fields[b'WARC-Record-ID']!r}")
        named = [fields.get(name, b"").decode()[len("<urn:record:"):-1] or None
                 for name in (b"WARC-Record-ID", b"WARC-Refers-To")]
        url = fields.get(b"WARC-Target-URI")
        yield named[0], kind, url and url.decode(), digest, length, named[1], content and content.decode()
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``: ids as text, and for revisits the digest and size of the full payload.

    Payloads are checked against their digests; those of revisits are null, and
    so are empty ones.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def zipped(data: pa.BinaryScalar) -> bool:
        return data.as_buffer()[:2].to_pybytes() == b"\x1f\x8b"

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                records = list(_parse(gzip.decompress(data.as_py()) if zipped(data) else data.as_py()))
                if records:
                    columns = [pa.array(column, type) for column, type in zip(
                        zip(*records), [pa.string()] * 4 + [pa.int64()] + [pa.string()] * 2)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, RECORDS)
