"""Deduplicated WARC archives: repeated payloads become revisit records.

Only headers are shuffled by payload digest, to find the one response that the others
revisit.  Payloads of revisits are never moved or written.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.sources.sinks import materialize
from staytrace.sources.workspace import checkpoint_root

_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"
RECORDS_PER_ARCHIVE = 20_000


def base32_sha1(text: Column) -> Column:
    """The upper-case base32 SHA-1 of a text's UTF-8 bytes, 20 bits of it at a time."""
    digits = F.sha1(F.encode(text, "UTF-8"))
    return F.concat(*[
        F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
                    F.shiftright(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 10).cast("int"), shift).bitwiseAND(31) + 1,
                    F.lit(1))
        for i in range(8) for shift in (15, 10, 5, 0)])


def record_headers(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Each page's record type and, for a revisit, the page whose response it repeats.

    ``pages`` has ``page_id, payload_bytes, payload_digest``.  Of equal payloads of at least
    ``least_bytes``, the largest page id is the response; a page without an id is last.
    Rows that repeat the response's id are responses too.
    """
    salted = pages.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(16)))
    originals = salted.groupBy("payload_digest", "payload_bytes").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    repeated = originals.where("n > 1").drop("n").withColumn("part", F.explode(F.expr("sequence(0L, 15L)")))
    revisit = (F.col("payload_bytes") >= least_bytes) & F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return (salted.join(repeated, ["payload_digest", "payload_bytes", "part"], "left").drop("part")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("original"))).drop("original"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one WARC record per row of ``page_id, url, html`` to gzip archives in ``path``.

    A null html is an empty payload; a null url is ``about:blank``, and white space in a url
    is percent-encoded.  Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    # Read several times below, so the digests are worth keeping.
    keys = materialize(pages.select("page_id", F.octet_length("html").cast("long").alias("payload_bytes"),
                                    base32_sha1(F.col("html")).alias("payload_digest"), "url"))
    headers = record_headers(keys, least_bytes)
    target = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\r", "%0D"), r"\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(_END))
    revisit = F.col("record_type") == "revisit"

    def record(payload: Column, payload_bytes: Column) -> Column:
        return F.concat(
            F.lit("WARC/1.1\r\nWARC-Type: "), "record_type",
            F.lit(f"\r\nWARC-Record-ID: <{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
            F.lit(">\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(target, " ", "%20"),
            F.lit("\r\nWARC-Payload-Digest: sha1:"), "payload_digest",
            F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <{_ID}"),
                                     F.col("refers_to").cast("string"), F.lit(">"))).otherwise(""),
            F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
            (F.octet_length(http) + payload_bytes).cast("string"), F.lit(_END), http, payload).alias("value")

    revisits = headers.where(revisit).select(record(F.lit(""), F.lit(0)))
    # Responses keep their payload beside the header, so only the headers of repeated payloads are joined to them.
    # A join column without nulls, so that a revisit without an id drops its payload too.
    key = F.coalesce("page_id", F.lit(-(1 << 63))).alias("key")
    dropped = headers.where(revisit).select(key, "payload_digest").distinct()
    responses = (pages.withColumn("key", key).withColumn("payload_digest", base32_sha1(F.col("html")))
                 .withColumn("payload_bytes", F.octet_length("html").cast("long"))
                 .withColumn("record_type", F.lit("response")).withColumn("refers_to", F.lit(None).cast("long"))
                 .join(dropped, ["key", "payload_digest"], "left_anti")
                 .select(record(F.col("html"), F.col("payload_bytes"))))
    (responses.union(revisits).write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Headers and payload of every record, found by the lengths that the records state."""
    for batch in batches:
        for content in batch["content"]:
            rows, stream = [], io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
            while stream.readline():
                fields = dict(line.split(": ", 1) for line in iter(lambda: stream.readline().decode().rstrip("\r\n"), ""))
                block = stream.read(int(fields["Content-Length"]))
                stream.read(len(_END))
                http, _, payload = block.partition(_END.encode())
                rows.append((fields["WARC-Record-ID"].strip("<>"), fields["WARC-Type"], fields["WARC-Target-URI"],
                             fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rpartition(b": ")[2]),
                             fields.get("WARC-Refers-To", "").strip("<>") or None, payload.decode()))
                if len(rows) == 500:
                    yield pd.DataFrame(rows)
                    rows = []
            yield pd.DataFrame(rows, columns=range(7))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``; a revisit's own payload is empty."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return archives.select("content").mapInPandas(
        _parse, "record_id string, record_type string, url string, payload_digest string, payload_bytes long, "
                "refers_to string, payload string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of ``folder`` and list the records as read back.

    The archives go to a new folder under the session's shared checkpoint folder.
    """
    path = posixpath.join(checkpoint_root(spark), "archives", uuid.uuid4().hex)
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)

    def page(record: str) -> Column:
        return F.expr(f"try_cast(substring({record}, {len(_ID) + 1}) as bigint)")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
