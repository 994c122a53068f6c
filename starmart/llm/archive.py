"""A content-addressed web archive: headers kept per record, payload bytes stored once.

``write_archive`` turns pages into WARC records. The exact header block of each record goes
to one table, each distinct payload goes to another under its SHA-256 digest.
``read_records`` joins the two back to the original records and checks every payload
against its digest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.storage import stored
from starmart.session import scratch_path

RECORD_URI = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark writes base 32 as 0-9, A-V; archives use the digits of RFC 4648.
_DIGITS, _RFC_4648 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: 5 hexadecimal digits make 4 of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _RFC_4648)


def _header(is_revisit: Column, date: str) -> Column:
    """The header block of a record, lines ended by CR LF, with an empty line at its end.

    Control characters in a URL are percent-encoded, so that they cannot end a header line. A
    revisit carries no payload, so its content is empty.
    """
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    url = F.coalesce(F.col("url"), F.lit(""))
    for code in (*range(32), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    revisit = F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", F.concat(
        F.lit(f"<{RECORD_URI}"), F.col("response_id"), F.lit(">"))))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_URI}"), F.col("page_id"), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(is_revisit, revisit).otherwise(""),
        line("Content-Length", F.when(is_revisit, "0").otherwise(F.col("payload_bytes").cast("string"))), F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str | None = None) -> None:
    """Archive ``page_id, url, html`` under ``path``: tables ``headers`` and ``payloads``.

    Of the records with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest ``page_id`` is the response and the others revisit it; smaller payloads are
    always responses. A NULL page is an empty payload, a NULL URL an empty one. Rows
    without ``page_id`` are archived as responses with an empty id. Repeated page ids of
    one payload are one response each. ``date`` (``YYYY-MM-DDThh:mm:ssZ``, default now) is when the
    pages were taken.

    Payloads are hashed where they lie. Only the join that keeps each of them once moves them.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id")
    described = stored(pages.select(F.col("page_id").cast("long").alias("number"), page_id, "url",
                                    F.sha2(payload, 256).alias("digest"), sha1_base32(payload).alias("sha1"),
                                    F.length(payload).cast("long").alias("payload_bytes")), "warc-digests")
    responses = stored(described.groupBy("digest").agg(F.max("number").cast("string").alias("response_id")), "warc-responses")
    is_revisit = F.coalesce((F.col("payload_bytes") >= min_revisit_bytes) & (F.col("page_id") != "")
                            & (F.col("page_id") != F.col("response_id")), F.lit(False))
    (described.join(responses, "digest").select(_header(is_revisit, date).alias("header"), "digest")
     .write.parquet(f"{path}/headers"))
    kept = responses.select("digest", F.coalesce("response_id", F.lit("")).alias("page_id"))
    (pages.select(page_id, F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
     .join(kept, ["digest", "page_id"]).dropDuplicates(["digest", "page_id"]).select("digest", "payload")
     .write.parquet(f"{path}/payloads"))


def _field(name: str) -> Column:
    """Value of one header line, NULL without that line."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of an archive: exact ``header``, ``payload_bytes``, ``payload_sha1``, ``payload``.

    Length and SHA-1 are taken from the stored bytes. A payload that does not match its
    digest stops the job. ``with_payload=False`` leaves the bytes out of the join.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.length("payload").cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("long"))
    columns = [intact.alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_sha1")]
    stored_once = payloads.select("digest", *columns, *(["payload"] if with_payload else []))
    return spark.read.parquet(f"{path}/headers").join(stored_once, "digest").drop("digest")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe each page's record."""
    path = scratch_path(spark, "warc")
    write_archive(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    number = rf"<{RECORD_URI}(-?[0-9]+)>"
    return read_records(spark, path, with_payload=False).select(
        F.regexp_extract(_field("WARC-Record-ID"), number, 1).cast("long").alias("page_id"), "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"), _field("WARC-Type").alias("record_type"),
        F.regexp_extract(_field("WARC-Refers-To"), number, 1).cast("long").alias("refers_to"))
