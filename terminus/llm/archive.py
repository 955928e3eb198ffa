"""Content-addressed web archive.

An archive is a folder of two Parquet tables:

* ``payloads``: payload bytes, stored once for each SHA-256 digest;
* ``headers``: for every captured page the exact WARC and HTTP header text of
  its record, with the digest of its payload.

Of the records that share a payload, the one with the largest page id is a
``response``; the others are ``revisit`` records that refer to it.
``read_records`` joins the two tables back into complete records and verifies
every payload against its digest, so a damaged store fails instead of
returning other bytes. ``export_warc`` writes the records as WARC files.

Null payloads count as empty, and empty payloads share one stored copy. A null
url leaves out the target header. Pages that repeat an id and a payload are all
responses, still with one stored copy; a page without an id is a response only
if no page with an id has its payload.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, as WARC digests are written."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0")
              for start in range(1, 41, 5)]
    return F.translate(F.concat(*groups), BASE32_DIGITS, BASE32_LETTERS)


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def _header_text(captured_at: str) -> Column:
    """WARC header and HTTP header of one record, up to where its payload starts."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(CRLF * 2))
    body = F.when(F.col("is_response"), F.col("payload_bytes")).otherwise(F.lit(0))
    target = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("is_response"), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), _record_uri(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(~F.col("is_response"), F.concat(F.lit("WARC-Refers-To: "), _record_uri(F.col("holder")))),
        F.when(~F.col("is_response"),
               F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.length(http) + body).cast("string")),
    ]
    return F.concat(F.concat_ws(CRLF, *fields), F.lit(CRLF * 2), http)


def write_archive(pages: DataFrame, path: str, payload: str = "html",
                  captured_at: str | None = None) -> None:
    """Archive ``pages`` (``page_id``, ``url`` and a text or binary payload) under ``path``.

    Payload bytes are shuffled once, after each task has dropped the copies it
    holds itself; who holds a shared payload is settled on digests alone.
    """
    captured_at = captured_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = (pages.select("page_id", "url", content.alias("payload"))
            .withColumn("payload_key", F.unhex(F.sha2("payload", 256))))
    (rows.select("payload_key", "payload").dropDuplicates(["payload_key"])
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))

    records = rows.select("page_id", "url", "payload_key", base32_sha1(F.col("payload")).alias("payload_digest"),
                          F.length("payload").alias("payload_bytes"))
    holders = records.groupBy("payload_key").agg(F.max("page_id").alias("holder"))
    (records.join(holders, "payload_key")
     .withColumn("is_response", F.col("page_id").eqNullSafe(F.col("holder")))
     .select("page_id", "payload_key", _header_text(captured_at).alias("header"))
     .write.option("compression", "zstd").parquet(f"{path}/headers"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every archived record, rebuilt from its header and its verified payload.

    Returns page_id, record_type, refers_to, payload_bytes, payload_digest,
    header, payload (of a revisit too, from the copy it refers to) and record,
    the bytes of the record as a WARC file holds them. Columns that are not
    asked for are not moved: without ``payload`` and ``record`` only digests
    and lengths cross the join.
    """
    key_holds = F.unhex(F.sha2("payload", 256)) == F.col("payload_key")
    verified = F.when(key_holds, F.length("payload").cast("long")).otherwise(
        F.raise_error(F.lit("a stored payload does not match its digest")).cast("long"))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "payload_key", "payload", verified.alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    field = lambda name, value: F.regexp_extract("header", rf"(?m)^{name}: {value}\r\n", 1)
    is_response = F.col("record_type") == "response"
    return (spark.read.parquet(f"{path}/headers").join(payloads, "payload_key")
            .withColumn("record_type", field("WARC-Type", r"(\w+)"))
            .select("page_id", "record_type",
                    F.when(~is_response, field("WARC-Refers-To", r"<urn:page:(-?\d+)>").try_cast("long")).alias("refers_to"),
                    "payload_bytes", "payload_digest", "header", "payload",
                    F.concat(F.col("header").cast("binary"),
                             F.when(is_response, F.col("payload")).otherwise(F.lit(b"")),
                             F.lit((CRLF * 2).encode())).alias("record")))


def export_warc(spark: SparkSession, path: str, out: str) -> None:
    """Write the archive's records as gzip-compressed WARC files in folder ``out``.

    Every record ends with two line ends, which are the separator the text
    writer puts after each row; the payload must be text for this export.
    """
    body = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    (read_records(spark, path).select(F.concat("header", body).alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").text(out))
