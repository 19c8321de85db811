"""A content-addressed WARC archive.

Payload bytes are kept once per content, under their SHA-256 digest; the exact
header block of every record is kept apart from them.  Joining the two by
digest gives back each original record.  Equal payloads cost one copy however
many pages carry them, and ``export_warc`` writes ordinary WARC files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a date; pages without a capture time get this one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Digits of base 32 as ``conv`` writes them, and the RFC 4648 alphabet.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32: five hex digits are four base32 digits."""
    hex_digest = F.sha1(payload)
    quads = [F.lpad(F.conv(F.substring(hex_digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*quads), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(page_id: Column) -> Column:
    h = F.md5(F.concat(F.lit("page:"), page_id.cast("string")).cast("binary"))
    parts = [F.substring(h, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line; an absent value gives no line, line breaks in a value become spaces."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(CRLF)), F.lit(""))


def write_archive(pages: DataFrame, path: str, *, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per page to the tables ``headers`` and ``payloads`` under ``path``.

    The payload is the html in UTF-8; null html is an empty payload.  Of
    records with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the largest id is a response and the others are revisits of it;
    records with smaller payloads are all responses.  A repeated page is a
    repeated record of the same type.  A page without an id is a response, or
    a revisit if another page with an id has its payload; a missing url leaves
    out its header.  The SHA-256 address is verified: payloads that agree on
    it must agree on length and SHA-1 as well, or the write fails.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    records = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                           payload.alias("payload"))
    addressed = records.withColumn("address", F.sha2("payload", 256))

    # Partial aggregation drops repeated payloads before the shuffle.
    addressed.groupBy("address").agg(F.first("payload").alias("payload")) \
             .write.parquet(os.path.join(path, "payloads"))

    narrow = addressed.select("page_id", "url", "address", F.octet_length("payload").cast("long").alias("payload_bytes"),
                              base32_sha1(F.col("payload")).alias("payload_digest"))
    same = (F.min("payload_bytes") == F.max("payload_bytes")) & (F.min("payload_digest") == F.max("payload_digest"))
    holders = narrow.groupBy("address").agg(F.max("page_id").alias("holder"), same.alias("_same"))
    holders = holders.select("address", F.when(F.col("_same"), F.col("holder")).otherwise(
        F.raise_error(F.lit("two payloads share a SHA-256 address")).cast("long")).alias("holder"))
    revisit = (F.col("payload_bytes") >= min_revisit_bytes) & F.col("holder").isNotNull() \
        & ~F.col("page_id").eqNullSafe(F.col("holder"))
    typed = narrow.join(holders, "address").withColumn(
        "record_type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))).withColumn(
        "refers_to", F.when(revisit, F.col("holder")))
    is_revisit = F.col("record_type") == "revisit"
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", _record_id(F.coalesce(F.col("page_id").cast("string"), F.col("address")))),
        _header("WARC-Date", F.lit(UNKNOWN_DATE)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Profile", F.when(is_revisit, F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To", F.when(is_revisit, _record_id(F.col("refers_to")))),
        _header("Content-Type", F.lit("text/html; charset=utf-8")),
        _header("Content-Length", F.when(is_revisit, F.lit(0)).otherwise(F.col("payload_bytes"))),
        F.lit(CRLF))
    typed.select("page_id", "url", "record_type", "refers_to", "address", header.alias("header")) \
         .write.parquet(os.path.join(path, "headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, with its full payload joined back by digest.

    Each stored payload is hashed again; one that no longer has its address
    fails the read.  ``header`` is the exact header block of the record.
    """
    payloads = spark.read.parquet(os.path.join(path, "payloads"))
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.col("address")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))))
    payloads = payloads.select(intact.alias("address"), "payload",
                               F.octet_length("payload").cast("long").alias("payload_bytes"),
                               base32_sha1(F.col("payload")).alias("payload_digest"))
    headers = spark.read.parquet(os.path.join(path, "headers"))
    return headers.join(payloads, "address")


def export_warc(spark: SparkSession, path: str, target: str) -> None:
    """Write the archive at ``path`` as uncompressed WARC files under ``target``.

    A revisit record has an empty block, as the format says.  Each record ends
    in two line breaks, which is the separator given to the text writer.
    """
    block = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise(F.lit(""))
    records = read_archive(spark, path).select(F.concat("header", block).alias("value"))
    records.write.option("lineSep", CRLF + CRLF).text(target)
