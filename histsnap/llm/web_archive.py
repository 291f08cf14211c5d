"""Content-addressed web archive.

An archive folder has two tables.  ``payloads`` holds each distinct payload
once under its SHA-256 digest; ``headers`` holds the exact header bytes of each
record and the digest of its payload.  Joining the two gives back every record
as it stands in a WARC file.  Of records with equal payloads the one with the
smallest page_id is a response, the others are revisits that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.llm.common import read_table
from histsnap.session import new_run_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 in base 32: five hexadecimal digits are four base-32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", revisit_from: int = 0) -> None:
    """Write one record per row of pages (page_id, url, html) into a new folder.

    Null html is an empty payload.  Payloads under ``revisit_from`` bytes are
    always responses.  Line breaks in a url are left out of its header; a null
    url has none.  Rows without page_id become responses without a record id.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    # one row for each digest; which of the equal payloads is kept makes no difference
    keyed.select("sha256", "payload").dropDuplicates(["sha256"]).write.parquet(f"{path}/payloads")
    stored = spark.read.parquet(f"{path}/payloads").select(
        "sha256", F.octet_length("payload").alias("n"), base32_sha1(F.col("payload")).alias("sha1")
    )
    first = keyed.groupBy("sha256").agg(F.min("page_id").alias("first"))
    rows = keyed.select("page_id", "url", "sha256").join(stored.join(first, "sha256"), "sha256")
    revisit = (F.col("page_id") > F.col("first")) & (F.col("n") >= revisit_from)
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n").cast("string"), F.lit("\r\n\r\n")
    )
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.translate("url", "\r\n", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        line("WARC-Refers-To", F.when(revisit, record(F.col("first")))),
        line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("n"))).cast("string")),
        F.lit("\r\n"), http,
    )
    rows.select("sha256", header.cast("binary").alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: page_id, record_type, refers_to, url,
    payload_bytes, payload_digest, payload and record (its bytes in a WARC file).

    A stored payload that no longer has its digest stops the job.
    """
    payload = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "sha256")).cast("binary")
    )
    payloads = spark.read.parquet(f"{path}/payloads").select("sha256", payload.alias("payload")).select(
        "sha256", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    headers = spark.read.parquet(f"{path}/headers").withColumn("text", F.decode("header", "UTF-8"))
    field = lambda pattern: F.nullif(F.regexp_extract("text", rf"\r\n{pattern}\r\n", 1), F.lit(""))
    headers = headers.select(
        "sha256", "header", field("WARC-Record-ID: <urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        field("WARC-Type: ([a-z]+)").alias("record_type"), field("WARC-Refers-To: <urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        field("WARC-Target-URI: ([^\r]*)").alias("url"),
    )
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(payloads, "sha256").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload",
        F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"),
    )


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to an archive and read back."""
    path = new_run_folder(spark, "archive")
    write_archive(read_table(spark, base, "pages"), path)
    return read_archive(spark, path).drop("url", "payload", "record")
