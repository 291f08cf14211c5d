"""Token counts of documents in flat token files.

A token file is a plain sequence of unsigned 16-bit little-endian ids; each
document ends with an end-of-document id and nothing tells where documents
lie.  Spark's text reader lets separate tasks read ranges of a file, so the
files are read as lines that end with the separator's high byte.  Prefix sums
over the ranges tell where each line ends, and with that which of them end at a
separator.  Documents are numbered and measured by prefix scans over blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def count_tokens(spark: SparkSession, path: str, end_of_document: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: token_file, document (its number in the file,
    from 0), start (the token where it begins) and n_tokens, the separator not
    counted.

    Tokens after the last separator of a file are a document of their own, as
    an unfinished writer leaves them; an empty file has none.  Adjacent
    separators enclose a document without tokens.  Files may have any size; only
    a stretch of 2 GB without the separator's high byte cannot be read.
    """
    high, low = divmod(end_of_document, 256)
    lines = spark.read.option("encoding", "ISO-8859-1").option("lineSep", chr(high)).text(path).select(
        F.col("_metadata.file_name").alias("token_file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("line"),
        (F.octet_length("value") + 1).alias("bytes"),
        F.expr("IF(octet_length(value) > 0, CAST(conv(hex(substring(CAST(value AS binary), -1, 1)), 16, 10) AS int), NULL)").alias("before"),
    )
    file = Window.partitionBy("token_file")
    parts = lines.groupBy("token_file", "size", "part").agg(F.sum("bytes").alias("bytes")).select(
        "token_file", "size", "part",
        F.coalesce(F.sum("bytes").over(file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"),
        # the text reader leaves out three bytes that look like a byte order mark
        F.when(F.sum("bytes").over(file) < F.col("size"), 3).otherwise(0).alias("mark"),
    )
    within = Window.partitionBy("token_file", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    ended = lines.drop("size").withColumn("end", F.sum("bytes").over(within) - 1).join(parts, ["token_file", "part"])
    ended = ended.withColumn("end", F.expr("first + mark + end")).withColumn(
        "before", F.coalesce("before", F.expr(f"IF(mark = 3 AND end = 3, 191, {high})"))
    )
    separators = ended.where(f"end % 2 = 1 AND end < size AND before = {low}").selectExpr("token_file", "size", "end div 2 AS cut")
    cuts = separators.union(parts.select("token_file", "size", F.expr("size div 2")).distinct())
    blocks = cuts.groupBy("token_file", "size", F.expr(f"cut div {block_tokens}").alias("block")).agg(F.sort_array(F.collect_list("cut")).alias("cuts"))
    earlier = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    docs = blocks.select(
        "token_file", "size", "cuts",
        F.coalesce(F.sum(F.size("cuts")).over(earlier), F.lit(0)).alias("document"),
        # where the document that this block continues began
        F.coalesce(F.max(F.expr("element_at(cuts, -1) + 1")).over(earlier), F.lit(0)).alias("open"),
    )
    begins = F.expr("concat(array(open), transform(slice(cuts, 1, size(cuts) - 1), c -> c + 1))")
    each = docs.select("token_file", "size", "document", F.posexplode(F.arrays_zip("cuts", begins.alias("begins"))).alias("i", "d"))
    # the end of a file ends a document only if tokens come before it
    return each.where("d.cuts < size div 2 OR d.cuts > d.begins").select(
        "token_file", (F.col("document") + F.col("i")).alias("document"),
        F.col("d.begins").alias("start"), (F.col("d.cuts") - F.col("d.begins")).alias("n_tokens"),
    )
