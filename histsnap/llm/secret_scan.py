"""Credentials in texts, with their separate parts linked.

Assigned secrets, cloud access identifiers and long hexadecimal strings are
reported wherever they stand.  Weaker candidates (user names, bare keys,
service addresses) are common in harmless text; one is reported only if a part
that completes it stands within the same scope of characters.  The candidates
are linked by an interval join on (text, stretch of the text).

Everything is a built-in function of Spark.  Positions come from splitting a
text at its matches: the lengths of pieces and matches add up to the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histsnap.llm.common import Workspace, read_table

# name, pattern, group whose length counts, least length, role in a credential
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, "secret"),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18, "identifier"),
    ("hex", r"[0-9a-f]{16,}", 0, 16, "secret"),
    # reported only next to a part that completes them
    ("user", r"""(?i)\b(?:user|username|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", 0, 1, "identifier"),
    ("key", r"(?<![A-Za-z0-9+/=_-])(?=[a-z+/]*[A-Z0-9])(?=[A-Z+/]*[a-z0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40, "secret"),
    ("endpoint", r"""(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb)://[^\s"'<>]+""", 0, 1, "endpoint"),
)
STRONG = 3  # the first kinds need no other part
# a weak part of this role is completed by parts of these
COMPLETED_BY = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}


FOUND = "array<struct<kind:int,gap:int,size:int,holds:boolean>>"


def scan(docs: DataFrame) -> DataFrame:
    """Per row of docs a number and its matches: the kind, the characters
    between it and the match before, its length, and whether it is long enough."""
    matched = docs.select(
        F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("text_no"), "text", F.xxhash64("text").alias("text_hash"),
        *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(name) for name, p, *_ in KINDS),
    )

    def found(kind: int) -> Column:
        name, pattern, group, least, _ = KINDS[kind]
        counted = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else F.col(name)
        rows = F.arrays_zip(F.col(name).alias("m"), F.split("text", pattern, -1).alias("gap"), counted.alias("v"))
        each = F.transform(F.slice(rows, 1, F.size(name)), lambda r: F.struct(
            F.lit(kind).alias("kind"), F.length(r.gap).alias("gap"), F.length(r.m).alias("size"), (F.length(r.v) >= least).alias("holds")
        ))
        return F.when(F.size(name) > 0, each).otherwise(F.array().cast(FOUND))

    return matched.select("doc_id", "text_no", "text_hash", F.concat(*map(found, range(len(KINDS)))).alias("found"))


def spans(scanned: DataFrame) -> DataFrame:
    """One row per match that is long enough: text_no, kind, start and end."""
    each = scanned.select("text_no", F.posexplode("found").alias("i", "r")).select("text_no", "i", "r.*")
    upto = Window.partitionBy("text_no", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(upto)
    return each.select("text_no", "kind", (end - F.col("size")).alias("start"), end.alias("end"), "holds").where("holds").drop("holds")


def completed(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts that stand within ``scope`` characters of a part that
    completes them."""
    role = F.element_at(F.array(*(F.lit(r) for *_, r in KINDS)), F.col("kind") + 1)
    stretch = lambda c: F.floor(F.col(c) / scope)
    weak = parts.where(F.col("kind") >= STRONG).select(
        "*", role.alias("role"), F.explode(F.sequence(stretch("start") - 1, stretch("end") + 1)).alias("stretch")
    )
    others = parts.select(
        F.col("text_no").alias("other_no"), F.col("start").alias("s"), F.col("end").alias("e"), role.alias("other"),
        F.explode(F.sequence(stretch("start"), stretch("end"))).alias("at"),
    )
    completes = F.lit(False)
    for r, by in COMPLETED_BY.items():
        completes |= (F.col("role") == r) & F.col("other").isin(*by)
    within = (F.col("s") <= F.col("end") + scope) & (F.col("e") >= F.col("start") - scope)
    same = (F.col("text_no") == F.col("other_no")) & (F.col("stretch") == F.col("at"))
    return weak.join(others, same & within & completes, "left_semi").select("text_no", "kind", "start", "end").distinct()


def find_secrets(docs: DataFrame, scope: int = 256) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256 (of
    the spans of these three kinds), spans (all, linked parts included), parts
    (the same as structs of start, kind and end) and text_hash (xxhash64).

    A span is kind:start:end in characters, end exclusive; spans are ordered by
    start, then kind, and joined by commas.  Null texts have none.  Every row
    is scanned on its own, also where doc_id is null or repeats.
    """
    work = Workspace(docs.sparkSession, "secret-scan")
    scanned = work.save(scan(docs))
    parts = work.save(spans(scanned))
    reported = parts.where(F.col("kind") < STRONG).union(completed(parts, scope))
    listed = reported.groupBy("text_no").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("all"))
    names = F.array(*(F.lit(name) for name, *_ in KINDS))
    written = lambda rows: F.array_join(
        F.transform(rows, lambda r: F.concat_ws(":", F.element_at(names, r.kind + 1), r.start.cast("string"), r.end.cast("string"))), ","
    )
    base = lambda k: F.filter("all", lambda r: r.kind == k)
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    out = scanned.select("doc_id", "text_no", "text_hash").join(listed, "text_no", "left").withColumn("all", F.coalesce("all", none))
    return out.select(
        "doc_id", *(F.size(base(k)).cast("long").alias(f"n_{KINDS[k][0]}") for k in range(STRONG)),
        F.sha2(written(F.filter("all", lambda r: r.kind < STRONG)), 256).alias("base_sha256"), written(F.col("all")).alias("spans"),
        F.col("all").alias("parts"), "text_hash",
    )


def redact(text: Column, parts: Column, mark: str = "[SECRET]") -> Column:
    """The text with a mark for each part, or for parts that overlap."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, part: Column) -> Column:
        before = F.substring(text, (done.at + 1).cast("int"), (part.start - done.at).cast("int"))
        out = F.when((part.start < done.at), done.out).otherwise(F.concat(done.out, before, F.lit(mark)))
        return F.struct(out.alias("out"), F.greatest(done.at, part.end).alias("at"))

    rest = lambda done: F.concat(done.out, F.substring(text, (done.at + 1).cast("int"), F.length(text)))
    return F.aggregate(parts, start, step, rest)


def documents_with_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, base, "documents")).drop("parts", "text_hash")
