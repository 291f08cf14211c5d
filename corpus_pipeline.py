"""From raw documents to packed training sequences.

Each stage reads what the one before kept, written as Parquet in between:
language identification, near-duplicate removal, removal of repeated passages,
redaction of secrets, and packing.  All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.llm.common import Workspace, bitmap_bits, probably_in, read_table
from histsnap.llm.language_id import language_predictor, learn_languages
from histsnap.llm.near_dedup import near_duplicates
from histsnap.llm.packing import pack
from histsnap.llm.phrase_dedup import remove_repeats
from histsnap.llm.secret_scan import find_secrets, redact
from histsnap.session import new_run_folder


def recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters go.  If
    there are no labels to learn languages from, all texts with letters stay."""
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_predictor(spark, model)("text").lang_pred != "und")


def whole_rows(docs: DataFrame, **keys: Column) -> DataFrame:
    """Each document as one struct, so that its columns may have any name."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), *(k.alias(name) for name, k in keys.items()))


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group.
    Documents without doc_id stay."""
    gone = Workspace(spark, "near-duplicates").save(near_duplicates(docs).where("NOT kept").select("doc_id").distinct())
    rows, bits = whole_rows(docs, doc_id=F.col("doc_id")), bitmap_bits(gone)
    # only documents that may have to go are moved for the join
    doubtful = probably_in(rows, gone, "doc_id", bits).join(gone, "doc_id", "left_anti")
    return probably_in(rows, gone, "doc_id", bits, others=True).select("doc.*").union(doubtful.select("doc.*"))


def with_new_texts(docs: DataFrame, changed: DataFrame, new_text: Callable[[Column, Column], Column]) -> DataFrame:
    """Documents in which the texts named by ``changed`` (doc_id, text_hash and
    change) are replaced by new_text(text, change); n_chars follows if there is
    one.  Only documents that may change are moved."""
    own = Workspace(docs.sparkSession, "changed-texts").save(changed.toDF("id", "text_hash", "change").dropDuplicates(["id", "text_hash"]))
    rows, bits = whole_rows(docs, text_hash=F.xxhash64("text")), bitmap_bits(own)
    # documents without doc_id have changes too; text_hash is never null
    own = own.withColumnRenamed("text_hash", "own_hash")
    same = (F.col("text_hash") == F.col("own_hash")) & F.col("doc.doc_id").eqNullSafe(F.col("id"))
    hashes = own.select(F.col("own_hash").alias("text_hash"))
    joined = probably_in(rows, hashes, "text_hash", bits).join(own, same, "left")
    text = F.when(F.col("own_hash").isNotNull(), new_text(F.col("doc.text"), F.col("change")))
    new = {"text": F.coalesce(text, "doc.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length(text).cast("long"), "doc.n_chars")
    moved = joined.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
    return probably_in(rows, hashes, "text_hash", bits, others=True).select("doc.*").union(moved)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold; those of
    which nothing is left go."""
    work = Workspace(spark, "repeated-passages")
    cut = remove_repeats(docs, work=work).where("n_removed > 0").select("doc_id", "text_hash", "kept_text")
    cleaned = with_new_texts(docs, cut, lambda text, kept: kept).where("text IS NULL OR text <> ''")
    work.clear()  # the changed texts are stored
    return cleaned


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    found = find_secrets(docs).where("size(parts) > 0").select("doc_id", "text_hash", "parts")
    return with_new_texts(docs, found, redact)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All that is left, packed into sequences of 2,048 tokens."""
    return pack(docs)


STAGES = [
    ("language identification", recognised_languages),
    ("near-duplicate removal", first_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
