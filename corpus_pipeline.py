"""From raw documents to packed training sequences, in five stages.

Poor documents are rejected, one document of each group of near duplicates
stays, repeated passages and secrets are cut out, and what is left is packed.
Every stage takes (spark, documents, folder of the tables) and returns a table;
all but the last return documents with the same columns.  doc_id can be null or
stand in several rows, so the first stage gives every row a row_id of its own,
and the later ones go by that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.llm import bpe, near_duplicates, packing, quality_classifier, repeats, secret_scan
from roamlens.sources.tables import load_table
from roamlens.sources.workspace import new_work_dir, stored

COLUMNS = ["row_id", "doc_id", "text", "lang", "source", "n_chars"]


def by_row(docs: DataFrame) -> DataFrame:
    """The documents under their row_id, for operators that tell documents apart by doc_id; `name` is their doc_id."""
    return docs.select(F.col("row_id").alias("doc_id"), F.col("doc_id").alias("name"), "text", "lang", "source")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = load_table(spark, sf_dir, "labels")
    scored = quality_classifier.classify_quality(docs, labels, ["text", "lang", "source", "n_chars"])
    return scored.where("accepted").withColumn("row_id", F.monotonically_increasing_id()).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, one row with the smallest doc_id; row_id then follows doc_id, null last."""
    linked = near_duplicates.link_near_duplicates(by_row(docs)).select(F.col("doc_id").alias("row_id"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    first = docs.select("row_id", order.alias("order")).join(linked, "row_id").groupBy("component_id").agg(F.min("order").alias("order"))
    kept = first.orderBy("order").select("order.row_id", F.monotonically_increasing_id().alias("place"))
    return docs.join(stored(kept, "kept"), "row_id").withColumn("row_id", F.col("place")).select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that stand earlier in the corpus."""
    kept = repeats.remove_repeats(by_row(docs), ["name", "lang", "source"], with_text=True)
    kept = kept.withColumn("row_id", F.col("doc_id")).withColumn("doc_id", F.col("name"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with their secrets replaced by a mark."""
    found = secret_scan.scan_documents(spark, by_row(docs), new_work_dir(spark, "ledger"))
    found = found.where(F.size("found") > 0).select(F.col("doc_id").alias("row_id"), "found")
    text = F.when(F.col("found").isNull(), F.col("text")).otherwise(secret_scan.redact(F.col("text"), F.col("found")))
    clean = docs.join(found, "row_id", "left").withColumn("text", text)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return packing.pack_documents(spark, docs, bpe.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("secrets", cut_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
