"""One ready-made job per operator over a folder of tables.

Each function takes a Spark session and the folder that holds documents.parquet,
pages.parquet, embeddings.parquet and labels.parquet, and covers whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlens.llm import (
    bpe,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
    secret_scan,
    shuffle_shards,
    token_alignment,
    toxic_spans,
    vector_search,
    warc_archive,
)
from roamlens.sources.tables import load_table
from roamlens.sources.workspace import new_work_dir


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return warc_archive.archive_pages(spark, load_table(spark, base_dir, "pages"), new_work_dir(spark, "warc"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return bpe.encode_and_decode(spark, load_table(spark, base_dir, "documents"), bpe.tokenizer_path())


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return shuffle_shards.shuffle_into_shards(load_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return vector_search.top_inner_products(load_table(spark, base_dir, "embeddings"))


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    return secret_scan.scan_documents(spark, load_table(spark, base_dir, "documents"), new_work_dir(spark, "ledger"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_rules.judge_quality(load_table(spark, base_dir, "documents"))


def link_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicates.link_near_duplicates(load_table(spark, base_dir, "documents"))


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeats.remove_repeats(load_table(spark, base_dir, "documents"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return packing.pack_documents(spark, load_table(spark, base_dir, "documents"), bpe.tokenizer_path())


def classify_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    documents, labels = (load_table(spark, base_dir, x) for x in ("documents", "labels"))
    return quality_classifier.classify_quality(documents, labels)


def align_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    documents = load_table(spark, base_dir, "documents")
    files = bpe.tokenizer_path("byte_bpe_50k.json"), bpe.tokenizer_path("piece_bpe_32k.model")
    return token_alignment.align_documents(spark, documents, *files).documents


def find_toxic_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    documents, labels = (load_table(spark, base_dir, x) for x in ("documents", "labels"))
    return toxic_spans.judge_toxicity(documents, labels)
