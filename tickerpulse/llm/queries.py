"""The operators on the tables of a data folder, each over all rows and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.bin_packing import pack_whole
from tickerpulse.llm.decontaminate import find_leaks
from tickerpulse.llm.embedding_pairs import embedding_links
from tickerpulse.llm.license_scan import scan_licenses
from tickerpulse.llm.ngram_join import ngram_components
from tickerpulse.llm.packing import pack_documents
from tickerpulse.llm.personal_data import find_personal_data, span_digests
from tickerpulse.llm.quality import score_quality
from tickerpulse.llm.section_tokens import section_tokens
from tickerpulse.llm.shards import assign_shards, regular_tree, with_new_shard
from tickerpulse.llm.tokens import tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more, and which one of each group to keep."""
    return embedding_links(_table(spark, folder, "embeddings"), cosine=0.95)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data and secrets stand in each document."""
    return span_digests(find_personal_data(_table(spark, folder, "documents")))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document; those across a line end count where they begin."""
    return section_tokens(_table(spark, folder, "documents"), tokenizer_file(), rule="first")


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in each document."""
    return scan_licenses(_table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return ngram_components(_table(spark, folder, "documents"), size=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items inside documents, also with up to a fifth of their words edited."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in windows of 2,048 tokens, next to documents that read alike."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file()).drop("ids")


def whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few windows of 2,048 tokens as possible, uncut where they fit into one."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    return pack_whole(_table(spark, folder, "documents"), tokenizer, keep_ids=False).drop("ids")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shard out of 16 for each document by its id, and its shard out of 17."""
    tree = regular_tree(16)
    placed = assign_shards(_table(spark, folder, "documents"), tree, grown=with_new_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from the labelled ones."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
