"""The corpus operators applied to the whole tables of a folder.

Each function takes ``(spark, base_dir)`` and reads ``base_dir/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.collocations import mine_phrases
from eventide.llm.decontaminate import find_leaks
from eventide.llm.html import extract_text
from eventide.llm.jaccard import near_duplicates
from eventide.llm.language import fit_languages, identify_languages
from eventide.llm.mixing import byte_tokens, mix_sources
from eventide.llm.nearest import nearest_neighbours
from eventide.llm.repeats import remove_repeats
from eventide.llm.sharding import assign_shards
from eventide.llm.simhash import simhash_groups
from eventide.llm.tokens import count_tokens
from eventide.llm.urls import Rule, example_sites, filter_urls, fit_url_filter
from eventide.sources.tables import table_path

SHARD_BYTES = 64 << 20
TOKEN_LIMIT = 1024
SITE_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def is_held_out(key: str = "doc_id"):
    """A fixed quarter of the documents, kept from training to measure accuracy on."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, each of at most 64 MiB of text."""
    documents = table(spark, base_dir, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    return assign_shards(documents, "doc_id", "n_bytes", SHARD_BYTES).select("doc_id", "n_bytes", "shard")


def document_tokens(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it exceeds a 1,024-token context."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        counted = count_tokens(table(spark, base_dir, "documents"), f.read(), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose sets of 3-word shingles overlap by 90% or more, by linked group."""
    return near_duplicates(table(spark, base_dir, "documents"), words=3, percent=90)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents a temperature-weighted mix of the sources uses, how often and in which block."""
    documents = table(spark, base_dir, "documents").select("doc_id", "source", byte_tokens(F.col("text")).alias("tokens"))
    return mix_sources(documents, F.col("tokens"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, base_dir, "pages"), keep=["page_id", "url"])


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers, names and units."""
    leaks = find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), keep=["doc_id"])
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by site rules or else by the classifier."""
    weights = fit_url_filter(example_sites(spark))
    return filter_urls(table(spark, base_dir, "pages"), SITE_RULES, weights, keep=["page_id"])


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    documents = table(spark, base_dir, "documents")
    model = fit_languages(documents.where(~is_held_out()))
    return identify_languages(documents.withColumn("held_out", is_held_out()), model, keep=["doc_id", "held_out"])


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte passages that earlier documents hold."""
    return remove_repeats(table(spark, base_dir, "documents"))


def similar_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints differ in two bits at most, by linked group."""
    return simhash_groups(table(spark, base_dir, "documents"))


def frequent_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most exclusively."""
    return mine_phrases(table(spark, base_dir, "documents"))
