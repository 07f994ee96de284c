"""Prepare a training corpus: clean, deduplicate, decontaminate, mix and shard documents.

``run(spark, base_dir)`` applies the stages to ``base_dir/documents.parquet``.
Each stage takes what its predecessor kept, written as Parquet in the shared
folder and read back, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontaminate import find_leaks
from eventide.llm.jaccard import near_duplicates
from eventide.llm.language import UNKNOWN, fit_languages, identify_languages
from eventide.llm.mixing import byte_tokens, mix_sources
from eventide.llm.queries import SHARD_BYTES, is_held_out, table
from eventide.llm.selection import split_matches
from eventide.llm.sharding import assign_shards
from eventide.session import run_folder
from eventide.sources.sinks import write_and_read

#: A text whose n-grams lie further below what is usual in its best language is in none of them.
LEAST_FIT = -4.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the learned languages."""
    model = fit_languages(docs.where(~is_held_out()))
    judged = identify_languages(docs, model)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("fit") >= LEAST_FIT)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates.

    Different texts under one id, or without any, are documents of their own.
    """
    named = docs.withColumn("_document", F.struct("doc_id", F.xxhash64("text").alias("text")))
    folder = run_folder(spark, "near-duplicate-removal")
    grouped = write_and_read(spark, near_duplicates(named, words=5, percent=80, key="_document"), f"{folder}/groups")
    copies = grouped.where("component_id != _document").select("_document").distinct()
    repeated = grouped.groupBy("_document").agg(F.count("*").alias("rows")).where("rows > 1").select("_document")
    # Only texts of copies and repeated documents are shuffled; the others stay in place.
    maybe, others = split_matches(named, copies.union(repeated), "_document")
    kept = maybe.join(copies, "_document", "left_anti").dropDuplicates(["_document"])
    return others.union(kept.select(*others.columns)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return find_leaks(docs, table(spark, base_dir, "benchmark")).where(F.size("leaks") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return mix_sources(docs, byte_tokens(F.col("text"))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the shard of every document."""
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    return assign_shards(sized, "doc_id", "n_bytes", SHARD_BYTES)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every stage in turn to the documents and return the last one's result."""
    docs, folder = table(spark, base_dir, "documents"), run_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        docs = write_and_read(spark, stage(spark, docs, base_dir), f"{folder}/stage-{n}")
    return docs
