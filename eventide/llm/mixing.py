"""Mixing corpus sources to target weights."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.session import run_folder
from eventide.sources.sinks import write_and_read

#: Blocks of documents that a source is permuted by, and cut at, in every epoch.
SLOTS = 1024
GRID = 16


def byte_tokens(text: Column) -> Column:
    """A token estimate from a text's UTF-8 bytes (four to a token); null counts as 0."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0))


def temperature(sources: DataFrame, budget: float | None, max_repetition: float, target_entropy: float | None) -> float:
    """The exponent in [0, 1] that the shares of ``sources`` are raised to.

    The smallest whose most repeated source stays within ``max_repetition``
    passes; with ``target_entropy`` (nats), the largest whose weights reach it,
    unless that would repeat a source more often. Both move one way with the exponent, so the
    interval is narrowed around the switch, a grid of exponents per pass.
    ``sources`` has a row per source with its ``share``; only sums leave Spark.
    """
    low, high = 0.0, 1.0
    for _ in range(6):
        grid = [low + (high - low) * k / GRID for k in range(GRID + 1)]
        sums = sources.agg(
            F.min("share").alias("least"),
            F.max("share").alias("most"),
            F.sum("tokens").alias("tokens"),
            *[F.sum(F.pow("share", F.lit(a))).alias(f"z{k}") for k, a in enumerate(grid)],
            *[F.sum(F.pow("share", F.lit(a)) * F.log("share")).alias(f"s{k}") for k, a in enumerate(grid)],
        ).first()
        if sums["least"] is None:
            return 1.0

        def flat_enough(k: int) -> bool:
            return math.log(sums[f"z{k}"]) - grid[k] * sums[f"s{k}"] / sums[f"z{k}"] >= target_entropy

        def within(k: int) -> bool:
            if budget is None:
                return (sums["least"] / sums["most"]) ** (grid[k] - 1) <= max_repetition
            return budget / sums["tokens"] * sums["least"] ** (grid[k] - 1) / sums[f"z{k}"] <= max_repetition

        if target_entropy is not None:
            k = max((k for k in range(GRID + 1) if flat_enough(k)), default=0)
            low, high = grid[k], grid[min(k + 1, GRID)]
        else:
            k = min((k for k in range(GRID + 1) if within(k)), default=GRID)
            low, high = grid[max(k - 1, 0)], grid[k]
    return high if target_entropy is None else max(low, temperature(sources, budget, max_repetition, None))


def mix_sources(
    documents: DataFrame,
    tokens: Column,
    key: str = "doc_id",
    source: str = "source",
    budget: int | None = None,
    max_repetition: float = 2.0,
    target_entropy: float | None = None,
    blocks: int = 64,
) -> DataFrame:
    """Repeat or thin the documents of each source until the sources have their target weights.

    Source weights are token shares raised to an exponent (see
    ``temperature``) and normalised; together they share ``budget`` tokens.
    Without a budget it is the smallest that uses every document at least once,
    so nothing is lost and small sources are repeated. The documents of a source
    lie in ``SLOTS`` blocks by a hash of ``key``. Each epoch passes over those
    blocks in an order of its own, and the last one stops before the source's
    budget would be exceeded.

    Returns the input columns, once per use of a document, with ``epoch`` (from
    0) and ``block``: every block of the mix holds each source in about its
    target weight. Existing columns of these names are replaced. A null source
    is a source of its own; sources without tokens are passed on once.
    """
    spark = documents.sparkSession
    names = [c for c in documents.columns if c not in ("epoch", "block")]
    rows = documents.select(
        *names,
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(SLOTS)).cast("int").alias("_slot"),
    )
    folder = run_folder(spark, "mix")
    slots = rows.withColumn("_tokens", tokens.cast("long")).groupBy("_source", "_slot").agg(F.sum("_tokens").alias("tokens"))
    slots = write_and_read(spark, slots, f"{folder}/slots")
    total = slots.agg(F.sum("tokens")).first()[0] or 0
    sources = slots.groupBy("_source").agg(F.sum("tokens").alias("tokens"))
    sources = sources.withColumn("share", F.col("tokens") / F.lit(float(max(total, 1))))
    used = sources.where("tokens > 0")
    exponent = temperature(used, budget, max_repetition, target_entropy)
    sums = used.agg(F.sum(F.pow("share", F.lit(exponent))).alias("z"), F.max("share").alias("most")).first()
    if budget is None:
        passes = F.pow(F.col("share") / F.lit(sums["most"] or 1.0), F.lit(exponent - 1))
    else:
        passes = F.lit(budget / max(total, 1) / (sums["z"] or 1.0)) * F.pow("share", F.lit(exponent - 1))
    sources = sources.select("_source", F.col("tokens").alias("_all"), F.when(F.col("tokens") > 0, passes).otherwise(1.0).alias("_passes"))

    epochs = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("_passes") - 1, F.lit(0)).cast("int")))
    order = Window.partitionBy("_source", "epoch").orderBy(F.xxhash64("_source", "epoch", "_slot"), "_slot")
    uses = (
        slots.join(sources, "_source")
        .withColumn("epoch", epochs)
        .withColumn("_end", F.col("epoch") * F.col("_all") + F.sum("tokens").over(order))
        .withColumn("_target", F.col("_passes") * F.col("_all"))
        .where((F.col("epoch") + 1 <= F.col("_passes")) | (F.col("_end") <= F.col("_target")))
        .withColumn("block", F.floor((F.col("_end") - F.col("tokens")) / F.greatest("_target", F.lit(1)) * blocks).cast("int"))
        .groupBy("_source", "_slot")
        .agg(F.sort_array(F.collect_list(F.struct("epoch", "block"))).alias("_uses"))
    )
    uses = write_and_read(spark, uses, f"{folder}/uses")
    return rows.join(uses, ["_source", "_slot"]).select(*names, F.explode("_uses").alias("_use")).select(*names, "_use.epoch", "_use.block")
