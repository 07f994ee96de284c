"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources.sinks import write_and_read

HASH_BITS = 60
#: Directory bits settled per pass over the rows: at most 2^12 cells per open bucket.
STEP = 12


def _prefix(hashed, bits):
    return F.shiftrightunsigned(hashed, HASH_BITS - bits)


def assign_shards(df: DataFrame, key: str, size: str, max_bytes: int) -> DataFrame:
    """Add ``shard``: ``s`` and the hash-prefix bits of the bucket each row falls into.

    The directory starts as one bucket. A bucket above ``max_bytes`` is split on
    its next hash bit, and only such a bucket, until every one fits. ``size``
    names the column with a row's bytes (null counts as 0); ``key`` is hashed
    together with the other columns, so different rows of one hot key spread too.

    A single row above the limit gets a bucket of its own. Rows equal in every
    column can't be told apart by bits: where they exceed the limit they are
    dealt in turn to numbered overflow shards (``s0110.3``). An empty table
    gives an empty result; an existing column ``shard`` is replaced.

    Each pass sums bytes per hash cell (combined before the shuffle) and joins
    only the small directory back, so no shard's rows meet in one task.
    """
    spark, rows = df.sparkSession, df.drop("shard")
    names = rows.columns
    content = F.xxhash64(F.col(key), *[F.col(c) for c in names if c != key])
    rows = rows.withColumn("_hash", F.shiftrightunsigned(content, 64 - HASH_BITS))
    sized = rows.select("_hash", F.coalesce(F.col(size), F.lit(0)).cast("long").alias("bytes"))
    folder = run_folder(spark, "shards")
    placed = rows.withColumn("_place", F.lit(None).cast("struct<bits:int,parts:int>"))
    bits = 0
    while bits < HASH_BITS:
        cells = (
            sized.groupBy(_prefix(F.col("_hash"), bits + STEP).alias("cell"))
            .agg(F.sum("bytes").alias("bytes"), F.min("_hash").alias("low"), F.max("_hash").alias("high"), F.count("*").alias("n"))
        )
        levels = cells.select("*", F.explode(F.sequence(F.lit(bits), F.lit(bits + STEP))).alias("depth"))
        levels = levels.withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {bits + STEP} - depth)"))
        buckets = levels.groupBy("depth", "bucket").agg(
            F.sum("bytes").alias("total"), (F.min("low") == F.max("high")).alias("alike"), F.sum("n").alias("rows")
        )
        parts = F.when((F.col("total") > max_bytes) & (F.col("rows") > 1), F.ceil(2 * F.col("total") / max_bytes)).otherwise(1)
        settled = buckets.where((F.col("total") <= max_bytes) | F.col("alike")).withColumn("parts", parts.cast("int"))
        directory = (
            levels.join(settled, ["depth", "bucket"], "left")
            .groupBy("cell")
            .agg(F.min(F.when(F.col("parts").isNotNull(), F.struct(F.col("depth").alias("bits"), "parts"))).alias("found"))
        )
        directory = write_and_read(spark, directory, f"{folder}/bits-{bits + STEP}")
        placed = (
            placed.withColumn("cell", _prefix(F.col("_hash"), bits + STEP))
            .join(directory, "cell", "left")
            .withColumn("_place", F.coalesce("_place", "found"))
            .drop("cell", "found")
        )
        still_open = directory.where("found is null").select("cell")
        if still_open.isEmpty():
            break
        bits += STEP
        sized = sized.withColumn("cell", _prefix(F.col("_hash"), bits)).join(still_open, "cell", "left_semi").drop("cell")
    depth = F.col("_place.bits")
    prefix = F.expr(f"shiftrightunsigned(_hash, {HASH_BITS} - _place.bits)")
    name = F.concat(F.lit("s"), F.when(depth > 0, F.lpad(F.bin(prefix), depth, F.lit("0"))).otherwise(""))
    turn = F.pmod(F.monotonically_increasing_id(), F.col("_place.parts"))
    name = F.when(F.col("_place.parts") > 1, F.concat(name, F.lit("."), turn.cast("string"))).otherwise(name)
    return placed.select(*names, name.alias("shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one folder of a new table; a shard is small enough for one task."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
