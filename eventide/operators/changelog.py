"""Changelogs: compaction, running counts and neighbour comparison.

A changelog holds successive values per key; the record with the highest
log position is current, and a null value deletes the key. Compaction is a
``max_by`` aggregate, which Spark evaluates partially on each task before the
shuffle, so a key with millions of updates still reaches one reducer as one
row per task. Merging batches with it is commutative, associative and
idempotent: replaying a batch, or applying batches in another order, gives
the same table as long as deletions are kept as tombstones.

Ordered per-key operations (running counts, previous value) would put a hot
key's whole history into one task if written as one window. They are split
into ordered chunks instead: per-chunk summaries are small, a window over the
summaries carries state from chunk to chunk, and the rows are finished
inside their own chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def latest_per_key(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    value_cols: list[str],
) -> DataFrame:
    """The row with the largest ``order_cols`` (compared in order) for each key.

    Returns ``key_cols`` plus ``order_cols`` and ``value_cols`` of that row.
    Copies of one record share the ordering and the values, so duplicates
    need no separate removal.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct(*[F.col(c) for c in order_cols + value_cols])
    return (
        df.groupBy(*key_cols)
        .agg(F.max_by(payload, order).alias("_latest"))
        .select(*key_cols, *[F.col(f"_latest.{c}").alias(c) for c in order_cols + value_cols])
    )


def running_count(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    chunk: Column,
    out_col: str = "running",
) -> DataFrame:
    """``out_col`` = rows of the key up to and including this one in ``order_cols`` order.

    ``chunk`` must be non-decreasing in the order (for example the event time
    floored to a minute); each task then orders only one chunk of one key.
    """
    keyed = df.withColumn(_CHUNK, chunk)
    chunk_key = [*key_cols, _CHUNK]
    before = Window.partitionBy(*key_cols).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*chunk_key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*chunk_key, F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_before"))
    )
    within = Window.partitionBy(*chunk_key).orderBy(*order_cols)
    return (
        keyed.join(offsets, chunk_key, "inner")
        .withColumn(out_col, F.col("_before") + F.row_number().over(within))
        .drop(_CHUNK, "_before")
    )


def with_previous(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    value_col: str,
    chunk: Column,
    out_col: str,
) -> DataFrame:
    """``out_col`` = ``value_col`` of the key's immediately preceding row (null for the first).

    A preceding row whose value is null also gives null, as a plain ``lag``.
    """
    keyed = df.withColumn(_CHUNK, chunk)
    chunk_key = [*key_cols, _CHUNK]
    order = F.struct(*[F.col(c) for c in order_cols])
    last_of_chunk = keyed.groupBy(*chunk_key).agg(
        F.max_by(F.struct(F.col(value_col).alias("v")), order).alias("_last")
    )
    chunks = Window.partitionBy(*key_cols).orderBy(_CHUNK)
    carried = last_of_chunk.select(*chunk_key, F.lag("_last").over(chunks).alias("_carry"))
    within = Window.partitionBy(*chunk_key).orderBy(*order_cols)
    prev = F.lag(F.struct(F.col(value_col).alias("v"))).over(within)
    return (
        keyed.join(carried, chunk_key, "inner")
        .withColumn("_prev", prev)
        .withColumn(out_col, F.when(F.col("_prev").isNotNull(), F.col("_prev.v")).otherwise(F.col("_carry.v")))
        .drop(_CHUNK, "_prev", "_carry")
    )
