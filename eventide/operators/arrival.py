"""Arrival order: stream time and lateness labels, computed in parallel.

An event-time aggregate that consumes a message log keeps, per log
partition, a *stream time*: the largest event time it has seen so far. A
record arriving when the end of its window plus a grace period is already at
or before the stream time is dropped. Replaying that decision over a landed
log is a running maximum in offset order within each partition.

A plain ``max(...) OVER (PARTITION BY partition ORDER BY offset)`` puts a
whole log partition into one task, and one partition may hold a third of the
data. Here the offsets are cut into fixed-size chunks instead:

1. hash the rows by ``(partition, chunk)``; every chunk holds at most
   ``chunk_size`` records, whatever the skew between partitions;
2. take each chunk's maximum, partially aggregated before its small shuffle;
3. run the prefix maximum over the small per-chunk table, one row per chunk;
4. join that prefix back and combine it with the running maximum inside the
   chunk using ``greatest``, which skips nulls.

Only the chunk table (rows / chunk_size) is ever ordered within one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_ms

DEFAULT_CHUNK_SIZE = 1 << 16

ON_TIME = "on_time"
OUT_OF_ORDER = "out_of_order"
DROPPED = "dropped"

_CHUNK = "_arrival_chunk"
_CHUNK_MAX = "_arrival_chunk_max"
_BEFORE = "_arrival_before_chunk"


def with_stream_time(
    df: DataFrame,
    partition_cols: list[str],
    ts_ms_col: str,
    order_col: str = "offset",
    out_col: str = "stream_time_ms",
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    dedupe: bool = True,
) -> DataFrame:
    """Add ``out_col``: the largest ``ts_ms_col`` among earlier rows of the partition.

    Earlier means a smaller ``order_col`` within the same ``partition_cols``;
    the first row of a partition gets null. With ``dedupe`` the rows are also
    reduced to one per ``(partition_cols, order_col)``, sharing the shuffle.
    """
    keyed = df.withColumn(_CHUNK, floor_ms(order_col, chunk_size))
    chunk_key = [*partition_cols, _CHUNK]
    rows = keyed.repartition(*chunk_key)
    if dedupe:
        rows = rows.dropDuplicates([*chunk_key, order_col])

    # Copies cannot change a maximum, so the chunk maxima come from the raw rows:
    # the partial aggregate leaves one row per chunk and task before its shuffle.
    earlier_chunks = Window.partitionBy(*partition_cols).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        keyed.groupBy(*chunk_key)
        .agg(F.max(ts_ms_col).alias(_CHUNK_MAX))
        .select(*chunk_key, F.max(_CHUNK_MAX).over(earlier_chunks).alias(_BEFORE))
    )

    earlier_rows = Window.partitionBy(*chunk_key).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(prefix, chunk_key, "inner")
        .withColumn(out_col, F.greatest(F.max(ts_ms_col).over(earlier_rows), F.col(_BEFORE)))
        .drop(_CHUNK, _BEFORE)
    )


def lateness_label(
    ts_ms: Column, window_end_ms: Column, stream_time_ms: Column, grace_ms: int | Column = 0
) -> Column:
    """``on_time``, ``out_of_order`` or ``dropped`` for one record.

    On time: first of its partition or not behind stream time. Dropped: its
    window's end plus grace is at or before stream time. Otherwise the record
    is out of order but its window is still open, so it counts.
    """
    grace = grace_ms if isinstance(grace_ms, Column) else F.lit(grace_ms).cast("long")
    return (
        F.when(stream_time_ms.isNull() | (ts_ms >= stream_time_ms), F.lit(ON_TIME))
        .when(window_end_ms + grace <= stream_time_ms, F.lit(DROPPED))
        .otherwise(F.lit(OUT_OF_ORDER))
    )

