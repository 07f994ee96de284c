"""Exactly-once building blocks for micro-batch jobs over message logs.

Per log partition a job keeps a *mark*: the highest offset it has consumed
and the stream time (largest counted event time) so far. A log delivers each
partition in offset order, so a record at or below the mark is a
redelivery: it is looked up among the consumed positions and skipped, and a job
stops rather than lose one that was never seen; copies inside one batch share a position and are
collapsed. Marks are one row per log partition and are stored as versioned
state tables (see :mod:`eventide.streaming.state`), so a retried batch sees
the same marks and produces the same output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.state import (
    committed_attempt,
    committed_attempts,
    latest_version_path,
    new_attempt,
    partition_values,
    path_exists,
    version_path,
)

MARK_OFFSET = "mark_offset"
MARK_STREAM_TIME = "mark_stream_time_ms"
#: Offsets of each log partition that are worked on at a time.
STEP_OFFSETS = 10_000_000


def read_latest(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame | None:
    path = latest_version_path(spark, state_dir, before)
    return spark.read.parquet(path) if path else None


class OutOfOrderDelivery(RuntimeError):
    """A record arrived after later ones of its log partition had been counted."""


def unseen_records(batch: DataFrame, seen: DataFrame | None, partition_cols: list[str]) -> DataFrame:
    """Rows whose log position isn't among the ``seen`` ones, one per position, in any order.

    Only the positions within the batch's offset range are read.
    """
    position = [*partition_cols, "offset"]
    distinct = batch.dropDuplicates(position)
    if seen is None:
        return distinct
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    return distinct.join(seen.where(F.col("offset").between(low, high)).select(*position), position, "left_anti")


def at_or_below(batch: DataFrame, marks: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows that don't lie above their partition's mark."""
    joined = batch.join(marks.select(*partition_cols, MARK_OFFSET), partition_cols)
    return joined.where(F.col("offset") <= F.col(MARK_OFFSET)).select(*batch.columns)


def fresh_records(
    batch: DataFrame,
    marks: DataFrame | None,
    partition_cols: list[str],
    seen: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Rows above their partition's mark, one per log position.

    ``seen`` gives the consumed positions and is only called when a row lies at
    or below the mark: it must be a redelivery of one of them; else ``OutOfOrderDelivery`` is raised, since the
    order of its partition can no longer be replayed. ``marks`` has one row per
    log partition, so the join's small side is bounded by the topic's partition
    count; AQE broadcasts it.
    """
    distinct = batch.dropDuplicates([*partition_cols, "offset"])
    if marks is None:
        return distinct
    joined = distinct.join(marks.select(*partition_cols, MARK_OFFSET), partition_cols, "left")
    above = F.col(MARK_OFFSET).isNull() | (F.col("offset") > F.col(MARK_OFFSET))
    if seen is not None:
        below = joined.where(~above)
        if not below.isEmpty() and not (lost := unseen_records(below, seen(), partition_cols)).isEmpty():
            row = lost.first()
            where = ", ".join(f"{c}={row[c]}" for c in [*partition_cols, "offset"])
            raise OutOfOrderDelivery(f"a record at {where} arrived after later ones of its partition")
    return joined.where(above).drop(MARK_OFFSET)


def in_steps(batch: DataFrame, partition_cols: list[str], offsets: int, folder: str) -> Iterator[DataFrame]:
    """Cut a batch of any size into parts, each the next ``offsets`` offsets of every log partition.

    A larger batch is first written to ``folder``, a subfolder for each part, in
    one pass without a shuffle.
    """
    ends = batch.groupBy(*partition_cols).agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    ranges = ends.collect()  # a row per log partition
    if all(r["_low"] is None or r["_high"] - r["_low"] < offsets for r in ranges):
        yield batch
        return
    spark = batch.sparkSession
    starts = spark.createDataFrame(ranges, ends.schema).drop("_high")
    same = [F.col(f"batch.{c}").eqNullSafe(F.col(f"starts.{c}")) for c in partition_cols]
    step = F.coalesce(F.floor((F.col("batch.offset") - F.col("_low")) / offsets), F.lit(0)).alias("_step")
    placed = batch.alias("batch").join(F.broadcast(starts.alias("starts")), same).select("batch.*", step)
    placed.write.partitionBy("_step").parquet(folder)
    for n in sorted(partition_values(spark, folder, "_step")):
        yield spark.read.schema(batch.schema).parquet(f"{folder}/_step={n}")


def process_in_steps(
    spark: SparkSession,
    work_dir: str,
    commits_dir: str,
    batch: DataFrame,
    batch_id: int,
    partition_cols: list[str],
    offsets: int,
    process: Callable[[DataFrame, int], None],
) -> None:
    """Hand a micro-batch to ``process`` in bounded parts, each with the number of its step.

    Steps are numbered on from those already committed. A finished batch is
    skipped. One that is run again after a failure brings records of its
    committed steps once more, which ``process`` has to skip like any redelivery.
    """
    batches = BatchLedger(spark, f"{work_dir}/batches")
    attempt = batches.begin(batch_id)
    if attempt is None:
        return
    before = read_latest(spark, batches.commits_dir, batch_id)
    step = before.first()["next_step"] if before is not None else 0
    while committed_attempt(spark, commits_dir, step):
        step += 1
    for part in in_steps(batch, partition_cols, offsets, batches.path("parts", batch_id, attempt)):
        process(part, step)
        step += 1
    batches.commit(batch_id, attempt, spark.createDataFrame([(step,)], "next_step long").coalesce(1))


def advance_marks(
    marks: DataFrame | None,
    fresh: DataFrame,
    partition_cols: list[str],
    counted_times: DataFrame | None = None,
) -> DataFrame:
    """New marks: highest offset consumed and largest counted event time per partition.

    ``counted_times`` holds ``partition_cols`` and ``ts_ms`` of the records
    that advance stream time; offsets come from every fresh record.
    """
    parts = [
        fresh.groupBy(*partition_cols).agg(
            F.max("offset").alias(MARK_OFFSET), F.lit(None).cast("long").alias(MARK_STREAM_TIME)
        )
    ]
    if counted_times is not None:
        parts.append(
            counted_times.groupBy(*partition_cols).agg(
                F.lit(None).cast("long").alias(MARK_OFFSET), F.max("ts_ms").alias(MARK_STREAM_TIME)
            )
        )
    if marks is not None:
        parts.append(marks.select(*partition_cols, MARK_OFFSET, MARK_STREAM_TIME))
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined.groupBy(*partition_cols).agg(
        F.max(MARK_OFFSET).alias(MARK_OFFSET), F.max(MARK_STREAM_TIME).alias(MARK_STREAM_TIME)
    )


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_seconds: int | None = None,
    wait: bool = True,
    output_mode: str | None = None,
):
    """Start ``handler`` as a ``foreachBatch`` query.

    ``trigger_seconds=None`` processes everything available and stops
    (``availableNow``); otherwise the query commits every ``trigger_seconds``.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if output_mode:
        writer = writer.outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if trigger_seconds is None else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def batch_output(root: str, batch_id: int, attempt: str) -> str:
    """Folder of one attempt at a batch's output; a new attempt never touches an old one."""
    return f"{root}/batch_id={batch_id}/attempt={attempt}"


class BatchLedger:
    """Which attempt of each micro-batch is committed.

    A batch attempt writes all its outputs into folders named by
    ``(batch_id, attempt)`` and commits by writing one small table as version
    ``batch_id`` of ``commits_dir`` last. Readers keep only committed
    attempts, and a batch that is already committed is skipped when a
    restarted query runs it again. Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str, commits_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.commits_dir = commits_dir or f"{root}/commits"

    def committed(self) -> dict[int, str]:
        return committed_attempts(self.spark, self.commits_dir)

    def begin(self, batch_id: int) -> str | None:
        """A new attempt id, or None when the batch is already committed."""
        return None if committed_attempt(self.spark, self.commits_dir, batch_id) else new_attempt()

    def path(self, kind: str, batch_id: int, attempt: str) -> str:
        return batch_output(f"{self.root}/{kind}", batch_id, attempt)

    def commit(self, batch_id: int, attempt: str, marker: DataFrame | None = None) -> None:
        if marker is None:
            marker = self.spark.createDataFrame([(batch_id,)], "batch_id long")
        marker.write.parquet(version_path(self.commits_dir, batch_id, attempt))

    def committed_pairs(self, extra: tuple[int, str] | None = None) -> DataFrame:
        pairs = sorted(self.committed().items())
        if extra is not None:
            pairs.append(extra)
        return self.spark.createDataFrame(pairs, "batch_id int, attempt string")

    def read(self, kind: str, ddl: str, extra: tuple[int, str] | None = None) -> DataFrame:
        """Every committed attempt's rows of ``kind`` (plus the attempt ``extra``)."""
        full = f"{ddl}, batch_id int, attempt string"
        root = f"{self.root}/{kind}"
        if not path_exists(self.spark, root):
            return self.spark.createDataFrame([], full)
        rows = self.spark.read.schema(full).parquet(root)
        return rows.join(self.committed_pairs(extra), ["batch_id", "attempt"], "left_semi")
