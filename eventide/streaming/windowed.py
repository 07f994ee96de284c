"""Windowed counts and leaderboards on streams, with exact per-partition lateness.

Spark's event-time watermark is one value for the whole stream and moves only
between micro-batches. The jobs here reproduce instead what a per-partition
stream processor decides record by record: a counted record is dropped when
its window end plus grace is at or before the largest counted event time XX redeliveries against the per-partition marks and collapses copies;
2. computes each record's stream time inside the step with the chunked
   running maximum, raised to the partition's mark from earlier steps;
3. adds the step's counts to the current totals, which are kept by day
   (:mod:`eventide.streaming.daily`), so only the days it touched are read
   and written, however many steps came before;
4. writes the totals it changed;
5. optionally ranks each group with a changed total anew;
6. optionally publishes, once, the leaderboards of hours that have closed in
   every partition;
7. writes the new marks as version ``b`` of the marks: the commit.

Every output of an attempt at step ``b`` lives in new folders named by ``b``
and the attempt; writing the marks last commits the attempt, and readers only
see committed attempts. A batch that is already committed is skipped when a
restarted query replays it, and a failed attempt leaves only unread folders,
so nothing is lost, doubled, overwritten or deleted. The result tables are
derived from the written folders, never collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.binary import utf8_bytes, windowed_key
from eventide.functions.time import DAY_MS, epoch_ms, floor_ms
from eventide.operators.arrival import with_stream_time
from eventide.operators.changelog import latest_per_key
from eventide.operators.ranking import render_ranked, top_n
from eventide.sources.sinks import publish_records, write_and_read, write_table
from eventide.streaming.daily import DailyTable
from eventide.streaming.incremental import (
    MARK_STREAM_TIME,
    STEP_OFFSETS,
    BatchLedger,
    advance_marks,
    fresh_records,
    process_in_steps,
    read_latest,
    run_stream,
)
from eventide.streaming.state import latest_version_path, version_name, version_path


@dataclass
class WindowedCountJob:
    """How a stream is counted.

    ``partition_cols`` name the log partition; ``ts_col`` is the event time;
    ``counted`` selects the records that count and advance stream time (all
    when ``None``); ``key_cols`` are grouping keys besides the window;
    ``prepare`` maps fresh raw rows of a batch to rows with those columns (for
    example by decoding); it gets a function that names a new folder for a
    side output of the batch attempt. With ``slide_ms`` windows hop: a record
    lies in ``window_ms / slide_ms`` windows and counts in those still open at
    its stream time. ``publish_updates`` turns each batch's changed totals
    into ``key``/``value`` records. They and, with ``publish_topic_records``, the
    leaderboard revisions go to ``sink`` (see ``sources.sinks.kafka_sink``), or
    into a topic folder under ``work_dir`` without one. A batch that is retried
    after a failure reaches a sink again, with the same records. ``publish_final`` needs to know how many log
    partitions will bring counted records (``expected_partitions``): until each
    of them has, no window is closed in all of them. At most ``step_offsets``
    offsets of each log partition are worked on at a time.
    """

    work_dir: str
    partition_cols: list[str]
    ts_col: str
    window_ms: int
    grace_ms: int = 0
    slide_ms: int | None = None
    key_cols: list[str] = field(default_factory=list)
    counted: Callable[[], Column] | None = None
    prepare: Callable[[DataFrame, Callable[[str], str]], DataFrame] | None = None
    top_n: int | None = None
    item_col: str | None = None
    publish_final: bool = False
    expected_partitions: int = 1
    publish_topic_records: bool = False
    topic: str = "updates"
    publish_updates: Callable[[DataFrame], DataFrame] | None = None
    sink: Callable[[DataFrame], None] | None = None
    step_offsets: int = STEP_OFFSETS

    @property
    def marks_dir(self) -> str:
        return f"{self.work_dir}/marks"

    @property
    def published_dir(self) -> str:
        return f"{self.work_dir}/published"

    @property
    def group_cols(self) -> list[str]:
        return [c for c in self.key_cols if c != self.item_col] + ["window_start_ms"]

    @property
    def count_key(self) -> list[str]:
        return [*self.key_cols, "window_start_ms"]

    def ledger(self, spark: SparkSession) -> BatchLedger:
        return BatchLedger(spark, self.work_dir, self.marks_dir)

    def _ddl(self, kind: str) -> str:
        keys = [f"{k} string" for k in self.key_cols]
        groups = [f"{k} string" for k in self.group_cols[:-1]]
        columns = {
            "positions": [*(f"{c} {'int' if c == 'partition' else 'string'}" for c in self.partition_cols), "offset bigint"],
            "totals": [*keys, "window_start_ms bigint", "views bigint", "changed boolean"],
            "updates": [*keys, "window_start_ms bigint", "views bigint"],
            "boards": [*groups, "window_start_ms bigint", "pages string"],
            "final": [*groups, "window_start_ms bigint", "pages string"],
        }[kind]
        return ", ".join(columns)

    def totals(self, spark: SparkSession) -> DailyTable:
        """Current counts per key; ``changed`` marks those that their day's last batch changed."""
        return DailyTable(spark, f"{self.work_dir}/totals", self._ddl("totals"))

    def add_counts(self, old: DataFrame, new: DataFrame) -> DataFrame:
        rows = old.withColumn("changed", F.lit(False)).unionByName(new.withColumn("changed", F.lit(True)))
        return rows.groupBy(*self.count_key).agg(F.sum("views").cast("long").alias("views"), F.max("changed").alias("changed"))

    def _committed(self, spark: SparkSession, before: int | None = None) -> str | None:
        """Name of the newest committed version of the marks, which the totals share."""
        path = latest_version_path(spark, self.marks_dir, before)
        return path.rsplit("/", 1)[1] if path else None

    # -- one micro-batch -------------------------------------------------------------

    def process(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        process_in_steps(
            spark,
            self.work_dir,
            self.marks_dir,
            batch,
            batch_id,
            self.partition_cols,
            self.step_offsets,
            lambda part, step: self._process_step(spark, part, step),
        )

    def _process_step(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        attempt = self.ledger(spark).begin(batch_id)
        if attempt is None:
            return
        marks = read_latest(spark, self.marks_dir, batch_id)
        ledger = self.ledger(spark)
        fresh = fresh_records(
            batch, marks, self.partition_cols, lambda: ledger.read("positions", self._ddl("positions"))
        ).persist()
        try:
            write_table(fresh.select(*self.partition_cols, "offset"), ledger.path("positions", batch_id, attempt))
            self._process(spark, fresh, marks, batch_id, attempt)
        finally:
            fresh.unpersist()

    def _process(
        self, spark: SparkSession, fresh: DataFrame, marks: DataFrame | None, batch_id: int, attempt: str
    ) -> None:
        ledger = self.ledger(spark)
        rows = self.prepare(fresh, lambda kind: ledger.path(kind, batch_id, attempt)) if self.prepare else fresh
        is_counted = self.counted() if self.counted is not None else F.lit(True)
        ts_ms = epoch_ms(self.ts_col)
        step = self.slide_ms or self.window_ms
        counted = rows.where(is_counted).withColumn("ts_ms", ts_ms).withColumn("window_start_ms", floor_ms(ts_ms, step))
        timed = with_stream_time(counted, self.partition_cols, "ts_ms", dedupe=False)
        stream_time = F.col("stream_time_ms")
        if marks is not None:
            timed = timed.join(
                marks.select(*self.partition_cols, F.col(MARK_STREAM_TIME).alias("_mark")), self.partition_cols, "left"
            )
            stream_time = F.greatest(stream_time, F.col("_mark"))
        timed = timed.withColumn("_stream", stream_time)
        if self.slide_ms:
            hops = F.explode(F.sequence(F.lit(0), F.lit(self.window_ms // self.slide_ms - 1))).alias("_hop")
            timed = timed.select("*", hops).withColumn(
                "window_start_ms", F.col("window_start_ms") - F.col("_hop") * F.lit(self.slide_ms)
            )
        window_end = F.col("window_start_ms") + F.lit(self.window_ms)
        kept = timed.where(F.col("_stream").isNull() | (window_end + F.lit(self.grace_ms) > F.col("_stream")))

        counts = kept.groupBy(*self.count_key).agg(F.count(F.lit(1)).alias("views"))
        version = version_name(batch_id, attempt)
        totals = self.totals(spark).merge(self._committed(spark, batch_id), version, counts, self.add_counts)
        updates = totals.where("changed").drop("changed")
        write_table(updates, ledger.path("updates", batch_id, attempt))
        if self.publish_updates is not None:
            self._publish(self.publish_updates(updates), batch_id, attempt, spark)
        if self.top_n:
            self._rank_changed(spark, totals, batch_id, attempt)

        new_marks = advance_marks(marks, fresh, self.partition_cols, counted.select(*self.partition_cols, "ts_ms"))
        if self.publish_final:
            self._publish_closed(spark, new_marks, batch_id, attempt)
        ledger.commit(batch_id, attempt, new_marks)

    def _publish(self, records: DataFrame, batch_id: int, attempt: str, spark: SparkSession) -> None:
        if self.sink is not None:
            self.sink(records)
            return
        # In the raw layout each batch is a partition of its own, so no position repeats.
        records = records.withColumn("partition", F.lit(batch_id))
        publish_records(records, self.ledger(spark).path("topic", batch_id, attempt), self.topic)

    def _rank_changed(self, spark: SparkSession, totals: DataFrame, batch_id: int, attempt: str) -> None:
        """Write the leaderboards of all groups in which a total changed."""
        groups = self.group_cols
        grouped = totals.withColumn("_group", F.struct(*groups))
        touched = grouped.join(grouped.where("changed").select("_group").distinct(), "_group", "left_semi")
        ranked = top_n(touched.select(*groups, self.item_col, "views"), groups, self.top_n, "views", self.item_col)
        boards = write_and_read(
            spark, render_ranked(ranked, groups, self.item_col), self.ledger(spark).path("boards", batch_id, attempt)
        )
        if self.publish_topic_records:
            records = boards.select(windowed_key(groups[0], "window_start_ms").alias("key"), utf8_bytes("pages").alias("value"))
            self._publish(records, batch_id, attempt, spark)

    def _publish_closed(self, spark: SparkSession, marks: DataFrame, batch_id: int, attempt: str) -> None:
        """Publish, once, leaderboards of windows closed in every partition."""
        started, low = marks.agg(F.count(MARK_STREAM_TIME), F.min(MARK_STREAM_TIME)).first()
        if started < self.expected_partitions:
            low = None
        previous = read_latest(spark, self.published_dir, batch_id)
        through = previous.first()["through_ms"] if previous is not None else None
        new_through = through if low is None else (low if through is None else max(through, low))
        if new_through is not None and (through is None or new_through > through):
            window_end = F.col("window_start_ms") + F.lit(self.window_ms)
            closing = window_end <= F.lit(new_through)
            if through is not None:
                closing = closing & (window_end > F.lit(through))
            first = float("-inf") if through is None else (through - self.window_ms) // DAY_MS * DAY_MS
            totals = self.totals(spark).read(version_name(batch_id, attempt), lambda day: first <= day <= new_through)
            counts = totals.where(closing).select(*self.count_key, "views")
            ranked = top_n(counts, self.group_cols, self.top_n, "views", self.item_col)
            write_table(
                render_ranked(ranked, self.group_cols, self.item_col),
                self.ledger(spark).path("final", batch_id, attempt),
            )
        marker = spark.createDataFrame([(new_through,)], "through_ms long")
        write_table(marker.coalesce(1), version_path(self.published_dir, batch_id, attempt))

    # -- running ----------------------------------------------------------------------

    def run(self, spark: SparkSession, stream: DataFrame, trigger_seconds: int | None = None) -> None:
        """Process what is available and stop, or with ``trigger_seconds`` run until stopped."""
        run_stream(
            stream,
            lambda batch, batch_id: self.process(spark, batch, batch_id),
            f"{self.work_dir}/checkpoint",
            trigger_seconds,
        )

    def start(self, spark: SparkSession, stream: DataFrame, trigger_seconds: int = 10):
        """Start a continuous query committing every ``trigger_seconds``; returns the query."""
        return run_stream(
            stream,
            lambda batch, batch_id: self.process(spark, batch, batch_id),
            f"{self.work_dir}/checkpoint",
            trigger_seconds,
            wait=False,
        )

    # -- results ------------------------------------------------------------------------

    def counts(self, spark: SparkSession) -> DataFrame:
        """Current totals per key over every committed batch."""
        return self.totals(spark).read(self._committed(spark)).drop("changed")

    def changed_counts(self, spark: SparkSession) -> DataFrame:
        """The log of totals emitted after each committed batch, with its batch id."""
        return self.ledger(spark).read("updates", self._ddl("updates")).drop("attempt")

    def update_log(self, spark: SparkSession) -> DataFrame:
        """Every leaderboard revision, one per group per committed batch that changed it."""
        return self.ledger(spark).read("boards", self._ddl("boards")).drop("attempt")

    def latest_boards(self, spark: SparkSession) -> DataFrame:
        latest = latest_per_key(self.update_log(spark), self.group_cols, ["batch_id"], ["pages"])
        return latest.select(*self.group_cols, "pages")

    def final_boards(self, spark: SparkSession) -> DataFrame:
        """Leaderboards published once their window closed, one row per group."""
        return self.ledger(spark).read("final", self._ddl("final")).select(*self.group_cols, "pages")
