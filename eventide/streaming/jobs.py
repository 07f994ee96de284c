"""The streaming jobs: hourly counts, running and final leaderboards, tagged counts.

Each job reads its table as a file stream (a Kafka source with the same
columns works the same way) and takes the backlog as one batch, since landed
files need not follow the log's order; the batch is then worked on in steps of
bounded size. The job that relies on Spark's watermark lands the backlog in
slices instead. Each runs micro-batches through
:class:`~eventide.streaming.windowed.WindowedCountJob` and returns the result
table derived from what the batches wrote. ``trigger_seconds=None`` processes
what is available and stops; a number keeps the query running and commits at
that interval (the leaderboard commits every 10 seconds).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import is_article
from eventide.functions.time import HOUR_MS, TEN_SECONDS_MS
from eventide.operators.changelog import latest_per_key
from eventide.operators.records import RAW_PARTITION, VIEW_PARTITION
from eventide.functions.binary import utf8_bytes
from eventide.plans import ticks
from eventide.plans.views import decode_views, quarantined, registry
from eventide.session import run_folder
from eventide.sources.sinks import read_current, write_table, write_version
from eventide.sources.tables import read_table, read_table_stream, table_path
from eventide.streaming.incremental import BatchLedger, run_stream
from eventide.streaming.state import partition_values
from eventide.streaming.windowed import WindowedCountJob

LEADERBOARD_SIZE = 100
COMMIT_SECONDS = 10
#: Batches that a landed backlog is cut into where a watermark has to advance.
BACKLOG_SLICES = 8
#: Where live tick counts start unless told otherwise: a Monday within the landed ticks.
LIVE_START = datetime(2025, 2, 17, tzinfo=UTC)


def article_count_job(
    work_dir: str, top: int | None = None, publish_final: bool = False, expected_partitions: int = 1
) -> WindowedCountJob:
    """Hourly article counts per industry and page over the page-view stream."""
    return WindowedCountJob(
        work_dir=work_dir,
        partition_cols=VIEW_PARTITION,
        ts_col="ts",
        window_ms=HOUR_MS,
        grace_ms=0,
        key_cols=["industry", "page"],
        counted=lambda: is_article("flags"),
        top_n=top,
        item_col="page",
        publish_final=publish_final,
        expected_partitions=expected_partitions,
    )


def page_view_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table_stream(spark, base_dir, "page_views")


def run_hourly_counts(spark: SparkSession, stream: DataFrame, work_dir: str, trigger_seconds: int | None = None) -> DataFrame:
    job = article_count_job(work_dir)
    job.run(spark, stream, trigger_seconds)
    return job.counts(spark).select(
        "industry",
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(HOUR_MS)).alias("window_end_ms"),
        "page",
        "views",
    )


def stream_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly article counts maintained over the page-view stream, late views dropped."""
    return run_hourly_counts(spark, page_view_stream(spark, base_dir), run_folder(spark, "stream_hourly_counts"))


def run_running_leaderboard(
    spark: SparkSession, stream: DataFrame, work_dir: str, trigger_seconds: int | None = None
) -> WindowedCountJob:
    job = article_count_job(work_dir, top=LEADERBOARD_SIZE)
    job.run(spark, stream, trigger_seconds)
    return job


def stream_top_articles_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest revision of every hourly top-100 leaderboard kept current while views stream in."""
    job = run_running_leaderboard(spark, page_view_stream(spark, base_dir), run_folder(spark, "top_articles_running"))
    return job.latest_boards(spark)


def top_articles_update_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every leaderboard revision the running job published, with the batch that published it."""
    job = run_running_leaderboard(spark, page_view_stream(spark, base_dir), run_folder(spark, "top_articles_updates"))
    return job.update_log(spark).select("industry", "window_start_ms", "batch_id", "pages")


def run_final_leaderboard(
    spark: SparkSession, stream: DataFrame, work_dir: str, expected_partitions: int, trigger_seconds: int | None = None
) -> DataFrame:
    job = article_count_job(work_dir, LEADERBOARD_SIZE, True, expected_partitions)
    job.run(spark, stream, trigger_seconds)
    return job.final_boards(spark)


def stream_top_articles_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hourly leaderboard published once, when its hour has closed in every partition."""
    partitions = read_table(spark, base_dir, "page_views").where(is_article("flags")).select("partition").distinct().count()
    return run_final_leaderboard(spark, page_view_stream(spark, base_dir), run_folder(spark, "top_articles_final"), partitions)


def tagged_count_job(work_dir: str, grace_ms: int = 0) -> WindowedCountJob:
    return WindowedCountJob(
        work_dir=work_dir,
        partition_cols=RAW_PARTITION,
        ts_col="timestamp",
        window_ms=TEN_SECONDS_MS,
        grace_ms=grace_ms,
    )


def run_tagged_event_counts(
    spark: SparkSession, stream: DataFrame, work_dir: str, grace_ms: int = 0, trigger_seconds: int | None = None
) -> DataFrame:
    job = tagged_count_job(work_dir, grace_ms)
    job.run(spark, stream, trigger_seconds)
    return job.counts(spark).select("window_start_ms", F.col("views").alias("events"))


def stream_tagged_event_counts(spark: SparkSession, base_dir: str, grace_ms: int = 0) -> DataFrame:
    """Tagged events per 10 s window on a stream, late events dropped beyond the grace."""
    stream = read_table_stream(spark, base_dir, "tagged_event_records")
    return run_tagged_event_counts(spark, stream, run_folder(spark, "stream_tagged_event_counts"), grace_ms)


def avro_article_job(
    work_dir: str, schemas: dict[int, dict], sink: Callable[[DataFrame], None] | None = None
) -> WindowedCountJob:
    """Hourly top-100 over raw Avro page-view records, with a per-batch quarantine."""

    def decode(fresh: DataFrame, side_output: Callable[[str], str]) -> DataFrame:
        # Decode once per batch: land the decoded batch, then split it.
        landed = side_output("decoded")
        write_table(decode_views(fresh, schemas), landed)
        decoded = fresh.sparkSession.read.parquet(landed)
        write_table(quarantined(decoded), side_output("quarantine"))
        return decoded.where(F.col("status") == "ok").select(
            "topic", "partition", "offset", F.col("timestamp").alias("ts"), "user", "page", "industry", "flags"
        )

    return WindowedCountJob(
        work_dir=work_dir,
        partition_cols=RAW_PARTITION,
        ts_col="ts",
        window_ms=HOUR_MS,
        grace_ms=0,
        key_cols=["industry", "page"],
        counted=lambda: is_article("flags"),
        prepare=decode,
        top_n=LEADERBOARD_SIZE,
        item_col="page",
        publish_topic_records=True,
        sink=sink,
    )


def run_top_articles_stream_job(
    spark: SparkSession,
    stream: DataFrame,
    schemas: dict[int, dict],
    work_dir: str,
    trigger_seconds: int | None = None,
    sink: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Decode raw Avro views, drop late articles, publish every leaderboard revision.

    ``stream`` is any stream of raw records (a Kafka topic or landed record
    files). Run continuously with ``trigger_seconds=COMMIT_SECONDS`` to update
    results every 10 seconds; revisions are also published as records keyed by
    industry and window start: to ``sink``, or under ``<work_dir>/topic``.
    """
    job = avro_article_job(work_dir, schemas, sink)
    job.run(spark, stream, trigger_seconds)
    return job.latest_boards(spark)


def top_articles_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final published state of the streaming top-articles job over raw Avro records."""
    stream = read_table_stream(spark, base_dir, "view_records")
    return run_top_articles_stream_job(
        spark, stream, registry(spark, base_dir), run_folder(spark, "top_articles_stream")
    )


def tick_count_job(
    work_dir: str, grace_ms: int = ticks.JOB_GRACE_MS, sink: Callable[[DataFrame], None] | None = None
) -> WindowedCountJob:
    """Ticks per symbol in 60 s windows every 10 s, late ticks left out beyond the grace."""

    def decode(fresh: DataFrame, side_output: Callable[[str], str]) -> DataFrame:
        reason = ticks.tick_reason()
        write_table(
            fresh.where(reason.isNotNull()).select(
                "key", "value", "topic", "partition", "offset", "timestamp", reason.alias("reason")
            ),
            side_output("quarantine"),
        )
        return ticks.valid_ticks(fresh)

    def as_records(updates: DataFrame) -> DataFrame:
        # Published like the exchange window topic: window start and count as text.
        flat = ticks.flat_counts(updates.withColumnRenamed("views", "ticks"))
        return flat.select(utf8_bytes("window_start").alias("key"), utf8_bytes("ticks").alias("value"))

    return WindowedCountJob(
        work_dir=work_dir,
        partition_cols=RAW_PARTITION,
        ts_col="ts",
        window_ms=ticks.WINDOW_MS,
        slide_ms=ticks.SLIDE_MS,
        grace_ms=grace_ms,
        key_cols=["symbol"],
        prepare=decode,
        topic="tick-window-counts",
        publish_updates=as_records,
        sink=sink,
    )


def run_tick_counts(
    spark: SparkSession,
    stream: DataFrame,
    work_dir: str,
    trigger_seconds: int | None = None,
    sink: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Count ticks of ``stream`` and publish changed counts to ``sink``, or under ``<work_dir>/topic``.

    A live topic read with ``read_records_stream(..., starting="latest")`` is
    counted from new records on.
    """
    job = tick_count_job(work_dir, sink=sink)
    job.run(spark, stream, trigger_seconds)
    return job.counts(spark).select("symbol", "window_start_ms", F.col("views").alias("ticks"))


def stream_tick_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hopping tick counts (24 h grace) maintained over the tick stream, exactly once."""
    stream = read_table_stream(spark, base_dir, "tick_records")
    return run_tick_counts(spark, stream, run_folder(spark, "stream_tick_counts"))


def start_positions(records: DataFrame, start: datetime | None = None) -> DataFrame:
    """``first``, the offset from which each log partition of ``records`` is read.

    That is its end, or with ``start`` the lowest offset whose record time is at
    or after it, if there is one.
    """
    end = F.max("offset") + 1
    if start is not None:
        later = F.unix_micros("timestamp") >= int(start.timestamp() * 1_000_000)
        end = F.coalesce(F.min(F.when(later, F.col("offset"))), end)
    return records.groupBy(*RAW_PARTITION).agg(end.alias("first"))


def from_positions(stream: DataFrame, positions: DataFrame) -> DataFrame:
    """Leave out records before their partition's position; a partition without one is read from its first record."""
    placed = stream.join(F.broadcast(positions), RAW_PARTITION, "left")  # a row per log partition
    return placed.where(F.col("first").isNull() | (F.col("offset") >= F.col("first"))).select(*stream.columns)


def run_live_tick_counts(
    spark: SparkSession,
    records: DataFrame,
    stream: DataFrame,
    work_dir: str,
    start: datetime | None = None,
    trigger_seconds: int | None = None,
    sink: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Count ticks that arrive from the first start of this job on, or from the time ``start`` on.

    ``records`` holds what the topic has now and ``stream`` brings it and all
    that follows. The positions are set once, at the first start: a restart with
    the same ``work_dir`` goes on where the job stopped.
    """
    positions = read_current(spark, f"{work_dir}/start-positions")
    if positions is None:
        positions = write_version(spark, start_positions(records, start), f"{work_dir}/start-positions")
    return run_tick_counts(spark, from_positions(stream, positions), work_dir, trigger_seconds, sink)


def tick_live_window_job(spark: SparkSession, base_dir: str, start: datetime | None = LIVE_START) -> DataFrame:
    """Hopping tick counts over the records that follow a start time, or the topic's end if it is None."""
    records, stream = read_table(spark, base_dir, "tick_records"), read_table_stream(spark, base_dir, "tick_records")
    return run_live_tick_counts(spark, records, stream, run_folder(spark, "tick_live_windows"), start)


def run_watermark_counts(
    spark: SparkSession, stream: DataFrame, work_dir: str, trigger_seconds: int | None = None
) -> DataFrame:
    """Hourly article counts with Spark's stream-wide watermark (zero delay).

    The watermark is the largest event time seen in earlier batches, across
    all partitions; windows that end at or before it drop late views. Changed
    counts of each batch are written under its batch id; the result is the
    newest count per key.
    """
    counts = (
        stream.where(is_article("flags"))
        .withWatermark("ts", "0 seconds")
        .withColumn("w", F.window("ts", "1 hour"))
        # Copies are looked for within an open hour, so a late view of one still counts.
        .dropDuplicates(["partition", "offset", "w"])
        .groupBy("w", "industry", "page")
        .agg(F.count(F.lit(1)).alias("views"))
        .select(
            "industry",
            F.unix_millis("w.start").alias("window_start_ms"),
            F.unix_millis("w.end").alias("window_end_ms"),
            "page",
            "views",
        )
    )

    ledger = BatchLedger(spark, work_dir)

    def save(batch: DataFrame, batch_id: int) -> None:
        attempt = ledger.begin(batch_id)
        if attempt is not None:
            write_table(batch, ledger.path("updates", batch_id, attempt))
            ledger.commit(batch_id, attempt)

    run_stream(counts, save, f"{work_dir}/checkpoint", trigger_seconds, output_mode="update")
    updates = ledger.read(
        "updates", "industry string, window_start_ms bigint, window_end_ms bigint, page string, views bigint"
    )
    latest = latest_per_key(updates, ["industry", "window_start_ms", "page"], ["batch_id"], ["window_end_ms", "views"])
    return latest.select("industry", "window_start_ms", "window_end_ms", "page", "views")


def backlog_slices(views: DataFrame, slices: int, folder: str) -> list[DataFrame]:
    """Cut landed views into ``slices`` parts, each a later range of equal length of every partition's offsets.

    The parts are written to ``folder`` in one pass.
    """
    ranges = views.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    part = F.floor((F.col("offset") - F.col("low")) * slices / (F.col("high") - F.col("low") + 1))
    write_table(views.join(F.broadcast(ranges), "partition").select(*views.columns, part.alias("slice")), folder, partition_by=["slice"])
    spark = views.sparkSession
    return [spark.read.schema(views.schema).parquet(f"{folder}/slice={n}") for n in sorted(partition_values(spark, folder, "slice"))]


def stream_late_drop_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly article counts where Spark's stream-wide watermark drops late views.

    The landed views are streamed in ``BACKLOG_SLICES`` batches in the order of
    their offsets, so the watermark advances as it does on a live topic.
    """
    folder = run_folder(spark, "watermark_counts")
    for part in backlog_slices(read_table(spark, base_dir, "page_views"), BACKLOG_SLICES, f"{folder}/slices"):
        write_table(part, table_path(f"{folder}/landed", "page_views"), mode="append")
        # Each run takes what was landed since the last one and goes on from its checkpoint.
        counts = run_watermark_counts(spark, page_view_stream(spark, f"{folder}/landed"), folder)
    return counts


# --- reference SQL (DuckDB) -----------------------------------------------------

# The final leaderboards are the replayed ones for hours that closed in every
# partition: hours ending at or before the smallest per-partition article time.
STREAM_TOP_ARTICLES_FINAL_SQL = """
WITH recs AS (
  SELECT * FROM page_views
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY ts) = 1
),
arts AS (
  SELECT *, epoch_us(ts) // 1000 AS ts_ms FROM recs WHERE flags IS NOT NULL AND contains(flags, 'ARTICLE')
),
timed AS (
  SELECT *, ts_ms - ts_ms % 3600000 AS window_start_ms,
         max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time_ms
  FROM arts
),
kept AS (
  SELECT * FROM timed WHERE stream_time_ms IS NULL OR window_start_ms + 3600000 > stream_time_ms
),
closed AS (
  SELECT min(s) AS low FROM (SELECT max(ts_ms) AS s FROM arts GROUP BY "partition")
),
counts AS (
  SELECT industry, window_start_ms, page, count(*) AS views FROM kept, closed
  WHERE window_start_ms + 3600000 <= low GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY industry, window_start_ms ORDER BY views DESC, page) AS rank FROM counts
)
SELECT industry, window_start_ms, string_agg(page || chr(10), '' ORDER BY rank) AS pages
FROM ranked WHERE rank <= 100 GROUP BY ALL
"""

STREAM_TAGGED_EVENT_COUNTS_SQL = """
WITH recs AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ts_ms FROM tagged_event_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
),
timed AS (
  SELECT *, ts_ms - ts_ms % 10000 AS window_start_ms,
         max(ts_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time_ms
  FROM recs
)
SELECT window_start_ms, count(*) AS events FROM timed
WHERE stream_time_ms IS NULL OR window_start_ms + 10000 > stream_time_ms
GROUP BY ALL
"""
