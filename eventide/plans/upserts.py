"""Hourly article counts kept current by merging slices of landed views.

Slices may arrive in any cut of the log, overlap, or be replayed. The job
remembers the log positions it has merged, so a record counts once however
often it is delivered, and producer retries (new offsets) count separately.

Each merge ``n``:

1. drops positions already merged by a committed slice (an anti-join on
   ``(partition, offset)`` against the remembered positions, which are stored
   by log partition);
2. counts the new articles per industry, hour and page;
3. writes the new positions under ``seen/slice_id=n/attempt=a``, then the
   totals of the days the new articles fall on as version ``n`` of the counts.
   That version's index commits the slice: positions of attempts without a
   committed version are ignored, so a merge interrupted at any point can
   simply be run again, and nothing already written is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import is_article
from eventide.functions.time import HOUR_MS, epoch_ms, floor_ms
from eventide.plans.articles import page_views
from eventide.session import run_folder
from eventide.sources.sinks import write_and_read, write_table
from eventide.streaming.daily import DailyTable
from eventide.streaming.state import committed_attempts, new_attempt, path_exists, version_name

KEY = ["industry", "window_start_ms", "page"]


def _seen_positions(
    spark: SparkSession, table_dir: str, committed: dict[int, str], articles: DataFrame
) -> DataFrame | None:
    """Remembered positions that could collide with the slice.

    The slice's offset range per log partition (one row per partition) becomes
    a filter that Parquet applies to row-group statistics; positions are
    stored sorted, so only row groups overlapping the slice are read.
    """
    paths = [f"{table_dir}/seen/slice_id={n}/attempt={a}" for n, a in sorted(committed.items())]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return None
    ranges = articles.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    if not ranges:
        return None
    overlap = None
    for r in ranges:
        term = (F.col("partition") == r["partition"]) & F.col("offset").between(r["lo"], r["hi"])
        overlap = term if overlap is None else overlap | term
    return spark.read.schema("partition int, offset bigint").parquet(*paths).where(overlap)


def merge_slice(spark: SparkSession, views: DataFrame, table_dir: str) -> DataFrame:
    """Merge one slice of landed views into the counts table at ``table_dir``."""
    counts = _counts_table(spark, table_dir)
    committed = committed_attempts(spark, counts.index_dir)
    slice_id = max(committed) + 1 if committed else 0
    attempt = new_attempt()
    articles = (
        views.where(is_article("flags"))
        .select("partition", "offset", "industry", "page", floor_ms(epoch_ms("ts"), HOUR_MS).alias("window_start_ms"))
    )
    seen = _seen_positions(spark, table_dir, committed, articles)
    articles = articles.dropDuplicates(["partition", "offset"])
    new = articles if seen is None else articles.join(seen, ["partition", "offset"], "left_anti")
    landed = write_and_read(spark, new, f"{table_dir}/staging/slice_id={slice_id}/attempt={attempt}")

    write_table(
        landed.select("partition", "offset").sortWithinPartitions("partition", "offset"),
        f"{table_dir}/seen/slice_id={slice_id}/attempt={attempt}",
    )
    delta = landed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("views"))
    counts.merge(counts.latest(), version_name(slice_id, attempt), delta, _add_counts)
    return current_counts(spark, table_dir)


def _counts_table(spark: SparkSession, table_dir: str) -> DailyTable:
    return DailyTable(spark, f"{table_dir}/counts", "industry string, window_start_ms bigint, page string, views bigint")


def _add_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy(*KEY).agg(F.sum("views").cast("long").alias("views"))


def current_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed counts table."""
    counts = _counts_table(spark, table_dir)
    return counts.read(counts.latest())


def run_hourly_counts_upsert(spark: SparkSession, slices: list[DataFrame], table_dir: str) -> DataFrame:
    result = current_counts(spark, table_dir)
    for views in slices:
        result = merge_slice(spark, views, table_dir)
    return result


def hourly_counts_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly article counts table after merging every landed page view."""
    return run_hourly_counts_upsert(spark, [page_views(spark, base_dir)], run_folder(spark, "hourly_counts_upsert"))


HOURLY_COUNTS_UPSERT_JOB_SQL = """
WITH recs AS (
  SELECT * FROM page_views
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY ts) = 1
),
arts AS (
  SELECT *, epoch_us(ts) // 1000 AS ts_ms FROM recs WHERE flags IS NOT NULL AND contains(flags, 'ARTICLE')
)
SELECT industry, ts_ms - ts_ms % 3600000 AS window_start_ms, page, count(*) AS views FROM arts GROUP BY ALL
"""
