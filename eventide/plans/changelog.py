"""Hourly page-count changelogs: emit, compact, audit and rank.

``page_stat_changelog`` holds the running view count of each
``(window_start, industry, page)`` as the counting job publishes it: the
record with the highest offset (then partition) is current and a null count
deletes the key. The jobs here compact it, flag counts that went down, rebuild
the leaderboard from it, and produce such a changelog from landed views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import is_article
from eventide.functions.time import HOUR_MS, MINUTE_MS, epoch_ms, floor_ms
from eventide.operators.changelog import latest_per_key, running_count, with_previous
from eventide.operators.records import distinct_records
from eventide.plans.articles import leaderboard, page_views
from eventide.session import checkpoint_base
from eventide.sources.sinks import write_version
from eventide.sources.tables import read_table

TABLE = "page_stat_changelog"
KEY = ["window_start", "industry", "page"]
OFFSET_CHUNK = 1 << 16


def changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def compact_counts(log: DataFrame) -> DataFrame:
    """Current non-deleted count per key, with the offset of the record that set it."""
    latest = latest_per_key(log, KEY, ["offset", "partition"], ["views"])
    return latest.where(F.col("views").isNotNull()).select(
        "industry",
        epoch_ms("window_start").alias("window_start_ms"),
        "page",
        "views",
        F.col("offset").alias("source_offset"),
    )


def latest_page_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compacted changelog, written as the next version of its table."""
    out = f"{checkpoint_base(spark)}/eventide/tables/latest_page_counts"
    return write_version(spark, compact_counts(changelog(spark, base_dir)), out)


def count_corrections(log: DataFrame) -> DataFrame:
    """Updates whose count is lower than the key's immediately preceding count."""
    with_prev = with_previous(
        log.select(*KEY, "offset", "partition", "views"),
        KEY,
        ["offset", "partition"],
        "views",
        floor_ms("offset", OFFSET_CHUNK),
        "previous_views",
    )
    return with_prev.where(F.col("views") < F.col("previous_views")).select(
        "industry",
        epoch_ms("window_start").alias("window_start_ms"),
        "page",
        "offset",
        "previous_views",
        "views",
    )


def page_count_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog updates that lower a count."""
    return count_corrections(changelog(spark, base_dir))


def top_articles_from_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly top-100 leaderboard rebuilt from the current changelog counts."""
    return leaderboard(compact_counts(changelog(spark, base_dir)))


def count_changelog(views: DataFrame) -> DataFrame:
    """For every article record, the running count of its (industry, hour, page)."""
    articles = distinct_records(
        views.where(is_article("flags")).select("partition", "offset", "ts", "industry", "page")
    )
    ts_ms = epoch_ms("ts")
    keyed = articles.withColumn("window_start_ms", floor_ms(ts_ms, HOUR_MS))
    counted = running_count(
        keyed,
        ["industry", "window_start_ms", "page"],
        ["ts", "partition", "offset"],
        floor_ms(ts_ms, MINUTE_MS),
        "views",
    )
    return counted.select("partition", "offset", "industry", "window_start_ms", "page", "views")


def page_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running hourly page counts, one changelog row per article view."""
    return count_changelog(page_views(spark, base_dir))


# --- reference SQL (DuckDB) -----------------------------------------------------

_LATEST_SQL = """
latest AS (
  SELECT industry, epoch_us(window_start) // 1000 AS window_start_ms, page, views, "offset" AS source_offset
  FROM page_stat_changelog
  QUALIFY row_number() OVER (PARTITION BY window_start, industry, page ORDER BY "offset" DESC, "partition" DESC) = 1
)"""

LATEST_PAGE_COUNTS_SQL = f"""
WITH {_LATEST_SQL}
SELECT * FROM latest WHERE views IS NOT NULL
"""

PAGE_COUNT_CORRECTIONS_SQL = """
WITH recs AS (
  SELECT * FROM page_stat_changelog
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
),
prev AS (
  SELECT *, lag(views) OVER (PARTITION BY window_start, industry, page ORDER BY "offset", "partition")
         AS previous_views
  FROM recs
)
SELECT industry, epoch_us(window_start) // 1000 AS window_start_ms, page, "offset", previous_views, views
FROM prev WHERE views < previous_views
"""

TOP_ARTICLES_FROM_CHANGELOG_SQL = f"""
WITH {_LATEST_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY industry, window_start_ms ORDER BY views DESC, page) AS rank
  FROM latest WHERE views IS NOT NULL
)
SELECT industry, window_start_ms, string_agg(page || chr(10), '' ORDER BY rank) AS pages
FROM ranked WHERE rank <= 100 GROUP BY ALL
"""

PAGE_COUNT_CHANGELOG_SQL = """
WITH recs AS (
  SELECT * FROM page_views
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY ts) = 1
),
arts AS (
  SELECT *, epoch_us(ts) // 1000 AS ts_ms FROM recs WHERE flags IS NOT NULL AND contains(flags, 'ARTICLE')
)
SELECT "partition", "offset", industry, ts_ms - ts_ms % 3600000 AS window_start_ms, page,
       row_number() OVER (PARTITION BY industry, ts_ms - ts_ms % 3600000, page ORDER BY ts, "partition", "offset")
         AS views
FROM arts
"""
