"""Late page views: what the streaming leaderboard drops, replayed exactly.

The streaming leaderboard reads each log partition in offset order and keeps
a stream time per partition: the largest event time among the articles it
has read (other views never advance it). An article whose hour ends at or
before that stream time, plus the grace period, is dropped. These jobs replay
that rule over the landed views with the chunked running maximum of
:mod:`eventide.operators.arrival`, so the result does not depend on how a
stream happened to batch the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import is_article
from eventide.functions.time import HOUR_MS, MINUTE_MS, epoch_ms, floor_ms
from eventide.operators.arrival import DROPPED, ON_TIME, OUT_OF_ORDER, lateness_label, with_stream_time
from eventide.operators.records import VIEW_PARTITION
from eventide.plans.articles import VIEW_COLUMNS, leaderboard, page_views, windowed_counts
from eventide.session import checkpoint_base
from eventide.sources.sinks import write_version

DEFAULT_GRACE_MS = 10 * MINUTE_MS


def audit_articles(views: DataFrame, grace_ms: int = 0, size_ms: int = HOUR_MS) -> DataFrame:
    """Distinct articles with ``ts_ms``, window bounds, ``stream_time_ms`` and ``label``."""
    ts_ms = epoch_ms("ts")
    articles = (
        views.where(is_article("flags"))
        .withColumn("ts_ms", ts_ms)
        .withColumn("window_start_ms", floor_ms(ts_ms, size_ms))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    )
    timed = with_stream_time(articles, VIEW_PARTITION, "ts_ms")
    return timed.withColumn(
        "label", lateness_label(F.col("ts_ms"), F.col("window_end_ms"), F.col("stream_time_ms"), grace_ms)
    )


def kept_articles(views: DataFrame, grace_ms: int = 0) -> DataFrame:
    return audit_articles(views, grace_ms).where(F.col("label") != DROPPED)


def page_view_late_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every article labelled on_time, out_of_order or dropped (hourly, zero grace)."""
    audit = audit_articles(page_views(spark, base_dir))
    return audit.select(
        "partition", "offset", "ts", "industry", "page", "window_start_ms", "stream_time_ms", "label"
    )


def page_view_late_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour: articles on time, out of order but counted, and dropped."""
    audit = audit_articles(page_views(spark, base_dir))
    summary = audit.groupBy("window_start_ms").agg(
        F.count(F.when(F.col("label") == ON_TIME, 1)).alias("on_time"),
        F.count(F.when(F.col("label") == OUT_OF_ORDER, 1)).alias("out_of_order"),
        F.count(F.when(F.col("label") == DROPPED, 1)).alias("dropped"),
    )
    total = F.col("on_time") + F.col("out_of_order") + F.col("dropped")
    return summary.withColumn("drop_share", F.try_divide(F.col("dropped"), total))


def dropped_views(views: DataFrame) -> DataFrame:
    """Articles the zero-grace hourly leaderboard drops, with how far behind they were."""
    return (
        audit_articles(views)
        .where(F.col("label") == DROPPED)
        .select(
            *VIEW_COLUMNS,
            "window_end_ms",
            "stream_time_ms",
            (F.col("stream_time_ms") - F.col("window_end_ms")).alias("behind_ms"),
        )
    )


def dropped_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side table of dropped article views; written under the shared folder."""
    out = f"{checkpoint_base(spark)}/eventide/tables/dropped_page_views"
    return write_version(spark, dropped_views(page_views(spark, base_dir)), out)


def replay_counts(views: DataFrame, grace_ms: int = 0) -> DataFrame:
    kept = kept_articles(views, grace_ms).select("partition", "offset", "ts", "industry", "page")
    return windowed_counts(kept)


def top_articles_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly top-100 leaderboard as the zero-grace streaming job finally publishes it."""
    return leaderboard(replay_counts(page_views(spark, base_dir)))


def top_articles_with_grace(spark: SparkSession, base_dir: str, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Hourly top-100 leaderboard that accepts views up to ``grace_ms`` after their hour."""
    return leaderboard(replay_counts(page_views(spark, base_dir), grace_ms))


def hourly_page_counts_no_grace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly article counts per industry and page, without the dropped views."""
    return replay_counts(page_views(spark, base_dir))


GRACE_SWEEP_MS = [0, 60_000, 300_000, 600_000, 1_800_000, 3_600_000, 21_600_000, 86_400_000]


def grace_sweep(views: DataFrame, graces_ms: list[int]) -> DataFrame:
    """Articles the hourly leaderboard keeps and drops under each candidate grace.

    An article behind its partition's stream time is dropped under grace
    ``g`` exactly when ``stream_time - window_end >= g``, so one pass with a
    conditional count per grace answers the whole sweep.
    """
    audit = audit_articles(views)
    behind_end = F.col("stream_time_ms") - F.col("window_end_ms")
    late = F.col("label") != ON_TIME
    aggs = [F.count(F.lit(1)).alias("articles")]
    aggs += [F.count(F.when(late & (behind_end >= g), 1)).alias(f"dropped_{i}") for i, g in enumerate(graces_ms)]
    rows = ", ".join(f"{g}L, dropped_{i}" for i, g in enumerate(graces_ms))
    swept = audit.agg(*aggs).selectExpr("articles", f"stack({len(graces_ms)}, {rows}) AS (grace_ms, dropped)")
    return swept.select(
        "grace_ms",
        (F.col("articles") - F.col("dropped")).alias("kept"),
        "dropped",
        F.try_divide(F.col("dropped"), F.col("articles")).alias("drop_share"),
    )


def page_view_grace_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many article views each candidate grace would drop from the hourly leaderboard."""
    return grace_sweep(page_views(spark, base_dir), GRACE_SWEEP_MS)


def partition_profile(views: DataFrame) -> DataFrame:
    """Per log partition: disorder of arrival, worst lag and offset gaps."""
    timed = with_stream_time(
        views.select("partition", "offset", epoch_ms("ts").alias("ts_ms")), VIEW_PARTITION, "ts_ms"
    )
    behind = F.col("stream_time_ms") - F.col("ts_ms")
    return (
        timed.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(behind > 0, 1)).alias("out_of_order"),
            F.count(F.when(behind > HOUR_MS, 1)).alias("behind_over_1h"),
            F.coalesce(F.max(F.when(behind > 0, behind)), F.lit(0).cast("long")).alias("max_behind_ms"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .withColumn(
            "missing_offsets", F.col("last_offset") - F.col("first_offset") + F.lit(1) - F.col("records")
        )
    )


def partition_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How disordered each partition of the page-view feed arrives."""
    return partition_profile(page_views(spark, base_dir))


# --- reference SQL (DuckDB) -----------------------------------------------------


def _audit_sql(grace_ms: int) -> str:
    return f"""
recs AS (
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
audit AS (
  SELECT *, window_start_ms + 3600000 AS window_end_ms,
         CASE WHEN stream_time_ms IS NULL OR ts_ms >= stream_time_ms THEN 'on_time'
              WHEN window_start_ms + 3600000 + {grace_ms} <= stream_time_ms THEN 'dropped'
              ELSE 'out_of_order' END AS label
  FROM timed
)"""


def _replay_board_sql(grace_ms: int) -> str:
    return f"""
WITH {_audit_sql(grace_ms)},
counts AS (
  SELECT industry, window_start_ms, page, count(*) AS views FROM audit WHERE label <> 'dropped' GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY industry, window_start_ms ORDER BY views DESC, page) AS rank FROM counts
)
SELECT industry, window_start_ms, string_agg(page || chr(10), '' ORDER BY rank) AS pages
FROM ranked WHERE rank <= 100 GROUP BY ALL
"""


PAGE_VIEW_LATE_AUDIT_SQL = f"""
WITH {_audit_sql(0)}
SELECT "partition", "offset", ts, industry, page, window_start_ms, stream_time_ms, label FROM audit
"""

PAGE_VIEW_LATE_SUMMARY_SQL = f"""
WITH {_audit_sql(0)}
SELECT window_start_ms,
       count(*) FILTER (WHERE label = 'on_time') AS on_time,
       count(*) FILTER (WHERE label = 'out_of_order') AS out_of_order,
       count(*) FILTER (WHERE label = 'dropped') AS dropped,
       count(*) FILTER (WHERE label = 'dropped') / count(*) AS drop_share
FROM audit GROUP BY ALL
"""

DROPPED_PAGE_VIEWS_SQL = f"""
WITH {_audit_sql(0)}
SELECT "partition", "offset", ts, "user", page, industry, flags, window_end_ms, stream_time_ms,
       stream_time_ms - window_end_ms AS behind_ms
FROM audit WHERE label = 'dropped'
"""

TOP_ARTICLES_REPLAY_SQL = _replay_board_sql(0)

TOP_ARTICLES_WITH_GRACE_SQL = _replay_board_sql(DEFAULT_GRACE_MS)

HOURLY_PAGE_COUNTS_NO_GRACE_SQL = f"""
WITH {_audit_sql(0)}
SELECT industry, window_start_ms, window_start_ms + 3600000 AS window_end_ms, page, count(*) AS views
FROM audit WHERE label <> 'dropped' GROUP BY ALL
"""

PARTITION_LATENESS_PROFILE_SQL = """
WITH recs AS (
  SELECT "partition", "offset", epoch_us(ts) // 1000 AS ts_ms FROM page_views
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY ts) = 1
),
timed AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts_ms AS behind
  FROM recs
)
SELECT "partition", count(*) AS records,
       count(*) FILTER (WHERE behind > 0) AS out_of_order,
       count(*) FILTER (WHERE behind > 3600000) AS behind_over_1h,
       coalesce(max(behind) FILTER (WHERE behind > 0), 0) AS max_behind_ms,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets
FROM timed GROUP BY ALL
"""

PAGE_VIEW_GRACE_SWEEP_SQL = f"""
WITH {_audit_sql(0)},
graces(grace_ms) AS (VALUES {", ".join(f"({g})" for g in GRACE_SWEEP_MS)})
SELECT CAST(grace_ms AS BIGINT) AS grace_ms,
       count(*) FILTER (WHERE NOT (label <> 'on_time' AND window_end_ms + grace_ms <= stream_time_ms)) AS kept,
       count(*) FILTER (WHERE label <> 'on_time' AND window_end_ms + grace_ms <= stream_time_ms) AS dropped,
       count(*) FILTER (WHERE label <> 'on_time' AND window_end_ms + grace_ms <= stream_time_ms) / count(*) AS drop_share
FROM audit, graces GROUP BY ALL
"""
