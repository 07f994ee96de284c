"""Top-articles leaderboards over landed page views (all views, however late).

The leaderboard is the most-viewed article pages per industry and UTC hour.
An article is a view whose flags contain ``ARTICLE`` (case-sensitive
substring, so ``NOT_ARTICLE`` and ``PROMO,ARTICLE`` pass, ``article`` and null
do not). Views are counted, not readers; industry and page are compared
exactly as stored.

Plan shape: the article filter is pushed into the Parquet scan, copies are
removed on the log position, counts are partially aggregated before their
shuffle, and the top 100 per group is cut by ``WindowGroupLimit`` on both
sides of the ranking shuffle. Rendering reuses the ranking's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import console_line, is_article
from eventide.functions.time import DAY_MS, HOUR_MS, epoch_ms, floor_ms
from eventide.operators.ranking import collect_ordered, rank_by_sort, render_ranked, top_n
from eventide.operators.records import distinct_records
from eventide.schemas import PAGE_VIEWS, check_columns
from eventide.session import checkpoint_base, run_folder
from eventide.sources.sinks import write_and_read, write_version
from eventide.sources.tables import read_table

TOP_N = 100
GROUP = ["industry", "window_start_ms"]
VIEW_COLUMNS = [f.name for f in PAGE_VIEWS.fields]


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_views")


# --- transforms ---------------------------------------------------------------


def article_views(views: DataFrame) -> DataFrame:
    """Distinct article records, all columns unchanged."""
    return distinct_records(views.where(is_article("flags")))


def rekey_articles(articles: DataFrame) -> DataFrame:
    """Blank the reader to the constant ``user`` and drop the flags."""
    return articles.select(
        "partition",
        "offset",
        "ts",
        F.lit("user").alias("user"),
        "page",
        "industry",
        F.lit(None).cast("string").alias("flags"),
    )


def windowed_counts(articles: DataFrame, size_ms: int = HOUR_MS) -> DataFrame:
    """Views per industry, tumbling window and page."""
    start = floor_ms(epoch_ms("ts"), size_ms)
    return (
        articles.select("industry", "page", start.alias("window_start_ms"))
        .groupBy("industry", "window_start_ms", "page")
        .agg(F.count(F.lit(1)).alias("views"))
        .select(
            "industry",
            "window_start_ms",
            (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
            "page",
            "views",
        )
    )


def leaderboard(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Render the top ``n`` pages of each industry and window as a newline-ended list."""
    return render_ranked(top_n(counts, GROUP, n), GROUP)


def article_counts(views: DataFrame, size_ms: int = HOUR_MS) -> DataFrame:
    """Article views per industry, window and page from raw landed views."""
    narrow = views.where(is_article("flags")).select("partition", "offset", "ts", "industry", "page")
    return windowed_counts(distinct_records(narrow), size_ms)


def rising_pages(articles: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per industry and hour, the ``n`` pages whose views rose most over the hour directly before.

    Every view counts in its own hour and as a previous view of the next one,
    so one aggregation gives both figures.
    """
    hour = floor_ms(epoch_ms("ts"), HOUR_MS)
    roles = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    seen = articles.select("industry", "page", hour.alias("hour"), roles)
    own = F.col("later") == 0
    counts = seen.groupBy("industry", (F.col("hour") + F.col("later") * HOUR_MS).alias("window_start_ms"), "page").agg(
        F.count(F.when(own, 1)).alias("views"), F.count(F.when(~own, 1)).alias("previous_views")
    )
    rising = counts.withColumn("rise", F.col("views") - F.col("previous_views")).where("rise > 0")
    return top_n(rising, GROUP, n, "rise").select(*GROUP, "rank", "page", "views", "previous_views")


# --- named queries --------------------------------------------------------------


def article_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct page views flagged as articles."""
    return article_views(page_views(spark, base_dir)).select(*VIEW_COLUMNS)


def article_rekey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article views with the reader blanked and flags dropped."""
    return rekey_articles(article_views(page_views(spark, base_dir)))


def page_view_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed page-view record once; writes the deduplicated table."""
    deduped = distinct_records(page_views(spark, base_dir)).select(*VIEW_COLUMNS)
    return write_and_read(spark, deduped, f"{run_folder(spark, 'page_view_dedup')}/page_views")


def hourly_page_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article views per industry, UTC hour and page."""
    return article_counts(page_views(spark, base_dir))


def industry_page_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page of an industry and hour with its views, in leaderboard order."""
    counts = article_counts(page_views(spark, base_dir))
    stats = collect_ordered(counts, GROUP)
    return stats.select(
        *GROUP,
        "stats",
        F.size("stats").alias("n_pages"),
        F.aggregate("stats", F.lit(0).cast("long"), lambda acc, e: acc + e["views"]).alias("views"),
    )


def ranked_page_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rank of every page within its industry and hour.

    Every page is ranked, so no top-N cut applies; the ranking runs as a
    distributed sort, which splits an hour with very many pages over tasks.
    """
    counts = article_counts(page_views(spark, base_dir))
    landing = f"{run_folder(spark, 'ranked_page_counts')}/sorted"
    return rank_by_sort(spark, counts, GROUP, landing).select(*GROUP, "rank", "page", "views")


def top_articles_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top 100 pages per industry and hour as ranked rows with counts."""
    counts = article_counts(page_views(spark, base_dir))
    return top_n(counts, GROUP, TOP_N).select(*GROUP, "rank", "page", "views")


def top_articles_batch(views: DataFrame, n: int = TOP_N, size_ms: int = HOUR_MS) -> DataFrame:
    """Checked input to rendered leaderboard rows ``industry, window_start_ms, pages``."""
    check_columns(views, PAGE_VIEWS, "page views")
    return leaderboard(article_counts(views, size_ms), n)


def run_top_articles_batch_job(spark: SparkSession, views: DataFrame, table_root: str) -> DataFrame:
    """Write the hourly leaderboard as the next version of the table at ``table_root``.

    The newest version is the table, so each run replaces the previous run's
    output; earlier versions stay readable and are never removed here.
    """
    return write_version(spark, top_articles_batch(views), table_root)


def top_articles_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly top-100 article leaderboard, written as a table."""
    out = f"{checkpoint_base(spark)}/eventide/tables/top_articles_hourly"
    return run_top_articles_batch_job(spark, page_views(spark, base_dir), out)


def top_pages_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 article pages per industry and UTC day."""
    return top_articles_batch(page_views(spark, base_dir), n=3, size_ms=DAY_MS)


def leaderboard_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hourly leaderboard as an ``industry@windowStartMs=pages`` line."""
    boards = top_articles_batch(page_views(spark, base_dir))
    return boards.select(*GROUP, console_line("industry", "window_start_ms", "pages").alias("line"))


def industry_hourly_article_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article views, distinct pages and the top page's share per industry and hour."""
    counts = article_counts(page_views(spark, base_dir))
    return counts.groupBy(*GROUP).agg(
        F.sum("views").alias("views"),
        F.count(F.lit(1)).alias("pages"),
        F.try_divide(F.max("views"), F.sum("views")).alias("top_share"),
    )


def trending_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 pages per industry and hour whose views rose most over the hour before."""
    narrow = page_views(spark, base_dir).where(is_article("flags")).select("partition", "offset", "ts", "industry", "page")
    return rising_pages(distinct_records(narrow))


# --- reference SQL (DuckDB) -----------------------------------------------------

DISTINCT_ARTICLES_SQL = """
recs AS (
  SELECT * FROM page_views
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY ts) = 1
),
arts AS (
  SELECT *, epoch_us(ts) // 1000 AS ts_ms FROM recs
  WHERE flags IS NOT NULL AND contains(flags, 'ARTICLE')
)"""

HOURLY_COUNTS_SQL = f"""
WITH {DISTINCT_ARTICLES_SQL},
counts AS (
  SELECT industry, ts_ms - ts_ms % 3600000 AS window_start_ms, page, count(*) AS views
  FROM arts GROUP BY ALL
)"""

ARTICLE_FILTER_SQL = f"""
WITH {DISTINCT_ARTICLES_SQL}
SELECT "partition", "offset", ts, "user", page, industry, flags FROM arts
"""

ARTICLE_REKEY_SQL = f"""
WITH {DISTINCT_ARTICLES_SQL}
SELECT "partition", "offset", ts, 'user' AS "user", page, industry, CAST(NULL AS VARCHAR) AS flags FROM arts
"""

PAGE_VIEW_DEDUP_SQL = """
SELECT "partition", "offset", ts, "user", page, industry, flags FROM page_views
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY ts) = 1
"""

HOURLY_PAGE_COUNTS_SQL = f"""
{HOURLY_COUNTS_SQL}
SELECT industry, window_start_ms, window_start_ms + 3600000 AS window_end_ms, page, views FROM counts
"""

INDUSTRY_PAGE_STATS_SQL = f"""
{HOURLY_COUNTS_SQL}
SELECT industry, window_start_ms,
       list({{'page': page, 'views': views}} ORDER BY views DESC, page ASC) AS stats,
       CAST(count(*) AS INTEGER) AS n_pages, sum(views)::BIGINT AS views
FROM counts GROUP BY ALL
"""

RANKED_PAGE_COUNTS_SQL = f"""
{HOURLY_COUNTS_SQL}
SELECT industry, window_start_ms,
       CAST(row_number() OVER (PARTITION BY industry, window_start_ms ORDER BY views DESC, page) AS INTEGER) AS rank,
       page, views
FROM counts
"""

TOP_ARTICLES_RANKED_SQL = f"""
SELECT * FROM ({RANKED_PAGE_COUNTS_SQL}) WHERE rank <= 100
"""

TOP_ARTICLES_HOURLY_SQL = f"""
{HOURLY_COUNTS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY industry, window_start_ms ORDER BY views DESC, page) AS rank FROM counts
)
SELECT industry, window_start_ms, string_agg(page || chr(10), '' ORDER BY rank) AS pages
FROM ranked WHERE rank <= 100 GROUP BY ALL
"""

TOP_PAGES_DAILY_SQL = f"""
WITH {DISTINCT_ARTICLES_SQL},
counts AS (
  SELECT industry, ts_ms - ts_ms % 86400000 AS window_start_ms, page, count(*) AS views FROM arts GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY industry, window_start_ms ORDER BY views DESC, page) AS rank FROM counts
)
SELECT industry, window_start_ms, string_agg(page || chr(10), '' ORDER BY rank) AS pages
FROM ranked WHERE rank <= 3 GROUP BY ALL
"""

LEADERBOARD_LINES_SQL = f"""
SELECT industry, window_start_ms, industry || '@' || CAST(window_start_ms AS VARCHAR) || '=' || pages AS line
FROM ({TOP_ARTICLES_HOURLY_SQL})
"""

INDUSTRY_HOURLY_ARTICLE_VIEWS_SQL = f"""
{HOURLY_COUNTS_SQL}
SELECT industry, window_start_ms, sum(views)::BIGINT AS views, count(*) AS pages,
       max(views) / sum(views) AS top_share
FROM counts GROUP BY ALL
"""

TRENDING_ARTICLES_SQL = f"""
WITH counts AS ({HOURLY_PAGE_COUNTS_SQL}),
risen AS (
  SELECT c.industry, c.window_start_ms, c.page, c.views, coalesce(p.views, 0) AS previous_views
  FROM counts c LEFT JOIN counts p
    ON c.industry = p.industry AND c.page = p.page AND p.window_start_ms = c.window_start_ms - 3600000
)
SELECT industry, window_start_ms, page, views, previous_views,
       row_number() OVER (PARTITION BY industry, window_start_ms ORDER BY views - previous_views DESC, page) AS rank
FROM risen WHERE views > previous_views QUALIFY rank <= 100
"""
