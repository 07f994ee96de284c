"""What readers do: sessions, steps between articles, repeated views and return visits.

A reader's views are never ordered in one task, since one id (a crawler, or the
empty id) may hold a large share of them. Sessions are built from half-hour
slots, of which a reader has at most 48 a day, and steps from chunks of a minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import is_article
from eventide.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms, floor_ms
from eventide.operators.changelog import with_previous
from eventide.operators.ranking import rank_by_sort, top_n
from eventide.operators.records import distinct_records
from eventide.plans.articles import DISTINCT_ARTICLES_SQL, GROUP, TOP_N, page_views
from eventide.session import run_folder

IDLE_US = 30 * 60 * 1_000_000
NEXT_READS = 10


def reader_articles(views: DataFrame) -> DataFrame:
    """Distinct article records with the columns that follow a reader."""
    return distinct_records(views.where(is_article("flags")).select("partition", "offset", "ts", "user", "page"))


def sessions(articles: DataFrame, idle_us: int = IDLE_US) -> DataFrame:
    """Each reader's views split where more than ``idle_us`` pass without one.

    Two views in a slot as long as the idle time are never further apart than
    it, so a session can only end between slots: their first and last times
    decide where, and the views themselves need no order.
    """
    time = F.unix_micros("ts")
    slot = (time - F.pmod(time, F.lit(idle_us))).alias("slot")
    pages = articles.groupBy("user", slot, "page").agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("views")
    )
    slots = pages.groupBy("user", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user").orderBy("slot")
    idle = F.col("first") - F.lag("last").over(order)
    opened = slots.withColumn("opens", F.when(idle.isNull() | (idle > idle_us), F.col("first")))
    started = opened.select("user", "slot", F.last("opens", ignorenulls=True).over(order).alias("start"))
    # Pages first, so that one long session with many views and pages is counted by many tasks.
    per_page = pages.join(started, ["user", "slot"]).groupBy("user", "start", "page").agg(
        F.max("last").alias("last"), F.sum("views").alias("views")
    )
    return (
        per_page.groupBy("user", "start")
        .agg(F.max("last").alias("last"), F.sum("views").alias("views"), F.count(F.lit(1)).alias("pages"))
        .select(
            "user",
            F.timestamp_micros("start").alias("session_start"),
            F.timestamp_micros("last").alias("session_end"),
            "views",
            "pages",
        )
    )


def next_reads(articles: DataFrame, n: int = NEXT_READS, idle_us: int = IDLE_US) -> DataFrame:
    """For each page, the ``n`` other pages most often opened next by the same reader within ``idle_us``."""
    followed = articles.where("user != ''").withColumn("view", F.struct("page", F.unix_micros("ts").alias("at")))
    order = ["ts", "offset", "partition"]
    paired = with_previous(followed, ["user"], order, "view", floor_ms(epoch_ms("ts"), MINUTE_MS), "previous")
    steps = paired.where((F.unix_micros("ts") - F.col("previous.at") <= idle_us) & (F.col("previous.page") != F.col("page")))
    reads = steps.groupBy(F.col("previous.page").alias("page"), F.col("page").alias("next_page")).agg(F.count(F.lit(1)).alias("reads"))
    return top_n(reads, ["page"], n, "reads", "next_page").select("page", "rank", "next_page", "reads")


def boosted_pages(articles: DataFrame, landing: str, n: int = TOP_N) -> DataFrame:
    """Pages among an industry's and hour's first ``n`` by views that stand lower by distinct readers.

    Views are summed up by reader first, so a page with very many of both is
    counted by many tasks. The ranks by readers need every page of the hour: a
    distributed sort, landed at ``landing``, gives them.
    """
    hour = floor_ms(epoch_ms("ts"), HOUR_MS).alias("window_start_ms")
    by_reader = articles.groupBy("industry", hour, "page", "user").agg(F.count(F.lit(1)).alias("views"))
    pages = by_reader.groupBy(*GROUP, "page").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("readers"))
    ranked = rank_by_sort(articles.sparkSession, pages, GROUP, landing, "readers", rank_col="reader_rank")
    boosted = top_n(ranked, GROUP, n).where(F.col("reader_rank") > F.col("rank"))
    return boosted.select(*GROUP, "page", "rank", "reader_rank", "views", "readers")


def weekly_retention(views: DataFrame) -> DataFrame:
    """By the week of readers' first view, how many of them have a view in each later week.

    Weeks start on Monday, UTC. Views without a reader don't count. A reader's
    views become one row a week before they meet, so copies don't matter.
    """
    day = F.floor(epoch_ms("ts") / DAY_MS)
    monday = (day - F.pmod(day + 3, F.lit(7))).cast("int")  # day 0 was a Thursday
    weeks = views.where("user != ''").select("user", monday.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user"))
    returned = weeks.select(first.alias("cohort"), ((F.col("week") - first) / 7).cast("int").alias("weeks_later"))
    counts = returned.groupBy("cohort", "weeks_later").agg(F.count(F.lit(1)).alias("readers"))
    everyone = F.max("readers").over(Window.partitionBy("cohort"))  # all of them have a view in their first week
    return counts.select(
        F.date_from_unix_date("cohort").alias("cohort_week"), "weeks_later", "readers", (F.col("readers") / everyone).alias("share")
    )


def page_view_reader_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reader's article views by session: its first and last view, views and distinct pages."""
    return sessions(reader_articles(page_views(spark, base_dir)))


def article_next_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten articles that readers most often open after each article."""
    return next_reads(reader_articles(page_views(spark, base_dir)))


def boosted_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles that stand higher on the hourly leaderboards because the same readers opened them repeatedly."""
    columns = ["partition", "offset", "ts", "user", "page", "industry"]
    articles = distinct_records(page_views(spark, base_dir).where(is_article("flags")).select(*columns))
    return boosted_pages(articles, f"{run_folder(spark, 'boosted_articles')}/sorted")


def reader_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many readers come back in each week after that of their first view."""
    return weekly_retention(page_views(spark, base_dir))


# --- reference SQL (DuckDB) -----------------------------------------------------

READER_SESSIONS_SQL = f"""
WITH {DISTINCT_ARTICLES_SQL},
timed AS (SELECT "user", page, ts, lag(ts) OVER (PARTITION BY "user" ORDER BY ts) AS before FROM arts),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR ts - before > INTERVAL 30 MINUTE)
            OVER (PARTITION BY "user" ORDER BY ts) AS session
  FROM timed
)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS views, count(DISTINCT page) AS pages
FROM numbered GROUP BY "user", session
"""

ARTICLE_NEXT_READS_SQL = f"""
WITH {DISTINCT_ARTICLES_SQL},
steps AS (
  SELECT page, ts, lead(page) OVER following AS next_page, lead(ts) OVER following AS next_ts
  FROM arts WHERE "user" <> ''
  WINDOW following AS (PARTITION BY "user" ORDER BY ts, "offset", "partition")
),
reads AS (
  SELECT page, next_page, count(*) AS reads FROM steps
  WHERE next_page <> page AND next_ts - ts <= INTERVAL 30 MINUTE GROUP BY ALL
)
SELECT page, row_number() OVER (PARTITION BY page ORDER BY reads DESC, next_page) AS rank, next_page, reads
FROM reads QUALIFY rank <= 10
"""

BOOSTED_ARTICLES_SQL = f"""
WITH {DISTINCT_ARTICLES_SQL},
counts AS (
  SELECT industry, ts_ms - ts_ms % 3600000 AS window_start_ms, page, count(*) AS views, count(DISTINCT "user") AS readers
  FROM arts GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY industry, window_start_ms ORDER BY views DESC, page) AS rank,
         row_number() OVER (PARTITION BY industry, window_start_ms ORDER BY readers DESC, page) AS reader_rank
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 100 AND reader_rank > rank
"""

READER_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT "user", CAST(date_trunc('week', ts) AS DATE) AS week FROM page_views WHERE "user" <> ''),
firsts AS (SELECT "user", min(week) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS everyone FROM firsts GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS readers, count(*) / any_value(everyone) AS share
FROM weeks JOIN firsts USING ("user") JOIN sizes USING (cohort_week) GROUP BY ALL
"""
