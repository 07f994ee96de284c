"""Published leaderboards held against those replayed from the landed views.

``leaderboard_drift`` shows how far they differ; ``leaderboard_repair_job``
publishes the records that make them equal again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.binary import utf8_bytes, windowed_key
from eventide.functions.text import split_entries
from eventide.plans.articles import page_views
from eventide.plans.lateness import TOP_ARTICLES_REPLAY_SQL, top_articles_replay
from eventide.plans.leaderboards import _CURRENT_SQL, GROUP, TOPIC, current_boards, merge_updates, records
from eventide.session import run_folder
from eventide.sources.sinks import publish_and_read, write_and_read


def drift(published: DataFrame, replayed: DataFrame) -> DataFrame:
    """Compare boards with a list ``pages`` each, one row per board found on either side."""

    def entries(boards: DataFrame, name: str) -> DataFrame:
        return boards.select(*GROUP, F.array_distinct("pages").alias(name))

    def common(these: str, those: str) -> Column:
        return F.filter(these, lambda e: F.array_contains(those, e))

    both = entries(published, "old").join(entries(replayed, "new"), GROUP, "full")
    both = both.select(*GROUP, *(F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("old", "new")))
    moved = F.filter(F.zip_with(common("old", "new"), common("new", "old"), lambda a, b: a != b), lambda different: different)
    counts = {
        "published": F.col("old"),
        "replayed": F.col("new"),
        "missing": F.array_except("new", "old"),
        "extra": F.array_except("old", "new"),
        "out_of_order": moved,
    }
    return both.select(*GROUP, *(F.size(c).cast("long").alias(name) for name, c in counts.items()))


def leaderboard_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries missing, extra and out of order on each published leaderboard."""
    replayed = top_articles_replay(spark, base_dir).withColumn("pages", split_entries("pages"))
    return drift(current_boards(merge_updates(None, records(spark, base_dir))), replayed)


def corrections(published: DataFrame, replayed: DataFrame) -> DataFrame:
    """Records that turn the current boards of the raw records ``published`` into ``replayed``.

    A board that shouldn't exist gets a null value, which deletes it. Boards
    without an industry can't be published, as their key would be invalid.
    """
    current = merge_updates(None, published).where("value is not null").select(*GROUP, F.col("value").alias("old"))
    right = replayed.where("industry != ''").select(*GROUP, utf8_bytes("pages").alias("value"))
    wrong = current.join(right, GROUP, "full").where(~F.col("old").eqNullSafe(F.col("value")))
    return wrong.select(*GROUP, windowed_key("industry", "window_start_ms").alias("key"), "value")


def run_leaderboard_repair(
    spark: SparkSession, published: DataFrame, views_dir: str, work_dir: str, sink: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Publish the corrections to ``sink``, or to the record folder ``<work_dir>/<topic>``; return them.

    In the folder their offsets follow the highest one published, so they are
    the latest of their keys wherever the folder is read with the topic.
    """
    wrong = corrections(published, top_articles_replay(spark, views_dir))
    if sink is not None:
        # Written first, so that a lost executor can't make the sink and the result differ.
        wrong = write_and_read(spark, wrong, f"{work_dir}/corrections")
        sink(wrong.select("key", "value"))
        return wrong
    last = published.agg(F.max("offset")).first()[0]
    place = F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)
    rows = wrong.withColumns({"topic": F.lit(TOPIC), "partition": F.lit(0), "offset": place})
    return publish_and_read(spark, rows, f"{work_dir}/{TOPIC}", TOPIC).select(*GROUP, "key", "value")


def leaderboard_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrections of every published leaderboard that differs from the replay, published as records."""
    return run_leaderboard_repair(spark, records(spark, base_dir), base_dir, run_folder(spark, "leaderboard_repair"))


# --- reference SQL (DuckDB) -----------------------------------------------------

_BOTH_SIDES_SQL = f"""
published AS (
  WITH {_CURRENT_SQL}
  SELECT industry, window_start_ms, value AS old FROM cur WHERE value IS NOT NULL
),
replayed AS ({TOP_ARTICLES_REPLAY_SQL})"""

LEADERBOARD_DRIFT_SQL = f"""
WITH {_BOTH_SIDES_SQL},
old_entries AS (
  SELECT industry, window_start_ms, entry, min(place) AS place FROM (
    SELECT industry, window_start_ms, unnest(split(decode(old), chr(10))[:-2]) AS entry,
           generate_subscripts(split(decode(old), chr(10))[:-2], 1) AS place
    FROM published) GROUP BY ALL
),
new_entries AS (
  SELECT industry, window_start_ms, entry, min(place) AS place FROM (
    SELECT industry, window_start_ms, unnest(split(pages, chr(10))[:-2]) AS entry,
           generate_subscripts(split(pages, chr(10))[:-2], 1) AS place
    FROM replayed) GROUP BY ALL
),
both_entries AS (
  SELECT industry, window_start_ms, o.place AS o, n.place AS n
  FROM old_entries o FULL JOIN new_entries n USING (industry, window_start_ms, entry)
),
places AS (
  SELECT *, row_number() OVER (PARTITION BY industry, window_start_ms, o IS NULL OR n IS NULL ORDER BY o) AS old_place,
         row_number() OVER (PARTITION BY industry, window_start_ms, o IS NULL OR n IS NULL ORDER BY n) AS new_place
  FROM both_entries
),
boards AS (
  SELECT industry, window_start_ms FROM published UNION SELECT industry, window_start_ms FROM replayed
)
SELECT industry, window_start_ms, count(o) AS published, count(n) AS replayed,
       count(*) FILTER (WHERE o IS NULL AND n IS NOT NULL) AS missing,
       count(*) FILTER (WHERE n IS NULL AND o IS NOT NULL) AS extra,
       count(*) FILTER (WHERE o IS NOT NULL AND n IS NOT NULL AND old_place <> new_place) AS out_of_order
FROM boards LEFT JOIN places USING (industry, window_start_ms) GROUP BY ALL
"""

LEADERBOARD_REPAIR_SQL = f"""
WITH {_BOTH_SIDES_SQL}
SELECT industry, window_start_ms,
       encode(industry) || unhex(lpad(printf('%X', window_start_ms), 16, '0')) AS key, encode(pages) AS value
FROM published FULL JOIN (SELECT * FROM replayed WHERE industry <> '') USING (industry, window_start_ms)
WHERE old IS DISTINCT FROM encode(pages)
"""
