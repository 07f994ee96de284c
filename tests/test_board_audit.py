"""Repairing the published leaderboards, and how drift is counted."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from table_checks import data_dir, spark_rows

from eventide.functions.text import split_entries
from eventide.plans.board_audit import corrections, drift, run_leaderboard_repair
from eventide.plans.lateness import top_articles_replay
from eventide.plans.leaderboards import current_boards, merge_updates
from eventide.sources.tables import read_table


def test_drift_counts_missing_extra_and_moved_entries(spark):
    schema = "industry string, window_start_ms long, pages array<string>"
    old = spark.createDataFrame([("it", 0, ["a", "b", "c", "x"]), ("it", 1, ["a", "a", "b"]), ("it", 2, [])], schema)
    new = spark.createDataFrame([("it", 0, ["a", "c", "d", "b"]), ("it", 1, ["a", "b"]), ("it ", 1, ["q"])], schema)
    assert {tuple(r) for r in drift(old, new).collect()} == {
        ("it", 0, 4, 4, 1, 1, 2), ("it", 1, 2, 2, 0, 0, 0), ("it", 2, 0, 0, 0, 0, 0), ("it ", 1, 0, 1, 1, 0, 0)
    }


def test_after_a_repair_nothing_differs(spark):
    base = data_dir("odd")
    published = read_table(spark, base, "leaderboard_records")
    work = tempfile.mkdtemp(prefix="repair-", dir="/tmp")
    repaired = run_leaderboard_repair(spark, published, base, work)
    assert repaired.count() > 0
    both = published.unionByName(spark.read.parquet(f"{work}/top-pages-per-industry").select(published.columns))
    replayed = top_articles_replay(spark, base)
    assert corrections(both, replayed).count() == 0
    lists = replayed.where("industry != ''").withColumn("pages", split_entries("pages"))
    left = drift(current_boards(merge_updates(None, both)), lists)
    assert left.where("missing + extra + out_of_order > 0").count() == 0 and left.count() == lists.count()


def test_a_sink_gets_the_same_corrections(spark):
    base = data_dir("sf0.001")
    published = read_table(spark, base, "leaderboard_records").where(F.col("offset") % 2 == 0)
    sent = []
    out = run_leaderboard_repair(spark, published, base, tempfile.mkdtemp(dir="/tmp"), sink=lambda df: sent.extend(spark_rows(df)))
    assert sent and sent == spark_rows(out.select("key", "value"))
