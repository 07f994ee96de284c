"""Reader sessions, next reads, repeated and returning readers, and rising pages on small made-up logs."""

from __future__ import annotations

import random
import tempfile
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from eventide.plans.articles import rising_pages
from eventide.plans.readers import boosted_pages, next_reads, sessions, weekly_retention

START = datetime(2025, 2, 3, 9, 50, tzinfo=UTC)
SCHEMA = "partition int, offset long, ts timestamp, user string, page string, industry string"


def views(spark, rows):
    """Views from (minutes after the start, reader, page), landed in any order."""
    rows = [(i % 2, i, START + timedelta(minutes=m), user, page, "news") for i, (m, user, page) in enumerate(rows)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_a_gap_of_exactly_half_an_hour_continues_the_session(spark):
    log = views(spark, [(0, "r", "a"), (30, "r", "a"), (60, "r", "b"), (90.001, "r", "a"), (5, "", "a"), (36, "", "a")])
    got = [(r.user, (r.session_end - r.session_start) / timedelta(minutes=1), r.views, r.pages) for r in sessions(log).orderBy("user", "session_start").collect()]
    assert got == [("", 0, 1, 1), ("", 0, 1, 1), ("r", 60, 3, 2), ("r", 0, 1, 1)]


def test_steps_count_between_different_pages_in_time(spark):
    log = views(spark, [(0, "r", "a"), (1, "r", "a"), (2, "r", "b"), (3, "r", "a"), (33, "r", "c"), (64, "r", "d"), (4, "", "a"), (5, "", "b")])
    got = {(r.page, r["rank"], r.next_page, r.reads) for r in next_reads(log).collect()}
    assert got == {("a", 1, "b", 1), ("a", 2, "c", 1), ("b", 1, "a", 1)}


def test_one_reader_with_most_views_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(0, 6000) * rng.choice([0.5, 1, 2]), "crawler" if rng.random() < 0.8 else rng.choice("xyz"), rng.choice("abcdef")) for _ in range(1500)]
    log = views(spark, rows)
    steps, starts = {}, {}
    for user in {u for _, u, _ in rows}:
        own = sorted((m, i, page) for i, (m, u, page) in enumerate(rows) if u == user)
        begin = own[0][0]
        for before, after in zip([None, *own], own):
            if before and after[0] - before[0] <= 30 and before[2] != after[2]:
                steps[before[2], after[2]] = steps.get((before[2], after[2]), 0) + 1
            if before and after[0] - before[0] > 30:
                begin = after[0]
            starts.setdefault((user, begin), []).append(after[2])
    got = {((r.user, (r.session_start.astimezone(UTC) - START) / timedelta(minutes=1)), r.views, r.pages) for r in sessions(log).collect()}
    assert got == {(key, len(pages), len(set(pages))) for key, pages in starts.items()}
    assert {(r.page, r.next_page): r.reads for r in next_reads(log, n=9).collect()} == steps


def test_rise_is_against_the_hour_directly_before(spark):
    rows = [(0, "r", "a")] * 3 + [(15, "r", "a")] * 4 + [(15, "r", "b")] + [(0, "r", "c")] + [(140, "r", "a"), (140, "s", "b")]
    got = rising_pages(views(spark, rows)).withColumn("hour", F.from_unixtime(F.col("window_start_ms") / 1000, "H").cast("int"))
    assert {(r.hour, r["rank"], r.page, r.views, r.previous_views) for r in got.collect()} == {
        (9, 1, "a", 3, 0), (9, 2, "c", 1, 0), (10, 1, "a", 4, 3), (10, 2, "b", 1, 0), (12, 1, "a", 1, 0), (12, 2, "b", 1, 0)
    }


def test_a_page_is_boosted_by_readers_that_come_again(spark):
    log = views(spark, [(0, "r", "a")] * 3 + [(1, "r", "b"), (2, "s", "b"), (3, "", "c"), (60, "r", "b")])
    got = boosted_pages(log, f"{tempfile.mkdtemp(prefix='boosted-')}/sorted").collect()
    assert [(r.page, r["rank"], r.reader_rank, r.views, r.readers) for r in got] == [("a", 1, 2, 3, 1)]


def test_readers_return_by_the_week_of_their_first_view(spark):
    week = 7 * 24 * 60
    before_monday = week - 9 * 60 - 51  # the last minute of the first Sunday
    log = views(spark, [(0, "r", "a"), (before_monday, "s", "a"), (before_monday + 1, "r", "b"), (before_monday + 1, "t", "b"), (3 * week, "s", "a"), (3 * week, "", "a")])
    got = {tuple(r) for r in weekly_retention(log.union(log)).collect()}
    first = date(2025, 2, 3)
    assert got == {(first, 0, 2, 1.0), (first, 1, 1, 0.5), (first, 3, 1, 0.5), (date(2025, 2, 10), 0, 1, 1.0)}
