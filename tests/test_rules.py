"""Hand-made cases for the leaderboard, window and lateness rules."""

from __future__ import annotations

from fixtures import LEADERBOARD_RULES, T0, be_long, hms, page_views, raw_records
from pyspark.sql import functions as F

from eventide.plans.articles import article_counts, leaderboard, top_articles_batch
from eventide.plans.lateness import audit_articles, replay_counts
from eventide.plans.tagged import audit_records, label_totals
from eventide.plans.ticks import hopping_counts

HOUR = 3_600_000


def boards(df):
    return {(r.industry, r.window_start_ms): r.pages for r in df.collect()}


def test_plain_batch_counts_every_article_however_late(spark):
    got = boards(top_articles_batch(page_views(spark, LEADERBOARD_RULES)))
    assert got == {("telco", T0): "a\nc\nb\n", ("health", T0): "a\n", ("telco", T0 + HOUR): "b\n"}


def test_replay_drops_views_after_their_hour_closed(spark):
    got = boards(leaderboard(replay_counts(page_views(spark, LEADERBOARD_RULES))))
    assert got == {("telco", T0): "a\nb\nc\n", ("health", T0): "a\n", ("telco", T0 + HOUR): "b\n"}


def test_non_articles_never_advance_stream_time(spark):
    audit = {r.offset: r.label for r in audit_articles(page_views(spark, LEADERBOARD_RULES)).collect()}
    assert 7 not in audit  # filtered out before the replay
    assert audit[8] == "on_time"  # would be dropped had row 7 advanced stream time
    assert audit[10] == "dropped"
    assert audit[4] == "out_of_order"


def test_copies_count_once_and_retries_count_twice(spark):
    rows = LEADERBOARD_RULES + [LEADERBOARD_RULES[0], (0, 11, hms(0, 5), "u1", "a", "telco", "ARTICLE")]
    got = boards(top_articles_batch(page_views(spark, rows)))
    assert got[("telco", T0)] == "a\nc\nb\n"
    plain = {r.page: r.views for r in article_counts(page_views(spark, rows)).collect() if r.industry == "telco"}
    assert plain["a"] == 3  # the copy of offset 1 counts once, the retry at offset 11 counts
    replayed = {r.page: r.views for r in replay_counts(page_views(spark, rows)).collect() if r.industry == "telco"}
    assert replayed["a"] == 2  # the retry arrives after the hour closed


def test_leaderboard_cut_at_100_without_extending_ties(spark):
    rows = [(0, i, hms(0, 1), "u", f"p{i:03d}", "telco", "ARTICLE") for i in range(101)]
    pages = boards(top_articles_batch(page_views(spark, rows)))[("telco", T0)].split("\n")[:-1]
    assert len(pages) == 100 and pages[0] == "p000" and "p100" not in pages


def test_strings_compare_exactly(spark):
    rows = [
        (0, 1, hms(0, 1), "u", "/a", "telco", "ARTICLE"),
        (0, 2, hms(0, 2), "u", "/a/", "telco", " ARTICLE "),
        (0, 3, hms(0, 3), "u", "/A", "Telco", "ARTICLE,PREMIUM"),
        (0, 4, hms(0, 4), "u", "/é", "telco", "Article"),
        (0, 5, hms(0, 5), "u", "/e", "telco", ""),
    ]
    got = boards(top_articles_batch(page_views(spark, rows)))
    assert got == {("telco", T0): "/a\n/a/\n", ("Telco", T0): "/A\n"}


def test_hopping_windows_cover_six_slides(spark):
    # Made-up ticks: one symbol ticks every second of a minute, the other once.
    rows = [(0, n, T0 + n * 1000, b"TIDE", be_long(7)) for n in range(60)] + [(0, 60, T0 + 65_000, b"REEF", be_long(9))]
    counts = hopping_counts(raw_records(spark, rows))
    got = {(r.symbol, (r.window_start_ms - T0) // 1000): r.ticks for r in counts.collect()}
    tide = {("TIDE", start): 60 - abs(start) for start in range(-50, 60, 10)}
    assert got == tide | {("REEF", start): 1 for start in range(10, 70, 10)}


def _late_record_rows():
    order = [n for n in range(50, 63) if n != 58] + [58, 63, 64]
    rows = []
    for offset, n in enumerate(order):
        t = T0 + n * 1000 + 200
        info = "late" if n == 58 else "on time"
        rows.append((0, offset, t, str(n).encode(), f"{t - t % 10000},{n},{info}".encode()))
    return rows


def test_late_record_grace_boundary(spark):
    raw = raw_records(spark, _late_record_rows())
    for grace, first in [(0, 9), (2_200, 9), (2_201, 10)]:
        totals = {r.window_start_ms: r.kept for r in label_totals(audit_records(raw, 10_000, grace)).collect()}
        assert totals == {T0 + 50_000: first, T0 + 60_000: 5}


def test_label_of_the_late_record(spark):
    labels = {r.offset: r.label for r in audit_records(raw_records(spark, _late_record_rows())).collect()}
    assert labels[12] == "dropped"
    assert labels[0] == "on_time"


def test_batch_leaderboard_checks_its_input_first(spark):
    import pytest

    from eventide.schemas import SchemaMismatch

    views = page_views(spark, LEADERBOARD_RULES)
    with pytest.raises(SchemaMismatch, match="missing column user"):
        top_articles_batch(views.drop("user"))
    with pytest.raises(SchemaMismatch, match="column offset is string"):
        top_articles_batch(views.withColumn("offset", F.col("offset").cast("string")))


def test_empty_log_gives_empty_or_null_ratios(spark):
    from eventide.plans.lateness import GRACE_SWEEP_MS, grace_sweep

    empty = page_views(spark, [])
    rows = grace_sweep(empty, GRACE_SWEEP_MS).collect()
    assert len(rows) == len(GRACE_SWEEP_MS)
    assert all(r.kept == 0 and r.dropped == 0 and r.drop_share is None for r in rows)
    assert top_articles_batch(empty).count() == 0
