"""Every job with reference SQL equals that SQL run by DuckDB over the same tables.

Runs on the smallest scale and on the odd copy (nulls, copies, repeated keys).
"""

from __future__ import annotations

import pytest
from table_checks import assert_same, data_dir, duck

from eventide.plans import articles, board_audit, changelog, lateness, leaderboards, readers, spellings, tagged, ticks, upserts, views
from eventide.streaming import alerts
from eventide.streaming import jobs as streams

CASES = [
    (articles.article_filter, articles.ARTICLE_FILTER_SQL),
    (articles.article_rekey, articles.ARTICLE_REKEY_SQL),
    (articles.page_view_dedup, articles.PAGE_VIEW_DEDUP_SQL),
    (articles.hourly_page_counts, articles.HOURLY_PAGE_COUNTS_SQL),
    (articles.industry_page_stats, articles.INDUSTRY_PAGE_STATS_SQL),
    (articles.ranked_page_counts, articles.RANKED_PAGE_COUNTS_SQL),
    (articles.top_articles_ranked, articles.TOP_ARTICLES_RANKED_SQL),
    (articles.top_articles_batch_job, articles.TOP_ARTICLES_HOURLY_SQL),
    (articles.top_pages_daily, articles.TOP_PAGES_DAILY_SQL),
    (articles.leaderboard_lines, articles.LEADERBOARD_LINES_SQL),
    (articles.industry_hourly_article_views, articles.INDUSTRY_HOURLY_ARTICLE_VIEWS_SQL),
    (lateness.page_view_late_audit, lateness.PAGE_VIEW_LATE_AUDIT_SQL),
    (lateness.page_view_late_summary, lateness.PAGE_VIEW_LATE_SUMMARY_SQL),
    (lateness.dropped_page_views, lateness.DROPPED_PAGE_VIEWS_SQL),
    (lateness.top_articles_replay, lateness.TOP_ARTICLES_REPLAY_SQL),
    (lateness.top_articles_with_grace, lateness.TOP_ARTICLES_WITH_GRACE_SQL),
    (lateness.hourly_page_counts_no_grace, lateness.HOURLY_PAGE_COUNTS_NO_GRACE_SQL),
    (lateness.partition_lateness_profile, lateness.PARTITION_LATENESS_PROFILE_SQL),
    (tagged.tagged_event_ingest_job, tagged.TAGGED_EVENT_INGEST_JOB_SQL),
    (tagged.tagged_event_validation, tagged.TAGGED_EVENT_VALIDATION_SQL),
    (tagged.tagged_event_bucket_counts, tagged.TAGGED_EVENT_BUCKET_COUNTS_SQL),
    (tagged.late_event_audit_job, tagged.LATE_EVENT_AUDIT_JOB_SQL),
    (tagged.late_window_summary, tagged.LATE_WINDOW_SUMMARY_SQL),
    (tagged.late_grace_sweep, tagged.LATE_GRACE_SWEEP_SQL),
    (tagged.tagged_event_label_check, tagged.TAGGED_EVENT_LABEL_CHECK_SQL),
    (tagged.tagged_event_retag_export, tagged.TAGGED_EVENT_RETAG_EXPORT_SQL),
    (ticks.tick_ingest_job, ticks.TICK_INGEST_JOB_SQL),
    (ticks.tick_hopping_counts, ticks.TICK_HOPPING_COUNTS_SQL),
    (ticks.tick_hopping_counts_grace, ticks.TICK_HOPPING_COUNTS_GRACE_SQL),
    (ticks.tick_counts_flat, ticks.TICK_COUNTS_FLAT_SQL),
    (ticks.tick_window_records, ticks.TICK_WINDOW_RECORDS_SQL),
    (ticks.tick_late_audit, ticks.TICK_LATE_AUDIT_SQL),
    (ticks.tick_tumbling_counts, ticks.TICK_TUMBLING_COUNTS_SQL),
    (changelog.latest_page_counts, changelog.LATEST_PAGE_COUNTS_SQL),
    (changelog.page_count_corrections, changelog.PAGE_COUNT_CORRECTIONS_SQL),
    (changelog.top_articles_from_changelog, changelog.TOP_ARTICLES_FROM_CHANGELOG_SQL),
    (changelog.page_count_changelog, changelog.PAGE_COUNT_CHANGELOG_SQL),
    (leaderboards.leaderboard_records_decode, leaderboards.LEADERBOARD_RECORDS_DECODE_SQL),
    (leaderboards.leaderboard_readback_job, leaderboards.LEADERBOARD_READBACK_JOB_SQL),
    (leaderboards.leaderboard_upsert_job, leaderboards.LEADERBOARD_UPSERT_JOB_SQL),
    (leaderboards.leaderboard_history, leaderboards.LEADERBOARD_HISTORY_SQL),
    (leaderboards.leaderboard_changes, leaderboards.LEADERBOARD_CHANGES_SQL),
    (leaderboards.leaderboard_page_ranks, leaderboards.LEADERBOARD_PAGE_RANKS_SQL),
    (leaderboards.leaderboard_records_export, leaderboards.LEADERBOARD_RECORDS_EXPORT_SQL),
    (views.avro_view_roundtrip, views.AVRO_VIEW_ROUNDTRIP_SQL),
    (upserts.hourly_counts_upsert_job, upserts.HOURLY_COUNTS_UPSERT_JOB_SQL),
    (streams.stream_hourly_counts, lateness.HOURLY_PAGE_COUNTS_NO_GRACE_SQL),
    (streams.stream_top_articles_running, lateness.TOP_ARTICLES_REPLAY_SQL),
    (streams.stream_top_articles_final, streams.STREAM_TOP_ARTICLES_FINAL_SQL),
    (streams.stream_tagged_event_counts, streams.STREAM_TAGGED_EVENT_COUNTS_SQL),
    (streams.stream_tick_counts, ticks.TICK_WINDOW_JOB_SQL),
    (lateness.page_view_grace_sweep, lateness.PAGE_VIEW_GRACE_SWEEP_SQL),
    (streams.tick_live_window_job, ticks.TICK_LIVE_WINDOW_SQL),
    (readers.article_next_reads, readers.ARTICLE_NEXT_READS_SQL),
    (readers.page_view_reader_sessions, readers.READER_SESSIONS_SQL),
    (board_audit.leaderboard_repair_job, board_audit.LEADERBOARD_REPAIR_SQL),
    (board_audit.leaderboard_drift, board_audit.LEADERBOARD_DRIFT_SQL),
    (ticks.tick_session_summary, ticks.TICK_SESSION_SUMMARY_SQL),
    (articles.trending_articles, articles.TRENDING_ARTICLES_SQL),
    (ticks.tick_bars_job, ticks.TICK_BARS_SQL),
    (readers.boosted_articles, readers.BOOSTED_ARTICLES_SQL),
    (readers.reader_retention, readers.READER_RETENTION_SQL),
    (spellings.page_alias_job, spellings.PAGE_ALIAS_SQL),
    (alerts.tick_alert_job, alerts.TICK_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_reference_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)
