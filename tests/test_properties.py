"""Properties over the landed tables, approximation bounds and plan shapes."""

from __future__ import annotations

from table_checks import data_dir, spark_rows
from pyspark.sql import functions as F

from eventide.operators.records import RAW_KEY
from eventide.plans import articles, lateness, tagged, ticks, views
from eventide.plans.articles import page_views
from eventide.sources.tables import read_table


def test_hopping_counts_sum_to_six_per_valid_tick(spark):
    base = data_dir("odd")
    raw = read_table(spark, base, "tick_records")
    valid = ticks.decode_ticks(raw).where(F.col("reason").isNull()).count()
    total = ticks.hopping_counts(raw).agg(F.sum("ticks")).first()[0]
    assert total == 6 * valid
    tumbling = ticks.tick_tumbling_counts(spark, base).agg(F.sum("ticks")).first()[0]
    assert tumbling == valid


def test_more_grace_never_drops_more(spark):
    rows = tagged.late_grace_sweep(spark, data_dir("odd")).orderBy("grace_ms").collect()
    dropped = [r.dropped for r in rows]
    assert dropped == sorted(dropped, reverse=True)
    assert len({r.on_time for r in rows}) == 1
    distinct = read_table(spark, data_dir("odd"), "tagged_event_records").dropDuplicates(RAW_KEY).count()
    assert all(r.on_time + r.out_of_order + r.dropped == distinct for r in rows)


def test_grace_counts_never_exceed_unbounded_counts(spark):
    raw = read_table(spark, data_dir("odd"), "tick_records")
    bounded = {(r.symbol, r.window_start_ms): r.ticks for r in ticks.hopping_counts(raw, 0).collect()}
    day = {(r.symbol, r.window_start_ms): r.ticks for r in ticks.hopping_counts(raw, ticks.JOB_GRACE_MS).collect()}
    full = {(r.symbol, r.window_start_ms): r.ticks for r in ticks.hopping_counts(raw).collect()}
    assert all(v <= day.get(k, 0) for k, v in bounded.items())
    assert all(v <= full[k] for k, v in day.items())


def test_kept_and_dropped_views_make_up_the_articles(spark):
    base = data_dir("odd")
    dropped = lateness.dropped_views(page_views(spark, base))
    assert dropped.where(F.col("behind_ms") < 0).count() == 0
    kept = lateness.kept_articles(page_views(spark, base))
    assert kept.count() + dropped.count() == articles.article_filter(spark, base).count()


def test_export_then_ingest_is_the_identity(spark):
    base = data_dir("odd")
    assert spark_rows(views.avro_view_roundtrip(spark, base).drop("schema_id")) == spark_rows(
        articles.page_view_dedup(spark, base)
    )


def test_ingest_and_quarantine_cover_every_record_once(spark):
    base = data_dir("odd")
    good = views.page_view_ingest_job(spark, base)
    bad = views.view_records_quarantine(spark, base)
    distinct = read_table(spark, base, "view_records").dropDuplicates(RAW_KEY).count()
    assert good.count() + bad.count() == distinct
    assert good.join(bad, ["partition", "offset"]).count() == 0
    report = views.view_schema_report(spark, base).agg(F.sum("records")).first()[0]
    assert report == distinct


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_is_cut_before_the_shuffle(spark):
    plan = _plan(articles.top_articles_ranked(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_no_python_outside_the_avro_decoder(spark):
    base = data_dir("sf0.001")
    jobs = [
        articles.top_articles_ranked(spark, base),
        lateness.page_view_late_audit(spark, base),
        tagged.late_window_summary(spark, base),
        ticks.tick_hopping_counts(spark, base),
        views.export_views(page_views(spark, base), views.registry(spark, base)),
    ]
    for df in jobs:
        plan = _plan(df)
        assert "Python" not in plan and "MapInPandas" not in plan


def test_article_filter_reaches_the_scan(spark):
    plan = articles.article_filter(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(flags,ARTICLE)" in plan


def test_arrival_order_shuffles_the_rows_once(spark):
    lines = _plan(lateness.page_view_late_audit(spark, data_dir("sf0.001"))).split("\n")
    exchanges = [line for line in lines if "Exchange hashpartitioning(" in line]
    # One exchange of the rows (shared by deduplication and the running maximum) and one of the chunk maxima.
    assert len([line for line in exchanges if "_arrival_chunk" in line]) == 2
    # Deduplication adds no exchange of its own on the log position.
    assert not [line for line in exchanges if "offset" in line and "_arrival_chunk" not in line]


def test_rank_by_sort_equals_window_rank_across_many_sort_partitions(spark):
    import tempfile

    from eventide.operators.ranking import rank_by_sort, rank_within

    counts = articles.article_counts(page_views(spark, data_dir("odd"))).repartition(7)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        landing = tempfile.mkdtemp(prefix="rank-", dir="/tmp") + "/sorted"
        by_sort = rank_by_sort(spark, counts, articles.GROUP, landing).select(*articles.GROUP, "rank", "page", "views")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    by_window = rank_within(counts, articles.GROUP).select(*articles.GROUP, "rank", "page", "views")
    assert spark_rows(by_sort) == spark_rows(by_window)
