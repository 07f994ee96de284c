"""Streams equal the batch replay however the input is cut, restarted or retried."""

from __future__ import annotations

import tempfile
import time

import pytest
from table_checks import data_dir, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.plans.lateness import replay_counts
from eventide.plans.leaderboards import current_boards, merge_updates, run_leaderboard_upsert
from eventide.plans.upserts import current_counts, run_hourly_counts_upsert
from eventide.plans.articles import article_counts, leaderboard
from eventide.schemas import PAGE_VIEWS
from eventide.sources.tables import read_table
from eventide.streaming.jobs import article_count_job
from eventide.streaming.incremental import OutOfOrderDelivery, fresh_records
from eventide.streaming.state import version_name


def _slices(views, slices: int):
    """Cut the views into ``slices`` parts, each a later offset range of every partition."""
    ranked = views.withColumn("slice", F.ntile(slices).over(Window.partitionBy("partition").orderBy("offset")))
    return [ranked.where(F.col("slice") == i).drop("slice") for i in range(1, slices + 1)]


def _land(parts, folder: str, start: int = 1) -> None:
    for i, part in enumerate(parts, start=start):
        part.coalesce(1).write.parquet(f"{folder}/page_views/slice={i:03d}")


def _sliced_folder(spark, views, slices: int) -> str:
    folder = tempfile.mkdtemp(prefix="views-", dir="/tmp")
    _land(_slices(views, slices), folder)
    return folder


def _stream(spark, folder):
    return spark.readStream.schema(PAGE_VIEWS).option("maxFilesPerTrigger", "1").parquet(f"{folder}/page_views/*")


def _expected(spark, base):
    views = read_table(spark, base, "page_views")
    return spark_rows(replay_counts(views).select("industry", "window_start_ms", "page", "views"))


def test_stream_in_slices_equals_replay(spark):
    base = data_dir("sf0.001")
    folder = _sliced_folder(spark, read_table(spark, base, "page_views"), 3)
    job = article_count_job(tempfile.mkdtemp(prefix="job-", dir="/tmp"), top=100)
    job.run(spark, _stream(spark, folder))
    assert spark_rows(job.counts(spark).select("industry", "window_start_ms", "page", "views")) == _expected(spark, base)
    boards = spark_rows(job.latest_boards(spark))
    assert boards == spark_rows(leaderboard(replay_counts(read_table(spark, base, "page_views"))))
    assert job.update_log(spark).select("batch_id").distinct().count() == 3
    # The changed counts emitted by the last batch that touched a key are its final counts.
    emitted = job.changed_counts(spark)
    latest = emitted.groupBy("industry", "window_start_ms", "page").agg(F.max_by("views", "batch_id").alias("views"))
    assert spark_rows(latest.select("industry", "window_start_ms", "page", "views")) == _expected(spark, base)


def _widest(records) -> int:
    """Offsets that the longest log partition spans."""
    spans = records.groupBy("partition").agg((F.max("offset") - F.min("offset") + 1).alias("n"))
    return spans.agg(F.max("n")).first()[0]


@pytest.mark.parametrize("steps", [1, 4, 16])
def test_a_backlog_taken_in_steps_equals_the_replay(spark, steps):
    base = data_dir("odd")
    views = read_table(spark, base, "page_views")
    job = article_count_job(tempfile.mkdtemp(prefix="job-", dir="/tmp"), top=100)
    job.step_offsets = -(-_widest(views) // steps)
    job.process(spark, views.repartition(3), 0)
    assert len(job.ledger(spark).committed()) == steps
    assert spark_rows(job.counts(spark).select("industry", "window_start_ms", "page", "views")) == _expected(spark, base)
    assert spark_rows(job.latest_boards(spark)) == spark_rows(leaderboard(replay_counts(views)))


def test_a_backlog_that_failed_between_steps_goes_on_with_any_step_size(spark):
    base = data_dir("odd")
    views = read_table(spark, base, "page_views")
    job = article_count_job(tempfile.mkdtemp(prefix="job-", dir="/tmp"))
    job.step_offsets = -(-_widest(views) // 4)
    take, taken = job._process_step, []

    def fail_at_third(spark, part, step):
        if len(taken) == 2:
            raise RuntimeError("made up for the test")
        taken.append(step)
        take(spark, part, step)

    job._process_step = fail_at_third
    with pytest.raises(RuntimeError):
        job.process(spark, views, 0)
    job._process_step, job.step_offsets = take, -(-_widest(views) // 3)
    job.process(spark, views, 0)
    assert spark_rows(job.counts(spark).select("industry", "window_start_ms", "page", "views")) == _expected(spark, base)


def test_restart_resumes_without_loss_or_doubling(spark):
    base = data_dir("sf0.001")
    views = read_table(spark, base, "page_views")
    parts = _slices(views, 3)
    folder = tempfile.mkdtemp(prefix="views-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    # The first run sees two slices and stops; the third lands later.
    _land(parts[:2], folder)
    article_count_job(work).run(spark, _stream(spark, folder))
    _land(parts[2:], folder, start=3)
    job = article_count_job(work)
    job.run(spark, _stream(spark, folder))
    assert spark_rows(job.counts(spark).select("industry", "window_start_ms", "page", "views")) == _expected(spark, base)


def test_retried_batch_changes_nothing(spark):
    base = data_dir("odd")
    views = read_table(spark, base, "page_views")
    job = article_count_job(tempfile.mkdtemp(prefix="job-", dir="/tmp"), top=100)
    first, second = _slices(views, 2)
    job.process(spark, first, 0)
    job.process(spark, second, 1)
    once = spark_rows(job.counts(spark))
    job.process(spark, second, 1)
    assert spark_rows(job.counts(spark)) == once


def test_upsert_in_any_slicing_and_replayed(spark):
    base = data_dir("odd")
    views = read_table(spark, base, "page_views")
    expected = spark_rows(article_counts(views).select("industry", "window_start_ms", "page", "views"))
    table = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    cut = [views.where(F.col("offset") % 3 == i) for i in range(3)]
    run_hourly_counts_upsert(spark, [cut[2], cut[0], cut[2], cut[1], views.limit(500)], table)
    assert spark_rows(current_counts(spark, table)) == expected


def test_leaderboard_merge_is_order_independent_and_idempotent(spark):
    raw = read_table(spark, data_dir("odd"), "leaderboard_records")
    whole = spark_rows(current_boards(merge_updates(None, raw)))
    halves = [raw.where(F.col("offset") % 2 == 1), raw.where(F.col("offset") % 2 == 0)]
    merged = run_leaderboard_upsert(spark, [halves[1], halves[0], halves[1]], tempfile.mkdtemp(dir="/tmp"))
    assert spark_rows(merged) == whole


def test_fresh_records_skip_redeliveries(spark):
    views = read_table(spark, data_dir("odd"), "page_views")
    assert fresh_records(views, None, ["partition"]).count() == views.dropDuplicates(["partition", "offset"]).count()
    first, second = _slices(views, 2)
    marks = first.groupBy("partition").agg(F.max("offset").alias("mark_offset"))
    again = fresh_records(first.unionByName(second), marks, ["partition"])
    assert again.count() == second.dropDuplicates(["partition", "offset"]).count()


def test_avro_stream_leaderboard_equals_decode_then_replay(spark):
    from eventide.operators.records import RAW_KEY
    from eventide.plans.views import decode_views, registry, typed_views
    from eventide.streaming.jobs import top_articles_stream_job

    base = data_dir("odd")
    typed = typed_views(decode_views(read_table(spark, base, "view_records").dropDuplicates(RAW_KEY), registry(spark, base)))
    expected = spark_rows(leaderboard(replay_counts(typed)))
    assert spark_rows(top_articles_stream_job(spark, base)) == expected


def _land_views(spark, batches):
    """Made-up article views ``(partition, offset, minute, page)``, one file per batch."""
    folder = tempfile.mkdtemp(prefix="views-", dir="/tmp")
    for i, rows in enumerate(batches):
        made = spark.createDataFrame(rows, "partition int, offset long, minute long, page string").select(
            "partition", "offset", F.timestamp_millis(F.lit(1_738_540_800_000) + F.col("minute") * 60_000).alias("ts"),
            F.lit("u").alias("user"), "page", F.lit("media").alias("industry"), F.lit("ARTICLE").alias("flags"),
        )
        made.coalesce(1).write.parquet(f"{folder}/page_views/slice={i:03d}")
        time.sleep(0.05)  # the file stream takes older files first
    return folder


def test_watermark_keeps_late_views_of_open_hours_only(spark):
    from eventide.streaming.jobs import run_watermark_counts

    folder = _land_views(spark, [[(0, 1, 40, "/a")], [(0, 2, 20, "/a"), (0, 3, 130, "/b")], [(0, 4, 125, "/b")], [(0, 5, 50, "/a")]])
    got = run_watermark_counts(spark, _stream(spark, folder), tempfile.mkdtemp(prefix="job-", dir="/tmp"))
    assert {r.page: r.views for r in got.collect()} == {"/a": 2, "/b": 2}


def test_watermark_drops_late_views_of_a_landed_backlog(spark):
    from eventide.streaming.jobs import stream_late_drop_watermark

    # Made-up views of one page a minute for 6 hours; the last one belongs to the first hour.
    rows = [(0, n, n, "/a") for n in range(360)] + [(0, 360, 5, "/late")]
    folder = _land_views(spark, [rows])
    spark.read.parquet(f"{folder}/page_views").drop("slice").coalesce(1).write.parquet(f"{folder}/page_views.parquet")
    got = stream_late_drop_watermark(spark, folder).collect()
    assert {r.page for r in got} == {"/a"} and sum(r.views for r in got) == 360


def test_final_boards_wait_for_every_partition(spark):
    from eventide.streaming.jobs import run_final_leaderboard

    folder = _land_views(spark, [[(0, 1, 5, "/a"), (0, 2, 70, "/c")], [(1, 1, 6, "/b"), (1, 2, 7, "/b"), (1, 3, 80, "/d")]])
    got = run_final_leaderboard(spark, _stream(spark, folder), tempfile.mkdtemp(prefix="job-", dir="/tmp"), 2)
    assert [r.pages for r in got.collect()] == ["/b\n/a\n"]


def test_tables_of_many_unordered_files_equal_the_replay(spark):
    from eventide.plans.lateness import hourly_page_counts_no_grace, top_articles_replay
    from eventide.plans.ticks import JOB_GRACE_MS, hopping_counts
    from eventide.plans.views import INGEST_COLUMNS, page_view_ingest_job, decode_views, registry, typed_views
    from eventide.operators.records import RAW_KEY
    from eventide.streaming import jobs

    base, folder = data_dir("odd"), tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name in ("page_views", "tick_records", "tagged_event_records", "view_records", "avro_schemas"):
        whole = spark.read.parquet(f"{base}/{name}.parquet")
        whole.repartition(5, F.rand(7)).write.parquet(f"{folder}/{name}.parquet")
    assert spark_rows(jobs.stream_hourly_counts(spark, folder)) == spark_rows(hourly_page_counts_no_grace(spark, base))
    assert spark_rows(jobs.stream_top_articles_running(spark, folder)) == spark_rows(top_articles_replay(spark, base))
    assert spark_rows(jobs.stream_tagged_event_counts(spark, folder)) == spark_rows(jobs.stream_tagged_event_counts(spark, base))
    assert spark_rows(jobs.stream_top_articles_final(spark, folder)) == spark_rows(jobs.stream_top_articles_final(spark, base))
    ticks = hopping_counts(read_table(spark, base, "tick_records"), JOB_GRACE_MS)
    assert spark_rows(jobs.stream_tick_counts(spark, folder)) == spark_rows(ticks.select("symbol", "window_start_ms", "ticks"))
    decoded = decode_views(read_table(spark, base, "view_records").dropDuplicates(RAW_KEY), registry(spark, base))
    assert spark_rows(page_view_ingest_job(spark, folder)) == spark_rows(typed_views(decoded).select(*INGEST_COLUMNS))


def test_unseen_record_below_the_mark_stops_the_job(spark):
    views = read_table(spark, data_dir("odd"), "page_views")
    first, second = _slices(views, 2)
    job = article_count_job(tempfile.mkdtemp(prefix="job-", dir="/tmp"))
    job.process(spark, second, 0)
    with pytest.raises(OutOfOrderDelivery):
        job.process(spark, first, 1)


def test_record_folder_stream_and_tick_export_round_trip(spark):
    from eventide.plans.ticks import decode_ticks, export_ticks
    from eventide.sources.tables import read_records_stream

    raw = read_table(spark, data_dir("odd"), "tick_records")
    ticks = decode_ticks(raw).where(F.col("reason").isNull()).select("partition", "offset", "ts", "symbol", "value")
    folder = tempfile.mkdtemp(prefix="ticks-", dir="/tmp")
    export_ticks(ticks).withColumn("topic", F.lit("exchange-ticks")).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    ).write.parquet(f"{folder}/records")
    stream = read_records_stream(spark, "exchange-ticks", fmt="parquet", folder=f"{folder}/records")
    query = stream.writeStream.format("memory").queryName("tick_round_trip").start()
    query.processAllAvailable()
    query.stop()
    back = decode_ticks(spark.table("tick_round_trip")).select("partition", "offset", "ts", "symbol", "value")
    assert spark_rows(back) == spark_rows(ticks)


def test_leftovers_of_an_uncommitted_attempt_are_ignored(spark):
    base = data_dir("odd")
    views = read_table(spark, base, "page_views")
    first, second = _slices(views, 2)
    clean = article_count_job(tempfile.mkdtemp(prefix="job-", dir="/tmp"), top=100)
    clean.process(spark, first, 0)
    clean.process(spark, second, 1)
    crashed = article_count_job(tempfile.mkdtemp(prefix="job-", dir="/tmp"), top=100)
    crashed.process(spark, first, 0)
    before = spark_rows(crashed.counts(spark))
    # An attempt at batch 1 that wrote new totals and died before committing.
    partial = article_counts(second).select("industry", "window_start_ms", "page", "views")
    table = crashed.totals(spark)
    table.merge(table.latest(), version_name(1, "0crashed"), partial, crashed.add_counts)
    assert spark_rows(crashed.counts(spark)) == before
    crashed.process(spark, second, 1)
    assert spark_rows(crashed.counts(spark)) == spark_rows(clean.counts(spark))
    assert spark_rows(crashed.latest_boards(spark)) == spark_rows(clean.latest_boards(spark))


def test_tick_stream_in_slices_equals_batch(spark):
    from eventide.plans.ticks import JOB_GRACE_MS, hopping_counts
    from eventide.schemas import RAW_RECORDS
    from eventide.streaming.jobs import tick_count_job

    raw = read_table(spark, data_dir("odd"), "tick_records")
    ranked = raw.withColumn("slice", F.ntile(3).over(Window.partitionBy("topic", "partition").orderBy("offset")))
    folder = tempfile.mkdtemp(prefix="ticks-", dir="/tmp")
    for i in range(1, 4):
        ranked.where(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(f"{folder}/ticks/slice={i}")
    stream = spark.readStream.schema(RAW_RECORDS).option("maxFilesPerTrigger", "1").parquet(f"{folder}/ticks/*")
    job = tick_count_job(tempfile.mkdtemp(prefix="job-", dir="/tmp"))
    job.run(spark, stream)
    got = job.counts(spark).select("symbol", "window_start_ms", F.col("views").alias("ticks"))
    assert spark_rows(got) == spark_rows(hopping_counts(raw, JOB_GRACE_MS))


def test_continuous_query_with_processing_time_trigger(spark):
    base = data_dir("sf0.001")
    folder = _sliced_folder(spark, read_table(spark, base, "page_views"), 2)
    job = article_count_job(tempfile.mkdtemp(prefix="job-", dir="/tmp"), top=100)
    query = job.start(spark, _stream(spark, folder), trigger_seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark_rows(job.counts(spark).select("industry", "window_start_ms", "page", "views")) == _expected(spark, base)


def test_avro_ingest_resumes_without_loss_or_repeats(spark):
    from eventide.operators.records import RAW_KEY
    from eventide.plans.views import INGEST_COLUMNS, decode_views, ingest_quarantine, quarantined, registry, run_page_view_ingest, typed_views
    from eventide.schemas import RAW_RECORDS

    base = data_dir("odd")
    raw = read_table(spark, base, "view_records")
    schemas = registry(spark, base)
    ranked = raw.withColumn("slice", F.ntile(3).over(Window.partitionBy("topic", "partition").orderBy("offset")))
    folder = tempfile.mkdtemp(prefix="views-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")

    def land(i):
        ranked.where(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(f"{folder}/records/slice={i}")

    def stream():
        return spark.readStream.schema(RAW_RECORDS).option("maxFilesPerTrigger", "1").parquet(f"{folder}/records/*")

    land(3)
    land(1)
    run_page_view_ingest(spark, stream(), schemas, work)
    land(2)
    got = run_page_view_ingest(spark, stream(), schemas, work, step_offsets=_widest(raw) // 5)
    want = typed_views(decode_views(raw.dropDuplicates(RAW_KEY), schemas)).select(*INGEST_COLUMNS)
    assert got.count() == got.dropDuplicates(["partition", "offset"]).count()
    assert spark_rows(got) == spark_rows(want)
    set_aside = quarantined(decode_views(raw.dropDuplicates(RAW_KEY), schemas))
    assert spark_rows(ingest_quarantine(spark, work)) == spark_rows(set_aside) != []


def test_merges_leave_other_days_where_they_are(spark):
    from eventide.streaming.daily import DailyTable

    def add(old, new):
        return old.unionByName(new).groupBy("window_start_ms").agg(F.sum("n").alias("n"))

    day, ddl = 86_400_000, "window_start_ms long, n long"
    table = DailyTable(spark, tempfile.mkdtemp(prefix="daily-", dir="/tmp"), ddl)
    table.merge(None, version_name(0, "a"), spark.createDataFrame([(5, 1), (day, 1), (-1, 1), (None, 1)], ddl), add)
    changed = table.merge(table.latest(), version_name(1, "b"), spark.createDataFrame([(day, 2), (day + 1, 2)], ddl), add)
    assert spark_rows(changed) == [(day, 3), (day + 1, 2)]
    table.merge(table.latest(), version_name(2, "c"), spark.createDataFrame([], ddl), add)
    assert table._index(table.latest()) == {-day: version_name(0, "a"), 0: version_name(0, "a"), day: version_name(1, "b")}
    assert spark_rows(table.read(table.latest())) == sorted([(-1, 1), (5, 1), (None, 1), (day, 3), (day + 1, 2)], key=repr)


def test_jobs_publish_to_the_given_sink(spark):
    from eventide.plans.leaderboards import decode_keys
    from eventide.plans.views import registry
    from eventide.sources.tables import read_table_stream
    from eventide.streaming.jobs import run_tick_counts, run_top_articles_stream_job

    base, published = data_dir("odd"), []
    work = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    boards = run_top_articles_stream_job(
        spark, read_table_stream(spark, base, "view_records"), registry(spark, base), f"{work}/boards",
        sink=lambda records: published.extend(decode_keys(records).collect()),
    )
    assert {(r.industry, r.window_start_ms, r.value.decode()) for r in published} == {tuple(r) for r in boards.collect()}
    published.clear()
    ticks = run_tick_counts(
        spark, read_table_stream(spark, base, "tick_records"), f"{work}/ticks", sink=lambda records: published.extend(records.collect())
    )
    assert sorted(int(r.value) for r in published) == sorted(r.ticks for r in ticks.collect())


def test_live_tick_counts_start_at_the_end_and_survive_a_restart(spark):
    from eventide.plans.ticks import JOB_GRACE_MS, hopping_counts
    from eventide.schemas import RAW_RECORDS
    from eventide.streaming.jobs import run_live_tick_counts

    records = read_table(spark, data_dir("odd"), "tick_records")
    spread = records.groupBy("partition").agg(F.expr("percentile(offset, array(0.3, 0.6))").alias("cut")).collect()
    first, second = (F.coalesce(*[F.when(F.col("partition") == r.partition, F.lit(r.cut[i])) for r in spread]) for i in (0, 1))
    silent = spread[0].partition  # brings nothing new after the job's first start
    parts = [
        records.where((F.col("offset") <= first) | (F.col("partition") == silent)),
        records.where((F.col("offset") > first) & (F.col("offset") <= second) & (F.col("partition") != silent)),
        records.where((F.col("offset") > second) & (F.col("partition") != silent)),
    ]
    folder, work = tempfile.mkdtemp(prefix="ticks-", dir="/tmp"), tempfile.mkdtemp(prefix="job-", dir="/tmp")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/ticks")
        landed = spark.read.parquet(f"{folder}/ticks")
        stream = spark.readStream.schema(RAW_RECORDS).parquet(f"{folder}/ticks")
        counts = run_live_tick_counts(spark, landed, stream, work)
        if part is parts[0]:
            assert counts.count() == 0
    assert spark_rows(counts) == spark_rows(hopping_counts(parts[1].union(parts[2]), JOB_GRACE_MS))
    assert counts.count() > 0
