"""Exported records read back through the library's own decoders."""

from __future__ import annotations

from pyspark.sql import functions as F
from table_checks import data_dir, spark_rows

from eventide.plans.articles import top_articles_batch
from eventide.plans.leaderboards import current_boards, export_records, merge_updates
from eventide.plans.ticks import decode_ticks, tick_export_job
from eventide.schemas import RAW_RECORDS
from eventide.session import run_folder
from eventide.sources.sinks import publish_and_read
from eventide.sources.tables import read_table


def test_exported_leaderboards_read_back(spark):
    boards = top_articles_batch(read_table(spark, data_dir("odd"), "page_views"))
    half = F.pmod(F.xxhash64("industry", "window_start_ms"), F.lit(2)) == 0
    target = run_folder(spark, "export-test")
    # Two appends to one folder: positions must not repeat.
    for part in (boards.where(half), boards.where(~half)):
        written = publish_and_read(spark, export_records(part).select("key", "value"), target, "boards")
    assert set(written.columns) == {f.name for f in RAW_RECORDS.fields}
    assert written.select("partition", "offset").distinct().count() == written.count()
    back = current_boards(merge_updates(None, written.select(*[f.name for f in RAW_RECORDS.fields])))
    assert back.count() == boards.count()
    assert spark_rows(back.select("industry", "window_start_ms")) == spark_rows(boards.select("industry", "window_start_ms"))


def test_exported_ticks_decode_to_the_same_ticks(spark):
    base = data_dir("odd")
    columns = ["partition", "offset", "symbol", "ts", "value"]
    exported = tick_export_job(spark, base).withColumn("topic", F.lit("ticks"))
    typed = decode_ticks(read_table(spark, base, "tick_records").dropDuplicates(["topic", "partition", "offset"]))
    back = decode_ticks(exported)
    assert back.where("reason is not null").isEmpty()
    assert spark_rows(back.select(*columns)) == spark_rows(typed.where("reason is null").select(*columns))
