"""Page-view records: Avro export, registry-resolved ingest and quarantine.

Raw page-view records carry a schema-registry framed Avro value. Ingest
resolves each value's writer schema by its id among the registry rows of the
``pageviews-value`` subject, decodes exactly one record, and sets aside every
record that does not decode with one reason, the first that applies:
``null_value``, ``short`` (under 5 bytes), ``bad_magic``, ``unknown_schema`` or
``bad_body``. Export writes landed views under the newest page-view schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.avro import OK, decode_framed, latest_schema_id, load_registry, with_framed_value
from eventide.operators.records import RAW_KEY, RAW_PARTITION, VIEW_KEY, distinct_records
from eventide.plans.articles import page_views
from eventide.session import run_folder
from eventide.sources.sinks import publish_and_read, write_and_read, write_table
from eventide.sources.tables import read_table, read_table_stream
from eventide.streaming.incremental import (
    STEP_OFFSETS,
    BatchLedger,
    advance_marks,
    at_or_below,
    process_in_steps,
    read_latest,
    run_stream,
    unseen_records,
)

SUBJECT = "pageviews-value"
TOPIC = "pageviews"
VIEW_FIELDS = ["user", "page", "industry", "flags"]
INGEST_COLUMNS = ["partition", "offset", "ts", "user", "page", "industry", "flags", "schema_id"]
DECODED_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
    "user string, page string, industry string, flags string, schema_id int, status string"
)


def registry(spark: SparkSession, base_dir: str) -> dict[int, dict]:
    return load_registry(read_table(spark, base_dir, "avro_schemas"), SUBJECT)


def decode_views(raw: DataFrame, schemas: dict[int, dict]) -> DataFrame:
    """Raw records with ``schema_id``, ``status`` and the decoded view fields."""
    return decode_framed(raw, schemas, VIEW_FIELDS)


def typed_views(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == OK).select(
        "partition", "offset", F.col("timestamp").alias("ts"), *VIEW_FIELDS, "schema_id"
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") != OK).select(
        "partition", "offset", "timestamp", "key", "value", "schema_id", F.col("status").alias("reason")
    )


def export_views(views: DataFrame, schemas: dict[int, dict]) -> DataFrame:
    """Distinct landed views as framed Avro records under the newest schema."""
    sid = latest_schema_id(schemas)
    framed = with_framed_value(distinct_records(views, VIEW_KEY), sid, schemas[sid]["fields"], "_framed")
    return framed.select(
        "partition", "offset", F.lit(None).cast("binary").alias("key"), F.col("_framed").alias("value"),
        F.col("ts").alias("timestamp"),
    )


def page_view_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed views written back out as Avro records with their event time."""
    exported = export_views(page_views(spark, base_dir), registry(spark, base_dir)).withColumn("topic", F.lit(TOPIC))
    written = publish_and_read(spark, exported, f"{run_folder(spark, 'page_view_export')}/{TOPIC}", TOPIC)
    return written.select("partition", "offset", "key", "value", "timestamp")


def avro_view_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode landed views as Avro records, land them, and decode them again."""
    schemas = registry(spark, base_dir)
    exported = export_views(page_views(spark, base_dir), schemas).withColumn("topic", F.lit(TOPIC))
    landed = write_and_read(spark, exported, f"{run_folder(spark, 'avro_view_roundtrip')}/records")
    return typed_views(decode_views(landed, schemas))


def view_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw records per decode status and writer schema id."""
    raw = distinct_records(read_table(spark, base_dir, "view_records"), RAW_KEY)
    decoded = decode_views(raw, registry(spark, base_dir))
    return decoded.groupBy("status", "schema_id").agg(F.count(F.lit(1)).alias("records"))


def view_records_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records that do not decode, with the reason; written as a table."""
    raw = distinct_records(read_table(spark, base_dir, "view_records"), RAW_KEY)
    bad = quarantined(decode_views(raw, registry(spark, base_dir)))
    return write_and_read(spark, bad, f"{run_folder(spark, 'view_records_quarantine')}/quarantine")


def run_page_view_ingest(
    spark: SparkSession,
    stream: DataFrame,
    schemas: dict[int, dict],
    work_dir: str,
    trigger_seconds: int | None = None,
    step_offsets: int = STEP_OFFSETS,
) -> DataFrame:
    """Stream raw records into typed views and a quarantine, exactly once.

    A micro-batch is taken in steps of ``step_offsets`` offsets of each log
    partition. Each step skips the log positions that earlier ones took in, in
    whatever order they arrive, and writes its own output folder, so a retried
    batch or a restart from the checkpoint neither loses nor repeats a record.
    Earlier positions are only read when a record lies below the highest one taken in.
    """
    ledger = BatchLedger(spark, work_dir, f"{work_dir}/marks")

    def ingest(part: DataFrame, step: int) -> None:
        attempt, marks = ledger.begin(step), read_latest(spark, ledger.commits_dir, step)
        again = marks is not None and not at_or_below(part, marks, RAW_PARTITION).isEmpty()
        fresh = unseen_records(part, ledger.read("records", DECODED_DDL) if again else None, RAW_PARTITION)
        # One decoding pass and one table; its folders by status keep views and quarantine apart.
        decoded = decode_views(fresh, schemas)
        raw = {c: F.when(F.col("status") != OK, F.col(c)) for c in ("key", "value")}
        folder = ledger.path("records", step, attempt)
        write_table(decoded.withColumns(raw), folder, partition_by=["status"])
        ledger.commit(step, attempt, advance_marks(marks, spark.read.schema(DECODED_DDL).parquet(folder), RAW_PARTITION))

    def take(batch: DataFrame, batch_id: int) -> None:
        process_in_steps(spark, work_dir, ledger.commits_dir, batch, batch_id, RAW_PARTITION, step_offsets, ingest)

    run_stream(stream, take, f"{work_dir}/checkpoint", trigger_seconds)
    return typed_views(ledger.read("records", DECODED_DDL))


def ingest_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """The records that the ingest job in ``work_dir`` set aside, with the reason."""
    return quarantined(BatchLedger(spark, work_dir, f"{work_dir}/marks").read("records", DECODED_DDL))


def page_view_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed page views decoded from raw Avro records, with a quarantine table."""
    stream = read_table_stream(spark, base_dir, "view_records")
    return run_page_view_ingest(spark, stream, registry(spark, base_dir), run_folder(spark, "page_view_ingest"))


# --- reference SQL (DuckDB) -----------------------------------------------------

AVRO_VIEW_ROUNDTRIP_SQL = """
SELECT "partition", "offset", ts, "user", page, industry, flags, 2 AS schema_id FROM page_views
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY ts) = 1
"""
