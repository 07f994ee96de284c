"""Tagged timing events: parse, validate and audit lateness in arrival order.

Each raw record of the timed-events topic carries the event id as decimal
text in its key and ``bucket_ms,id,info`` as UTF-8 text in its value, where
``bucket_ms`` is the event time floored to 10 s, ``id`` the second of the
minute and ``info`` the producer's claim (``on time`` or ``late``). The record
timestamp is the event time.

Parsing is strict: exactly three comma-separated fields, the first two
base-10 integers (optional minus, digits only, fitting 64 bits), the third
exactly ``on time`` or ``late``; nothing is trimmed. The lateness audit
replays, per log partition in offset order, what an event-time window
aggregate with a grace period would do with every record, parsed or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.binary import utf8_bytes, utf8_text
from eventide.functions.time import TEN_SECONDS_MS, epoch_ms, floor_ms, second_of_minute
from eventide.operators.arrival import DROPPED, ON_TIME, OUT_OF_ORDER, lateness_label, with_stream_time
from eventide.operators.records import RAW_KEY, RAW_PARTITION, distinct_records
from eventide.session import run_folder
from eventide.sources.sinks import publish_and_read, write_and_read, write_table
from eventide.sources.tables import read_table

TABLE = "tagged_event_records"
TOPIC = "timed-events"
INFO_VALUES = ["on time", "late"]
SWEEP_GRACES_MS = [0, 1_000, 2_200, 5_000, 10_000, 30_000, 60_000, 600_000, 3_600_000]

_INTEGER = r"^-?[0-9]+\z"


def _strict_long(field: Column) -> Column:
    """The field as a long when it is an optionally signed run of digits that fits."""
    return F.when(field.rlike(_INTEGER), field.try_cast("long"))


def parse_payload(records: DataFrame) -> DataFrame:
    """Add ``bucket_ms``, ``event_id``, ``info``, ``parse_ok`` and ``reason``."""
    text = utf8_text("value")
    parts = F.split(text, ",", -1)
    first, second, third = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    bucket, event_id = _strict_long(first), _strict_long(second)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(text.isNull(), F.lit("bad_utf8"))
        .when(F.octet_length("value") == 0, F.lit("empty"))
        .when(F.size(parts) != 3, F.lit("field_count"))
        .when(bucket.isNull(), F.lit("bad_bucket"))
        .when(event_id.isNull(), F.lit("bad_id"))
        .when(~third.isin(*INFO_VALUES), F.lit("bad_info"))
    )
    ok = reason.isNull()
    return records.select(
        "*",
        F.when(ok, bucket).alias("bucket_ms"),
        F.when(ok, event_id).alias("event_id"),
        F.when(ok, third).alias("info"),
        ok.alias("parse_ok"),
        reason.alias("reason"),
    )


def distinct_tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, base_dir, TABLE), RAW_KEY)


def typed_events(parsed: DataFrame) -> DataFrame:
    return parsed.where("parse_ok").select(
        "partition", "offset", F.col("timestamp").alias("ts"), "bucket_ms", "event_id", "info"
    )


def run_tagged_event_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed events and the quarantine (with reasons); return the typed table.

    Parsing is per row, so each side removes copies among its own records
    only and every record is shuffled once.
    """
    parsed = parse_payload(raw)
    bad = parsed.where(~F.col("parse_ok")).select("key", "value", "topic", "partition", "offset", "timestamp", "reason")
    write_table(distinct_records(bad, RAW_KEY), f"{out_dir}/quarantine")
    good = distinct_records(parsed.where("parse_ok"), RAW_KEY)
    return write_and_read(spark, typed_events(good), f"{out_dir}/events")


def tagged_event_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed tagged events; unparsable records go to a quarantine table."""
    out = run_folder(spark, "tagged_event_ingest")
    return run_tagged_event_ingest(spark, read_table(spark, base_dir, TABLE), out)


def validate_events(parsed: DataFrame) -> DataFrame:
    t = epoch_ms("timestamp")
    ok = F.col("parse_ok")
    key_text = F.col("event_id").cast("string")
    return parsed.select(
        "partition",
        "offset",
        ok.alias("parse_ok"),
        F.when(ok, F.col("bucket_ms") == floor_ms(t, TEN_SECONDS_MS)).alias("bucket_ok"),
        F.when(ok, F.col("event_id") == second_of_minute(t)).alias("id_ok"),
        F.when(ok, F.coalesce(F.col("key") == utf8_bytes(key_text), F.lit(False))).alias("key_ok"),
    )


def tagged_event_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each payload parses and agrees with the record's event time and key."""
    return validate_events(parse_payload(distinct_tagged(spark, base_dir)))


def tagged_event_bucket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed events per producer-assigned bucket, and how many were tagged late."""
    events = typed_events(parse_payload(distinct_tagged(spark, base_dir)))
    return events.groupBy("bucket_ms").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("info") == "late", 1)).alias("tagged_late")
    )


# --- lateness in arrival order ----------------------------------------------------


def audit_records(raw: DataFrame, window_ms: int = TEN_SECONDS_MS, grace_ms: int = 0) -> DataFrame:
    """Every distinct record with window, stream time and label (``topic``/``partition``/``offset`` order)."""
    ts_ms = epoch_ms("timestamp")
    timed = with_stream_time(
        raw.withColumn("ts_ms", ts_ms).withColumn("window_start_ms", floor_ms(ts_ms, window_ms)),
        RAW_PARTITION,
        "ts_ms",
    )
    window_end = F.col("window_start_ms") + F.lit(window_ms)
    return timed.withColumn(
        "label", lateness_label(F.col("ts_ms"), window_end, F.col("stream_time_ms"), grace_ms)
    )


def label_totals(audit: DataFrame) -> DataFrame:
    totals = audit.groupBy("window_start_ms").agg(
        F.count(F.when(F.col("label") == ON_TIME, 1)).alias("on_time"),
        F.count(F.when(F.col("label") == OUT_OF_ORDER, 1)).alias("out_of_order"),
        F.count(F.when(F.col("label") == DROPPED, 1)).alias("dropped"),
    )
    return totals.withColumn("kept", F.col("on_time") + F.col("out_of_order"))


def _audit_columns() -> list:
    return ["partition", "offset", F.col("timestamp").alias("ts"), "window_start_ms", "stream_time_ms", "label"]


def run_late_event_audit(
    spark: SparkSession, raw: DataFrame, out_dir: str, window_ms: int = TEN_SECONDS_MS, grace_ms: int = 0
) -> DataFrame:
    """Write the labelled records and per-window label totals; return the labels."""
    labelled = write_and_read(
        spark, audit_records(raw, window_ms, grace_ms).select(*_audit_columns()), f"{out_dir}/labels"
    )
    write_table(label_totals(labelled), f"{out_dir}/window_totals")
    return labelled


def late_event_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged events labelled on_time, out_of_order or dropped (10 s windows, zero grace)."""
    out = run_folder(spark, "late_event_audit")
    return run_late_event_audit(spark, read_table(spark, base_dir, TABLE), out)


def late_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 10-second window: on time, out of order, dropped and kept records."""
    return label_totals(audit_records(read_table(spark, base_dir, TABLE)))


def grace_sweep(raw: DataFrame, graces_ms: list[int], window_ms: int = TEN_SECONDS_MS) -> DataFrame:
    """Label totals for every grace in ``graces_ms`` from one pass over the records.

    A record behind stream time is dropped under grace ``g`` exactly when
    ``stream_time - window_end >= g``, so one aggregate with a conditional
    count per grace answers the whole sweep.
    """
    audit = audit_records(raw, window_ms, 0)
    behind_end = F.col("stream_time_ms") - (F.col("window_start_ms") + F.lit(window_ms))
    late = F.col("label") != ON_TIME
    aggs = [F.count(F.when(F.col("label") == ON_TIME, 1)).alias("on_time"), F.count(F.lit(1)).alias("records")]
    aggs += [F.count(F.when(late & (behind_end >= g), 1)).alias(f"dropped_{i}") for i, g in enumerate(graces_ms)]
    wide = audit.agg(*aggs)
    rows = ", ".join(f"{g}L, dropped_{i}" for i, g in enumerate(graces_ms))
    long_form = wide.selectExpr("on_time", "records", f"stack({len(graces_ms)}, {rows}) AS (grace_ms, dropped)")
    return long_form.select(
        "grace_ms",
        "on_time",
        (F.col("records") - F.col("on_time") - F.col("dropped")).alias("out_of_order"),
        "dropped",
    )


def late_grace_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tagged events each candidate grace would drop from 10 s windows."""
    return grace_sweep(read_table(spark, base_dir, TABLE), SWEEP_GRACES_MS)


def label_check(raw: DataFrame) -> DataFrame:
    audit = parse_payload(audit_records(raw))
    return audit.where("parse_ok").groupBy("info", "label").agg(F.count(F.lit(1)).alias("records"))


def tagged_event_label_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion table of the producer's tag against the observed label."""
    return label_check(read_table(spark, base_dir, TABLE))


def retag_records(raw: DataFrame) -> DataFrame:
    """Records whose payload is rebuilt from the event time and the observed label."""
    audit = audit_records(raw)
    t = F.col("ts_ms")
    event_id = second_of_minute(t)
    info = F.when(F.col("label") == ON_TIME, F.lit("on time")).otherwise(F.lit("late"))
    payload = F.concat_ws(",", floor_ms(t, TEN_SECONDS_MS).cast("string"), event_id.cast("string"), info)
    return audit.select(
        "partition",
        "offset",
        utf8_bytes(event_id.cast("string")).alias("key"),
        utf8_bytes(payload).alias("value"),
        "timestamp",
    )


def tagged_event_retag_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-tagged records, appended to a raw record folder under the shared folder."""
    records = retag_records(read_table(spark, base_dir, TABLE)).withColumn("topic", F.lit(TOPIC))
    written = publish_and_read(spark, records, f"{run_folder(spark, 'tagged_retag')}/{TOPIC}", TOPIC)
    return written.select("partition", "offset", "key", "value", "timestamp")


# --- reference SQL (DuckDB) -----------------------------------------------------

_RECORDS_SQL = """
recs AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ts_ms FROM tagged_event_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
),
parsed AS (
  SELECT *,
         CASE WHEN len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
                   AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
                   AND f[3] IN ('on time', 'late') THEN true ELSE false END AS parse_ok
  FROM (SELECT *, string_split(decode(value), ',') AS f FROM recs)
)"""

_AUDIT_SQL = """
recs AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ts_ms FROM tagged_event_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
),
timed AS (
  SELECT *, ts_ms - ts_ms % 10000 AS window_start_ms,
         max(ts_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time_ms
  FROM recs
),
audit AS (
  SELECT *, CASE WHEN stream_time_ms IS NULL OR ts_ms >= stream_time_ms THEN 'on_time'
                 WHEN window_start_ms + 10000 <= stream_time_ms THEN 'dropped'
                 ELSE 'out_of_order' END AS label
  FROM timed
)"""

TAGGED_EVENT_INGEST_JOB_SQL = f"""
WITH {_RECORDS_SQL}
SELECT "partition", "offset", "timestamp" AS ts, CAST(f[1] AS BIGINT) AS bucket_ms,
       CAST(f[2] AS BIGINT) AS event_id, f[3] AS info
FROM parsed WHERE parse_ok
"""

TAGGED_EVENT_VALIDATION_SQL = f"""
WITH {_RECORDS_SQL}
SELECT "partition", "offset", parse_ok,
       CASE WHEN parse_ok THEN CAST(f[1] AS BIGINT) = ts_ms - ts_ms % 10000 END AS bucket_ok,
       CASE WHEN parse_ok THEN CAST(f[2] AS BIGINT) = (ts_ms // 1000) % 60 END AS id_ok,
       CASE WHEN parse_ok THEN coalesce(key = encode(CAST(CAST(f[2] AS BIGINT) AS VARCHAR)), false) END AS key_ok
FROM parsed
"""

TAGGED_EVENT_BUCKET_COUNTS_SQL = f"""
WITH {_RECORDS_SQL}
SELECT CAST(f[1] AS BIGINT) AS bucket_ms, count(*) AS events, count(*) FILTER (WHERE f[3] = 'late') AS tagged_late
FROM parsed WHERE parse_ok GROUP BY ALL
"""

LATE_EVENT_AUDIT_JOB_SQL = f"""
WITH {_AUDIT_SQL}
SELECT "partition", "offset", "timestamp" AS ts, window_start_ms, stream_time_ms, label FROM audit
"""

LATE_WINDOW_SUMMARY_SQL = f"""
WITH {_AUDIT_SQL}
SELECT window_start_ms,
       count(*) FILTER (WHERE label = 'on_time') AS on_time,
       count(*) FILTER (WHERE label = 'out_of_order') AS out_of_order,
       count(*) FILTER (WHERE label = 'dropped') AS dropped,
       count(*) FILTER (WHERE label <> 'dropped') AS kept
FROM audit GROUP BY ALL
"""

LATE_GRACE_SWEEP_SQL = f"""
WITH {_AUDIT_SQL},
graces(grace_ms) AS (VALUES {", ".join(f"({g})" for g in SWEEP_GRACES_MS)})
SELECT CAST(grace_ms AS BIGINT) AS grace_ms,
       count(*) FILTER (WHERE label = 'on_time') AS on_time,
       count(*) FILTER (WHERE label <> 'on_time' AND window_start_ms + 10000 + grace_ms > stream_time_ms)
         AS out_of_order,
       count(*) FILTER (WHERE label <> 'on_time' AND window_start_ms + 10000 + grace_ms <= stream_time_ms)
         AS dropped
FROM audit, graces GROUP BY ALL
"""

TAGGED_EVENT_LABEL_CHECK_SQL = f"""
WITH {_AUDIT_SQL},
parsed AS (
  SELECT *,
         len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
           AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
           AND f[3] IN ('on time', 'late') AS parse_ok
  FROM (SELECT *, string_split(decode(value), ',') AS f FROM audit)
)
SELECT f[3] AS info, label, count(*) AS records FROM parsed WHERE parse_ok GROUP BY ALL
"""

TAGGED_EVENT_RETAG_EXPORT_SQL = f"""
WITH {_AUDIT_SQL}
SELECT "partition", "offset", encode(CAST((ts_ms // 1000) % 60 AS VARCHAR)) AS key,
       encode(CAST(ts_ms - ts_ms % 10000 AS VARCHAR) || ',' || CAST((ts_ms // 1000) % 60 AS VARCHAR) || ','
              || CASE WHEN label = 'on_time' THEN 'on time' ELSE 'late' END) AS value,
       "timestamp"
FROM audit
"""
