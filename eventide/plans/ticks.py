"""Exchange ticks: decode raw records and count ticks in event-time windows.

A tick record has the symbol as UTF-8 text in its key and the price as an
8-byte big-endian signed long in its value; the record timestamp is the
event time. Hopping windows are 60 s long and start every 10 s, so each tick
lies in six windows.

Counting plan: each tick is expanded to the windows it counts in (a
generator inside the scan's code-generated stage), then one aggregate with a
partial, map-side step counts per ``(symbol, window_start)``. A hot symbol
is spread over its many windows, and the partial step sends at most one row
per window and task through the shuffle.

With a grace period, a tick that arrives after some of its windows closed
(window end + grace at or before the partition's stream time) counts only in
the windows still open. Window ends grow with the window start, so the open
windows are always the latest ``m`` of the six.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.binary import bytes_to_long, long_to_bytes, utf8_bytes, utf8_text, windowed_key
from eventide.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, TEN_SECONDS_MS, epoch_ms, floor_ms
from eventide.operators.arrival import with_stream_time
from eventide.operators.records import RAW_KEY, RAW_PARTITION, distinct_records
from eventide.session import run_folder
from eventide.sources.sinks import publish_and_read, write_and_read, write_table
from eventide.sources.tables import read_table

TABLE = "tick_records"
WINDOW_MS = 60 * 1_000
SLIDE_MS = TEN_SECONDS_MS
WINDOWS_PER_TICK = WINDOW_MS // SLIDE_MS
JOB_GRACE_MS = DAY_MS
LARGEST_LONG = (1 << 63) - 1
#: Trading hours, from midnight UTC.
SESSION_OPEN_MS = 8 * HOUR_MS
SESSION_CLOSE_MS = 16 * HOUR_MS + 30 * MINUTE_MS
EXPORT_TOPIC = "exchange-ticks-export"
RECORDS_TOPIC = "exchange-window-counts"


def tick_reason(key: str = "key", value: str = "value"):
    """Why a tick record is malformed, or null when it is valid."""
    k, v = F.col(key), F.col(value)
    return (
        F.when(k.isNull(), F.lit("null_key"))
        .when(F.octet_length(k) == 0, F.lit("empty_key"))
        .when(~F.is_valid_utf8(k), F.lit("bad_utf8_key"))
        .when(v.isNull(), F.lit("null_value"))
        .when(F.octet_length(v) != 8, F.lit("bad_value_length"))
    )


def decode_ticks(raw: DataFrame) -> DataFrame:
    """Distinct raw records with ``reason`` plus decoded ``symbol``, ``value`` and ``ts``."""
    reason = tick_reason()
    ok = reason.isNull()
    return distinct_records(raw, RAW_KEY).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.when(ok, utf8_text("key")).alias("symbol"),
        F.when(ok, bytes_to_long("value")).alias("value"),
        reason.alias("reason"),
        F.col("key").alias("raw_key"),
        F.col("value").alias("raw_value"),
    )


def valid_ticks(raw: DataFrame) -> DataFrame:
    """Valid ticks (no dedup: the caller's shuffle on the log position removes copies)."""
    return raw.where(tick_reason().isNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), utf8_text("key").alias("symbol")
    )


def run_tick_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write typed ticks and the quarantine of malformed records; return the ticks.

    Validity is decided per row before any shuffle, so each side removes
    copies among its own records only and every record is shuffled once.
    """
    reason = tick_reason()
    malformed = raw.where(reason.isNotNull()).select(
        "key", "value", "topic", "partition", "offset", "timestamp", reason.alias("reason")
    )
    write_table(distinct_records(malformed, RAW_KEY), f"{out_dir}/quarantine")
    valid = raw.where(reason.isNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        utf8_text("key").alias("symbol"), bytes_to_long("value").alias("value"),
    )
    typed = distinct_records(valid, RAW_KEY).select("partition", "offset", "ts", "symbol", "value")
    return write_and_read(spark, typed, f"{out_dir}/ticks")


def tick_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ticks from raw records; malformed records go to a quarantine table."""
    out = run_folder(spark, "tick_ingest")
    return run_tick_ingest(spark, read_table(spark, base_dir, TABLE), out)


def windows_counted(ticks_with_stream_time: DataFrame, grace_ms: int | None) -> DataFrame:
    """Add ``slot_ms`` (tick time floored to the slide) and ``windows_counted`` (0..6)."""
    slot = floor_ms(epoch_ms("ts"), SLIDE_MS)
    df = ticks_with_stream_time.withColumn("slot_ms", slot)
    if grace_ms is None:
        return df.withColumn("windows_counted", F.lit(WINDOWS_PER_TICK))
    stream = F.col("stream_time_ms")
    open_windows = [
        F.when(stream.isNull() | (F.col("slot_ms") - F.lit(k * SLIDE_MS) + F.lit(WINDOW_MS + grace_ms) > stream), 1)
        .otherwise(0)
        for k in range(WINDOWS_PER_TICK)
    ]
    total = open_windows[0]
    for term in open_windows[1:]:
        total = total + term
    return df.withColumn("windows_counted", total.cast("int"))


def with_tick_stream_time(ticks: DataFrame) -> DataFrame:
    return with_stream_time(ticks.withColumn("ts_ms", epoch_ms("ts")), RAW_PARTITION, "ts_ms")


def hopping_counts(raw: DataFrame, grace_ms: int | None = None) -> DataFrame:
    """Ticks per symbol and hopping window; ``grace_ms=None`` keeps every tick in all six."""
    ticks = valid_ticks(raw)
    if grace_ms is None:
        ticks = distinct_records(ticks, RAW_KEY)
    else:
        ticks = with_tick_stream_time(ticks)
    counted = windows_counted(ticks, grace_ms).where(F.col("windows_counted") > 0)
    step = F.explode(F.sequence(F.lit(0), F.col("windows_counted") - 1)).alias("k")
    expanded = counted.select("symbol", "slot_ms", step)
    return (
        expanded.select("symbol", (F.col("slot_ms") - F.col("k") * F.lit(SLIDE_MS)).alias("window_start_ms"))
        .groupBy("symbol", "window_start_ms")
        .agg(F.count(F.lit(1)).alias("ticks"))
    )


def tick_hopping_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks per symbol in 60 s windows every 10 s, nothing dropped."""
    return hopping_counts(read_table(spark, base_dir, TABLE))


def tick_hopping_counts_grace(spark: SparkSession, base_dir: str, grace_ms: int = 0) -> DataFrame:
    """Hopping tick counts leaving ticks out of windows closed beyond ``grace_ms``."""
    return hopping_counts(read_table(spark, base_dir, TABLE), grace_ms)


def flat_counts(counts: DataFrame) -> DataFrame:
    """Window start and count as decimal text; the symbol is discarded."""
    return counts.select(
        F.col("window_start_ms").cast("string").alias("window_start"), F.col("ticks").cast("string").alias("ticks")
    )


def export_ticks(ticks: DataFrame) -> DataFrame:
    """Typed ticks back to raw records: UTF-8 symbol key, 8-byte big-endian value, event time."""
    return ticks.select(
        "partition",
        "offset",
        utf8_bytes("symbol").alias("key"),
        long_to_bytes("value").alias("value"),
        F.col("ts").alias("timestamp"),
    )


def tick_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ticks written back out as message records with their event time."""
    typed = decode_ticks(distinct_records(read_table(spark, base_dir, TABLE), RAW_KEY)).where("reason is null")
    target = f"{run_folder(spark, 'tick_export')}/{EXPORT_TOPIC}"
    written = publish_and_read(spark, export_ticks(typed).withColumn("topic", F.lit(EXPORT_TOPIC)), target, EXPORT_TOPIC)
    return written.select("partition", "offset", "key", "value", "timestamp")


def tick_counts_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 24 h-grace hopping counts as (window start, count) text pairs."""
    return flat_counts(hopping_counts(read_table(spark, base_dir, TABLE), JOB_GRACE_MS))


def window_records(counts: DataFrame) -> DataFrame:
    """Records keyed by symbol and window start, with the count as 8 bytes."""
    return counts.select(
        "symbol",
        "window_start_ms",
        windowed_key("symbol", "window_start_ms").alias("key"),
        long_to_bytes("ticks").alias("value"),
    )


def tick_window_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 24 h-grace hopping counts encoded as windowed records and published."""
    records = window_records(hopping_counts(read_table(spark, base_dir, TABLE), JOB_GRACE_MS))
    target = f"{run_folder(spark, 'tick_window_records')}/{RECORDS_TOPIC}"
    written = publish_and_read(spark, records.withColumn("topic", F.lit(RECORDS_TOPIC)), target, RECORDS_TOPIC)
    return written.select("symbol", "window_start_ms", "key", "value")


def tick_late_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each valid tick, how many of its six windows still count it (zero grace)."""
    timed = with_tick_stream_time(valid_ticks(read_table(spark, base_dir, TABLE)))
    return windows_counted(timed, 0).select(
        "partition", "offset", "symbol", "ts", "stream_time_ms", "windows_counted"
    )


def tick_tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks per symbol per UTC minute."""
    ticks = distinct_records(valid_ticks(read_table(spark, base_dir, TABLE)), RAW_KEY)
    return (
        ticks.select("symbol", floor_ms(epoch_ms("ts"), MINUTE_MS).alias("window_start_ms"))
        .groupBy("symbol", "window_start_ms")
        .agg(F.count(F.lit(1)).alias("ticks"))
    )


def valued_ticks(raw: DataFrame) -> DataFrame:
    """Valid ticks with their ``value``, copies included."""
    return raw.where(tick_reason().isNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), utf8_text("key").alias("symbol"), bytes_to_long("value").alias("value")
    )


def priced_ticks(raw: DataFrame) -> DataFrame:
    """Distinct valid ticks with their ``value``."""
    return distinct_records(valued_ticks(raw), RAW_KEY)


def has_price():
    """A tick at or below zero or at the largest long carries no price."""
    return (F.col("value") > 0) & (F.col("value") < LARGEST_LONG)


#: A tick with its time in front: the smallest is a group's first and the largest its last.
PLACED_TICK = ["ts", "offset", "partition", "value"]


def price_bars(raw: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """First, highest, lowest and last price per symbol and window of ``size_ms``.

    First and last are a minimum and a maximum, so each task sums up its ticks
    before the shuffle and none orders them.
    """
    prices = priced_ticks(raw).where(has_price())
    placed = F.struct(*PLACED_TICK)
    bars = prices.groupBy("symbol", floor_ms(epoch_ms("ts"), size_ms).alias("window_start_ms")).agg(
        F.min(placed).alias("first"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max(placed).alias("last"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return bars.select(
        "symbol", "window_start_ms", F.col("first.value").alias("open"), "high", "low", F.col("last.value").alias("close"), "ticks"
    )


def tick_bars_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute price bars per symbol, written as a table."""
    bars = price_bars(read_table(spark, base_dir, TABLE))
    return write_and_read(spark, bars, f"{run_folder(spark, 'tick_bars')}/bars")


def session_summary(raw: DataFrame) -> DataFrame:
    """Ticks, first and last price and largest gap per symbol and trading session.

    Ticks are ordered within a minute only. A minute's summary (first, last,
    largest gap) joins with the next one's, so a busy symbol's session is a few
    hundred rows where it comes together.
    """
    ms = epoch_ms("ts")
    day = F.floor(ms / DAY_MS)
    ticks = priced_ticks(raw).withColumns({"ms": ms, "minute": floor_ms(ms, MINUTE_MS), "day": day})
    time, weekday = F.col("ms") - F.col("day") * DAY_MS, F.pmod(F.col("day") + 3, F.lit(7))  # day 0 was a Thursday
    ticks = ticks.where((time >= SESSION_OPEN_MS) & (time < SESSION_CLOSE_MS) & (weekday < 5))

    within = Window.partitionBy("symbol", "minute").orderBy("ms")
    placed = F.struct(*PLACED_TICK, "ms")
    minutes = (
        ticks.withColumn("gap", F.col("ms") - F.lag("ms").over(within))
        .groupBy("symbol", "minute", "day")
        .agg(F.count(F.lit(1)).alias("ticks"), F.min(placed).alias("first"), F.max(placed).alias("last"), F.max("gap").alias("gap"))
    )
    between = Window.partitionBy("symbol", "day").orderBy("minute")
    pause = F.col("first.ms") - F.lag("last.ms").over(between)
    sessions = minutes.withColumn("gap", F.greatest("gap", pause)).groupBy("symbol", "day").agg(
        F.sum("ticks").alias("ticks"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("gap").alias("max_gap_ms")
    )
    return sessions.select(
        "symbol",
        F.date_from_unix_date(F.col("day").cast("int")).alias("session_date"),
        "ticks",
        F.col("first.value").alias("first_price"),
        F.col("last.value").alias("last_price"),
        "max_gap_ms",
    )


def tick_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's trading sessions (weekdays, 08:00 to 16:30 UTC): ticks, first and last price, largest gap."""
    return session_summary(read_table(spark, base_dir, TABLE))


# --- reference SQL (DuckDB) -----------------------------------------------------


def _valid_ticks_sql(source: str) -> str:
    return f"""
recs AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
),
ticks AS (
  SELECT topic, "partition", "offset", "timestamp" AS ts, epoch_us("timestamp") // 1000 AS ts_ms,
         decode(key) AS symbol, value
  FROM recs
  WHERE key IS NOT NULL AND octet_length(key) > 0 AND try(decode(key)) IS NOT NULL
    AND value IS NOT NULL AND octet_length(value) = 8
)"""


_VALID_TICKS_SQL = _valid_ticks_sql("tick_records")


def _hopping_sql(grace_ms: int | None, source: str = "tick_records") -> str:
    if grace_ms is None:
        open_cond = "true"
    else:
        open_cond = f"(stream_time_ms IS NULL OR slot - k * 10000 + 60000 + {grace_ms} > stream_time_ms)"
    return f"""
WITH {_valid_ticks_sql(source)},
timed AS (
  SELECT *, ts_ms - ts_ms % 10000 AS slot,
         max(ts_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time_ms
  FROM ticks
)
SELECT symbol, slot - k * 10000 AS window_start_ms, count(*) AS ticks
FROM timed, (SELECT range AS k FROM range(6))
WHERE {open_cond}
GROUP BY ALL
"""


TICK_INGEST_JOB_SQL = f"""
WITH {_VALID_TICKS_SQL}
SELECT "partition", "offset", ts, symbol,
       CAST(CASE WHEN x >= 9223372036854775808 THEN x - 18446744073709551616 ELSE x END AS BIGINT) AS value
FROM (SELECT *, CAST(CAST('0x' || hex(value) AS UBIGINT) AS HUGEINT) AS x FROM ticks)
"""

TICK_HOPPING_COUNTS_SQL = _hopping_sql(None)

TICK_HOPPING_COUNTS_GRACE_SQL = _hopping_sql(0)

TICK_WINDOW_JOB_SQL = _hopping_sql(JOB_GRACE_MS)

TICK_COUNTS_FLAT_SQL = f"""
SELECT CAST(window_start_ms AS VARCHAR) AS window_start, CAST(ticks AS VARCHAR) AS ticks
FROM ({_hopping_sql(JOB_GRACE_MS)})
"""

TICK_WINDOW_RECORDS_SQL = f"""
SELECT symbol, window_start_ms,
       encode(symbol) || unhex(lpad(printf('%X', window_start_ms), 16, '0')) AS key,
       unhex(lpad(printf('%X', ticks), 16, '0')) AS value
FROM ({_hopping_sql(JOB_GRACE_MS)})
"""

TICK_LATE_AUDIT_SQL = f"""
WITH {_VALID_TICKS_SQL},
timed AS (
  SELECT *, ts_ms - ts_ms % 10000 AS slot,
         max(ts_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time_ms
  FROM ticks
)
SELECT "partition", "offset", symbol, ts, stream_time_ms,
       CAST((SELECT count(*) FROM range(6) r(k)
             WHERE stream_time_ms IS NULL OR slot - k * 10000 + 60000 > stream_time_ms) AS INTEGER) AS windows_counted
FROM timed
"""

TICK_TUMBLING_COUNTS_SQL = f"""
WITH {_VALID_TICKS_SQL}
SELECT symbol, ts_ms - ts_ms % 60000 AS window_start_ms, count(*) AS ticks FROM ticks GROUP BY ALL
"""

TICK_BARS_SQL = f"""
WITH ticks AS ({TICK_INGEST_JOB_SQL}),
prices AS (
  SELECT *, epoch_us(ts) // 60000000 * 60000 AS window_start_ms FROM ticks WHERE value > 0 AND value < 9223372036854775807
)
SELECT symbol, window_start_ms, max(value) AS high, min(value) AS low, count(*) AS ticks,
       first(value ORDER BY ts, "offset", "partition") AS open, last(value ORDER BY ts, "offset", "partition") AS close
FROM prices GROUP BY ALL
"""

TICK_SESSION_SUMMARY_SQL = f"""
WITH ticks AS ({TICK_INGEST_JOB_SQL}),
timed AS (
  SELECT *, CAST(ts AS DATE) AS session_date, epoch_us(ts) // 1000 AS ms FROM ticks
  WHERE isodow(ts) <= 5 AND ms % 86400000 >= 8 * 3600000 AND ms % 86400000 < 16.5 * 3600000
),
gaps AS (SELECT *, ms - lag(ms) OVER (PARTITION BY symbol, session_date ORDER BY ts) AS gap FROM timed)
SELECT symbol, session_date, count(*) AS ticks, max(gap) AS max_gap_ms,
       first(value ORDER BY ts, "offset", "partition") AS first_price, last(value ORDER BY ts, "offset", "partition") AS last_price
FROM gaps GROUP BY ALL
"""

TICK_LIVE_WINDOW_SQL = _hopping_sql(JOB_GRACE_MS, """(
  SELECT t.* FROM tick_records t JOIN (
    SELECT topic, "partition", min("offset") AS low FROM tick_records
    WHERE "timestamp" >= '2025-02-17' GROUP BY ALL
  ) s ON t.topic = s.topic AND t."partition" = s."partition" AND t."offset" >= s.low
)""")
