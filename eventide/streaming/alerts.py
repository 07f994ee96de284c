"""Price alerts on the tick stream.

A symbol's ticks are compared with those of the minute before, in the order of
the log. What a later batch needs of earlier ones is each symbol's last minute:
it is stored with the batch's commit and read together with the next records.
So the alerts don't depend on how the stream was cut into batches, and a job
that was stopped goes on where it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.binary import utf8_bytes
from eventide.functions.time import floor_ms
from eventide.operators.arrival import with_stream_time
from eventide.operators.records import RAW_PARTITION
from eventide.plans.ticks import TABLE, TICK_INGEST_JOB_SQL, has_price, valued_ticks
from eventide.session import run_folder
from eventide.sources.sinks import publish_records, write_table
from eventide.sources.tables import read_table_stream
from eventide.streaming.incremental import STEP_OFFSETS, BatchLedger, advance_marks, fresh_records, process_in_steps, read_latest, run_stream
from eventide.streaming.state import latest_version_path, version_path

SPAN_US = 60 * 1_000_000
#: A price this many percent above the lowest or below the highest of the span raises an alert.
MOVE_PERCENT = 10
ALERTS_TOPIC = "tick-alerts"
SYMBOL = [*RAW_PARTITION, "symbol"]
ALERTS = "topic string, partition int, offset bigint, symbol string, ts timestamp, price bigint, low bigint, high bigint"
POSITIONS = "topic string, partition int, offset bigint"


def in_time_order(ticks: DataFrame) -> DataFrame:
    """Leave out ticks with an earlier time than one of their symbol before them in the log; adds ``us``."""
    timed = with_stream_time(ticks.withColumn("us", F.unix_micros("ts")), SYMBOL, "us", out_col="latest", dedupe=False)
    return timed.where(F.col("latest").isNull() | (F.col("us") >= F.col("latest"))).drop("latest")


def with_recent_range(ticks: DataFrame, span_us: int = SPAN_US) -> DataFrame:
    """Add ``low`` and ``high``, the range of a symbol's earlier prices that are at most ``span_us`` older.

    Time is cut into stretches as long as the span. A tick's span is then the
    end of one stretch and the beginning of the next, and both are running
    ranges, so the work doesn't grow with the number of ticks in a span. A task
    orders the ticks of a symbol's stretch, never all of a symbol.
    """
    stretch = floor_ms("us", span_us)
    roles = F.array(
        F.struct(stretch.alias("stretch"), F.col("us").alias("at"), F.col("value").alias("price")),
        # Asks the stretch before for its prices from the span's start on.
        F.struct((stretch - span_us).alias("stretch"), (F.col("us") - span_us).alias("at"), F.lit(None).cast("long").alias("price")),
    )
    placed = ticks.select("*", F.explode(roles).alias("role")).select("*", "role.*").drop("role")
    within = Window.partitionBy(*SYMBOL, "stretch")
    before = within.orderBy("at", "offset").rowsBetween(Window.unboundedPreceding, -1)
    after = within.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.col("price").isNotNull()

    def ranged(pick) -> Column:
        return F.when(own, pick("price").over(before)).otherwise(pick("price").over(after))

    ranges = placed.select("*", ranged(F.min).alias("low"), ranged(F.max).alias("high"))
    return ranges.groupBy(*SYMBOL, "offset").agg(
        *(F.max(c).alias(c) for c in ticks.columns if c not in [*SYMBOL, "offset"]), F.min("low").alias("low"), F.max("high").alias("high")
    )


def price_moves(ticks: DataFrame, percent: int = MOVE_PERCENT) -> DataFrame:
    """Ticks whose price lies ``percent`` or more above the lowest or below the highest one of their span."""
    exact = "decimal(20)"
    price, low, high = (F.col(c).cast(exact) * 100 for c in ("value", "low", "high"))
    moved = (price >= low + F.col("low").cast(exact) * percent) | (price <= high - F.col("high").cast(exact) * percent)
    return with_recent_range(ticks).where(moved)


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alerts as message records: the symbol as key, price, low and high as JSON text, and the tick's time."""
    text = F.to_json(F.struct("price", "low", "high"))
    return alerts.select("partition", "offset", utf8_bytes("symbol").alias("key"), text.cast("binary").alias("value"), F.col("ts").alias("timestamp"))


def run_tick_alerts(
    spark: SparkSession,
    stream: DataFrame,
    work_dir: str,
    trigger_seconds: int | None = None,
    sink: Callable[[DataFrame], None] | None = None,
    step_offsets: int = STEP_OFFSETS,
) -> DataFrame:
    """Raise alerts over a stream of raw tick records and return all that were raised.

    Alerts are published to ``sink``, or under ``<work_dir>/topic``, where they
    have the log position of their tick. A batch that is retried after a failure
    reaches a sink again, with the same records. ``trigger_seconds=None`` takes
    what is available and stops.
    """
    marks_dir, recent_dir = f"{work_dir}/marks", f"{work_dir}/recent"
    ledger = BatchLedger(spark, work_dir, marks_dir)

    def process(part: DataFrame, step: int) -> None:
        attempt = ledger.begin(step)
        if attempt is None:
            return
        marks = read_latest(spark, marks_dir, step)
        fresh = fresh_records(part, marks, RAW_PARTITION, lambda: ledger.read("positions", POSITIONS)).persist()
        ticks = valued_ticks(fresh).where(has_price()).withColumn("fresh", F.lit(True))
        committed = latest_version_path(spark, marks_dir, step)
        if committed:  # the last minutes have the same version as the marks
            recent = spark.read.parquet(f"{recent_dir}/{committed.rsplit('/', 1)[1]}")
            ticks = ticks.unionByName(recent.withColumn("fresh", F.lit(False)))
        ordered = in_time_order(ticks).persist()
        try:
            write_table(fresh.select(*RAW_PARTITION, "offset"), ledger.path("positions", step, attempt))
            moves = price_moves(ordered).where("fresh").withColumnRenamed("value", "price")
            landed = ledger.path("alerts", step, attempt)
            write_table(moves.select(*RAW_PARTITION, "offset", "symbol", "ts", "price", "low", "high"), landed)
            records = alert_records(spark.read.schema(ALERTS).parquet(landed))
            if sink is not None:
                sink(records.drop("partition", "offset"))
            else:
                publish_records(records, ledger.path("topic", step, attempt), ALERTS_TOPIC)
            last = ordered.groupBy(*SYMBOL).agg(F.max("us").alias("last"))
            recent = ordered.join(last, SYMBOL).where(F.col("us") >= F.col("last") - SPAN_US)
            write_table(recent.select(*RAW_PARTITION, "offset", "ts", "symbol", "value"), version_path(recent_dir, step, attempt))
            ledger.commit(step, attempt, advance_marks(marks, fresh, RAW_PARTITION))
        finally:
            ordered.unpersist()
            fresh.unpersist()

    def save(batch: DataFrame, batch_id: int) -> None:
        process_in_steps(spark, work_dir, marks_dir, batch, batch_id, RAW_PARTITION, step_offsets, process)

    run_stream(stream, save, f"{work_dir}/checkpoint", trigger_seconds)
    return ledger.read("alerts", ALERTS).select("partition", "offset", "symbol", "ts", "price", "low", "high")


def tick_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for prices that moved by 10% or more within a minute, raised while ticks stream in."""
    return run_tick_alerts(spark, read_table_stream(spark, base_dir, TABLE), run_folder(spark, "tick_alerts"))


# --- reference SQL (DuckDB) -----------------------------------------------------

TICK_ALERTS_SQL = f"""
WITH ticks AS ({TICK_INGEST_JOB_SQL}),
timed AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition", symbol ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM ticks WHERE value > 0 AND value < 9223372036854775807
),
ordered AS (SELECT "partition", "offset", symbol, ts, value AS price FROM timed WHERE latest IS NULL OR ts >= latest),
ranged AS (
  SELECT t."partition", t."offset", t.symbol, t.ts, t.price, min(b.price) AS low, max(b.price) AS high
  FROM ordered t JOIN ordered b
    ON t."partition" = b."partition" AND t.symbol = b.symbol AND b."offset" < t."offset" AND b.ts >= t.ts - INTERVAL 60 SECOND
  GROUP BY ALL
)
SELECT * FROM ranged
WHERE price::HUGEINT * 100 >= low::HUGEINT * 110 OR price::HUGEINT * 100 <= high::HUGEINT * 90
"""
