"""Published leaderboards: decode, read back, merge and compare versions.

A leaderboard record's key is the industry's UTF-8 bytes followed by the
window start as an 8-byte big-endian long (epoch ms); its value is the page
list, each page followed by a newline; a null value deletes the key. A key
is valid when it has at least 9 bytes, the window start is a whole hour and
the industry bytes are valid UTF-8. The current leaderboard of a key is its
record with the highest offset, then partition.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventide.functions.binary import bytes_to_long, utf8_bytes, windowed_key
from eventide.functions.text import console_line, split_entries
from eventide.functions.time import HOUR_MS, floor_ms
from eventide.operators.changelog import latest_per_key, running_count, with_previous
from eventide.operators.records import RAW_KEY, distinct_records
from eventide.plans.articles import page_views, top_articles_batch
from eventide.session import run_folder
from eventide.sources.sinks import publish_and_read
from eventide.sources.tables import read_table, read_table_stream
from eventide.streaming.daily import DailyTable
from eventide.streaming.incremental import BatchLedger
from eventide.streaming.state import next_version, version_name

TABLE = "leaderboard_records"
TOPIC = "top-pages-per-industry"
GROUP = ["industry", "window_start_ms"]
STATE_DDL = "industry string, window_start_ms bigint, offset bigint, partition int, value binary, timestamp timestamp"
OFFSET_CHUNK = 1 << 16
VERSION_CHUNK = 1 << 12


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def decode_keys(raw: DataFrame) -> DataFrame:
    """Add ``valid_key``, ``industry``, ``window_start_ms`` and ``window_end_ms``."""
    key = F.col("key")
    size = F.octet_length(key)
    long_enough = key.isNotNull() & (size >= 9)
    start = F.when(long_enough, bytes_to_long(F.substring(key, size - 7, F.lit(8))))
    prefix = F.when(long_enough, F.substring(key, F.lit(1), size - 8))
    valid = F.coalesce(long_enough & (F.pmod(start, F.lit(HOUR_MS)) == 0) & F.is_valid_utf8(prefix), F.lit(False))
    return raw.select(
        "*",
        valid.alias("valid_key"),
        F.when(valid, prefix.cast("string")).alias("industry"),
        F.when(valid, start).alias("window_start_ms"),
        F.when(valid, start + F.lit(HOUR_MS)).alias("window_end_ms"),
    )


def decode_records(raw: DataFrame) -> DataFrame:
    decoded = decode_keys(distinct_records(raw, RAW_KEY))
    return decoded.select(
        "partition",
        "offset",
        "valid_key",
        "industry",
        "window_start_ms",
        "window_end_ms",
        split_entries(F.col("value").cast("string")).alias("pages"),
        F.col("timestamp").alias("updated_at"),
    )


def leaderboard_records_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct leaderboard record with its key decoded and pages split."""
    return decode_records(records(spark, base_dir))


def merge_updates(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge raw records into the per-key state (tombstones kept).

    The state holds, per valid key, the record with the highest
    ``(offset, partition)`` seen so far. Taking that maximum again over
    ``state ∪ batch`` is order-independent and idempotent, so a replayed or
    reordered batch leaves the state unchanged.
    """
    incoming = keyed_updates(batch)
    return newest_updates(incoming if state is None else state.unionByName(incoming))


def keyed_updates(batch: DataFrame) -> DataFrame:
    return decode_keys(batch).where("valid_key").select(*GROUP, "offset", "partition", "value", "timestamp")


def newest_updates(updates: DataFrame) -> DataFrame:
    return latest_per_key(updates, GROUP, ["offset", "partition"], ["value", "timestamp"])


def state_table(spark: SparkSession, table_dir: str) -> DailyTable:
    """The newest update of every key, kept by day: a merge rewrites only the days it changes."""
    return DailyTable(spark, f"{table_dir}/state", STATE_DDL)


def merge_into(state: DailyTable, previous: str | None, version: str, batch: DataFrame) -> None:
    state.merge(previous, version, newest_updates(keyed_updates(batch)), lambda old, new: newest_updates(old.unionByName(new)))


def current_boards(state: DataFrame) -> DataFrame:
    """The readable table: one row per non-deleted key."""
    pages = split_entries(F.col("value").cast("string"))
    return state.where(F.col("value").isNotNull()).select(
        *GROUP,
        (F.col("window_start_ms") + F.lit(HOUR_MS)).alias("window_end_ms"),
        pages.alias("pages"),
        F.size(pages).alias("n_pages"),
        F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("updated_at"),
    )


def run_leaderboard_upsert(spark: SparkSession, batches: list[DataFrame], table_dir: str) -> DataFrame:
    """Merge each batch into the state table at ``table_dir``; return the current boards."""
    state = state_table(spark, table_dir)
    for batch in batches:
        merge_into(state, state.latest(), version_name(next_version(spark, state.index_dir)), batch)
    return current_boards(state.read(state.latest()))


def leaderboard_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current top-page list per industry and hour, merged from every published record."""
    return run_leaderboard_upsert(spark, [records(spark, base_dir)], run_folder(spark, "leaderboard_upsert"))


def run_leaderboard_readback(
    spark: SparkSession, stream: DataFrame, work_dir: str, print_updates: bool = True
) -> DataFrame:
    """Stream the topic from its first record, print each update's line, keep the latest.

    ``stream`` is any stream of raw leaderboard records read from the start
    (a Kafka topic with ``startingOffsets=earliest`` or the landed files);
    each micro-batch prints the lines of its valid updates, in the tasks that
    read them, and merges them into the state table, so a restart resumes from
    the checkpoint without reprinting committed batches.
    """
    state = state_table(spark, work_dir)
    ledger = BatchLedger(spark, work_dir, state.index_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        attempt = ledger.begin(batch_id)
        if attempt is None:
            return
        if print_updates:
            line = console_line("industry", "window_start_ms", F.col("value").cast("string")).alias("line")
            keyed_updates(batch).where("value is not null").select(line).foreachPartition(print_lines)
        # The merged state is the batch's only output, so writing it commits the batch.
        merge_into(state, state.latest(batch_id), version_name(batch_id, attempt), batch)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.read(state.latest()).where(F.col("value").isNotNull()).select(
        *GROUP,
        F.col("value").cast("string").alias("pages"),
        console_line("industry", "window_start_ms", F.col("value").cast("string")).alias("line"),
    )


def print_lines(rows: Iterator[Row]) -> None:
    for row in rows:
        print(row.line)


def leaderboard_readback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest leaderboard per industry and hour as ``industry@start=pages`` lines."""
    stream = read_table_stream(spark, base_dir, TABLE)
    return run_leaderboard_readback(spark, stream, run_folder(spark, "leaderboard_readback"))


def history(raw: DataFrame) -> DataFrame:
    """Every valid-key record with its 1-based version within its key.

    Versions are a running count in (offset, partition) order, computed over
    offset chunks so a key with a very long history is not ordered in one task.
    """
    decoded = decode_keys(distinct_records(raw, RAW_KEY)).where("valid_key")
    numbered = running_count(
        decoded, GROUP, ["offset", "partition"], floor_ms("offset", OFFSET_CHUNK), "version"
    )
    text = F.col("value").cast("string")
    return numbered.select(
        *GROUP,
        F.col("version").cast("int").alias("version"),
        "offset",
        F.col("timestamp").alias("updated_at"),
        F.col("value").isNull().alias("deleted"),
        text.alias("pages"),
        (F.length(text) - F.length(F.regexp_replace(text, "\n", ""))).cast("int").alias("n_pages"),
    )


def leaderboard_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered version history of every published leaderboard."""
    return history(records(spark, base_dir))


def changes(raw: DataFrame) -> DataFrame:
    """Entries entering and leaving between consecutive versions of each key."""
    hist = history(raw).withColumn("state", F.struct(F.col("deleted"), split_entries("pages").alias("entries")))
    paired = with_previous(hist, GROUP, ["version"], "state", floor_ms("version", VERSION_CHUNK), "prev_state")
    both = paired.where(
        (F.col("version") > 1) & ~F.col("deleted") & ~F.col("prev_state.deleted")
    ).select(*GROUP, "version", "offset", F.col("state.entries").alias("cur"), F.col("prev_state.entries").alias("prev"))
    return both.select(
        *GROUP,
        "version",
        "offset",
        F.filter("cur", lambda e: ~F.array_contains(F.col("prev"), e)).alias("entered"),
        F.filter("prev", lambda e: ~F.array_contains(F.col("cur"), e)).alias("left"),
        (~F.get("cur", 0).eqNullSafe(F.get("prev", 0))).alias("leader_changed"),
    )


def leaderboard_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages entering and leaving between consecutive leaderboard versions."""
    return changes(records(spark, base_dir))


def page_ranks(boards: DataFrame) -> DataFrame:
    return boards.select(*GROUP, F.posexplode("pages").alias("pos", "page")).select(
        *GROUP, (F.col("pos") + 1).cast("int").alias("rank"), "page"
    )


def leaderboard_page_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per page of each current leaderboard, with its rank."""
    return page_ranks(current_boards(merge_updates(None, records(spark, base_dir))))


def export_records(boards: DataFrame) -> DataFrame:
    """Leaderboard rows as records keyed by industry and window start."""
    return boards.select(
        *GROUP,
        windowed_key("industry", "window_start_ms").alias("key"),
        utf8_bytes("pages").alias("value"),
    )


def leaderboard_records_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly leaderboard encoded as records and appended to a record folder."""
    records = export_records(top_articles_batch(page_views(spark, base_dir))).withColumn("topic", F.lit(TOPIC))
    written = publish_and_read(spark, records, f"{run_folder(spark, 'leaderboard_export')}/{TOPIC}", TOPIC)
    return written.select(*GROUP, "key", "value")


# --- reference SQL (DuckDB) -----------------------------------------------------

_DECODED_SQL = """
recs AS (
  SELECT * FROM leaderboard_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
),
hexed AS (
  SELECT *, hex(key) AS hk FROM recs
),
parts AS (
  SELECT *,
         CASE WHEN key IS NOT NULL AND octet_length(key) >= 9 THEN
           CAST(CAST('0x' || right(hk, 16) AS UBIGINT) AS HUGEINT) END AS ux,
         CASE WHEN key IS NOT NULL AND octet_length(key) >= 9 THEN
           try(decode(unhex(left(hk, length(hk) - 16)))) END AS prefix_text
  FROM hexed
),
decoded AS (
  SELECT *,
         CAST(CASE WHEN ux >= 9223372036854775808 THEN ux - 18446744073709551616 ELSE ux END AS BIGINT) AS start_ms
  FROM parts
),
valid AS (
  SELECT *, coalesce(start_ms % 3600000 = 0 AND prefix_text IS NOT NULL, false) AS valid_key FROM decoded
)"""

_CURRENT_SQL = f"""
{_DECODED_SQL},
cur AS (
  SELECT prefix_text AS industry, start_ms AS window_start_ms, value, "offset", "timestamp" FROM valid
  WHERE valid_key
  QUALIFY row_number() OVER (PARTITION BY prefix_text, start_ms ORDER BY "offset" DESC, "partition" DESC) = 1
)"""

LEADERBOARD_RECORDS_DECODE_SQL = f"""
WITH {_DECODED_SQL}
SELECT "partition", "offset", valid_key,
       CASE WHEN valid_key THEN prefix_text END AS industry,
       CASE WHEN valid_key THEN start_ms END AS window_start_ms,
       CASE WHEN valid_key THEN start_ms + 3600000 END AS window_end_ms,
       CASE WHEN value IS NOT NULL THEN
         (string_split(decode(value), chr(10)))[1:len(string_split(decode(value), chr(10))) - 1] END AS pages,
       "timestamp" AS updated_at
FROM valid
"""

LEADERBOARD_READBACK_JOB_SQL = f"""
WITH {_CURRENT_SQL}
SELECT industry, window_start_ms, decode(value) AS pages,
       industry || '@' || CAST(window_start_ms AS VARCHAR) || '=' || decode(value) AS line
FROM cur WHERE value IS NOT NULL
"""

LEADERBOARD_UPSERT_JOB_SQL = f"""
WITH {_CURRENT_SQL}
SELECT industry, window_start_ms, window_start_ms + 3600000 AS window_end_ms,
       (string_split(decode(value), chr(10)))[1:len(string_split(decode(value), chr(10))) - 1] AS pages,
       CAST(len(string_split(decode(value), chr(10))) - 1 AS INTEGER) AS n_pages,
       "offset" AS source_offset, "timestamp" AS updated_at
FROM cur WHERE value IS NOT NULL
"""

LEADERBOARD_PAGE_RANKS_SQL = f"""
WITH {_CURRENT_SQL},
boards AS (
  SELECT industry, window_start_ms,
         (string_split(decode(value), chr(10)))[1:len(string_split(decode(value), chr(10))) - 1] AS pages
  FROM cur WHERE value IS NOT NULL
)
SELECT industry, window_start_ms, CAST(i AS INTEGER) AS rank, pages[i] AS page
FROM boards, range(1, len(pages) + 1) r(i)
"""

LEADERBOARD_HISTORY_SQL = f"""
WITH {_DECODED_SQL}
SELECT prefix_text AS industry, start_ms AS window_start_ms,
       CAST(row_number() OVER (PARTITION BY prefix_text, start_ms ORDER BY "offset", "partition") AS INTEGER)
         AS version,
       "offset", "timestamp" AS updated_at, value IS NULL AS deleted, decode(value) AS pages,
       CAST(length(decode(value)) - length(replace(decode(value), chr(10), '')) AS INTEGER) AS n_pages
FROM valid WHERE valid_key
"""

LEADERBOARD_RECORDS_EXPORT_SQL = """
WITH recs AS (
  SELECT * FROM page_views
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY ts) = 1
),
arts AS (
  SELECT *, epoch_us(ts) // 1000 AS ts_ms FROM recs WHERE flags IS NOT NULL AND contains(flags, 'ARTICLE')
),
counts AS (
  SELECT industry, ts_ms - ts_ms % 3600000 AS window_start_ms, page, count(*) AS views FROM arts GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY industry, window_start_ms ORDER BY views DESC, page) AS rank FROM counts
),
boards AS (
  SELECT industry, window_start_ms, string_agg(page || chr(10), '' ORDER BY rank) AS pages
  FROM ranked WHERE rank <= 100 GROUP BY ALL
)
SELECT industry, window_start_ms,
       encode(industry) || unhex(lpad(printf('%X', window_start_ms), 16, '0')) AS key, encode(pages) AS value
FROM boards
"""

LEADERBOARD_CHANGES_SQL = f"""
WITH hist AS ({LEADERBOARD_HISTORY_SQL}),
entries AS (
  SELECT *, CASE WHEN pages IS NOT NULL THEN
              (string_split(pages, chr(10)))[1:len(string_split(pages, chr(10))) - 1] END AS cur
  FROM hist
),
paired AS (
  SELECT *, lag(cur) OVER w AS prev, lag(deleted) OVER w AS prev_deleted
  FROM entries WINDOW w AS (PARTITION BY industry, window_start_ms ORDER BY version)
)
SELECT industry, window_start_ms, version, "offset",
       list_filter(cur, lambda x: NOT list_contains(prev, x)) AS entered,
       list_filter(prev, lambda x: NOT list_contains(cur, x)) AS "left",
       cur[1] IS DISTINCT FROM prev[1] AS leader_changed
FROM paired WHERE version > 1 AND NOT deleted AND NOT prev_deleted
"""
