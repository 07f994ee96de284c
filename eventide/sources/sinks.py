"""Writing results: versioned tables and raw record folders.

A raw record folder holds Parquet files in the column layout of Spark's Kafka
source and sink (``key, value, topic, partition, offset, timestamp``), so a
job that publishes records can switch between a folder and a topic by format.
Writers only create new folders or append new files: no output replaces or
removes data that is already there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.state import latest_version_path, next_version, path_exists, version_path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet into a new folder; existing data is never replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` and return the written table, which also cuts the lineage."""
    write_table(df, path, mode)
    return spark.read.parquet(path)


def write_version(spark: SparkSession, df: DataFrame, table_root: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``table_root`` and return it.

    The newest committed version is the table's current content, so a new run
    replaces the previous run's output without removing it.
    """
    return write_and_read(spark, df, version_path(table_root, next_version(spark, table_root)))


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    path = latest_version_path(spark, table_root)
    return spark.read.parquet(path) if path else None


def publish_records(
    records: DataFrame,
    target: str,
    topic: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Publish ``key``/``value`` records (plus an optional ``timestamp``).

    ``fmt="kafka"`` writes to the topic on the brokers given in ``options``
    (the Kafka sink sets its own record time, so event time travels in a
    ``timestamp`` header); ``fmt="parquet"`` appends to the folder ``target``
    in the raw record layout. Records without a position get offsets after the
    folder's highest, in partition 0, and those without a time the current one.
    """
    if fmt == "kafka":
        out = records.select("key", "value", *([c for c in ["partition"] if c in records.columns]))
        if "timestamp" in records.columns:
            out = records.select(
                "key",
                "value",
                F.array(
                    F.struct(
                        F.lit("event_time_ms").alias("key"),
                        F.unix_millis("timestamp").cast("string").cast("binary").alias("value"),
                    )
                ).alias("headers"),
            )
        writer = out.write.format("kafka").option("topic", topic)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    added = {"topic": F.lit(topic), "timestamp": F.current_timestamp()}
    if "offset" not in records.columns:
        spark = records.sparkSession
        last = spark.read.parquet(target).agg(F.max("offset")).first()[0] if path_exists(spark, target) else None
        added |= {"partition": F.lit(0), "offset": F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)}
    write_table(records.withColumns({c: v for c, v in added.items() if c not in records.columns}), target, mode="append")


def kafka_sink(topic: str, options: dict[str, str]) -> Callable[[DataFrame], None]:
    """A sink for streaming jobs: publishes each batch's records to ``topic`` on the brokers in ``options``."""
    return lambda records: publish_records(records, "", topic, "kafka", options)


def publish_and_read(spark: SparkSession, records: DataFrame, target: str, topic: str) -> DataFrame:
    """Publish ``records`` once to the record folder ``target`` and return what was written."""
    publish_records(records, target, topic)
    return spark.read.parquet(target)
