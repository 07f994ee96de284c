"""Declared schemas of the input tables and a check run before a job plans.

Schemas are never inferred: each job states the columns and types it needs
and fails fast, naming what is missing, instead of letting Spark resolve an
absent name (``user`` would silently become ``current_user()``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

PAGE_VIEWS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("flags", T.StringType()),
    ]
)

# The columns of Spark's Kafka source, also the layout of raw record folders.
RAW_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

PAGE_STAT_CHANGELOG = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("industry", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("views", T.LongType()),
    ]
)

AVRO_SCHEMAS = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "page_views": PAGE_VIEWS,
    "view_records": RAW_RECORDS,
    "tick_records": RAW_RECORDS,
    "tagged_event_records": RAW_RECORDS,
    "leaderboard_records": RAW_RECORDS,
    "page_stat_changelog": PAGE_STAT_CHANGELOG,
    "avro_schemas": AVRO_SCHEMAS,
}


class SchemaMismatch(ValueError):
    """The input lacks a required column or has it with another type."""


def check_columns(df: DataFrame, expected: T.StructType, what: str = "input") -> DataFrame:
    """Raise :class:`SchemaMismatch` unless ``df`` has every expected column and type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df
