"""Message-log record identity.

A record is identified by its log position: ``(partition, offset)`` for the
typed landed tables and ``(topic, partition, offset)`` for raw record tables.
A redelivered record repeats a position with identical contents, so keeping
one row per position removes copies; a producer retry has a new offset and
stays a separate record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

VIEW_KEY = ["partition", "offset"]
RAW_KEY = ["topic", "partition", "offset"]
RAW_PARTITION = ["topic", "partition"]
VIEW_PARTITION = ["partition"]


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per log position.

    Copies share every column, so any survivor is the record. Spark plans a
    partial aggregate per task before the shuffle on the position, so copies
    that land in the same task never cross the network.
    """
    return df.dropDuplicates(key or VIEW_KEY)
