"""Small hand-made inputs. All values are made up for the tests."""

from __future__ import annotations

import struct
from datetime import datetime, timezone

from pyspark.sql import types as T

from eventide.schemas import PAGE_VIEWS, RAW_RECORDS

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch ms


def ts(ms: int) -> datetime:
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc)


def hms(h: int, m: int, s: int = 0, ms: int = 0) -> int:
    return T0 + ((h * 60 + m) * 60 + s) * 1000 + ms


def page_views(spark, rows):
    """rows: (partition, offset, ts_ms, user, page, industry, flags)."""
    data = [(p, o, ts(t), u, pg, ind, fl) for p, o, t, u, pg, ind, fl in rows]
    return spark.createDataFrame(data, PAGE_VIEWS)


def raw_records(spark, rows, topic="test-topic"):
    """rows: (partition, offset, ts_ms, key bytes|None, value bytes|None)."""
    data = [(k, v, topic, p, o, ts(t)) for p, o, t, k, v in rows]
    return spark.createDataFrame(data, RAW_RECORDS)


def be_long(v: int) -> bytes:
    return struct.pack(">q", v)


# The leaderboard rules case: arrival order is the offset, all in one partition.
LEADERBOARD_RULES = [
    (0, 1, hms(0, 0), "u1", "a", "telco", "ARTICLE"),
    (0, 2, hms(0, 10), "u1", "a", "telco", "ARTICLE"),
    (0, 3, hms(0, 20), "u2", "c", "telco", "PROMO,ARTICLE"),
    (0, 4, hms(0, 15), "u3", "b", "telco", "NOT_ARTICLE"),
    (0, 5, hms(0, 30), "u2", "a", "telco", "article"),
    (0, 6, hms(0, 40), "u2", "a", "telco", None),
    (0, 7, hms(3, 0), "u4", "z", "health", "AD"),
    (0, 8, hms(0, 59, 59, 999), "u4", "a", "health", "ARTICLE"),
    (0, 9, hms(1, 0), "u1", "b", "telco", "ARTICLE"),
    (0, 10, hms(0, 50), "u3", "c", "telco", "ARTICLE"),
]

REGISTRY_ROWS = [
    (
        1,
        "pageviews-value",
        1,
        '{"type": "record", "name": "PageView", "fields": [{"name": "user", "type": "string"}, '
        '{"name": "page", "type": "string"}, {"name": "industry", "type": "string"}]}',
    ),
    (
        2,
        "pageviews-value",
        2,
        '{"type": "record", "name": "PageView", "fields": [{"name": "user", "type": "string"}, '
        '{"name": "page", "type": "string"}, {"name": "industry", "type": "string"}, '
        '{"name": "flags", "type": ["null", "string"], "default": null}]}',
    ),
    (
        3,
        "page-stats-value",
        1,
        '{"type": "record", "name": "PageViewStats", "fields": [{"name": "page", "type": "string"}, '
        '{"name": "count", "type": "long"}]}',
    ),
]


def registry_table(spark):
    schema = T.StructType(
        [
            T.StructField("schema_id", T.IntegerType()),
            T.StructField("subject", T.StringType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("schema", T.StringType()),
            T.StructField("registered_at", T.TimestampType()),
        ]
    )
    return spark.createDataFrame([(*r, ts(T0)) for r in REGISTRY_ROWS], schema)
