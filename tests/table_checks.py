"""Helpers of the tests: the landed tables, a DuckDB oracle and row comparison.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = [
    "page_views",
    "view_records",
    "tick_records",
    "tagged_event_records",
    "page_stat_changelog",
    "leaderboard_records",
    "avro_schemas",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, np.generic):
        return _norm(value.item())
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        value = value.tz_convert("UTC") if value.tzinfo else value.tz_localize("UTC")
        return value.value // 1000
    if type(value) is date:
        return _norm(pd.Timestamp(value))
    if hasattr(value, "isoformat") and hasattr(value, "tzinfo"):
        return _norm(pd.Timestamp(value))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and not isinstance(value, str)):
        seq = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_norm(v) for v in seq)
    if hasattr(value, "item"):
        return value.item()
    return value


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    frame = con.execute(sql).fetch_df()[columns]
    out = []
    for rec in frame.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def assert_same(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
