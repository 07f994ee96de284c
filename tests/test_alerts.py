"""Price alerts equal a tick-by-tick replay, however the stream is cut."""

from __future__ import annotations

import random
import tempfile
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventide.streaming.alerts import run_tick_alerts

START = datetime(2025, 2, 3, 9, tzinfo=UTC)
SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def records(spark, ticks):
    """Raw records from (symbol, seconds after the start, price); a symbol keeps its partition."""
    rows = [
        (symbol.encode(), price.to_bytes(8, "big", signed=True), "ticks", ord(symbol[0]) % 2, offset, START + timedelta(seconds=at))
        for offset, (symbol, at, price) in enumerate(ticks)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def alerts(spark, parts, work=None, folder=None, **options):
    """Land each part as a file of its own and stream them in that order."""
    folder = folder or tempfile.mkdtemp(prefix="ticks-")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    found = run_tick_alerts(spark, stream, work or tempfile.mkdtemp(prefix="alerts-"), **options)
    return sorted((r.offset, r.price, r.low, r.high) for r in found.collect())


def replay(ticks):
    found, read = [], {}
    for offset, (symbol, at, price) in enumerate(ticks):
        before = read.setdefault(symbol, [])
        if not 0 < price < 2**63 - 1 or (before and at < before[-1][0]):
            continue
        span = [p for t, p in before if t >= at - 60]
        if span and (100 * price >= 110 * min(span) or 100 * price <= 90 * max(span)):
            found.append((offset, price, min(span), max(span)))
        before.append((at, price))
    return found


def test_a_move_of_exactly_a_tenth_within_exactly_a_minute(spark):
    ticks = [("A", 0, 100), ("A", 30, 109), ("A", 60, 110), ("B", 0, 100), ("B", 60.001, 90), ("B", 60.001, 81), ("B", 5, 1)]
    largest = 2**63 - 2
    ticks += [("C", 0, largest), ("C", 1, largest - 1), ("C", 2, 0), ("C", 2, 2**63 - 1)]
    assert alerts(spark, [records(spark, ticks)]) == [(2, 110, 100, 109), (5, 81, 90, 90)] == replay(ticks)


@pytest.fixture(scope="module")
def disordered():
    rng, now, ticks = random.Random(3), 0, []
    for _ in range(600):
        now += rng.choice([0, 0, 1, 5, 20, 61])
        ticks.append((rng.choice("AAAAABC"), now - rng.choice([0, 0, 0, 0, 7, 90]), rng.randrange(90, 108)))
    return ticks


def test_batches_steps_restarts_and_copies_change_nothing(spark, disordered):
    raw = records(spark, disordered)
    parts = [raw.where(F.col("offset").between(low, low + 199)) for low in (0, 200, 400)]
    expected = replay(disordered)
    assert len(expected) > 20
    assert alerts(spark, [raw]) == expected
    assert alerts(spark, [raw], step_offsets=250) == expected
    work, folder = tempfile.mkdtemp(prefix="alerts-"), tempfile.mkdtemp(prefix="ticks-")
    assert alerts(spark, parts[:1], work, folder) == [a for a in expected if a[0] < 200]
    assert alerts(spark, [parts[1].union(parts[0]), parts[2]], work, folder) == expected
    published = spark.read.parquet(f"{work}/topic")
    assert published.count() == len(expected)


def test_alerts_reach_a_sink(spark):
    sent = []
    alerts(spark, [records(spark, [("A", 0, 100), ("A", 1, 200)])], sink=lambda batch: sent.extend(batch.collect()))
    assert [(r.key, r.value) for r in sent] == [(b"A", b'{"price":200,"low":100,"high":100}')]
