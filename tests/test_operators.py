"""Chunked ordered operators against brute force, with chunks small enough to cross often."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.arrival import with_stream_time
from eventide.operators.changelog import latest_per_key, running_count, with_previous

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Random logs: (partition, offset, event time, value); offsets may repeat (copies).
records = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.integers(0, 60),
        st.integers(-5_000, 5_000),
        st.one_of(st.none(), st.integers(0, 9)),
    ),
    min_size=1,
    max_size=60,
)


def _copies_consistent(rows):
    """Copies of a log position carry the same contents, as in a real log."""
    first = {}
    for p, o, t, v in rows:
        first.setdefault((p, o), (p, o, t, v))
    return [first[(p, o)] for p, o, _, _ in rows]


@SETTINGS
@given(rows=records, chunk=st.sampled_from([1, 2, 3, 8]))
def test_stream_time_matches_brute_force(spark, rows, chunk):
    rows = _copies_consistent(rows)
    df = spark.createDataFrame(rows, "partition int, offset long, ts_ms long, v int")
    got = {
        (r.partition, r.offset): r.stream_time_ms
        for r in with_stream_time(df, ["partition"], "ts_ms", chunk_size=chunk).collect()
    }
    distinct = sorted(set(rows))
    want = {}
    for p, o, _, _ in distinct:
        earlier = [t for q, o2, t, _ in distinct if q == p and o2 < o]
        want[(p, o)] = max(earlier) if earlier else None
    assert got == want


@SETTINGS
@given(rows=records, chunk=st.sampled_from([1, 2, 5]))
def test_running_count_matches_brute_force(spark, rows, chunk):
    distinct = sorted(set(_copies_consistent(rows)))
    df = spark.createDataFrame(distinct, "partition int, offset long, ts_ms long, v int")
    keyed = df.withColumn("key", F.col("partition") % 2)
    got = {
        (r.partition, r.offset): r.n
        for r in running_count(
            keyed, ["key"], ["ts_ms", "partition", "offset"], F.floor(F.col("ts_ms") / chunk), "n"
        ).collect()
    }
    want = {}
    for p, o, t, _ in distinct:
        want[(p, o)] = sum(1 for q, o2, t2, _ in distinct if q % 2 == p % 2 and (t2, q, o2) <= (t, p, o))
    assert got == want


@SETTINGS
@given(rows=records, chunk=st.sampled_from([1, 2, 4]))
def test_previous_value_matches_brute_force(spark, rows, chunk):
    distinct = sorted(set(_copies_consistent(rows)))
    df = spark.createDataFrame(distinct, "partition int, offset long, ts_ms long, v int")
    got = {
        (r.partition, r.offset): r.prev
        for r in with_previous(
            df, ["partition"], ["offset"], "v", F.floor(F.col("offset") / chunk), "prev"
        ).collect()
    }
    want = {}
    for p, o, _, _ in distinct:
        earlier = [(o2, v) for q, o2, _, v in distinct if q == p and o2 < o]
        want[(p, o)] = max(earlier)[1] if earlier else None
    assert got == want


@SETTINGS
@given(rows=records)
def test_latest_per_key_matches_brute_force(spark, rows):
    rows = _copies_consistent(rows)
    df = spark.createDataFrame(rows, "partition int, offset long, ts_ms long, v int").withColumn("key", F.pmod("ts_ms", F.lit(3)))
    got = {r.key: (r.offset, r.partition, r.v) for r in latest_per_key(df, ["key"], ["offset", "partition"], ["v"]).collect()}
    want = {}
    for p, o, t, v in rows:
        k = t % 3
        if k not in want or (o, p) > want[k][:2]:
            want[k] = (o, p, v)
    assert got == want
