"""Byte layouts and decoding of raw records, including malformed input."""

from __future__ import annotations

from fixtures import T0, be_long, raw_records, registry_table
from pyspark.sql import functions as F

from eventide.functions.binary import bytes_to_long, long_to_bytes, registry_header, windowed_key
from eventide.operators.avro import decode_framed, load_registry, with_framed_value
from eventide.plans.leaderboards import decode_keys
from eventide.plans.tagged import parse_payload
from eventide.plans.ticks import decode_ticks
from eventide.plans.views import SUBJECT, decode_views


def one(spark, column):
    return spark.range(1).select(F.hex(column).alias("h")).first().h


def test_fixed_width_layouts(spark):
    assert one(spark, long_to_bytes(F.lit(999))) == "00000000000003E7"
    assert one(spark, long_to_bytes(F.lit(-1))) == "FFFFFFFFFFFFFFFF"
    assert one(spark, windowed_key(F.lit("telco"), F.lit(T0))) == "74656C636F0000018CC251F400"
    assert one(spark, registry_header(1)) == "0000000001"


def test_long_round_trip_at_the_extremes(spark):
    values = [0, 1, -1, 999, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    back = df.select(bytes_to_long(long_to_bytes("v")).alias("b")).collect()
    assert [r.b for r in back] == values


def test_avro_body_layout(spark):
    registry = load_registry(registry_table(spark), SUBJECT)
    df = spark.createDataFrame(
        [("bob", "a", "telco", "ARTICLE"), ("bob", "a", "telco", None)], "user string, page string, industry string, flags string"
    )
    framed = with_framed_value(df, 2, registry[2]["fields"]).select(F.hex("value").alias("h")).collect()
    assert framed[0].h == "0000000002" + "06626F6202610A74656C636F020E41525449434C45"
    assert framed[1].h == "0000000002" + "06626F6202610A74656C636F00"


def test_avro_long_strings_use_multibyte_lengths(spark):
    registry = load_registry(registry_table(spark), SUBJECT)
    long_page = "/x?" + "q" * 3000 + "é"
    df = spark.createDataFrame([("", long_page, "telco", "")], "user string, page string, industry string, flags string")
    written = with_framed_value(df, 2, registry[2]["fields"]).select("value")
    decoded = decode_framed(written, registry, df.columns).select("status", *df.columns).first()
    assert tuple(decoded) == ("ok", "", long_page, "telco", "")


def test_avro_fields_between_texts_are_skipped(spark):
    fields = [("n", "long"), ("x", "double"), ("b", "boolean"), ("u", ["null", "string"]), ("s", {"type": "string"})]
    registry = {5: {"version": 1, "fields": fields}}
    # Bodies made up for the test, most of them deliberately malformed.
    bodies = {
        "AC02" + "00" * 8 + "01" + "00" + "046869": ("ok", None, "hi"),
        "01" + "00" * 8 + "00" + "020278" + "00": ("ok", "x", ""),
        "01" + "00" * 8 + "02" + "00" + "046869": ("bad_body", None, None),  # no boolean
        "01" + "00" * 8 + "01" + "04" + "046869": ("bad_body", None, None),  # no such branch
        "FF" * 10 + "00" * 8 + "01" + "00" + "046869": ("bad_body", None, None),  # endless number
        "01" + "00" * 5: ("bad_body", None, None),
        "01" + "00" * 8 + "01" + "00" + "04C328": ("bad_body", None, None),  # no UTF-8
        "01" + "00" * 8 + "01" + "00" + "0168": ("bad_body", None, None),  # negative length
    }
    df = spark.createDataFrame([(k, bytes.fromhex("0000000005" + k)) for k in bodies], "name string, value binary").coalesce(1)
    got = {r.name: (r.status, r.u, r.s) for r in decode_framed(df, registry, ["u", "s", "missing"]).collect()}
    assert got == bodies


def test_avro_statuses(spark):
    registry = load_registry(registry_table(spark), SUBJECT)
    good = bytes.fromhex("0000000002" + "06626F6202610A74656C636F020E41525449434C45")
    schema_one = bytes.fromhex("0000000001" + "06626F6202610A74656C636F")
    # Deliberately corrupted values, made up for the test.
    rows = [
        (0, 1, T0, None, good),
        (0, 2, T0, None, None),
        (0, 3, T0, None, b"\x00\x00"),
        (0, 4, T0, None, b"\x01" + good[1:]),
        (0, 5, T0, None, bytes.fromhex("0000000009") + good[5:]),
        (0, 6, T0, None, good[:-2]),
        (0, 7, T0, None, good + b"\x00"),
        (0, 8, T0, None, b'{"user": "bob"}'),
        (0, 9, T0, None, schema_one),
        (0, 10, T0, None, bytes.fromhex("0000000003") + good[5:]),
        (0, 11, T0, None, b""),
    ]
    got = {r.offset: (r.status, r.schema_id, r.flags) for r in decode_views(raw_records(spark, rows), registry).collect()}
    assert got[1] == ("ok", 2, "ARTICLE")
    assert got[2][0] == "null_value"
    assert got[3] == ("short", None, None)
    assert got[4][0] == "bad_magic"
    assert got[5] == ("unknown_schema", 9, None)
    assert got[6][0] == "bad_body"
    assert got[7][0] == "bad_body"
    assert got[8][0] == "bad_magic"
    assert got[9] == ("ok", 1, None)
    assert got[10] == ("unknown_schema", 3, None)
    assert got[11][0] == "short"


def test_tagged_payload_parsing(spark):
    # Malformed payloads are made up for the test.
    payloads = {
        1: b"1704067250000,58,late",
        2: b"-10,0,on time",
        3: b" 1,2,late",
        4: b"+1,2,late",
        5: b"1,2,Late",
        6: b"1,2",
        7: b"1,2,late,x",
        8: b"",
        9: b"99999999999999999999,1,late",
        10: None,
        11: b"1,2,on time\n",
        12: b"\xff\xfe,1,late",
        13: b"007,1,late",
    }
    rows = [(0, k, T0, b"1", v) for k, v in payloads.items()]
    got = {r.offset: r.parse_ok for r in parse_payload(raw_records(spark, rows)).collect()}
    assert {k for k, ok in got.items() if ok} == {1, 2, 13}


def test_tick_decoding(spark):
    # Broken keys and values are made up for the test.
    rows = [
        (0, 1, T0, b"AB", bytes.fromhex("FFFFFFFFFFFFFFFF")),
        (0, 2, T0, b"AB", bytes.fromhex("00000000000003E7")),
        (0, 3, T0, b"AB", b"\x00\x00\x03\xe7"),
        (0, 4, T0, b"\xff", be_long(1)),
        (0, 5, T0, b"", be_long(1)),
        (0, 6, T0, None, be_long(1)),
        (0, 7, T0, b"AB", b"12345678"),
        (0, 8, T0, b" ab ", be_long(0)),
        (0, 9, T0, b"AB", None),
    ]
    got = {r.offset: (r.symbol, r.value, r.reason) for r in decode_ticks(raw_records(spark, rows)).collect()}
    assert got[1] == ("AB", -1, None)
    assert got[2] == ("AB", 999, None)
    assert got[3][2] == "bad_value_length"
    assert got[4][2] == "bad_utf8_key"
    assert got[5][2] == "empty_key"
    assert got[6][2] == "null_key"
    assert got[7] == ("AB", int.from_bytes(b"12345678", "big"), None)
    assert got[8] == (" ab ", 0, None)
    assert got[9][2] == "null_value"


def test_windowed_key_validity(spark):
    # Truncated and misaligned keys are made up for the test.
    rows = [
        (0, 1, T0, b"telco" + be_long(T0), b"a\n"),
        (0, 2, T0, be_long(T0), b"a\n"),
        (0, 3, T0, b"telco" + be_long(T0 + 1), b"a\n"),
        (0, 4, T0, b"\xfftelco" + be_long(T0), b"a\n"),
        (0, 5, T0, b"telco" + be_long(T0)[:-1], b"a\n"),
        (0, 6, T0, None, b"a\n"),
        (0, 7, T0, "büro".encode() + be_long(-3_600_000), None),
    ]
    got = {r.offset: (r.valid_key, r.industry, r.window_start_ms) for r in decode_keys(raw_records(spark, rows)).collect()}
    assert got[1] == (True, "telco", T0)
    assert got[7] == (True, "büro", -3_600_000)
    assert all(not got[k][0] for k in [2, 3, 4, 5, 6])
