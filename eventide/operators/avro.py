"""Schema-registry framed Avro records.

A framed value is byte ``0x00``, the writer schema id as 4 big-endian bytes
and then one Avro binary record written with that schema. The framing, status
checks, encoder and the cutting of texts are Spark expressions. Only finding
the fields in a body is Python, as Spark's own Avro functions live in an
optional package: an Arrow UDF steps through all bodies of a batch at once.
Text fields can be read; fields of other primitive types are skipped.

Writer schemas come from the registry table, never from code. The registry
is metadata (one row per schema version), so it is read to the driver and
shipped to tasks inside the UDF closure.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.binary import bytes_to_int, registry_header, utf8_bytes, varint, zigzag

NULL_VALUE = "null_value"
SHORT = "short"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"
OK = "ok"


def load_registry(schemas: DataFrame, subject: str) -> dict[int, dict]:
    """``{schema_id: {"version": v, "fields": [(name, type), ...]}}`` for one subject."""
    rows = schemas.where(F.col("subject") == subject).select("schema_id", "version", "schema").collect()
    registry = {}
    for row in rows:
        parsed = json.loads(row["schema"])
        fields = [(f["name"], f["type"]) for f in parsed.get("fields", [])]
        registry[int(row["schema_id"])] = {"version": int(row["version"]), "fields": fields}
    return registry


def latest_schema_id(registry: dict[int, dict]) -> int:
    """Id of the highest version in the registry slice."""
    return max(registry, key=lambda sid: (registry[sid]["version"], sid))


# --- body decoding (runs inside tasks) --------------------------------------------


class _Bodies:
    """Read positions in a batch of record bodies, moved on field by field for many rows at once."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[bodies.offset : bodies.offset + len(bodies) + 1]
        self.data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
        self.begin, self.end = bounds[:-1], bounds[1:]
        self.at = self.begin.copy()
        self.good = np.ones(len(bodies), bool)

    def _skip(self, rows: np.ndarray, size: np.ndarray | int) -> None:
        """Move past ``size`` bytes; rows that hold fewer are malformed and stay where they are."""
        fits = (size >= 0) & (size <= self.end[rows] - self.at[rows])
        self.good[rows] &= fits
        self.at[rows] += np.where(fits, size, 0)

    def _read_longs(self, rows: np.ndarray) -> np.ndarray:
        """The zigzag varint of each row."""
        value, more = np.zeros(len(rows), np.uint64), np.arange(len(rows))
        for shift in range(0, 64, 7):
            byte = self.data[self.at[rows[more]]].astype(np.uint64)
            self._skip(rows[more], 1)
            value[more] |= (byte & np.uint64(0x7F)) << np.uint64(shift)
            if shift == 63:  # one bit is left
                self.good[rows[more]] &= byte <= 1
            more = more[(byte > 0x7F) & self.good[rows[more]]]
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def read(self, rows: np.ndarray, schema) -> tuple[np.ndarray, np.ndarray]:
        """Move past one field; gives where its text starts in the body, and its bytes (-1: no text)."""
        start, size = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
        if isinstance(schema, dict):
            schema = schema.get("type")
        if isinstance(schema, list):
            branch = self._read_longs(rows)
            self.good[rows] &= (branch >= 0) & (branch < len(schema))
            for i, kind in enumerate(schema):
                own = np.flatnonzero(branch == i)
                start[own], size[own] = self.read(rows[own], kind)
        elif schema in ("string", "bytes"):
            size = self._read_longs(rows)
            start = self.at[rows] - self.begin[rows]
            self._skip(rows, size)
        elif schema in ("int", "long"):
            self._read_longs(rows)
        elif schema == "boolean":
            self.good[rows] &= self.data[self.at[rows]] <= 1
            self._skip(rows, 1)
        elif schema in ("float", "double"):
            self._skip(rows, 4 if schema == "float" else 8)
        elif schema != "null":
            self.good[rows] = False
        return start, size


def body_locator(registry: dict[int, dict], out_fields: list[str]):
    """An Arrow UDF ``(schema_id, body) -> struct<ok, start_0, size_0, ...>``.

    It finds where each text field of ``out_fields`` lies in the body. A field
    that is null, or that the writer schema lacks, has no place.
    """
    places = [f"{part}_{i}" for i in range(len(out_fields)) for part in ("start", "size")]
    result_type = T.StructType([T.StructField("ok", T.BooleanType()), *(T.StructField(p, T.IntegerType()) for p in places)])
    specs = {sid: entry["fields"] for sid, entry in registry.items()}

    @F.arrow_udf(result_type)
    def locate(ids: pa.Array, bodies: pa.Array) -> pa.Array:
        records, found = _Bodies(bodies), {p: np.full(len(bodies), -1) for p in places}
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        numbers = ids.fill_null(0).to_numpy(zero_copy_only=False)
        for sid, fields in specs.items():
            rows = np.flatnonzero(known & (numbers == sid))
            for name, schema in fields:
                start, size = records.read(rows, schema)
                if name in out_fields:
                    i = out_fields.index(name)
                    found[f"start_{i}"][rows], found[f"size_{i}"][rows] = start, size
        ok = records.good & (records.at == records.end)
        columns = [pa.array(x, pa.int32(), mask=~ok | (x < 0)) for x in (np.where(ok, x, -1) for x in found.values())]
        return pa.StructArray.from_arrays([pa.array(ok), *columns], names=["ok", *places])

    return locate


def frame_status(value: Column, known_ids: list[int]) -> tuple[Column, Column]:
    """``(status_before_body, schema_id)`` from the framing alone."""
    size = F.octet_length(value)
    schema_id = F.when(size >= 5, bytes_to_int(F.substring(value, 2, 4)))
    status = (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(size < 5, F.lit(SHORT))
        .when(F.substring(value, 1, 1) != F.unhex(F.lit("00")), F.lit(BAD_MAGIC))
        .when(~schema_id.isin(*known_ids) if known_ids else F.lit(True), F.lit(UNKNOWN_SCHEMA))
    )
    return status, schema_id


def decode_framed(df: DataFrame, registry: dict[int, dict], out_fields: list[str], value_col: str = "value") -> DataFrame:
    """Add ``schema_id``, ``status`` (one of the six outcomes) and the decoded fields."""
    value = F.col(value_col)
    pre_status, schema_id = frame_status(value, sorted(registry))
    body = F.when(pre_status.isNull(), F.expr(f"substring({value_col}, 6)"))
    located = df.select("*", schema_id.alias("schema_id"), pre_status.alias("_pre"), body_locator(registry, out_fields)(schema_id, body).alias("_body"))
    # The body starts at the value's sixth byte.
    texts = [F.substring(value, F.col(f"_body.start_{i}") + 6, F.col(f"_body.size_{i}")).cast("string") for i in range(len(out_fields))]
    valid = F.col("_body.ok")
    for text in texts:
        valid &= F.coalesce(F.is_valid_utf8(text), F.lit(True))
    status = F.coalesce("_pre", F.when(valid, F.lit(OK)).otherwise(F.lit(BAD_BODY)))
    return located.select(
        *df.columns,
        "schema_id",
        status.alias("status"),
        *[F.when(status == OK, text).alias(f) for f, text in zip(out_fields, texts)],
    )


def with_framed_value(
    df: DataFrame, schema_id: int, fields: list, out_col: str = "value", columns: dict[str, Column] | None = None
) -> DataFrame:
    """Add ``out_col``: the framed Avro value of each row under the given writer fields.

    Strings and ``["null", "string"]`` unions are written with Spark
    expressions; other field types are not part of the page-view schemas.
    Field bytes and lengths are projected first, so the varint expressions
    refer to plain columns and the stage stays small enough to compile.
    """
    staged_cols, parts = [], [registry_header(schema_id)]
    for i, (name, schema) in enumerate(fields):
        col = (columns or {}).get(name, F.col(name))
        raw, size = f"_avro_b{i}", f"_avro_n{i}"
        staged_cols += [utf8_bytes(col).alias(raw), F.octet_length(utf8_bytes(col)).alias(size)]
        encoded = F.concat(varint(zigzag(F.col(size))), F.col(raw))
        if schema == "string":
            parts.append(encoded)
        elif isinstance(schema, list) and sorted(map(str, schema)) == ["null", "string"]:
            if schema[0] != "null":
                raise ValueError("only unions with null first are supported for writing")
            parts.append(
                F.when(F.col(raw).isNull(), F.unhex(F.lit("00"))).otherwise(F.concat(F.unhex(F.lit("02")), encoded))
            )
        else:
            raise ValueError(f"cannot write field {name} of type {schema!r}")
    staged = df.select("*", *staged_cols)
    helper = [c for c in staged.columns if c.startswith("_avro_")]
    return staged.withColumn(out_col, F.concat(*parts)).drop(*helper)
