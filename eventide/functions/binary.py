"""Byte-level codecs of message keys and values, as Spark expressions.

Fixed-width integers are big-endian two's complement (the layout of the
common ``LongSerializer``); windowed keys are the key bytes followed by the
8-byte window start; Avro lengths are zigzag varints. Everything here is a
built-in expression, so codec jobs stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_to_bytes(value: Column | str) -> Column:
    """A long as 8 big-endian two's-complement bytes (``hex`` of a long is two's complement)."""
    return F.unhex(F.lpad(F.hex(_col(value).cast("long")), 16, "0"))


def int_to_bytes(value: Column | str) -> Column:
    """An int as 4 big-endian two's-complement bytes."""
    v = _col(value).cast("long")
    unsigned = F.when(v < 0, v + F.lit(1 << 32)).otherwise(v)
    return F.unhex(F.lpad(F.hex(unsigned), 8, "0"))


def bytes_to_long(data: Column | str) -> Column:
    """8 big-endian bytes as a signed long; callers check the length first."""
    return F.conv(F.hex(_col(data)), 16, -10).cast("long")


def bytes_to_int(data: Column | str) -> Column:
    """4 big-endian bytes as a signed int; callers check the length first."""
    unsigned = F.conv(F.hex(_col(data)), 16, 10).cast("long")
    return F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned).cast("int")


def utf8_bytes(text: Column | str) -> Column:
    return F.encode(_col(text), "UTF-8")


def utf8_text(data: Column | str) -> Column:
    """Bytes as text; null unless the bytes are valid UTF-8."""
    b = _col(data)
    return F.when(F.is_valid_utf8(b), b.cast("string"))


def windowed_key(key_text: Column | str, window_start_ms: Column | str) -> Column:
    """UTF-8 key bytes followed by the window start as 8 big-endian bytes."""
    return F.concat(utf8_bytes(key_text), long_to_bytes(window_start_ms))


def varint(value: Column | str, max_bytes: int = 5) -> Column:
    """Unsigned base-128 varint of a non-negative long, least significant group first.

    Five groups cover every value below 2**35, which includes the zigzag form
    of any string length Spark can hold.
    """
    v = _col(value).cast("long")
    groups = []
    for i in range(max_bytes):
        rest = F.shiftright(v, 7 * i)
        more = F.shiftright(v, 7 * (i + 1)) > 0
        byte = rest.bitwiseAND(F.lit(0x7F)) + F.when(more, F.lit(0x80)).otherwise(F.lit(0))
        hex_byte = F.lpad(F.hex(byte), 2, "0")
        groups.append(hex_byte if i == 0 else F.when(rest > 0, hex_byte).otherwise(F.lit("")))
    return F.unhex(F.concat(*groups))


def zigzag(value: Column | str) -> Column:
    """Avro zigzag mapping of a signed long to an unsigned one."""
    v = _col(value).cast("long")
    return F.when(v >= 0, F.shiftleft(v, 1)).otherwise(-F.shiftleft(v, 1) - F.lit(1))


def registry_header(schema_id: Column | str | int) -> Column:
    """Magic byte 0 followed by the 4-byte schema id, the schema-registry wire prefix."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else _col(schema_id)
    return F.concat(F.unhex(F.lit("00")), int_to_bytes(sid))
