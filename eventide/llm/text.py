"""Whole texts as NumPy arrays inside Arrow batches.

The corpus operators look at every byte of every text. They run as
``mapInArrow`` tasks that view the UTF-8 buffer of a batch directly, a bounded
number of bytes at a time, and do their work with array arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 1 << 20

U64 = np.uint64
#: Odd multiplier of the polynomial byte hash and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``size``."""
    return _powers(base, 1 << max(21, int(size - 1).bit_length()))[:size]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial hash; see ``span_hashes``."""
    out = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span stands."""
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts])


def text_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``[first, last)`` of a batch with their bytes and relative offsets.

    A chunk holds whole texts: as many as fit ``limit`` bytes, or one longer
    one. Null texts count as empty.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = texts.fill_null("")
    size = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offset_buffer, data_buffer = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(offset_buffer, size)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of bytes that aren't ``between`` words (white space)."""
    solid = ~between[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(solid & (first[:-1] | np.concatenate(([True], ~solid[:-1]))))
    ends = np.flatnonzero(solid & (first[1:] | np.concatenate((~solid[1:], [True])))) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of every text: their hashes and each text's bounds.

    Words are runs of bytes other than white space with A-Z lower-cased. A text
    of fewer words has its whole sequence as its one shingle; a text without
    words has none. The hashes of text i are ``hashes[bounds[i]:bounds[i + 1]]``,
    sorted.
    """
    n = len(offsets) - 1
    starts, ends, owner = words(data, offsets)
    hashes = span_hashes(prefix_sums(LOWER[data]), starts, ends)
    count = np.bincount(owner, minlength=n)
    word_bounds = np.concatenate(([0], np.cumsum(count)))
    padded = np.concatenate((hashes, np.zeros(size, U64)))
    place = np.arange(len(hashes)) - word_bounds[owner]
    used = np.minimum(count[owner], size)
    out = np.zeros(len(hashes), U64)
    for k in range(size):
        factor = U64((2 * k + 3) * 0xD6E8FEB86659FD93 % (1 << 64))
        out += np.where(k < used, padded[k : k + len(hashes)] * factor, U64(k + 1))
    keep = place + used <= count[owner]
    keep &= (count[owner] >= size) | (place == 0)
    out, owner = mix(out[keep]), owner[keep]
    bounds = np.searchsorted(owner, np.arange(n + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        out[a:b].sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[fresh], np.searchsorted(owner[fresh], np.arange(n + 1))


def map_texts(
    df: DataFrame,
    text: str,
    keep: list[str],
    fields: list[StructField],
    make_kernel: Callable[[], Callable],
) -> DataFrame:
    """Add columns computed from whole texts, without a shuffle.

    ``make_kernel()`` runs once per task and returns a function of
    ``(data, offsets)``, the bytes of some texts and their offsets, that gives
    one Arrow or NumPy array per field. The result has the columns ``keep`` and
    then ``fields``; a kept column named like a field gives way to it. Other
    columns, text included unless kept, are left out.
    """
    names = {f.name for f in fields}
    keep = [c for c in keep if c not in names]
    needed = list(dict.fromkeys([*keep, text]))
    schema = StructType([*(df.schema[c] for c in keep), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = make_kernel()
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch, text):
                rows = batch.slice(first, last - first)
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in kernel(data, offsets)]
                kept = [rows.column(rows.schema.get_field_index(c)) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=schema.names)

    return df.select(*needed).mapInArrow(run, schema)


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column whose row i is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
