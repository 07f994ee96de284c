"""Near-duplicate documents by SimHash: an exact join of 64-bit fingerprints.

Distinct fingerprints lie in tiles by their population counts, taken for each
of a few equal parts of the 64 bits. One flipped bit changes one of the counts
by one, so two tiles whose counts differ by more than the radius hold no pair
within it and are never brought together. Every other pair of tiles is
compared in full, by exclusive-or and bit counts.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from eventide.llm.components import connected_components
from eventide.llm.text import U64, map_texts, mix
from eventide.session import run_folder
from eventide.sources.sinks import write_and_read

SEED = 42
#: Fingerprints in a tile block; more of the same counts make further blocks.
TILE = 4096
#: Up to this many fingerprints have four counts each, more have eight.
FEW = 1 << 26
#: Bytes of a long text that are split into words at a time.
RUN_BYTES = 1 << 20
BETWEEN = re.compile(rb"[\x20\x09-\x0D]")


def word_runs(text: bytes, limit: int = RUN_BYTES) -> Iterator[list[bytes]]:
    """The words of a text, A-Z lower-cased, in runs of about ``limit`` bytes."""
    start = 0
    while start < len(text):
        cut = BETWEEN.search(text, start + limit)
        end = cut.start() if cut else len(text)
        yield text[start:end].lower().split()
        start = end


def fingerprint(text: bytes, words: int = 3, limit: int = RUN_BYTES) -> int:
    """The 64-bit SimHash of a text's shingles, each counted as often as it comes."""
    ones, total, held = np.zeros(64, np.int64), 0, []

    def add(shingles: list[bytes]) -> int:
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones[:] += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return len(shingles)

    for run in word_runs(text, limit):
        held += run
        if len(held) >= words:
            total += add([b" ".join(s) for s in zip(*(held[k:] for k in range(words)))])
            held = held[len(held) - words + 1 :]
    if not total and held:
        total = add([b" ".join(held)])
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def tile_steps(parts: int, radius: int) -> list[int]:
    """Differences between packed counts (a byte per part) of tiles within ``radius``, one of each pair of signs."""
    steps = {0}
    for _ in range(radius):
        steps |= {s + sign * (1 << 8 * part) for s, part, sign in itertools.product(steps, range(parts), (1, -1))}
    return sorted(s for s in steps if s >= 0)


def close_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that connect what lies within ``radius`` of one another.

    Each member of a connected set is linked to one of its members, so a dense
    group costs a row per fingerprint and not one per pair.
    """
    found = []
    for at in range(0, len(left), 256):
        near = np.bitwise_count(left[at : at + 256, None] ^ right[None, :]) <= radius
        i, j = np.nonzero(near)
        found.append((left[at + i], right[j]))
    a, b = (np.concatenate(x) for x in zip(*found))
    a, b = a[a != b], b[a != b]
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(i):
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[i] != root[j]
        i, j = i[apart], j[apart]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def simhash_groups(documents: DataFrame, words: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every document.

    A bit of the fingerprint is set when it is set in over half the XXH64 values
    of the text's shingles of ``words`` words, repeats included. A text of fewer
    words is one shingle; one without words, or null, has the fingerprint zero
    and links like any other. Documents link when their fingerprints differ in
    ``radius`` bits or fewer; ``component_id`` is the smallest key reachable by
    links, the document's own included, or null if none of them has a key.
    Repeated rows come out repeated, an empty table gives none.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "simhash")

    def describe(data, offsets):
        raw = data.tobytes()
        return (np.array([fingerprint(raw[a:b], words) for a, b in zip(offsets[:-1], offsets[1:])], U64).view(np.int64),)

    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    prints = map_texts(texts, "text", ["key"], [StructField("print", LongType())], lambda: describe)
    prints = write_and_read(spark, prints, f"{folder}/prints")
    distinct = write_and_read(spark, prints.groupBy("print").agg(F.min("key").alias("key")), f"{folder}/distinct")

    parts = 4 if distinct.count() <= FEW else 8
    width = 64 // parts
    counts = [F.bit_count(F.shiftrightunsigned("print", width * p).bitwiseAND((1 << width) - 1)).cast("long") for p in range(parts)]
    placed = distinct.select("print", sum((F.shiftleft(c, 8 * p) for p, c in enumerate(counts)), F.lit(0).cast("long")).alias("tile"))
    blocks = placed.groupBy("tile").agg(F.ceil(F.count("*") / TILE).alias("blocks"))
    tiles = (
        placed.join(blocks, "tile")
        .groupBy("tile", F.pmod(F.xxhash64("print"), "blocks").alias("block"))
        .agg(F.collect_list("print").alias("prints"))
    )
    tiles = write_and_read(spark, tiles, f"{folder}/tiles")
    steps = F.array(*[F.lit(s).cast("long") for s in tile_steps(parts, radius)])
    near = tiles.select(F.col("tile").alias("from"), F.col("block").alias("first"), F.col("prints").alias("left"), F.explode(steps).alias("step"))
    pairs = near.withColumn("tile", F.col("from") + F.col("step")).join(tiles, "tile").where("step > 0 or first <= block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(0), batch.column(1)
            links = [close_links(*(x[i].values.to_numpy().view(U64) for x in (left, right)), radius) for i in range(len(batch))]
            if links:
                # Hashed, as components form fastest when numbers are in no particular order.
                yield pa.RecordBatch.from_arrays([pa.array(mix(np.concatenate(x)).view(np.int64)) for x in zip(*links)], names=["a", "b"])

    linked = connected_components(pairs.select("left", "prints").mapInArrow(compare, "a long, b long"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = mix(batch.column(0).to_numpy().view(U64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node)], names=["print", "key", "node"])

    schema = distinct.select("print", "key", F.lit(0).cast("long").alias("node")).schema
    numbered = distinct.select("print", "key").mapInArrow(number, schema).join(linked, "node", "left")
    labelled = numbered.select("print", "key", F.coalesce("component", "node").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("key").alias("component_id"))
    named = labelled.join(smallest, "component").select("print", "component_id")
    out = prints.join(named, "print")
    return out.select(F.col("key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
