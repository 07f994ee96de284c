"""Phrases whose words keep company: level-wise mining of occurrence relations.

The relation of length k holds, for every position of every text, the phrase of
k words that starts there. It is stored in text order, so a join of two
occurrences at adjacent positions of one piece is a merge of neighbours and
needs no shuffle. Counting the joined pairs gives the next length's frequent
phrases, and only their occurrences go into its relation.

A relation's row is a text with a list of 64-bit phrase keys. A 0 marks a
position without a frequent phrase, and the start of every piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.text import LOWER, U64, list_array, mix, prefix_sums, span_hashes, text_chunks, words
from eventide.session import run_folder
from eventide.sources.sinks import write_and_read

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = BREAK.copy()
BETWEEN[[0x20, 0x09]] = True

#: Counts that a task holds before it hands them over.
HELD_ROWS = 1 << 18
#: Positions that are counted at a time.
SLICE = 1 << 18
#: Bytes that pass from Spark to a Python worker at a time. A worker that writes
#: several MB without reading can wait forever: while its unread input fills the
#: socket, the system may also drop what confirms its output.
BATCH_BYTES = 1 << 19
#: Bits of the filter of frequent phrases, 4 MiB whatever the corpus. When more
#: phrases fill it, it lets more rare ones through; the counts sort those out.
FILTER_BITS = 25
UNKNOWN = "und"


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The key of a phrase from those of all its words but the last, and but the first."""
    out = mix(first * U64(0x9E3779B97F4A7C15) + mix(second ^ U64(0x2545F4914F6CDD1D)))
    out[out == 0] = 1
    return out


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of some spans of UTF-8 bytes."""
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    places = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[places]))]
    return pa.StringArray.from_buffers(len(starts), *buffers[1:])


def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Texts of ``lang`` and ``text`` batches: bytes, word bounds, keys, text numbers, piece numbers and languages."""
    for batch in batches:
        languages = batch.column(0).fill_null(UNKNOWN).dictionary_encode()
        names, which = languages.dictionary, languages.indices.to_numpy()
        seeds = np.array([xxhash.xxh64_intdigest(n) for n in names.to_pylist()], U64)
        for first, last, data, offsets in text_chunks(batch, "text"):
            data = LOWER[data]
            starts, ends, owner = words(data, offsets, BETWEEN)
            keys = pair_keys(seeds[which[first:last]][owner], span_hashes(prefix_sums(data), starts, ends))
            yield data, starts, ends, keys, owner, np.cumsum(BREAK[data])[starts], names, which[first:last]


def summed(parts: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Add up ``n`` over rows alike in all other columns, as far as bounded memory allows.

    Sums leave as fast as parts come, never a whole table between two parts.
    """
    held, rows, leaving = [], 0, None
    for part in parts:
        if leaving:
            yield from leaving.slice(0, len(part)).to_batches()
            leaving = leaving.slice(len(part))
        held.append(part)
        rows += len(part)
        if rows > HELD_ROWS:
            total = _sum(held)
            held, rows = [total], len(total)
            if rows > HELD_ROWS // 2:
                leaving = pa.concat_tables([leaving, total]) if leaving else total
                held, rows = [], 0
    if leaving:
        yield from leaving.to_batches()
    if held:
        yield from _sum(held).to_batches()


def _sum(parts: list[pa.Table]) -> pa.Table:
    names = parts[0].column_names
    total = pa.concat_tables(parts).group_by(names[:-1], use_threads=False).aggregate([("n", "sum")])
    return total.select([*names[:-1], "n_sum"]).rename_columns(names).combine_chunks()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, text, n`` of the words, and without a text the total of every language."""

    def parts():
        for data, starts, ends, keys, owner, _, names, which in tokenised(batches):
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            total = np.bincount(which[owner], minlength=len(names))
            lang = pa.concat_arrays([names.take(pa.array(which[owner[first]])), names])
            phrase = pa.concat_arrays([spans(data, starts[first], ends[first]), pa.nulls(len(names), pa.string())])
            yield pa.table({"lang": lang, "text": phrase, "n": np.concatenate((n, total))})

    return summed(parts())


def name_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the ``key`` of every word; a row's text is one word."""
    for batch in batches:
        keys = np.concatenate([np.empty(0, U64), *(keys for _, _, _, keys, *_ in tokenised([batch]))])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], names=["lang", "text", "a", "key"])


class FrequentKeys:
    """A set of keys of fixed size: it may also hold others, but misses none."""

    def __init__(self, frequent: DataFrame, bits: int = FILTER_BITS):
        # Two bits stand for a key, so that few others pass while the set is sparse.
        places = F.array(F.shiftrightunsigned("key", 64 - bits), F.shiftrightunsigned(F.shiftleft("key", bits), 64 - bits))
        rows = frequent.select(F.explode(places).alias("place"))
        rows = rows.selectExpr("shiftright(place, 6) as word", "shiftleft(1L, cast(place & 63 as int)) as bit")
        rows = rows.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        filled = np.zeros(1 << bits - 6, U64)
        filled[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(U64)
        self.bits, self.shared = U64(bits), frequent.sparkSession.sparkContext.broadcast(filled)

    def keep(self, keys: np.ndarray) -> np.ndarray:
        """The keys, with 0 for each that is not in the set."""
        inside, filled = U64(1), self.shared.value
        for part in (keys, keys << self.bits):
            place = part >> U64(64) - self.bits
            inside = inside & filled[place >> U64(6)] >> (place & U64(63))
        return keys * inside


def word_relation(frequent: FrequentKeys) -> Callable:
    """Turns texts into the relation of their frequent words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, keys, owner, piece, _, which in tokenised(batches):
            opens = np.ones(len(keys), bool)
            opens[1:] = (owner[1:] != owner[:-1]) | (piece[1:] != piece[:-1])
            place = np.arange(len(keys)) + np.cumsum(opens)
            out = np.zeros(len(keys) + int(opens.sum()), U64)
            out[place] = frequent.keep(keys)
            size = np.bincount(owner, minlength=len(which)) + np.bincount(owner[opens], minlength=len(which))
            yield pa.RecordBatch.from_arrays([list_array(out.view(np.int64), np.concatenate(([0], np.cumsum(size))))], names=["keys"])

    return run


def relation_keys(column: pa.ListArray) -> np.ndarray:
    """The positions of a batch of rows, end to end."""
    return column.flatten().to_numpy().view(U64)


def adjacent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Occurrences that start at adjacent positions of a piece: both keys, that of the phrase they make, and the file.

    A batch has the columns ``keys`` and ``file``; the file comes as an array of one number.
    """
    for batch in batches:
        files = batch.column(1).to_numpy().view(U64)
        cuts = [0, *np.flatnonzero(files[1:] != files[:-1]) + 1, len(files)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            keys = relation_keys(batch.column(0).slice(start, end - start))
            for at in range(0, len(keys), SLICE):
                first, second = keys[at : at + SLICE], keys[at + 1 : at + SLICE + 1]
                both = np.flatnonzero((first[: len(second)] != 0) & (second != 0))
                yield first[both], second[both], pair_keys(first[both], second[both]), files[start : start + 1]


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, file, n``: how often each file has a pair."""

    def parts():
        for _, _, keys, file in adjacent_pairs(batches):
            key, n = np.unique(keys, return_counts=True)
            yield pa.table({"key": key.view(np.int64), "file": file.repeat(len(key)).view(np.int64), "n": n})

    return summed(parts())


def name_pairs(witnesses: FrequentKeys) -> Callable:
    """Tells, as ``key, first, second, n``, what the pairs are made of whose key and file are among the ``witnesses``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for first, second, keys, file in adjacent_pairs(batches):
                named = np.flatnonzero(witnesses.keep(keys ^ file))
                key, chosen, n = np.unique(keys[named], return_index=True, return_counts=True)
                chosen = named[chosen]
                made = {"key": key, "first": first[chosen], "second": second[chosen]}
                yield pa.table({**{name: column.view(np.int64) for name, column in made.items()}, "n": n})

        return summed(parts())

    return run


def longer_relation(frequent: FrequentKeys) -> Callable:
    """Joins a relation with itself at adjacent positions and keeps the frequent phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            keys = relation_keys(column)
            out = np.zeros(len(keys), U64)
            for at in range(0, len(keys), SLICE):
                both = at + np.flatnonzero((keys[at : at + SLICE][: len(keys) - at - 1] != 0) & (keys[at + 1 : at + SLICE + 1] != 0))
                out[both] = frequent.keep(pair_keys(keys[both], keys[both + 1]))
            bounds = column.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays([list_array(out.view(np.int64), bounds - bounds[0])], names=["keys"])

    return run


def _frequent_pairs(relation: DataFrame, shorter: DataFrame, least: int, folder: str) -> DataFrame:
    """The frequent phrases of one word more, with the counts of all their beginnings and ends."""
    relation = relation.select("keys", F.xxhash64("_metadata.file_path").alias("file"))
    # Most pairs are rare, so they are counted by key alone. One file that has a frequent pair then
    # tells what it is made of: that takes a row a pair, however many files have it.
    # Tasks have added up what they could: dealing the counts out first saves a second, useless attempt.
    counts = relation.mapInArrow(count_pairs, "key long, file long, n long").repartition("key").groupBy("key")
    counts = counts.agg(F.sum("n").alias("a"), F.min(F.col("key").bitwiseXOR(F.col("file"))).alias("witness"))
    counts = write_and_read(relation.sparkSession, counts.where(F.col("a") >= least), folder)
    witnesses = FrequentKeys(counts.select(F.col("witness").alias("key")))
    pairs = relation.mapInArrow(name_pairs(witnesses), "key long, first long, second long, n long")
    pairs = pairs.select("key", "first", "second").distinct().join(counts, "key")
    start = shorter.select(F.col("key").alias("first"), "lang", "phrase", F.col("a").alias("start_n"), "starts")
    end = shorter.select(F.col("key").alias("second"), "last_word", F.col("a").alias("end_n"), "ends")
    return pairs.join(start, "first").join(end, "second").select(
        "key",
        "first",
        "second",
        "lang",
        F.concat_ws(" ", "phrase", "last_word").alias("phrase"),
        "last_word",
        "a",
        F.concat("starts", F.array("start_n")).alias("starts"),
        F.concat(F.array("end_n"), "ends").alias("ends"),
    )


@contextmanager
def arrow_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Pass about ``size`` bytes, or one larger row, at a time to Python workers in the jobs that run within."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _frequent_phrases(texts: DataFrame, least: int, longest: int, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """Each language's number of words, and the frequent phrases of each length from 2; all written to ``folder``."""
    spark = texts.sparkSession
    counted = texts.mapInArrow(count_words, "lang string, text string, n long").repartition("lang", "text")
    counted = counted.groupBy("lang", "text").agg(F.sum("n").alias("a")).where((F.col("a") >= least) | F.col("text").isNull())
    counted = write_and_read(spark, counted, f"{folder}/words")
    totals = counted.where("text is null").select("lang", F.col("a").alias("n"))
    none = F.array().cast("array<long>")
    shorter = counted.where("text is not null").mapInArrow(name_words, "lang string, text string, a long, key long")
    shorter = shorter.select("lang", F.col("text").alias("phrase"), "key", "a", F.col("text").alias("last_word"), none.alias("starts"), none.alias("ends"))

    relation = write_and_read(spark, texts.mapInArrow(word_relation(FrequentKeys(shorter)), "keys array<long>"), f"{folder}/relation-1")
    levels = []
    for size in range(2, longest + 1):
        shorter = write_and_read(spark, _frequent_pairs(relation, shorter, least, f"{folder}/counts-{size}"), f"{folder}/phrases-{size}")
        levels.append(shorter)
        if size < longest:
            relation = relation.mapInArrow(longer_relation(FrequentKeys(shorter)), "keys array<long>")
            relation = write_and_read(spark, relation, f"{folder}/relation-{size}")
    return totals, levels


def mine_phrases(
    documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    ends; a phrase never crosses pieces. ``n`` is the language's number of
    words, ``a`` the phrase's number of occurrences, ``least`` or more. Of the
    ways to cut a phrase in two, that with the lowest ``score`` counts (the
    earliest of equals): floor(1000 * a * n / (l * r)) for parts that occur
    ``l`` and ``r`` times. A phrase goes if a longer one holds all its
    occurrences. Equal scores rank by ``a``, then by phrase.

    Documents without a language count as ``und``; null and empty texts have no
    words. An empty table gives no rows, and repeated rows count each time.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    with arrow_batches(spark, BATCH_BYTES):
        totals, levels = _frequent_phrases(texts, least, longest, run_folder(spark, "phrases"))

    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    # A phrase that a longer one always holds is also held by one that is a word longer.
    held = found.where("a = element_at(starts, -1)").select(F.col("first").alias("key"))
    held = held.union(found.where("a = ends[0]").select(F.col("second").alias("key"))).distinct()
    cuts = F.expr(
        """array_min(transform(arrays_zip(starts, ends), (part, k) -> struct(
            (1000BD * cast(a as decimal(17)) * cast(n as decimal(17))) div (cast(part.starts as decimal(17)) * cast(part.ends as decimal(17))) as score,
            k, part.starts as l, part.ends as r)))"""
    )
    scored = found.join(held, "key", "left_anti").join(totals, "lang").withColumn("cut", cuts)
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
