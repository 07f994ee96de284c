"""Removing long passages that earlier documents already hold, byte by byte.

The index is a family of sorted runs, each a sparse suffix array: of the
suffixes of every text only those are kept that start at an anchor. Anchors are
picked by content, so that every passage of the sought length holds one, at the
same place wherever the passage stands. Each batch of documents gets a run of
its own, is matched against all earlier runs, and runs of equal rank merge into
one of the next, so a growing corpus keeps few runs and merges each entry
seldom.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.text import U64, mix, prefix_sums, span_hashes, text_chunks
from eventide.session import run_folder
from eventide.sources.sinks import write_and_read

#: Bytes at an anchor that a suffix is sorted and looked up by.
ANCHOR = 20
#: Places of a passage relative to its anchor that are compared together.
PLACES = 16
BATCH_BYTES = 64 << 30
#: Contexts of one anchor that a task compares in memory; the passages of more are told apart by Spark.
HELD_CONTEXTS = 1 << 16


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Every passage of ``length`` bytes within one text, grouped into runs with a common anchor.

    A passage's anchor is its ``ANCHOR`` bytes with the smallest hash, the first
    of equals. For each run of neighbouring passages: hash of the anchor, hash
    of all bytes of the run, text number, first passage, number of passages, and
    the anchor's distance from the first.
    """
    n = len(data)
    if n < length:
        return (np.empty(0, U64), np.empty(0, U64), *(np.empty(0, np.int64) for _ in range(4)))
    sums = prefix_sums(data)
    at = np.arange(n - ANCHOR + 1)
    hashes = span_hashes(sums, at, at + ANCHOR)
    smallest = (hashes >> U64(31) << U64(31)) | at.astype(U64)
    size, wanted = 1, length - ANCHOR + 1
    while size < wanted:
        step = min(size, wanted - size)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        size += step
    anchor = (smallest & U64((1 << 31) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    passage = np.flatnonzero(owner[: n - length + 1] == owner[length - 1 :])
    anchor = anchor[passage]
    new = np.ones(len(passage), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(passage) != 1)
    first = np.flatnonzero(new)
    count = np.diff(np.concatenate((first, [len(passage)])))
    start, anchor = passage[first], anchor[first]
    text = owner[start]
    return hashes[anchor], span_hashes(sums, start, start + count - 1 + length), text, start - offsets[text], count, anchor - start


def _pack(start: np.ndarray, count: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    return start << 16 | count << 8 | ahead


def _run_entries(length: int):
    """Index entries of some documents; within a batch only the smallest key holds a run for others.

    The other holders are known to repeat it: their entries come out marked
    ``done`` under a key of their own, so that copies of one text never pile up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            parts = []
            for first, _, data, offsets in text_chunks(batch, "text"):
                gram, content, text, start, count, ahead = anchored_runs(data, offsets, length)
                parts.append((gram, content, keys[first + text], _pack(start, count, ahead)))
            if not parts:
                continue
            gram, content, key, place = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((key, content, gram))
            gram, content, key, place = gram[order], content[order], key[order], place[order]
            new = np.ones(len(gram), bool)
            new[1:] = (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])
            done = key > key[np.maximum.accumulate(np.where(new, np.arange(len(gram)), 0))]
            gram = np.where(done, mix(key.astype(U64) ^ mix(place.astype(U64))), gram)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (gram.view(np.int64), content.view(np.int64), key, place, done)], names=["gram", "content", "key", "place", "done"])

    return run


def _open_contexts(length: int):
    """The bytes around runs that are not settled as a whole, in parts of ``PLACES`` places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = batch.column(0).to_numpy(), batch.column(2)
            for first, last, data, offsets in text_chunks(batch, "text"):
                rows = places.slice(first, last - first)
                place = rows.flatten().to_numpy()
                text = np.repeat(np.arange(last - first), rows.value_lengths().to_numpy())
                begin, count, ahead = offsets[text] + (place >> 16), place >> 8 & 0xFF, place & 0xFF
                anchor, end = begin + ahead, begin + count - 1
                parts = []
                for block in range(-(-(length - ANCHOR + 1) // PLACES)):
                    # Passages that start PLACES * block to PLACES * (block + 1) - 1 bytes before the anchor.
                    low, high = np.maximum(begin, anchor - PLACES * (block + 1) + 1), np.minimum(end, anchor - PLACES * block)
                    use = low <= high
                    shared = anchor[use] - PLACES * block
                    parts.append((text[use], low[use], high[use], shared))
                text, low, high, shared = (np.concatenate(x) for x in zip(*parts))
                gram = span_hashes(prefix_sums(data), shared, shared + length - PLACES + 1)
                size = high - low + length
                bounds = np.concatenate(([0], np.cumsum(size)))
                index = np.repeat(low - bounds[:-1], size) + np.arange(bounds[-1])
                bytes_ = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(data[index].tobytes())])
                out = [pa.array(gram.view(np.int64)), pa.array(keys[first + text]), pa.array(low - offsets[text]), bytes_]
                yield pa.RecordBatch.from_arrays(out, names=["gram", "key", "start", "bytes"])

    return run


def _settle_contexts(length: int, most: int):
    """Passages that a smaller key holds too, among contexts sorted by what they share.

    Where more than ``most`` contexts share an anchor, all their passages come
    out with a hash in ``passage`` instead, for others to compare.
    """

    def passages(gram: np.ndarray, key: np.ndarray, start: np.ndarray, contexts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Hash, key and place of every passage."""
        sizes = np.array([len(c) for c in contexts])
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        data = np.frombuffer(b"".join(contexts), np.uint8)
        count = sizes - length + 1
        row = np.repeat(np.arange(len(sizes)), count)
        within = np.arange(len(row)) - np.repeat(np.concatenate(([0], np.cumsum(count)[:-1])), count)
        at = offsets[row] + within
        ones = np.ones(len(row), np.int64)
        return span_hashes(prefix_sums(data), at, at + length), key[row], _pack(start[row] + within, ones, ones - 1)

    def settle(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        passage, key, place = passages(*_columns(batches))
        order = np.lexsort((key, passage))
        passage, key, place = passage[order], key[order], place[order]
        new = np.ones(len(order), bool)
        new[1:] = passage[1:] != passage[:-1]
        held = key > key[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        return rows(key[held], place[held], pa.nulls(int(held.sum()), pa.int64()))

    def pass_on(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passage, key, place = passages(*_columns([batch]))
            yield rows(key, place, pa.array(passage.view(np.int64)))

    def rows(key: np.ndarray, place: np.ndarray, passage: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(place), passage], names=["key", "place", "passage"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # contexts of the last anchor, which may go on in the next batch
        large = None  # the anchor whose contexts are passed on
        for batch in batches:
            gram = batch.column(0).to_numpy()
            if large is not None and (more := int(np.searchsorted(gram, large, "right"))):
                yield from pass_on([batch.slice(0, more)])
                batch, gram = batch.slice(more), gram[more:]
            if not len(gram):
                continue
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield settle([*waiting, batch.slice(0, cut)])
                waiting = []
            elif waiting and waiting[-1].column(0)[0].as_py() != gram[0]:
                yield settle(waiting)
                waiting = []
            waiting.append(batch.slice(cut))
            if sum(map(len, waiting)) > most:
                large = gram[-1]
                yield from pass_on(waiting)
                waiting = []
        if waiting:
            yield settle(waiting)

    return run


def _settled(spark: SparkSession, contexts: DataFrame, length: int, most: int, path: str) -> DataFrame:
    """``key`` and ``place`` of the passages among ``contexts`` that a smaller key holds too."""
    sorted_contexts = contexts.repartition("gram").sortWithinPartitions("gram")
    rows = write_and_read(spark, sorted_contexts.mapInArrow(_settle_contexts(length, most), "key long, place long, passage long"), path)
    # Anchors with very many contexts: their passages are spread over all tasks by their own bytes.
    passages = rows.where("passage is not null")
    first = passages.groupBy("passage").agg(F.min("key").alias("first"))
    held = passages.join(first, "passage").where("first < key")
    return rows.where("passage is null").select("key", "place").union(held.select("key", "place"))


def _columns(batches: list[pa.RecordBatch]) -> tuple:
    table = pa.Table.from_batches(batches)
    return (*(table.column(i).to_numpy() for i in range(3)), table.column(3).to_pylist())


def _match(entries: DataFrame) -> DataFrame:
    """Settle runs as a whole: ``done`` where a smaller key holds the same run.

    Kept besides are runs whose anchor others share with different bytes around
    it: some of their passages may still be held by a smaller key.
    """
    same, anchor = Window.partitionBy("gram", "content"), Window.partitionBy("gram")
    return (
        entries.repartition("gram")
        .withColumn("first", F.min("key").over(same))
        .withColumn("mixed", F.min("content").over(anchor) != F.max("content").over(anchor))
        .select("key", "place", (F.col("done") | (F.col("first") < F.col("key"))).alias("done"), "mixed")
        .where("done or mixed")
    )


def _repeated_places(texts: DataFrame, length: int, batch_bytes: int, held_contexts: int, folder: str) -> DataFrame:
    """``key`` and ``place`` of every run of passages that a smaller key holds too."""
    spark = texts.sparkSession
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, -(-total // batch_bytes))
    cuts = texts.agg(F.percentile_approx("key", F.array(*[F.lit(n / batches) for n in range(1, batches)]))).first()[0] if batches > 1 else []
    cuts = sorted(set(cuts))
    levels: list[tuple[int, DataFrame]] = []
    found = []
    for n, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        batch = texts.where((F.lit(True) if low is None else F.col("key") > low) & (F.lit(True) if high is None else F.col("key") <= high))
        entries = batch.mapInArrow(_run_entries(length), "gram long, content long, key long, place long, done boolean")
        if high is not None:
            entries = write_and_read(spark, entries, f"{folder}/entries-{n}")
        everything = entries
        for _, level in levels:
            everything = everything.unionByName(level.withColumn("done", F.lit(False)))
        matched = write_and_read(spark, _match(everything), f"{folder}/matched-{n}")
        # Spark deletes a finished shuffle's files once its objects are collected; these are the largest.
        spark.sparkContext._jvm.System.gc()
        places = matched.where("not done").groupBy("key").agg(F.collect_list("place").alias("places"))
        contexts = texts.join(places, "key").select("key", "text", "places").mapInArrow(_open_contexts(length), "gram long, key long, start long, bytes binary")
        settled = _settled(spark, contexts, length, held_contexts, f"{folder}/settled-{n}")
        found += [matched.where("done").select("key", "place"), settled]
        if high is not None:
            rank, level = 0, entries.where("not done").select("gram", "content", "key", "place")
            while True:
                merging = [df for r, df in levels if r == rank]
                levels = [x for x in levels if x[0] != rank]
                for other in merging:
                    level = level.unionByName(other)
                first = F.min(F.struct("key", "place")).alias("first")
                level = level.groupBy("gram", "content").agg(first).select("gram", "content", "first.*")
                if not merging:
                    break
                rank += 1
            run = level.repartition("gram").sortWithinPartitions("gram")
            levels.append((rank, write_and_read(spark, run, f"{folder}/level-{n}-{rank}")))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def remove_repeats(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 50,
    batch_bytes: int = BATCH_BYTES,
    held_contexts: int = HELD_CONTEXTS,
    keep_text: bool = False,
) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also stand in a document with a smaller key.

    Texts are whole UTF-8 byte strings (null: empty); matches lie within one
    document and are judged on the input, not on what is left. Returns per
    document ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256``, and with ``keep_text`` the remaining text, in which a
    character cut in half is replaced. Rows of one key don't count as earlier
    than each other. Documents are indexed in batches of ``batch_bytes``, smaller
    keys first. A task compares at most ``held_contexts`` surroundings of one
    anchor in memory; the result doesn't depend on either.
    """
    texts = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    folder = run_folder(documents.sparkSession, "repeats")
    places = _repeated_places(texts.where("key is not null"), length, batch_bytes, held_contexts, folder)
    places = places.groupBy("key").agg(F.collect_list("place").alias("places"))
    fields = "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * keep_text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, last, data, offsets in text_chunks(batch, "text"):
                for n in range(first, last):
                    own = data[offsets[n - first] : offsets[n - first + 1]]
                    edge = np.zeros(len(own) + 1, np.int64)
                    if (place := batch.column(2)[n]).is_valid:
                        place = place.values.to_numpy()
                        np.add.at(edge, place >> 16, 1)
                        np.add.at(edge, (place >> 16) + (place >> 8 & 0xFF) - 1 + length, -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    left = own[~gone].tobytes()
                    spans = int(np.count_nonzero(np.diff(np.concatenate(([0], gone.view(np.int8)))) == 1))
                    rows.append((batch.column(0)[n].as_py(), len(own), int(gone.sum()), spans, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "replace"))[: 5 + keep_text])
            if rows:
                names = ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                types = [pa.int64()] * 4 + [pa.string()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names[: 5 + keep_text])

    return texts.join(places, "key", "left").select("key", "text", "places").mapInArrow(cut, fields).withColumnRenamed("key", key)
