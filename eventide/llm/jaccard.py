"""Near-duplicate documents: an exact Jaccard self-join over word shingles.

Two sets with a Jaccard similarity of ``percent`` or more differ in few
elements. The hash universe is cut into more segments than that, so a similar
pair agrees on whole segments; sets that share none are never compared.
Similarity is then checked on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from eventide.llm.components import connected_components
from eventide.llm.text import U64, list_array, map_texts, mix, shingles
from eventide.session import run_folder
from eventide.sources.sinks import write_and_read

#: A size band ends at this multiple of its start.
BAND_GROWTH = 1.5
#: Segments beyond the needed number, so that every set can leave out its emptiest.
SPARE_SEGMENTS = 1.15
#: Members of a candidate group that are compared in one task.
GROUP_BLOCK = 128
SKETCH_BITS = 1024


def size_bands(largest: int) -> np.ndarray:
    """Starts of the size bands up to the one that holds ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
    return np.array(starts)


def differences(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The most elements that similar sets of sizes ``a`` and ``b`` don't share."""
    return (100 - percent) * (a + b) // (100 + percent)


def signatures(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set, at least one of them common to any two similar but unequal sets.

    A pair is looked for in the band of its larger set; the smaller one may lie
    in a lower one, so a set enters every band that a larger partner can lie in. With D
    the most differences a set can have to a partner there, it indexes its
    D + 1 fullest segments: two similar sets agree on all but D segments, and
    the fullest of those they agree on is among the D + 1 fullest of both. In
    bands where a pair differs in one element at most, segments would be few
    and coarse; there the set and all sets with one element deleted are
    indexed, which costs as many rows as the set has elements but hardly ever
    brings strangers together.
    """
    sizes = np.diff(bounds)
    reach = 100 * sizes // percent
    starts = size_bands(int(reach.max(initial=1)) * 2)
    own = np.searchsorted(starts, sizes, "right") - 1
    out, owners = [], []
    for ahead in range(len(starts)):
        band = np.minimum(own + ahead, len(starts) - 2)
        if not (reach >= starts[band]).any():
            break
        last = starts[band + 1] - 1
        partner = np.minimum(last, reach)
        use = (sizes > 0) & (partner >= starts[band])
        most = differences(sizes, partner, percent)
        use &= most > 0
        single = use & (differences(last, last, percent) == 1)
        sets = np.flatnonzero(use & ~single)
        if len(sets):
            count = np.ceil((differences(last, last, percent)[sets] + 1) * SPARE_SEGMENTS).astype(np.int64)
            first = np.concatenate(([0], np.cumsum(count)))
            element = np.concatenate([np.arange(bounds[s], bounds[s + 1]) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes[sets])
            spread = mix(hashes[element] ^ band[sets][owner].astype(U64))
            segment = first[owner] + (spread % count[owner].astype(U64)).astype(np.int64)
            content = np.zeros(first[-1], U64)
            np.add.at(content, segment, spread)
            filled = np.bincount(segment, minlength=first[-1])
            home = np.repeat(np.arange(len(sets)), count)
            order = np.lexsort((np.arange(first[-1]) - first[home], content, -filled, home))
            chosen = order[np.arange(first[-1]) - first[home] <= most[sets][home]]
            place = (chosen - first[home[chosen]]).astype(U64)
            out.append(mix(content[chosen] + (place << U64(8)) + band[sets][home[chosen]].astype(U64) + U64(1)))
            owners.append(sets[home[chosen]])
        for s in np.flatnonzero(single):
            spread = mix(hashes[bounds[s] : bounds[s + 1]])
            whole = spread.sum(dtype=U64)
            out.append(mix(np.concatenate(([whole], whole - spread)) ^ U64(0x5BD1E995 + band[s])))
            owners.append(np.full(len(spread) + 1, s))
    if not out:
        return np.empty(0, U64), np.zeros(len(sizes) + 1, np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(out)[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1))


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set; 0 for an empty one."""
    sums = np.concatenate((np.zeros(1, U64), np.cumsum(mix(hashes + U64(0x632BE59BD9B4E019)), dtype=U64)))
    sizes = np.diff(bounds).astype(U64)
    return np.where(sizes > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes) | U64(1), U64(0))


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Parities of each set's elements in ``SKETCH_BITS`` cells: differing bits never outnumber differing elements."""
    out = np.zeros((len(sets), SKETCH_BITS), np.uint8)
    for row, elements in zip(out, sets):
        row[:] = np.bincount((elements >> U64(20)) % U64(SKETCH_BITS), minlength=SKETCH_BITS) & 1
    return np.packbits(out, axis=1).view(U64)


def similar_links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect every set of ``left`` with every similar one of ``right``, directly or through others.

    A pair already connected is skipped, so a dense group yields about one link
    per member. Parity sketches rule out most pairs that aren't similar; the
    others are compared in full.
    """
    sizes = np.array([len(s) for s in sets])
    sketch = _sketches(sets)
    root = np.arange(len(sets))
    links = []
    for i in left:
        least, most = np.minimum(sizes[i], sizes[right]), np.maximum(sizes[i], sizes[right])
        close = (100 * least >= percent * most) & (root[right] != root[i])
        close[close] = np.bitwise_count(sketch[right[close]] ^ sketch[i]).sum(axis=1) <= differences(sizes[i], sizes[right[close]], percent)
        for j in right[close]:
            if root[j] == root[i]:
                continue
            both = np.concatenate((sets[i], sets[j]))
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            if 100 * shared >= percent * (len(both) - shared):
                links.append((int(i), int(j)))
                root[root == root[j]] = root[i]
    return links


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every document.

    A document's set holds the distinct shingles of ``words`` words of its whole
    text (see ``text.shingles``). Documents link when their sets' Jaccard
    similarity is ``percent`` / 100 or more; ``component_id`` is the smallest key
    reachable by links, the document's own included. A document without words,
    or with a null text, links with nothing. Repeated rows come out repeated.

    Equal sets stand for one another from the start. Sets that share a
    signature form candidate groups, and groups are compared in blocks of
    ``GROUP_BLOCK`` members, each pair of blocks in a task of its own.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    number = {n: StructField(n, LongType()) for n in ("n_shingles", "set_id")}

    def describe(data, offsets):
        hashes, bounds = shingles(data, offsets, words)
        return np.diff(bounds), set_ids(hashes, bounds).view(np.int64)

    def sign(data, offsets):
        hashes, bounds = shingles(data, offsets, words)
        ids = set_ids(hashes, bounds)
        values, ends = signatures(hashes, bounds, percent)
        # Of equal sets in a chunk one is signed, so copies don't pile up in its buckets.
        signed = np.isin(np.arange(len(ids)), np.unique(ids, return_index=True)[1])
        size = np.diff(ends)
        return ids.view(np.int64), list_array(values[np.repeat(signed, size)].view(np.int64), np.concatenate(([0], np.cumsum(size * signed))))

    def list_elements(data, offsets):
        hashes, bounds = shingles(data, offsets, words)
        return set_ids(hashes, bounds).view(np.int64), list_array(hashes.view(np.int64), bounds)

    described = write_and_read(spark, map_texts(texts, "text", ["key"], [*number.values()], lambda: describe), f"{folder}/sets")
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("key"))
    sets = write_and_read(spark, sets, f"{folder}/distinct")

    # Hashing the texts again costs less than storing every signature.
    signed = map_texts(texts, "text", [], [number["set_id"], StructField("signatures", ArrayType(LongType()))], lambda: sign)
    signed = signed.select("set_id", F.explode("signatures").alias("signature"))
    # Members of a signature's bucket hang on its smallest set: enough to form the candidate groups.
    hub = F.expr("min(set_id) over (partition by signature)")
    grouped = connected_components(signed.withColumn("hub", hub).where("hub != set_id").select(F.col("hub").alias("a"), F.col("set_id").alias("b")))

    members = grouped.groupBy("component").agg(F.count("*").alias("members"))
    # At most 24 blocks until they hold 4,096 members each; more blocks beyond.
    blocks = F.greatest(F.least(F.ceil(F.col("members") / GROUP_BLOCK), F.lit(24)), F.ceil(F.col("members") / 4096)).cast("int")
    members = grouped.join(members.withColumn("blocks", blocks), "component").join(sets.withColumnRenamed("set_id", "node"), "node")
    wanted = texts.join(members.select("key").distinct(), "key", "left_semi")
    contents = map_texts(wanted, "text", ["key"], [number["set_id"], StructField("elements", ArrayType(LongType()))], lambda: list_elements)
    contents = contents.withColumnRenamed("set_id", "node")
    pairs = (
        members.join(contents, ["key", "node"])
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "elements")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(group, nodes, block, elements):
            _, first = np.unique(nodes, return_index=True)  # repeated rows
            block, elements = np.array(block)[first], [elements[i] for i in first]
            left = np.flatnonzero(block == group[1])
            right = np.flatnonzero(block == group[2])
            found = similar_links(elements, left, right, percent)
            nodes = np.array(nodes, np.int64)[first]
            return [(nodes[i], nodes[j]) for i, j in found]

        group, nodes, block, elements = None, [], [], []
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(5)]
            offsets = batch.column(5).offsets.to_numpy()
            values = batch.column(5).values.to_numpy().view(U64)
            out = []
            for n, (component, low, high, own, node) in enumerate(zip(*columns)):
                if (component, low, high) != group:
                    if len(nodes) > 1:
                        out += links(group, nodes, block, elements)
                    group, nodes, block, elements = (component, low, high), [], [], []
                nodes.append(node)
                block.append(own)
                elements.append(values[offsets[n] : offsets[n + 1]].copy())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b"])
        if len(nodes) > 1 and (out := links(group, nodes, block, elements)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b"])

    by = ["component", "low", "high"]
    linked = connected_components(pairs.repartition(*by).sortWithinPartitions(*by).mapInArrow(compare, "a long, b long"))
    # The smallest key over the linked sets, for every set.
    labelled = sets.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = labelled.groupBy("component").agg(F.min("key").alias("component_id"))
    named = labelled.join(smallest, "component").select("set_id", "component_id")
    out = described.select("key", "n_shingles", "set_id").join(named, "set_id", "left")
    return out.select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
