"""The prefix trie of a corpus of conversations, and what sharing prefixes saves.

Conversations are sorted by their sequences of turns and dealt to shards of
bounded size. A shard holds its part of the trie as balanced parentheses:
matching them gives every subtree, and running totals over them give what the
subtree holds. Only the nodes on the spine between two shards appear in both;
each shard knows its neighbours' nearest conversations and leaves to the other
what that one counts, so the parts of a spine simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.text import U64, mix
from eventide.session import run_folder
from eventide.sources.sinks import write_and_read

#: Turns in a shard, about 100 bytes of a task's memory each.
SHARD_TURNS = 1 << 19

NODE = (
    "node long, parent long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, shared boolean, parent_shared boolean"
)


class Parentheses:
    """A tree as balanced parentheses: 1 opens a node, -1 closes it.

    ``low`` holds the least excess of every block of 1, 2, 4, ... positions, so
    that a search skips each block in which a node can't close.
    """

    def __init__(self, steps: np.ndarray):
        self.opens = np.flatnonzero(steps == 1)
        excess = np.cumsum(steps, dtype=np.int32)
        size = 1 << max(1, len(steps) - 1).bit_length()
        level = np.concatenate((excess, np.full(size - len(steps), -1, np.int32)))
        levels = [level]
        while len(level) > 1:
            level = level.reshape(-1, 2).min(axis=1)
            levels.append(level)
        self.low = np.concatenate(levels)
        self.base = np.concatenate(([0], np.cumsum([len(x) for x in levels])))

    def closes(self) -> np.ndarray:
        """The position that closes each node, in the order in which nodes open."""
        place, level = self.opens + 1, np.zeros(len(self.opens), np.int64)
        below = self.low[self.opens] - 1
        live = np.arange(len(self.opens))
        while len(live):
            p, k = place[live], level[live]
            inside = self.low[self.base[k] + (p >> k)] <= below[live]
            after = (p >> k) + 1
            place[live] = np.where(inside, p, after << k)
            level[live] = np.where(inside, k - 1, k + (after % 2 == 0))
            live = live[~(inside & (k == 0))]
        return place


def common_prefixes(turns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many first turns each sequence shares with the one before it; 0 for the first."""
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    depth = np.arange(len(turns)) - bounds[owner]
    earlier = np.maximum(owner - 1, 0)
    other = np.minimum(bounds[earlier] + depth, len(turns) - 1)
    same = (owner > 0) & (depth < size[earlier]) & (turns == turns[other])
    out = size.copy()
    np.minimum.at(out, owner[~same], depth[~same])
    return out


def prefix_keys(turns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A key for the sequence up to and including each turn; 0 is the root's."""
    size = np.diff(bounds)
    depth = np.arange(len(turns)) - np.repeat(bounds[:-1], size)
    sums = np.concatenate((np.zeros(1, U64), np.cumsum(mix(turns ^ mix(depth.astype(U64) + U64(1))), dtype=U64)))
    return mix(sums[1:] - np.repeat(sums[bounds[:-1]], size) + depth.astype(U64))


def shard_nodes(turns: np.ndarray, bounds: np.ndarray, tokens: np.ndarray, ids: np.ndarray, before: int, after: int) -> list[np.ndarray]:
    """The columns of ``NODE`` for the trie of some conversations in sorted order.

    ``before`` and ``after`` say how many turns the first one shares with the
    conversation before it, and the last with the one after; -1 if there is none.
    """
    size, n = np.diff(bounds), len(ids)
    shared = common_prefixes(turns, bounds)
    closed = np.concatenate(([0], size[:-1] - shared[1:]))
    runs = np.concatenate(([1], np.column_stack((closed, size - shared)).ravel(), [size[-1] + 1]))
    signs = np.concatenate(([1], np.tile([-1, 1], n), [-1]))
    tree = Parentheses(np.repeat(signs, runs))
    opens, closes = tree.opens, tree.closes()

    depth_of = np.arange(len(turns)) - np.repeat(bounds[:-1], size)
    made = np.flatnonzero(depth_of >= np.repeat(shared, size))
    depth = np.concatenate(([0], depth_of[made] + 1))
    tokens = np.concatenate(([0], tokens[made]))
    key = np.concatenate((np.zeros(1, U64), prefix_keys(turns, bounds)[made])).view(np.int64)

    # Conversation i ends before position ends[i]; a node's members are a run of them.
    ends = 1 + np.cumsum(closed + size - shared)
    low, high = np.searchsorted(ends, opens, "right"), np.searchsorted(ends, closes, "right")
    conv = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.column_stack((low, high)).ravel())[::2]
    count = high - low

    with_before, with_after = (low == 0) & (depth <= before), (high == n) & (depth <= after)
    number, behind = np.arange(len(opens)), np.searchsorted(opens, closes)

    def subtree(values):
        total = np.concatenate(([0], np.cumsum(values)))
        return total[behind] - total[number]

    leaf = closes == opens + 1
    leaf[-1] &= after < size[-1]  # else the next shard counts it or has its children
    saved = count * tokens - np.where(with_before, 0, tokens)

    order = np.argsort(depth, kind="stable")
    span = len(opens) + 1
    places = depth[order] * span + number[order]
    own = np.concatenate(([0], np.cumsum(~with_before[order])))
    children = own[np.searchsorted(places, (depth + 1) * span + behind)] - own[np.searchsorted(places, (depth + 1) * span + number)]
    parent = order[np.maximum(np.searchsorted(places, (depth - 1) * span + number) - 1, 0)]
    both = with_before | with_after
    return [key, key[parent], conv, depth, conv[parent], count, children, subtree(leaf), subtree(saved), both, both[parent]]


def _shard_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One trie per shard from rows ``shard, side, turns, tokens, conv_id`` in this order.

    Rows of ``side`` -1 and 1 are the neighbours' nearest conversations.
    """

    def build(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        side = rows["side"].to_numpy()
        lists = rows["turns"].combine_chunks()
        turns, sizes = lists.flatten().to_numpy().view(U64), np.diff(lists.offsets.to_numpy())
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        shared = common_prefixes(turns, bounds)
        first, last = np.searchsorted(side, 0), np.searchsorted(side, 1)
        tokens = rows["tokens"].combine_chunks().flatten().to_numpy()
        columns = shard_nodes(
            turns[bounds[first] : bounds[last]],
            bounds[first : last + 1] - bounds[first],
            tokens,
            rows["conv_id"].to_numpy()[first:last].astype(np.int64),
            int(shared[first]) if first else -1,
            int(shared[last]) if last < len(side) else -1,
        )
        root = np.arange(len(columns[0])) == 0
        arrays = [pa.array(c, mask=root if i in (1, 4) else None) for i, c in enumerate(columns)]
        return pa.RecordBatch.from_arrays(arrays, names=[f.split()[0] for f in NODE.split(", ")])

    held, shard = [], None
    for batch in batches:
        shards = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1), len(shards)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b == a:
                continue
            if held and shards[a] != shard:
                yield build(pa.Table.from_batches(held))
                held = []
            shard = shards[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield build(pa.Table.from_batches(held))


def _end_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, conv_id``: where each conversation of ``turns, conv_id`` ends."""
    for batch in batches:
        lists = batch.column(0)
        turns, sizes = lists.flatten().to_numpy().view(U64), np.diff(lists.offsets.to_numpy())
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        keys = np.concatenate((prefix_keys(turns, bounds), np.zeros(1, U64)))
        node = np.where(sizes > 0, keys[bounds[1:] - 1], U64(0)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(node), batch.column(1)], names=["node", "conv_id"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, ends_sha256`` of rows sorted by ``node, conv_id``, a batch in memory at a time."""
    node, digest = None, None
    for batch in batches:
        nodes, ids = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        cuts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1), len(nodes)]
        done = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b == a:
                continue
            text = ",".join(map(str, ids[a:b])).encode()
            if digest is not None and nodes[a] == node:
                digest.update(b"," + text)
                continue
            if digest is not None:
                done.append((node, digest.hexdigest()))
            node, digest = nodes[a], hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["node", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the prefix trie of conversations, with what each subtree holds.

    ``turns`` has the columns ``conv_id, turn, role, text``. A conversation is
    the sequence of its (role, text) by ``turn``, nulls first; a null role or
    text counts as empty, and rows without ``conv_id`` are left out. Rows of one
    ``turn`` follow in a fixed order. ``conversations`` may name further ids
    whose conversations have no turns. A node stands for each distinct sequence
    of first turns; its members are the conversations that start with it. No
    conversations give no nodes.

    Columns: ``conv_id``, the smallest member, which with ``depth`` names the
    node; ``parent_conv_id``; ``n_convs``, the members; ``n_children``;
    ``n_leaves``, the childless nodes of the subtree; ``saved_tokens``, the words
    of the subtree's turns that needn't be stored or computed again, as every
    node's last turn is needed once and not once per member; ``ends_sha256``, a
    digest of the ids of the members that end here, ascending and joined by
    commas. A sequence of one text's digest can't be split, so the ids of equal
    conversations pass one task, though never all at once.
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "conversation-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    entry = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        "turn",
        F.xxhash64(role, text).alias("print"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
    ).alias("entry")
    entries = turns.select(F.col("conv_id").cast("long").alias("conv_id"), entry)
    if conversations is not None:
        none = F.lit(None).cast(entries.schema["entry"].dataType).alias("entry")
        entries = entries.union(conversations.select(F.col("conv_id").cast("long"), none))
    grouped = entries.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    grouped = grouped.select("conv_id", F.col("entries.print").alias("turns"), F.col("entries.tokens").alias("tokens"))
    grouped = write_and_read(spark, grouped, f"{folder}/sequences")

    total = grouped.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = int(total // shard_turns + 1)
    dealt = grouped.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id())
    dealt = write_and_read(spark, dealt, f"{folder}/shards")
    edges = dealt.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    by_shard = Window.orderBy("shard")  # a row per shard
    edges = edges.select("shard", F.lag("last").over(by_shard).alias("before"), F.lead("first").over(by_shard).alias("after"))
    no_tokens = F.array().cast("array<long>")
    sides = [edges.where(f"{c} is not null").select("shard", F.lit(s).alias("side"), c, no_tokens, F.lit(0)) for c, s in (("before", -1), ("after", 1))]
    rows = dealt.select("shard", F.lit(0).alias("side"), "turns", "tokens", "conv_id").union(sides[0]).union(sides[1])
    rows = rows.repartition(shards, "shard").sortWithinPartitions("shard", "side", "turns", "conv_id")
    parts = write_and_read(spark, rows.mapInArrow(_shard_tries, NODE), f"{folder}/parts")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = parts.where("shared").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    spines = write_and_read(spark, spines, f"{folder}/spines")
    columns = ["node", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    inner = parts.where("not shared and not parent_shared").select(*columns, "parent_conv_id")
    beside = parts.where("not shared and parent_shared").select(*columns, "parent").union(spines.select(*columns, "parent"))
    names = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = inner.union(beside.join(names, "parent", "left").select(*columns, "parent_conv_id"))

    ends = dealt.select("turns", "conv_id").mapInArrow(_end_nodes, "node long, conv_id long")
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digests, "node long, ends_sha256 string")
    return nodes.join(ends, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
