"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is assigned to its nearest centroid, and a pair of
centroids is a cell of the index. A query visits cells in order of nearness and
is compared with the vectors in them alone. How far it has to go depends on the
data, so the index measures that on a few queries before it answers the rest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.session import run_folder
from eventide.sources.sinks import write_and_read

#: Centroids of each half grow with the root of the vectors, between these numbers.
CENTROIDS = (8, 256)
VECTORS_PER_CELL = 32
TRAINING_ROWS = 20_000
#: Queries that are compared with every vector to learn how many cells the recall takes.
MEASURED_QUERIES = 256
#: Vectors and queries that meet in one task's product: at most 64 MB of scores.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024


@dataclass(frozen=True)
class Codebook:
    """Centroids of the first and second half of the vectors, and how many vectors lie in each pair's cell."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the centroid pair nearest to each vector's halves."""
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first) * len(self.second) + _nearest(vectors[:, half:], self.second)

    def visits(self, query: np.ndarray, wanted: float) -> np.ndarray:
        """Cells in order of nearness until they hold ``wanted`` vectors.

        Each half's centroids are sorted by inner product with the query's
        half. The pair with the largest sum is the first two; a heap holds the
        pairs that can come next, so only visited pairs are ever summed.
        """
        half = self.first.shape[1]
        a, b = self.first @ query[:half], self.second @ query[half:]
        i_order, j_order = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
        a, b = a[i_order].tolist(), b[j_order].tolist()
        heap, held, found, out = [(-(a[0] + b[0]), 0, 0)], {(0, 0)}, 0, []
        while heap and found < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(i_order[i]) * len(b) + int(j_order[j])
            if self.counts[cell]:
                out.append(cell)
                found += self.counts[cell]
            for p, q in ((i + 1, j), (i, j + 1)):
                if p < len(a) and q < len(b) and (p, q) not in held:
                    held.add((p, q))
                    heapq.heappush(heap, (-(a[p] + b[q]), p, q))
        return np.array(out, np.int64)


def _nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * x @ centroids.T).argmin(axis=1)


def _k_means(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    centroids = np.unique(x, axis=0)
    centroids = centroids[np.random.default_rng(0).permutation(len(centroids))[:k]].copy()
    for _ in range(rounds):
        nearest = _nearest(x, centroids)
        for c in np.unique(nearest):
            centroids[c] = x[nearest == c].mean(axis=0)
    return centroids


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best(scores: np.ndarray, ids: np.ndarray, starts: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the ``k`` best scores and their vectors, equal scores by key.

    ``ids[starts[i]:starts[i + 1]]`` are the ascending keys of vector i; ``own`` is left out.
    """
    if len(scores) > k + 1:
        # Every vector that ties with the last place stays, as its keys may be smaller. One more than k: own's vector.
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1])
    else:
        at = np.arange(len(scores))
    at = at[scores[at] > -np.inf]
    sizes = starts[at + 1] - starts[at]
    vector = np.repeat(at, sizes)
    keys = ids[np.repeat(starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    vector, keys = vector[keys != own], keys[keys != own]
    order = np.lexsort((keys, -scores[vector]))[:k]
    return keys[order], vector[order]


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", recall: float = 0.93
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, from the nearest cells of the index.

    ``queries`` is a condition that picks the query rows. Every other row is a
    candidate; a query never finds its own key. The vectors in the visited cells
    are ranked by their exact inner product in double precision, ties by the
    smaller key. Up to ``MEASURED_QUERIES`` queries, picked by hash, are first
    compared with every vector: the share of vectors that holds ``recall`` of
    their neighbours is what each query visits, and always more than ``k``
    vectors or all there are. Directions spread evenly over 64 dimensions take
    about half of the rows, clustered ones few.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` and
    ``n_scored``, the distinct vectors that the query was compared with. Vectors
    that are null, zero, hold a null or non-finite component or differ in length
    from most others take no part. A row repeated with the same key and vector
    counts once. Equal vectors are scored once and stand for their ``k + 1``
    smallest keys, all that any query can need, so copies of one vector add no
    work. Centroids are fitted on up to ``TRAINING_ROWS`` vectors picked by hash.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "nearest")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), F.coalesce(queries, F.lit(False)).alias("is_query"))
    rows = rows.where(usable(F.col("v")) & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double, n_scored long")
    dimensions = sizes["d"]
    rows = rows.where(F.size("v") == dimensions)
    order = Window.partitionBy("v").orderBy("id")
    same = rows.select("id", "v").withColumn("n", F.dense_rank().over(order)).where(F.col("n") <= k + 1)
    index = write_and_read(spark, same.groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids")), f"{folder}/index")

    total = index.count()
    centroids = int(np.clip((total / VECTORS_PER_CELL) ** 0.5, *CENTROIDS))
    sample = _matrix(index.select("v").orderBy(F.xxhash64("v")).limit(TRAINING_ROWS).toPandas()["v"])
    half = (dimensions + 1) // 2
    codebook = Codebook(_k_means(sample[:, :half], centroids), _k_means(sample[:, half:], centroids), np.empty(0))
    shared = spark.sparkContext.broadcast(codebook)
    cells = F.pandas_udf(lambda v: pd.Series(shared.value.cells(_matrix(v)).astype(np.int32)), "int")
    index = write_and_read(spark, index.withColumn("cell", cells("v")), f"{folder}/cells")
    counts = np.zeros(len(codebook.first) * len(codebook.second), np.int64)
    for r in index.groupBy("cell").count().collect():
        counts[r["cell"]] = r["count"]
    codebook = Codebook(codebook.first, codebook.second, counts)
    shared = spark.sparkContext.broadcast(codebook)
    asked = rows.where("is_query").select("id", "v").distinct()
    # One more than k: a query's own vector is no neighbour of it.
    wanted = max(_share_for(recall, asked, index, codebook, k) * total, k + 1)

    # Cells lie in blocks in the order of their numbers; one that is larger than a block has several.
    block_of = np.concatenate(([0], np.cumsum(np.maximum(counts, 1))[:-1])) // VECTOR_BLOCK
    parts = -(-counts // VECTOR_BLOCK)
    placing = spark.createDataFrame(pd.DataFrame({"cell": np.arange(len(counts), dtype=np.int32), "block": block_of, "parts": np.maximum(parts, 1)}))

    def pack_vectors(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("cell")
        ids = group["ids"].to_numpy()
        packed = {
            "v": _matrix(group["v"]),
            "cell": group["cell"].to_numpy(np.int64),
            "ids": np.concatenate(ids).astype(np.int64),
            "sizes": np.array([len(x) for x in ids], np.int64),
        }
        return pd.DataFrame({"block": group["block"].iloc[:1].to_numpy(), **{name: [x.tobytes()] for name, x in packed.items()}})

    placed = index.join(F.broadcast(placing), "cell").withColumn("part", F.pmod(F.xxhash64("v"), "parts"))
    packed = placed.groupBy("block", "part").applyInPandas(pack_vectors, "block long, v binary, cell binary, ids binary, sizes binary")

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends each query to the blocks that hold cells it visits, with a mark for each of them."""
        for batch in batches:
            for first in range(0, len(batch), QUERY_BLOCK):
                ids = batch.column(0)[first : first + QUERY_BLOCK].to_numpy()
                q = batch.column(1)[first : first + QUERY_BLOCK].flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
                visited = np.zeros((len(ids), len(counts)), bool)
                for own, x in zip(visited, q):
                    own[shared.value.visits(x, wanted)] = True
                scored = visited @ counts
                out = []
                for block in np.unique(block_of[visited.any(axis=0)]):
                    here = block_of == block
                    come = visited[:, here].any(axis=1)
                    marks = visited[come][:, here]
                    out.append((int(block), q[come].tobytes(), ids[come].tobytes(), scored[come].tobytes(), marks.tobytes(), int(np.argmax(here))))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["block", "q", "q_ids", "scored", "marks", "first_cell"])

    asked = asked.mapInArrow(route, "block long, q binary, q_ids binary, scored binary, marks binary, first_cell long")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                v, q = (np.frombuffer(row[c]).reshape(-1, dimensions) for c in ("v", "q"))
                q_ids, scored, ids, sizes, cell = (np.frombuffer(row[c], np.int64) for c in ("q_ids", "scored", "ids", "sizes", "cell"))
                marks = np.frombuffer(row["marks"], bool).reshape(len(q), -1)
                starts = np.concatenate(([0], np.cumsum(sizes)))
                edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]
                near = np.full((len(q), len(v)), -np.inf)
                for a, b in zip(edges[:-1], edges[1:]):
                    come = np.flatnonzero(marks[:, cell[a] - row["first_cell"]])
                    near[come, a:b] = q[come] @ v[a:b].T
                found = []
                for n, own in enumerate(q_ids):
                    keys, at = _best(near[n], ids, starts, own, k)
                    found.append((np.full(len(at), own), keys, near[n, at], np.full(len(at), scored[n])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "vec_id", "score", "n_scored"])

    near = packed.join(asked, "block").select("v", "cell", "ids", "sizes", "q", "q_ids", "scored", "marks", "first_cell")
    near = near.mapInArrow(score, "query_id long, vec_id long, score double, n_scored long")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "n_scored")


def _share_for(recall: float, asked: DataFrame, index: DataFrame, codebook: Codebook, k: int) -> float:
    """The share of the vectors that queries must visit to find ``recall`` of their true neighbours."""
    some = asked.orderBy(F.xxhash64("id")).limit(MEASURED_QUERIES).toPandas()
    if not len(some):
        return 0.0
    q, own = _matrix(some["v"]), some["id"].to_numpy(np.int64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column(0).flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
            ids, cell = batch.column(1), batch.column(2).to_numpy()
            starts = ids.offsets.to_numpy().astype(np.int64)
            keys = ids.flatten().to_numpy()
            near, found = q @ v.T, []
            for n, row in enumerate(near):
                best, at = _best(row, keys, starts - starts[0], own[n], k)
                found.append((np.full(len(at), n), best, row[at], cell[at]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["n", "id", "score", "cell"])

    near = index.select("v", "ids", "cell").mapInArrow(compare, "n long, id long, score double, cell int")
    best = Window.partitionBy("n").orderBy(F.desc("score"), "id")
    true = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select("n", "cell").toPandas()
    needed = []
    for n, cells in true.groupby("n")["cell"]:
        visits = codebook.visits(q[n], np.inf)
        reached = np.zeros(len(codebook.counts))
        reached[visits] = np.cumsum(codebook.counts[visits]) / codebook.counts.sum()
        needed.append(reached[cells])
    return float(np.quantile(np.concatenate(needed), recall)) if needed else 0.0
