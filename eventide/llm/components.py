"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources.sinks import write_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (long columns ``a`` and ``b``).

    In each round a node hands over to the smallest of itself and its
    neighbours, and edges are drawn anew between those that took over, until
    none is left. With node numbers in no particular order, as hashes are, the
    graph shrinks by a constant factor per round. Every round is written to the
    shared folder, so a lost executor costs one round at most. A component is
    named by one of its nodes.
    """
    spark, folder, level = edges.sparkSession, run_folder(edges.sparkSession, "components"), 0
    edges = write_and_read(spark, edges.select("a", "b").where("a != b").distinct(), f"{folder}/edges-0")
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        taken = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("by"))
        taken = write_and_read(spark, taken, f"{folder}/taken-{level}")
        if labels is None:
            labels = taken.select(F.col("a").alias("node"), F.col("by").alias("component"))
        else:
            next_step = taken.select(F.col("a").alias("component"), "by")
            labels = labels.join(next_step, "component", "left").select("node", F.coalesce("by", "component").alias("component"))
        level += 1
        edges = (
            edges.join(taken.withColumnRenamed("by", "x"), "a")
            .join(taken.select(F.col("a").alias("b"), F.col("by").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        edges = write_and_read(spark, edges, f"{folder}/edges-{level}")
        if edges.isEmpty():
            return write_and_read(spark, labels, f"{folder}/labels")
