"""Per-group ranking, top-N and leaderboard rendering.

Ties are broken by page in code-point order (Spark compares strings by their
UTF-8 bytes, which orders code points), so every rank is distinct and
deterministic. ``row_number() <= n`` lets Spark insert a ``WindowGroupLimit``
before and after the shuffle, so no task ever sorts a whole group when only
the first ``n`` rows are wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.text import newline_list


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    count_col: str = "views",
    item_col: str = "page",
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank_col``: count descending, then item ascending."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc(), F.col(item_col).asc())
    return df.withColumn(rank_col, F.row_number().over(w))


def top_n(
    df: DataFrame,
    group_cols: list[str],
    n: int,
    count_col: str = "views",
    item_col: str = "page",
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` ranked rows of each group; ties never lengthen a group."""
    return rank_within(df, group_cols, count_col, item_col, rank_col).where(F.col(rank_col) <= n)


def render_ranked(
    ranked: DataFrame,
    group_cols: list[str],
    item_col: str = "page",
    rank_col: str = "rank",
    out_col: str = "pages",
) -> DataFrame:
    """One row per group: items in rank order, each followed by a newline.

    ``ranked`` is already hash-partitioned by the group (the ranking window
    put it there), so this aggregate adds no shuffle.
    """
    ordered = F.sort_array(F.collect_list(F.struct(F.col(rank_col), F.col(item_col))))
    return ranked.groupBy(*group_cols).agg(
        newline_list(F.transform(ordered, lambda e: e[item_col])).alias(out_col)
    )


def collect_ordered(
    df: DataFrame,
    group_cols: list[str],
    count_col: str = "views",
    item_col: str = "page",
    out_col: str = "stats",
) -> DataFrame:
    """Every item of a group with its count in one array, count desc then item asc."""
    entries = F.sort_array(F.collect_list(F.struct((-F.col(count_col)).alias("k"), F.col(item_col), F.col(count_col))))
    return df.groupBy(*group_cols).agg(
        F.transform(entries, lambda e: F.struct(e[item_col].alias(item_col), e[count_col].alias(count_col))).alias(
            out_col
        )
    )


def rank_by_sort(
    spark,
    df: DataFrame,
    group_cols: list[str],
    landing: str,
    count_col: str = "views",
    item_col: str = "page",
    rank_col: str = "rank",
) -> DataFrame:
    """Like :func:`rank_within`, for groups too large to sort in one task.

    A global sort range-partitions the rows on ``(group, -count, item)`` with
    sampled bounds, so one huge group is spread over many tasks. Each row
    keeps the id Spark gives it in sorted order (sort partition in the high
    bits, position in the low bits); the sorted rows are landed at
    ``landing`` so the ids stay fixed. A row's rank is the number of rows of
    its group in earlier sort partitions plus its position in its own, which
    needs only a small per-(group, partition) table.
    """
    ordered = df.orderBy(*[F.col(c) for c in group_cols], F.col(count_col).desc(), F.col(item_col).asc())
    ordered.withColumn("_sort_id", F.monotonically_increasing_id()).write.parquet(landing)
    landed = spark.read.parquet(landing).withColumn("_sort_part", F.shiftright("_sort_id", 33))
    parts = landed.groupBy(*group_cols, "_sort_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_sort_id").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_sort_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *group_cols, "_sort_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    return (
        landed.join(offsets, [*group_cols, "_sort_part"])
        .withColumn(rank_col, (F.col("_before") + F.col("_sort_id") - F.col("_first") + 1).cast("int"))
        .drop("_sort_id", "_sort_part", "_first", "_before")
    )
