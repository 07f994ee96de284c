"""Finding the rows that match a set of keys without shuffling all the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: at most a million rows of 64 bits are broadcast, whatever the number of keys.
FILTER_BITS = 26


def split_matches(rows: DataFrame, keys: DataFrame, column: str, bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have their ``column`` in ``keys``, and those that surely don't.

    Every matching row is in the first part, with few others as long as there
    are fewer keys than ``bits`` allow; an exact join of that part alone does
    the rest. The second part stays where it is.
    """

    def place(c: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(c)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63).cast("int"))
        return F.shiftrightunsigned(hashed, 64 - bits + 6), bit

    word, bit = place(F.col(column))
    filled = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.withColumn("_word", word).withColumn("_bit", bit).join(F.broadcast(filled), "_word", "left")
    hit = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return marked.where(hit).select(*rows.columns), marked.where(~hit).select(*rows.columns)
