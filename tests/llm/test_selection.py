from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.llm.selection import split_matches


@pytest.mark.parametrize("bits", [26, 8])
def test_split_misses_no_match(spark, bits):
    rows = spark.range(5000).select(F.when(F.col("id") > 3, F.col("id")).alias("id"), F.lit("x").alias("text"))
    keys = spark.range(0, 5000, 10).select("id")
    maybe, others = split_matches(rows, keys, "id", bits)
    assert maybe.columns == others.columns == rows.columns
    assert maybe.join(keys, "id", "left_semi").count() == 499 and others.join(keys, "id", "left_semi").count() == 0
    assert maybe.count() + others.count() == 5000
    if bits == 26:
        assert maybe.count() < 520


def test_no_keys_match_nothing(spark):
    maybe, others = split_matches(spark.range(5), spark.range(0), "id")
    assert maybe.count() == 0 and others.count() == 5
