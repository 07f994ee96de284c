"""The corpus pipeline keeps clean documents and drops what each stage is for."""

from __future__ import annotations

import corpus_pipeline
from table_checks import data_dir


def test_pipeline_stages(spark):
    base = data_dir("odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == columns, name
        docs = docs.cache()
        if name != "source mixing":
            assert 0.7 * before <= docs.count() <= before, name
            before = docs.count()
    assert docs.select("doc_id").distinct().count() == before
    last = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert set(columns) < set(last.columns) and last.count() == docs.count()


def test_texts_that_share_an_id_or_have_none_are_kept(spark):
    # Made-up documents: two texts under id 7, two without an id, and a copy of one of them.
    letters = "abcdefghijklmnopqrstuvwxyz"
    first, second, third, fourth = (" ".join(c + k for c in letters) for k in "wxyz")
    rows = [(7, first), (7, second), (7, second), (None, third), (None, fourth), (3, first), (9, None), (10, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {(3, first), (7, second), (None, third), (None, fourth), (9, None), (10, None)}
    assert kept.count() == 6
