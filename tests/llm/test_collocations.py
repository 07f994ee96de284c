"""Mined phrases against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from eventide.llm import collocations
from eventide.llm.collocations import mine_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string"


def plain_phrases(rows: list[tuple], least: int, longest: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        n = sum(c for p, c in seen.items() if len(p) == 1)
        frequent = {p: c for p, c in seen.items() if c >= least and len(p) > 1}
        held = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and seen[p[i:j]] == c}
        ranked = []
        for p, a in frequent.items():
            if p not in held:
                score, _, l, r = min((1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def made_rows() -> list[tuple]:
    rng = random.Random(4)
    vocabulary = ["a", "B", "été", "New", "york", "city", "the", "of", "x-y", " "]
    stock = ["New York city", "the state of the art", "ein, zwei", "a B a B a B", "x-y\tthe of"]
    ends = [" ", " ", " ", "  ", "\t", ". ", "\n", ","]
    rows = []
    for i in range(150):
        parts = [rng.choice(stock if rng.random() < 0.3 else vocabulary) + rng.choice(ends) for _ in range(rng.choice([1, 5, 40]))]
        rows.append((i, "".join(parts), rng.choice(["en", "en", "de", None, "und"]), "kept out"))
    return [*rows, rows[0], (7, None, "en", None), (8, "", None, None), (9, " .,\n", "fr", None), (10, "the of " * 3000, "en", None)]


@pytest.mark.parametrize("bits", [25, 7])
def test_phrases_equal_plain_counts(spark, monkeypatch, bits):
    monkeypatch.setattr(collocations.FrequentKeys.__init__, "__defaults__", (bits,))  # a crowded filter changes nothing
    monkeypatch.setattr(collocations, "SLICE", 50)
    monkeypatch.setattr(collocations, "HELD_ROWS", 40)
    rows = made_rows()
    for least, longest, top in [(12, 5, 2000), (3, 3, 7)]:
        got = mine_phrases(spark.createDataFrame(rows, SCHEMA), least, longest, top).collect()
        want = plain_phrases(rows, least, longest, top)
        assert sorted(map(tuple, got)) == want and len(want) > 10


def test_no_texts_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mine_phrases(spark.createDataFrame([(1, None, None, None)], SCHEMA)).collect() == []


def test_workers_get_few_bytes_at_a_time(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    sizes = spark.sparkContext.accumulator(0)

    def watched(relation):
        def run(batches):
            for batch in batches:
                seen.add(1)
                sizes.add(batch.nbytes)
                yield from relation([batch])

        return run

    monkeypatch.setattr(collocations, "longer_relation", lambda frequent, make=collocations.longer_relation: watched(make(frequent)))
    rows = [(i, "the of " * 4000, "en", None) for i in range(200)]  # 64,000 bytes of keys each
    assert mine_phrases(spark.createDataFrame(rows, SCHEMA).coalesce(1), longest=3).count() > 0
    assert sizes.value > 200 * 64_000 and sizes.value / seen.value < 1 << 20


def test_pairs_are_named_once_however_many_files_have_them(spark, monkeypatch):
    made = {}
    plain = DataFrame.mapInArrow

    def watched(self, run, schema, *rest):
        if "first long" not in schema:
            return plain(self, run, schema, *rest)
        rows = made[files]

        def counted(batches):
            for batch in run(batches):
                rows.add(len(batch))
                yield batch

        return plain(self, counted, schema, *rest)

    monkeypatch.setattr(DataFrame, "mapInArrow", watched)
    texts = spark.createDataFrame([(i, "a b c d e f g h i j", "en", None) for i in range(800)], SCHEMA)
    for files in (1, 8):
        made[files] = spark.sparkContext.accumulator(0)
        assert mine_phrases(texts.repartition(files), longest=2).count() == 9
    assert made[8].value == made[1].value


def test_sums_leave_as_fast_as_parts_come(monkeypatch):
    monkeypatch.setattr(collocations, "HELD_ROWS", 1000)
    read = []

    def parts():
        for k in range(100):
            read.append(100)
            yield pa.table({"key": [*range(90 * k, 90 * k + 100)], "n": [1] * 100})

    left, total = Counter(), Counter()
    for batch in collocations.summed(parts()):
        left[len(read)] += len(batch)
        for key, n in zip(*batch.to_pydict().values()):
            total[key] += n
    assert total == Counter(key for k in range(100) for key in range(90 * k, 90 * k + 100))
    assert max(n for k, n in left.items() if k < 100) <= 100
