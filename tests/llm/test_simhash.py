"""SimHash groups against a comparison of every pair. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventide.llm import simhash
from eventide.llm.simhash import close_links, fingerprint, simhash_groups, tile_steps


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(80)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 9, 60, 300]))) for _ in range(60)]
    for text in texts[:40]:
        words = text.split()
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\n"]).join(words).title())
    return [*texts, None, "", " \t\n", "One", "ONE", "a b c", "x" * 3000, "ab " * 3000, None]


@pytest.mark.parametrize(("radius", "few"), [(2, 1 << 26), (2, 0), (6, 1 << 26)])
def test_groups_equal_brute_force(spark, monkeypatch, radius, few):
    monkeypatch.setattr(simhash, "FEW", few)
    monkeypatch.setattr(simhash, "TILE", 3)
    texts = made_texts()
    prints = [plain_fingerprint(t) for t in texts]
    want = {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups(prints, radius)))}
    rows = [(i, t, "kept out") for i, t in enumerate(texts)]
    got = simhash_groups(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, component_id string"), radius=radius).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want
    assert len({g for _, g in want.values()}) < len(texts) - 5


def test_no_documents_and_no_keys(spark):
    schema = "doc_id long, text string"
    assert simhash_groups(spark.createDataFrame([], schema)).collect() == []
    got = simhash_groups(spark.createDataFrame([(None, "a b c d"), (None, None), (4, "")], schema)).collect()
    assert sorted((r.component_id is None, r.component_id) for r in got if r.component_id is not None) == [(False, 4), (False, 4)]
    assert len(got) == 3


def test_long_texts_are_read_in_runs():
    text = " ".join(random.Random(1).choices(["Alpha", "beta", "gamma", "\n"], k=900))
    assert {fingerprint(text.encode(), limit=n) for n in (1, 7, 100, 1 << 20)} == {plain_fingerprint(text)}


def test_every_pair_within_the_radius_lies_in_neighbouring_tiles():
    rng = random.Random(2)
    for parts in (4, 8):
        width, steps = 64 // parts, set(tile_steps(parts, 2))

        def tile(x):
            return sum((x >> width * p & (1 << width) - 1).bit_count() << 8 * p for p in range(parts))

        for _ in range(500):
            a = rng.getrandbits(64)
            b = a ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
            assert abs(tile(a) - tile(b)) in steps


def test_links_connect_dense_groups_with_a_row_per_fingerprint():
    near = np.array([1 << i for i in range(60)] + [(1 << 64) - 1], np.uint64)
    a, b = close_links(near, near, 2)
    assert len(a) == 59 and set(b.tolist()) == {1}


def test_a_query_finds_planted_copies(spark):
    texts = [" ".join(random.Random(i).choices("abcdefgh", k=400)) for i in range(5)]
    rows = [(i, texts[i % 5]) for i in range(50)]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where(F.col("component_id") == F.col("doc_id") % 5).count() == 50
