"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests, odd ones included: null, empty, very long,
repeated rows, extra columns named like results.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import data_dir

from eventide.llm import html, queries
from eventide.llm.decontaminate import find_leaks
from eventide.llm.jaccard import near_duplicates, signatures
from eventide.llm.language import fit_languages, identify_languages
from eventide.llm.mixing import byte_tokens, mix_sources
from eventide.llm.nearest import nearest_neighbours
from eventide.llm.repeats import anchored_runs, remove_repeats
from eventide.llm.sharding import assign_shards
from eventide.llm.text import U64
from eventide.llm.tokens import TokenCounter, count_tokens
from eventide.llm.urls import Rule, apply_rules, example_sites, filter_urls, fit_url_filter

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def made_texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Random prose with copies, edited copies, shared passages and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(150)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 5, 12, 40, 120]))) for _ in range(n)]
    passage = " ".join(rng.choices(vocabulary, k=25))
    for i in range(n // 3):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words) + rng.choice(["", "", f" {passage}", f"\n{passage} end"]))
    return [*texts, None, "", "  \t\n", "One", "ONE", "x" * 3000, "ab " * 2000, None]


def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], DOCUMENT)  # the first row comes twice


def shingle_set(text: str | None, size: int) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    texts = made_texts()
    sets = [shingle_set(t, size) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = near_duplicates(documents(spark, texts), size, percent).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_sets_two_size_bands_apart_share_a_signature():
    rng = np.random.default_rng(3)
    for _ in range(50):
        large = np.sort(rng.integers(0, 1 << 63, 20).astype(U64))
        small = np.sort(large[rng.permutation(20)[:12]])
        values, bounds = signatures(np.concatenate((large, small)), np.array([0, 20, 32]), 60)
        assert np.intersect1d(values[: bounds[1]], values[bounds[1] :]).size


@pytest.mark.parametrize(("batch_bytes", "held_contexts"), [(1 << 30, 1 << 16), (6_000, 1 << 16), (1 << 30, 0), (6_000, 2)])
def test_removed_repeats_equal_brute_force(spark, batch_bytes, held_contexts):
    texts = made_texts(2)
    raw = [(t or "").encode() for t in texts]
    first: dict[bytes, int] = {}
    want = {}
    for i, data in enumerate(raw):
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                gone[p : p + 50] = True
        spans = len([1 for k, _ in itertools.groupby(gone) if k])
        left = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())
    got = remove_repeats(documents(spark, texts), batch_bytes=batch_bytes, held_contexts=held_contexts).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert len(got) == len(texts) + 1


def test_different_passages_with_nearly_equal_hashes_are_kept(spark):
    # Random letters made up for the test: one anchor, and content hashes that agree in their upper 32 bits.
    texts = ["cojufwvkhyltkyrdvqrcimuwdzidrefxopspunjjvqbvtxpeyw", "qmlwryvvhzgiqzgxyeusavliuzaorrfxopspunjjvqbvtxpeyw"]
    anchor, content, *_ = anchored_runs(np.frombuffer("".join(texts).encode(), np.uint8), np.array([0, 50, 100]), 50)
    assert anchor[0] == anchor[1] and content[0] >> U64(32) == content[1] >> U64(32) and content[0] != content[1]
    assert {r.doc_id: r.n_removed for r in remove_repeats(documents(spark, texts)).collect()} == {0: 0, 1: 0}


def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    whole, rng = Tokenizer.from_str(vocabulary()), random.Random(3)
    pieces = ["a", "b", " ", "  ", "\n", "é", "'s", "9", "²", "!!", " and", "<|endoftext|>", "<|endof", "text|>", "日本", "😀"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([3, 60, 2500]))) for _ in range(200)] + ["a" * 30_000, " " * 9_000, "ab " * 9_000]
    counter = TokenCounter(vocabulary(), chunk_chars=400, overlap_chars=8)
    wanted = [len(whole.encode(t, add_special_tokens=False).ids) for t in texts]
    assert [counter.count(t) for t in texts] == wanted
    got = count_tokens(spark.createDataFrame([(i, t, 5) for i, t in enumerate([*texts, None])], "doc_id long, text string, n_tokens int"), vocabulary())
    assert got.columns == ["doc_id", "text", "n_bytes", "n_tokens"]
    assert {r.doc_id: r.n_tokens for r in got.collect()} == dict(enumerate([*wanted, 0]))


@pytest.mark.parametrize("letters", ["日本語の文章です。、", "अनुमति", "QUJD0123+/xyz", "it's'll'9"])
def test_long_texts_without_spaces_are_counted_in_parts(letters, monkeypatch):
    from tokenizers import Tokenizer

    text = "".join(random.Random(4).choices(letters, k=200_000))
    wanted = len(Tokenizer.from_str(vocabulary()).encode(text, add_special_tokens=False).ids)
    counter, sizes = TokenCounter(vocabulary()), []
    encode = counter.encode
    monkeypatch.setattr(counter, "encode", lambda part: sizes.append(len(part)) or encode(part))
    assert counter.count(text) == wanted
    assert max(sizes) <= counter.chunk + counter.overlap


def test_languages_of_held_out_documents(spark):
    judged = queries.document_languages(spark, data_dir("sf0.01")).where("held_out")
    truth = queries.table(spark, data_dir("sf0.01"), "documents").select("doc_id", "lang")
    right = judged.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[0] >= 0.99 and right[1] > 200


def test_languages_of_odd_texts(spark):
    rows = documents(spark, [None, "", "12 !?", "hello there", "où êtes vous"]).withColumn("score", F.lit(1))
    labelled = spark.createDataFrame([("the hat there", "en"), ("vous êtes où", "fr"), (None, "fr"), ("x", None)], "text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(rows, fit_languages(labelled)).collect()}
    assert got == {0: "und", 1: "und", 2: "und", 3: "en", 4: "fr"}
    assert {r.lang_pred for r in identify_languages(rows, fit_languages(labelled.limit(0))).collect()} == {"und"}


def test_other_languages_and_junk_fit_badly(spark):
    # Norwegian, Polish and letters typed at random, made up for the test.
    texts = [
        "Det regnet hele dagen i dalen, og elven steg. Om kvelden var det stille, og folk gikk hjem.",
        "Przez cały dzień padał deszcz w dolinie, a rzeka wezbrała. Wieczorem było cicho.",
        "asdf jkl qwer zxcv uiop hjkl fdsa rewq vcxz poiu lkjh mnbv qazwsx edcrfv tgbyhn ujmik",
    ]
    known = queries.table(spark, data_dir("sf0.01"), "documents")
    model = fit_languages(known.where(~queries.is_held_out()))
    got = [(r.doc_id, r.score, round(r.fit, 2)) for r in identify_languages(documents(spark, texts), model).collect()]
    assert all(score > 0.9 and fit < -4 for _, score, fit in got), got
    own = identify_languages(known.where(queries.is_held_out()), model)
    assert own.where("lang_pred != 'und' and fit < -4").count() == 0


def test_main_text_leaves_out_everything_else(spark):
    page = """<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class="cookie-notice">Accept</div>
      <article><h1>Caf&eacute; &amp; tea</h1><p>One <b>two</b>
      three<p>Four<script>var x = "</p>";</script><div id="comments"><p>First!</p></div></article><footer>End</footer></body>"""
    assert html.main_text(page, set()) == "Café & tea\nOne two three\nFour"
    site = [f"<body><p>Welcome to our site</p><div><p>Story {i} begins</p><p>and ends {i * i}</p></div><p>Call us</p></body>" for i in range(8)]
    pages = spark.createDataFrame([(i, "http://a.test/x", s) for i, s in enumerate(site)] + [(8, None, None), (9, "b", ""), (10, "http://b.test", "plain <")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html.extract_text(pages).collect()}
    assert got[3] == ("Story 3 begins\nand ends 9", 25)
    assert got[8] == got[9] == ("", 0) and got[10] == ("plain <", 7)


def test_url_rules_and_classifier(spark):
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/")]
    urls = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://net#a": ("net", "", None), "http://badnet/": ("badnet", "/", None), "no scheme": ("", "", None), None: ("", "", None),
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: (r.host, r.path, r.rule) for r in apply_rules(table, rules).collect()} == urls
    new = [("https://mega-casino.test/spin", "block"), ("https://bets-today.test/x", "block"), ("https://www.morning-news.test/en/story", "allow"), ("https://library-blog.test/books", "allow")]
    judged = filter_urls(spark.createDataFrame(new, "url string, wanted string"), rules, fit_url_filter(example_sites(spark)))
    assert all(r.wanted == r.verdict for r in judged.collect())


def test_nearest_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16)).astype(np.float32)
    x[100:160] = x[100]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (5, x[5].tolist())]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    found: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 600, 20)) and all(len(v) == 20 for v in found.values())
    exact = x.astype(np.float64) @ x.T.astype(np.float64)
    hits = sum(len(set(v) & {i for i in np.argsort(-exact[q], kind="stable")[:21] if i != q}) for q, v in found.items())
    assert hits >= 0.9 * 20 * len(found)
    assert found[100] == list(range(101, 121))


def test_different_vectors_of_equal_score_rank_by_key(spark):
    # The first component decides every score; the others differ.
    x = np.column_stack((np.ones(400), np.arange(400) % 20, np.arange(400) // 20))
    rows = [(int(i), v.tolist()) for i, v in zip(np.random.default_rng(8).permutation(400), x)] + [(1000, [1.0, 0.0, 0.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1000, recall=1.0)
    assert [r.vec_id for r in got.orderBy("rank").collect()] == list(range(20))


def test_clustered_vectors_are_found_in_few_cells(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)] * 5 + rng.normal(size=(4000, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, F.col("vec_id") % 20 == 0).toPandas()
    exact = np.argsort(-(x[::20] @ x.T), axis=1, kind="stable")
    hits = sum(len(set(g["vec_id"]) & {i for i in exact[q // 20][:21] if i != q}) for q, g in got.groupby("query_id"))
    assert hits >= 0.9 * 20 * 200 and got["n_scored"].mean() < 0.5 * 4000


@pytest.mark.parametrize("n", [10, 30])
def test_small_tables_give_every_neighbour_asked_for(spark, n):
    x = np.random.default_rng(6).normal(size=(n, 8))
    got = nearest_neighbours(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), F.lit(True)).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in range(n)}
    assert all(len(set(v)) == len(v) == min(20, n - 1) for v in found.values())


def test_shards_fit_their_limit(spark):
    rows = [(i % 7, i, 10 + i % 50) for i in range(3000)] + [(1, -1, 5_000), (2, -2, None)]
    frame = spark.createDataFrame(rows, "k long, v long, size long").withColumn("shard", F.lit("old"))
    got = assign_shards(frame, "k", "size", 2_000)
    assert got.columns == ["k", "v", "size", "shard"] and got.count() == len(rows)
    sizes = got.groupBy("shard").agg(F.sum("size").alias("total"), F.count("*").alias("n")).collect()
    assert all(r.total <= 2_000 or r.n == 1 for r in sizes)
    names = sorted(r.shard for r in sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # leaves of one directory
    assert assign_shards(frame.limit(0), "k", "size", 10).count() == 0
    equal = spark.createDataFrame([(1, 100)] * 50, "k long, size long")
    assert all(r[1] <= 1_000 for r in assign_shards(equal, "k", "size", 1_000).groupBy("shard").sum("size").collect())


def test_mix_reaches_target_weights(spark):
    rows = [(i, "w " * 50, None if i % 10 == 0 else "big" if i % 10 < 8 else "small") for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("block", F.lit("x"))
    mixed = mix_sources(frame, byte_tokens(F.col("text")), max_repetition=2.0)
    assert mixed.columns == ["doc_id", "text", "source", "epoch", "block"]
    uses = {r.source: (r.n, r.d) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert uses["big"] == (2800, 2800) and uses[None][1] == 400 and uses["small"][1] == 800
    assert 780 <= uses[None][0] <= 800 and 800 < uses["small"][0] < 1600
    thinned = mix_sources(frame, byte_tokens(F.col("text")), budget=50_000).agg(F.sum(byte_tokens(F.col("text")))).first()[0]
    assert 45_000 <= thinned <= 50_000
    # A tiny source can't reach the entropy within the allowed repetitions: those come first.
    tiny = frame.where("source = 'big'").union(frame.where("source is null").limit(1))
    flat = mix_sources(tiny, byte_tokens(F.col("text")), max_repetition=4.0, target_entropy=0.69)
    assert flat.groupBy("source").agg(F.max("epoch").alias("last")).agg(F.max("last")).first()[0] <= 3
    assert mix_sources(frame.limit(0), byte_tokens(F.col("text"))).count() == 0


def test_leaks_with_other_values_are_found(spark):
    item = "If Tom has 12 apples and gives 5 apples to Mary, how many apples are left for Tom?"
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    texts = [
        f"so it goes {item} and on",
        "If Anna has 30 apples and gives 11 apples to Peter, how many apples are left for Anna?",
        "If Anna has 30 apples and gives 11 apples to Peter, how many apples are left for Peter?",
        "If Tom has some pears", "", None, item.lower().replace("tom", "he"),
    ]
    got = find_leaks(documents(spark, texts), items).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in got} == {0: [7], 1: [7], 2: [], 3: [], 4: [], 5: [], 6: [7]}
    assert all(not r.leaks for r in find_leaks(documents(spark, texts), items.limit(0)).collect())
    assert find_leaks(documents(spark, texts).limit(0), items).count() == 0


def test_typographic_signs_dont_hide_a_copy(spark):
    item = "It's said that Tom's \"old\" house - built on sand - doesn't stand for long, isn't it?"
    copy = item.replace("'", "’").replace(' "old" ', " “old” ").replace(" - ", " – ").replace(" ", "\u00a0")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = find_leaks(documents(spark, [copy, f"And\u2003{copy}\u200b so on", "It’s said that"]), items)
    assert {r.doc_id: len(r.leaks) for r in got.collect()} == {0: 1, 1: 1, 2: 0}


def test_leaks_by_equal_words_openers_and_numbers_are_found(spark):
    # Made-up questions and altered copies of them.
    items = [
        "If Tom has 12 apples and gives 5 apples to Mary, how many apples are left for Tom?",
        "Tom has 12 apples. Tom gives 5 apples to Anna. How many apples are left?",
        "What is 17 + 25 * 3?",
    ]
    texts = {
        "If Tom has 12 apples and gives 5 apples to Mary, how many apples are left for Bob?": [0],
        "Ben has 30 apples. Ben gives 7 apples to Lucy. How many apples are left?": [1],
        "Ben has 30 apples. Ben gives 7 apples to Lucy, how many apples are left?": [1],
        "Ben has 30 apples. Max gives 7 apples to Lucy. How many apples are left?": [],
        "So tell me. What is 31 + 40 * 2?": [2],
        "What is 31 + 31 * 2?": [],
        "There were 17, 25 and 3 of them.": [],
    }
    found = find_leaks(documents(spark, list(texts)), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {r.text: [x.item_id for x in r.leaks] for r in found} == texts


def test_leaks_in_capitals_are_found(spark):
    item = "La mer était calme, où Élan ému et Jean Épée dormaient à côté du vieux port de Brest"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = find_leaks(documents(spark, [f"VOILÀ {item.upper()} ET PUIS", f"Voilà {item.lower()}", "LA MER"]), items).collect()
    assert {r.doc_id: len(r.leaks) for r in got} == {0: 1, 1: 1, 2: 0}


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["a"]).limit(0)
    assert near_duplicates(none).count() == 0
    assert remove_repeats(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, F.lit(True)).count() == 0
