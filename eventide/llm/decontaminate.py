"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a benchmark question is
found again when only its values were changed. Windows of template tokens are
matched by hash, and a match counts only if its placeholders were replaced
consistently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from eventide.llm.text import BASE, LOWER, U64, map_texts, mix, powers, prefix_sums, span_hashes, words

WINDOW = 8
#: Windows with fewer ordinary words than this are matched by their exact words,
#: or as part of a whole item.
LEAST_WORDS = 3
#: Up to so many sentence openers of a window are taken as words or names each on
#: its own; in lists of more, all are words or all are names.
SINGLE_OPENERS = 3
#: Benchmark items, and bytes of them, that are compared with the documents in one pass.
ITEMS_PER_PASS = 200_000
BYTES_PER_PASS = 32 << 20

#: Typographic signs and spaces by the plain one they are read as. Invisible ones are left out.
TYPOGRAPHIC = {
    " ": "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000",
    "'": "‘’‚‛′´",
    '"': "“”„‟″«»‹›",
    "-": "‐‑‒–—―−",
    ".": "…。",
    ",": "，、",
    "?": "¿？",
    "!": "¡！",
    ":": "：；",
    "*": "•·×÷",
}
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer "
    "kilometers mg g kg t gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz lb lbs pound pounds ml cl l litre "
    "litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars euro euros cent cents usd eur gbp percent degrees celsius fahrenheit mph kmh watt watts volt volts"
).split()

BETWEEN_WORDS = np.array([not (chr(b).isalnum() and b < 128) and b < 128 for b in range(256)])
DIGIT = np.array([48 <= b < 58 for b in range(256)])
SENTENCE_END = np.array([chr(b) in ".!?:;\n" for b in range(256)])
UPPER = np.array([65 <= b < 91 for b in range(256)])
NUMBER, NAME, UNIT = (U64(x) for x in (1, 2, 3))


@dataclass(frozen=True)
class Tokens:
    """Template tokens of some texts: template and exact hashes, each text's bounds, and which words may also be names."""

    template: np.ndarray
    exact: np.ndarray
    bounds: np.ndarray
    opener: np.ndarray

    def sums(self) -> np.ndarray:
        """Prefix sums for hashes of longer spans, with every possible name taken as one."""
        tokens = mix(np.where(self.opener, NAME, self.template))
        return np.concatenate((np.zeros(1, U64), np.cumsum(tokens * powers(BASE, len(tokens)), dtype=U64)))


def _capitals(data: np.ndarray) -> np.ndarray:
    """Whether a capital letter, A to Z or À to Þ, starts at each byte."""
    out = UPPER[data]
    out[:-1] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return out


def _lower(data: np.ndarray, capitals: np.ndarray) -> np.ndarray:
    out = LOWER[data]
    out[np.flatnonzero(capitals & (data == 0xC3)) + 1] += 0x20
    return out


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    starts, ends, _ = words(data, np.array([0, len(data)]), BETWEEN_WORDS)
    return np.sort(span_hashes(prefix_sums(data), starts, ends))


UNIT_HASHES = _unit_hashes()


def canonical(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Template tokens of texts.

    A word with a digit is a number; a capitalised word that doesn't open a
    sentence is a name, unless it is in capitals throughout; a measure right
    after a number is a unit. Every other word stands for itself, lower-cased;
    a capitalised one that opens a sentence may be a name as well.
    """
    starts, ends, owner = words(data, offsets, BETWEEN_WORDS)
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    if not len(starts):
        return Tokens(np.empty(0, U64), np.empty(0, U64), bounds, np.empty(0, bool))
    capitals = _capitals(data)
    exact = span_hashes(prefix_sums(_lower(data, capitals)), starts, ends)
    digits = np.concatenate(([0], np.cumsum(DIGIT[data])))
    stops = np.concatenate(([0], np.cumsum(SENTENCE_END[data])))
    before = np.concatenate(([0], ends[:-1]))
    opens = np.concatenate(([True], owner[1:] != owner[:-1])) | (stops[starts] > stops[before])
    second = starts + np.where(data[starts] == 0xC3, 2, 1)
    capital = capitals[starts] & (second < ends) & ~capitals[np.minimum(second, len(data) - 1)]
    number = digits[ends] > digits[starts]
    follows = np.concatenate(([False], number[:-1] & (owner[1:] == owner[:-1])))
    unit = follows & ~number
    unit[unit] = np.isin(exact[unit], UNIT_HASHES)
    name = capital & ~opens & ~number & ~unit
    template = np.select([number, unit, name], [NUMBER, UNIT, NAME], exact)
    return Tokens(template, exact, bounds, capital & opens & ~number & ~unit)


def windows(tokens: Tokens, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` tokens that lie within one text, their first tokens, and which are weak.

    Each window comes by its exact words, as names go unnoticed in a text
    without capitals, and by its template, once for each reading of its sentence
    openers as words or names. Templates with few ordinary words are weak.
    """
    n = len(tokens.template) - size + 1
    if n <= 0:
        return np.empty(0, U64), np.empty(0, np.int64), np.empty(0, bool)
    word, opener = (np.concatenate(([0], np.cumsum(x))) for x in (tokens.template > UNIT, tokens.opener))
    ordinary, openers = word[size:] - word[:n], opener[size:] - opener[:n]
    factors = [U64((2 * k + 3) * 0xD6E8FEB86659FD93 % (1 << 64)) for k in range(size)]
    total, exact = np.zeros(n, U64), np.ones(n, U64)
    for k, factor in enumerate(factors):
        total += tokens.template[k : k + n] * factor
        exact += tokens.exact[k : k + n] * factor
    at = np.arange(n)
    text = np.searchsorted(tokens.bounds, at, "right") - 1
    inside = np.flatnonzero(at + size <= tokens.bounds[text + 1])
    least = min(LEAST_WORDS, size)
    weak = inside[(ordinary[inside] < least) & (ordinary[inside] > 0)] if size > 2 else inside[:0]
    at = inside[ordinary[inside] >= least]
    hashes, left = total[at], ordinary[at]
    listed = at[openers[at] > SINGLE_OPENERS]
    listed = listed[ordinary[listed] - openers[listed] >= least]
    names = total[listed]
    for k, factor in enumerate(factors):
        other = np.flatnonzero(tokens.opener[at + k] & (openers[at] <= SINGLE_OPENERS) & (left > least))
        hashes = np.concatenate((hashes, hashes[other] + (NAME - tokens.template[at[other] + k]) * factor))
        at, left = np.concatenate((at, at[other])), np.concatenate((left, left[other] - 1))
        names += np.where(tokens.opener[listed + k], NAME - tokens.template[listed + k], U64(0)) * factor
    hashes = mix(np.concatenate((hashes, names, exact[inside], total[weak])))
    at = np.concatenate((at, listed, inside, weak))
    return hashes, at, np.arange(len(at)) >= len(at) - len(weak)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark items as tokens, which have weak windows only, and their windows by size: sorted hashes, positions and a quick filter."""

    items: np.ndarray
    tokens: Tokens
    sums: np.ndarray
    weak: np.ndarray
    by_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def index_items(items: list[int], texts: list[str]) -> BenchmarkIndex:
    encoded = [t.encode() for t in texts]
    tokens = canonical(np.frombuffer(b"".join(encoded), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in encoded]))).astype(np.int64))
    lengths = np.minimum(np.diff(tokens.bounds), WINDOW)
    by_size, only_weak = {}, np.zeros(len(items), bool)
    for size in np.unique(lengths[lengths > 0]).tolist():
        hashes, at, weak = windows(tokens, size)
        item = np.searchsorted(tokens.bounds, at, "right") - 1
        # Every window comes by its exact words once; an item with no more than that and weak ones is found by these.
        count = np.bincount(item[~weak], minlength=len(items))
        only_weak |= (lengths == size) & (count == np.diff(tokens.bounds) - size + 1)
        own = (lengths[item] == size) & (~weak | only_weak[item])
        hashes, at = hashes[own], at[own]
        order = np.argsort(hashes, kind="stable")
        quick = np.zeros(1 << 20, bool)
        quick[(hashes & U64((1 << 20) - 1)).astype(np.int64)] = True
        by_size[size] = hashes[order], at[order], quick
    return BenchmarkIndex(np.array(items, np.int64), tokens, tokens.sums(), only_weak, by_size)


def _consistent(theirs: np.ndarray, ours: np.ndarray) -> bool:
    """Whether each value was replaced by one value, and no two by the same."""
    pairs = set(zip(theirs.tolist(), ours.tolist()))
    return len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def _held(theirs: np.ndarray, ours: np.ndarray, slots: np.ndarray, least: int, weak: bool) -> tuple[int, int] | None:
    """First token and length of the longest part of a match that counts, if any.

    That is all of it if its values were replaced consistently, or else a part of
    at least ``least`` tokens: one whose sentence openers are the same and whose
    values are consistent, or one of equal words. A ``weak`` match counts by equal words only.
    """
    same = theirs == ours
    for allowed in ([] if weak else [np.ones(len(same), bool), same | slots]) + [same]:
        edges = np.flatnonzero(np.diff(np.concatenate(([0], allowed.view(np.int8), [0]))))
        for a, b in sorted(zip(edges[::2].tolist(), edges[1::2].tolist()), key=lambda x: x[0] - x[1]):
            values = (slots | ~same)[a:b]
            if b - a >= least and (allowed is same or _consistent(theirs[a:b][values], ours[a:b][values])):
                return a, b - a
    return None


def find_items(index: BenchmarkIndex, data: np.ndarray, offsets: np.ndarray, least_tokens: int) -> list[list[dict]]:
    """For each text, the benchmark items it holds, with the place and length of the longest match."""
    found: list[dict[int, dict]] = [{} for _ in range(len(offsets) - 1)]
    tokens = canonical(data, offsets)
    sums = tokens.sums()
    for size, (hashes, places, quick) in index.by_size.items():
        ours, at, _ = windows(tokens, size)
        likely = quick[(ours & U64((1 << 20) - 1)).astype(np.int64)]
        ours, at = ours[likely], at[likely]
        low, high = np.searchsorted(hashes, ours), np.searchsorted(hashes, ours, "right")
        n = high - low
        at = np.repeat(at, n)
        place = places[np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())] if len(n) else at
        # Matches along one diagonal, token after token, make a run.
        order = np.lexsort((at, at - place))
        at, place = at[order], place[order]
        fresh = np.ones(len(at), bool)
        fresh[1:] = (np.diff(at) != 0) | (np.diff(place) != 0)
        at, place = at[fresh], place[fresh]
        item = np.searchsorted(index.tokens.bounds, place, "right") - 1
        text = np.searchsorted(tokens.bounds, at, "right") - 1
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(place) != 1) | (np.diff(item) != 0) | (np.diff(text) != 0)
        first = np.flatnonzero(new)
        length = np.diff(np.concatenate((first, [len(at)]))) + size - 1
        item, text, at, place = item[first], text[first], at[first], place[first]
        whole = np.diff(index.tokens.bounds)[item]
        # The first word of an item may pass for a name where no sentence ends before it.
        least = np.minimum(np.maximum(whole - 1, size), least_tokens)
        # Where the whole item agrees, so do its parts with few ordinary words.
        begin = index.tokens.bounds[item]
        start = at - (place - begin)
        entire = (start >= tokens.bounds[text]) & (start + whole <= tokens.bounds[text + 1])
        n = np.flatnonzero(entire)
        entire[n] = span_hashes(sums, start[n], start[n] + whole[n]) == span_hashes(index.sums, begin[n], begin[n] + whole[n])
        for r in np.flatnonzero(entire | (length >= least)):
            i, known = int(item[r]), found[text[r]].get(int(item[r]))
            for a, b, n, weak in ((begin[r], start[r], whole[r] * entire[r], False), (place[r], at[r], length[r], index.weak[i])):
                part = slice(a, a + n)
                held = _held(index.tokens.exact[part], tokens.exact[b : b + n], index.tokens.template[part] <= UNIT, int(least[r]), weak) if n else None
                if held and (known is None or known["tokens"] < held[1]):
                    known = {"item_id": int(index.items[i]), "start": int(b + held[0] - tokens.bounds[text[r]]), "tokens": held[1], "item_tokens": int(whole[r])}
                    found[text[r]][i] = known
    return [sorted(x.values(), key=lambda m: m["item_id"]) for x in found]


def plain_signs(text: Column) -> Column:
    """The text with typographic signs as plain ones, so that they separate words alike."""
    plain = "".join(sign * len(others) for sign, others in TYPOGRAPHIC.items())
    return F.translate(text, "".join(TYPOGRAPHIC.values()) + INVISIBLE, plain)


LEAK = StructType([StructField("item_id", LongType()), *(StructField(n, IntegerType()) for n in ("start", "tokens", "item_tokens"))])


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", least_tokens: int = 13, keep: list[str] | None = None
) -> DataFrame:
    """Add ``leaks``: the benchmark items that each whole text holds, empty if none.

    A text holds an item if ``least_tokens`` template tokens in a row, or all of
    a shorter item, agree and their placeholders were replaced consistently, or
    if as many words in a row are the same, in any case, whatever follows them.
    Parts with few ordinary words agree by their exact words or if the whole item does.
    ``start`` and ``tokens`` give the longest such run. Null and empty texts hold
    nothing, and null or empty items are held by nothing. ``keep`` names the
    columns to keep, all by default; documents are read in place, never
    shuffled, once per ``ITEMS_PER_PASS`` benchmark items or ``BYTES_PER_PASS`` of them.
    """
    spark = documents.sparkSession
    keep = [c for c in (documents.columns if keep is None else keep) if c != "leaks"]
    items = benchmark.select(F.col(item).cast("long").alias("item"), plain_signs(F.col("text")).alias("text")).where("item is not null and trim(text) != ''").distinct()
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-count // ITEMS_PER_PASS), -(-size // BYTES_PER_PASS))
    leaks = pa.list_(pa.struct([pa.field("item_id", pa.int64()), *(pa.field(n, pa.int32()) for n in ("start", "tokens", "item_tokens"))]))
    out, made = documents.withColumn("_plain", plain_signs(F.col(text))), []
    for n in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == n).orderBy("item").collect()
        shared = spark.sparkContext.broadcast(index_items([r["item"] for r in rows], [r["text"] for r in rows]))

        def make_kernel(shared=shared):
            return lambda data, offsets: (pa.array(find_items(shared.value, data, offsets, least_tokens), leaks),)

        kept = list(dict.fromkeys([*keep, *made, *(["_plain"] if n < passes - 1 else [])]))
        made.append(f"_leaks_{n}")
        out = map_texts(out, "_plain", kept, [StructField(made[-1], ArrayType(LEAK))], make_kernel)
    return out.select(*keep, F.concat(*made).alias("leaks"))
