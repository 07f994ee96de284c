"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from eventide.llm.text import map_texts, text_chunks

UNKNOWN = "und"
BUCKETS = 1 << 15
NGRAM = 3


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the log-probability of every n-gram bucket (rows) in each."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def usual_fit(self) -> tuple[np.ndarray, np.ndarray]:
        """Mean and standard deviation of an n-gram's log-probability in each language's own texts."""
        p = np.exp(self.log_likelihood.astype(np.float64))
        mean = (p * self.log_likelihood).sum(axis=0)
        return mean, np.sqrt((p * (self.log_likelihood - mean) ** 2).sum(axis=0))


@lru_cache(maxsize=1)
def _characters() -> np.ndarray:
    """Lower case of every letter; 0 for every other character."""
    out = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter n-grams of each text with its bounds, and which texts have a letter.

    Every run of other characters counts as one word boundary.
    """
    n = len(offsets) - 1
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    ends = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    letters = _characters()[codes]
    owner = np.repeat(np.arange(n), np.diff(ends))
    has_letter = np.bincount(owner[letters > 0], minlength=n) > 0
    keep = letters > 0
    keep[1:] |= (letters[:-1] > 0) | (owner[1:] != owner[:-1])
    keep[:1] = True
    letters, owner = letters[keep], owner[keep]
    if len(letters) < NGRAM:
        return np.empty(0, np.int64), np.zeros(n + 1, np.int64), has_letter
    grams = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x2C1B3C6D)
    same = owner[:-2] == owner[2:]
    buckets = (grams[same] >> np.uint32(17)).astype(np.int64)
    return buckets, np.searchsorted(owner[:-2][same], np.arange(n + 1)), has_letter


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    documents_per_language: int = 20_000,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Count n-grams per language over labelled rows and smooth them into log-probabilities.

    Each language is learned from about ``documents_per_language`` of its
    texts, whole, picked by a hash of the text, or from all of them where there are
    fewer. Rows without a text or label are not used. The model holds one
    column per language and is small enough to broadcast.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("lang")).where("text is not null and lang is not null")
    totals = {r["lang"]: r["n"] for r in labelled.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("lang")).agg(F.count("*").alias("n")).collect()}
    if not totals:
        return LanguageModel([], np.empty(0), np.empty((BUCKETS, 0), np.float32))
    languages = sorted(totals)
    large = {k: documents_per_language / n for k, n in totals.items() if n > documents_per_language}
    if large:
        share = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in large.items() for x in kv]), F.col("lang")), F.lit(1.0))
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for first, last, data, offsets in text_chunks(batch, "text"):
                buckets, bounds, _ = ngram_buckets(data, offsets)
                owner = np.repeat(names[first:last], np.diff(bounds))
                for name in set(names[first:last]):
                    found[name] = found.get(name, 0) + np.bincount(buckets[owner == name], minlength=BUCKETS)
        for name, n in found.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(n[at])], names=["lang", "bucket", "n"])

    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((BUCKETS, len(languages)))
    table[counts["bucket"].to_numpy(int), np.searchsorted(languages, counts["lang"].to_numpy(str))] = counts["n"].to_numpy(float)
    table += smoothing
    prior = np.array([totals[k] for k in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, the most probable language of every whole text, and its ``score``.

    The score is the language's posterior probability. A text that is null or
    has no letter is ``und`` with score 0, and so is every text when nothing
    was learned. Ties go to the language that sorts first.

    The posterior only compares the learned languages, so any other language
    gets a high one too. ``fit`` tells them apart: how far the log-probability
    of the text's n-grams lies above or below what is usual in the predicted
    language, on average, with three standard errors in a short text's favour. It
    is null where there is no language. ``keep`` names the columns to keep, all
    by default.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("fit", DoubleType())]

    def make_kernel():
        languages, prior, likelihood = shared.value.languages, shared.value.log_prior, shared.value.log_likelihood
        names = np.array([*languages, UNKNOWN], object)
        usual, spread = shared.value.usual_fit()

        def kernel(data, offsets):
            n = len(offsets) - 1
            if not languages:
                return pa.array([UNKNOWN] * n), np.zeros(n), pa.nulls(n, pa.float64())
            buckets, bounds, known = ngram_buckets(data, offsets)
            total = np.empty((n, len(languages)))
            for k in range(len(languages)):
                sums = np.concatenate(([0.0], np.cumsum(likelihood[:, k][buckets], dtype=np.float64)))
                total[:, k] = prior[k] + sums[bounds[1:]] - sums[bounds[:-1]]
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            grams = np.maximum(np.diff(bounds), 1)
            fit = (total[np.arange(n), best] - prior[best]) / grams - usual[best] + 3 * spread[best] / np.sqrt(grams)
            return (
                pa.array(names[np.where(known, best, len(languages))], pa.string()),
                np.where(known, score, 0.0),
                pa.array(fit, mask=~known),
            )

        return kernel

    return map_texts(documents, text, documents.columns if keep is None else keep, fields, make_kernel)
