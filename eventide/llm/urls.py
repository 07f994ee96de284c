"""URL filters: site rules first, then a classifier over character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from eventide.llm.text import map_texts

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 16
ALLOW, BLOCK = "allow", "block"
#: Probability from which the classifier blocks: missed spam costs more than a lost page.
BLOCK_FROM = 0.2

#: A small labelled table of made-up sites to start from: what to block, and ordinary pages.
BLOCKED_SITES = """
casino-online.test/slots lucky-casino.test/win poker-win.test/jackpot best-bets.test/odds free-bet.test/bonus
sportsbet.test/free cheap-pills.test/buy pills-shop.test/order viagra-cheap.test/pharmacy adult-cams.test/xxx
adult-videos.test/free xxx-tube.test/adult porn-free.test/x ads-server.test/click track-ads.test/pixel
ad-tracker.test/banner click-track.test/redirect spam-links.test/farm link-farm.test/seo spamsite.test/offer
payday-loans.test/fast win-prizes.test/claim free-gift.test/winner cheap-watches.test/replica
""".split()
ALLOWED_SITES = """
news.test/world/2024 www.daily-paper.test/en/article blog.garden.test/spring m.weather.test/today wiki.test/en/history
www.university.test/research library.test/books/841 museum.test/fr/collection blog.travel.test/de/berge
forum.test/thread/12 docs.software.test/guide/install www.city.test/council recipes.test/soup.html school.test/timetable
health.test/advice/sleep www.science.test/en/physics blog.music.test/reviews m.sports.test/results archive.test/1998/12
www.bank.test/about maps.test/region/north cinema.test/films/drama theatre.test/es/obras www.hospital.test/contact
blog.kitchen.test/bread weather.test/fr/paris the-times.test/opinion other-stories.test/short the-north.test/en/people
national-trust.test/houses www.thing.test/en/42 m.theory.test/en/notes blog.nation.test/en/7 lesson.test/maths
""".split()


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER, UPPER.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def apply_rules(urls: DataFrame, rules: list[Rule], url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``verdict`` (the rule's)."""
    keep = [c for c in (urls.columns if keep is None else keep) if c not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col(url))
    parts = urls.select(*keep, host.alias("host"), path.alias("path"))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return parts.withColumn("found", found).select(*parts.columns, "found.rule", "found.verdict")


def example_sites(spark: SparkSession) -> DataFrame:
    """The built-in labelled sites in the form that ``fit_url_filter`` takes."""
    rows = [(*site.partition("/")[::2], verdict) for verdict, sites in ((BLOCK, BLOCKED_SITES), (ALLOW, ALLOWED_SITES)) for site in sites]
    return spark.createDataFrame([(host, f"/{path}", verdict) for host, path, verdict in rows], "host string, path string, verdict string")


def url_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of some URLs and the number of the URL each comes from."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    buckets, owners = [], []
    for n in NGRAMS:
        if len(data) < n:
            continue
        size = len(data) - n + 1
        mixed = np.full(size, n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ data[k : k + size]) * np.uint32(0x01000193)
        same = owner[:size] == owner[n - 1 :]
        buckets.append(((mixed ^ (mixed >> np.uint32(16))) % np.uint32(BUCKETS))[same])
        owners.append(owner[:size][same])
    if not buckets:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def _logit(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    buckets, owner = url_ngrams(data, offsets)
    n = len(offsets) - 1
    size = np.maximum(np.bincount(owner, minlength=n), 1)
    return weights[-1] + np.bincount(owner, weights[buckets], minlength=n) / np.sqrt(size)


def fit_url_filter(labelled: DataFrame, max_rows: int = 20_000, rounds: int = 500, rate: float = 30.0, decay: float = 1e-5) -> np.ndarray:
    """Logistic regression weights from a small table of ``host``, ``path`` and ``verdict``.

    Distinct rows count once. At most ``max_rows`` of them are used, picked by
    hash. Without rows of both verdicts the weights give the only verdict
    there is, or ``allow`` when there is none.
    """
    rows = (
        labelled.where(F.col("verdict").isin(ALLOW, BLOCK))
        .select(F.concat("host", "path").alias("site"), "verdict")
        .distinct()
        .orderBy(F.xxhash64("site", "verdict"), "site", "verdict")
        .limit(max_rows)
        .collect()
    )
    weights = np.zeros(BUCKETS + 1)
    wanted = np.array([r["verdict"] == BLOCK for r in rows], float)
    if not len(rows) or wanted.min() == wanted.max():
        weights[-1] = 1.0 if len(rows) and wanted[0] else -1.0
        return weights
    texts = [r["site"].encode() for r in rows]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    buckets, owner = url_ngrams(np.frombuffer(b"".join(texts), np.uint8), offsets)
    scale = 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(rows)), 1))
    for _ in range(rounds):
        logit = weights[-1] + np.bincount(owner, weights[buckets], minlength=len(rows)) * scale
        slope = (1 / (1 + np.exp(-logit)) - wanted) / len(rows)
        weights[:-1] -= rate * (np.bincount(buckets, (slope * scale)[owner], minlength=BUCKETS) + decay * weights[:-1])
        weights[-1] -= rate * slope.sum()
    return weights


def filter_urls(urls: DataFrame, rules: list[Rule], weights: np.ndarray, url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Judge every URL: the longest rule that fits decides, else the classifier.

    Adds ``host``, ``path``, ``rule``, ``verdict`` and ``score``, the
    classifier's probability of ``block`` (``BLOCK_FROM`` or more blocks). A null
    URL or one without ``://`` has an empty host and path and is judged by the
    classifier's constant alone. One row comes out per row that goes in.
    """
    ruled = apply_rules(urls, rules, url, keep)
    kept = ruled.columns
    shared = urls.sparkSession.sparkContext.broadcast(weights)

    def make_kernel():
        def kernel(data, offsets):
            return (1 / (1 + np.exp(-_logit(shared.value, data, offsets))),)

        return kernel

    scored = map_texts(ruled.withColumn("_site", F.concat("host", "path")), "_site", kept, [StructField("score", DoubleType())], make_kernel)
    by_score = F.when(F.col("score") >= BLOCK_FROM, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", by_score))
