"""URL filter: host and path rules first, a logistic regression on hashed character n-grams for the rest.

The regression is fitted in NumPy on a small labelled table of URLs. It sees the n-grams of ``host`` and
``path`` hashed into a fixed number of buckets, so the model is one short vector of weights that travels
with the scoring function; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtlens.llm.expressions import lower_ascii, spare_name

ALLOW, BLOCK = "allow", "block"
BUCKETS = 1 << 13
GRAMS = (3, 4, 5)

# Invented addresses. 1: pages to block (gambling, adult, piracy, pills, loan and prize scams).
LABELLED_URLS = (
    ("best-casino-bonus.example/slots/free-spins", 1),
    ("www.poker-jackpot.example/play-now", 1),
    ("betting-odds.example/casino/live", 1),
    ("slots4free.example/win/big-jackpot", 1),
    ("casino.example/en/bonus", 1),
    ("online.roulette-club.example/casino-games", 1),
    ("xxx-videos.example/watch/hot", 1),
    ("hot-porn-tube.example/xxx/hd", 1),
    ("adult-cams.example/sex/live-girls", 1),
    ("free-porn.example/videos/123", 1),
    ("sexchat.example/adult/rooms", 1),
    ("escort-girls.example/adult", 1),
    ("warez-torrent.example/crack/keygen", 1),
    ("full-movie-torrent.example/download/free-hd", 1),
    ("serial-keygen.example/crack/office", 1),
    ("cracked-apps.example/torrent/apk", 1),
    ("cheap-viagra.example/buy/pills-online", 1),
    ("pharmacy-pills.example/viagra-cialis", 1),
    ("diet-pills.example/buy-cheap", 1),
    ("payday-loan.example/fast-cash/apply", 1),
    ("quick-cash-loans.example/payday", 1),
    ("crypto-doubler.example/earn-money-fast", 1),
    ("win-prize.example/claim/free-iphone", 1),
    ("free-gift-card.example/claim-now", 1),
    ("www.city-news.example/2023/05/council-budget", 0),
    ("news.example/world/article/81234", 0),
    ("en.example/wiki/Photosynthesis", 0),
    ("docs.example/python/tutorial/classes.html", 0),
    ("blog.example/posts/how-to-bake-bread", 0),
    ("www.university.example/research/biology", 0),
    ("library.example/catalog/item/2231", 0),
    ("m.example/fr/825", 0),
    ("www.example/de/742/", 0),
    ("blog.example/en/214", 0),
    ("old.example/es/77/index.html", 0),
    ("forum.gardeners.example/thread/91/roses", 0),
    ("museum.example/exhibitions/rome", 0),
    ("www.recipes.example/soup/tomato", 0),
    ("weather.example/forecast/berlin", 0),
    ("health.example/conditions/asthma", 0),
    ("travel.example/guides/lisbon", 0),
    ("code.example/project/readme", 0),
    ("shop.example/books/history", 0),
    ("sports.example/football/results", 0),
    ("science.example/physics/quantum", 0),
    ("www.townhall.example/services/permits", 0),
    ("arts.example/music/reviews", 0),
    ("kids.example/stories/the-fox", 0),
    ("/", 0),
    ("", 0),
)


@dataclass(frozen=True)
class UrlRule:
    """``address`` is a host followed by the start of a path, such as ``example.com/en/``."""

    address: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.address.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")


RULES = (
    UrlRule("com/", ALLOW),
    UrlRule("example.com/en/", BLOCK),
    UrlRule("www.example.com/en/", ALLOW),
    UrlRule("net/es/", BLOCK),
    UrlRule("net/fr/", BLOCK),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty for a null or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def hashed_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row number and bucket of every n-gram of the UTF-8 bytes of ``texts``."""
    data = [f"^{text}$".encode() for text in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    codes = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
    row = np.repeat(np.arange(len(data)), sizes)
    rows, buckets = [], []
    for n in GRAMS:
        count = len(codes) - n + 1
        if count <= 0:
            continue
        key = np.full(count, n, np.uint64)
        for i in range(n):
            key = key * np.uint64(0x100000001B3) + codes[i : i + count]
        whole = row[:count] == row[n - 1 :]
        key ^= key >> np.uint64(29)
        key *= np.uint64(0xBF58476D1CE4E5B9)
        rows.append(row[:count][whole])
        buckets.append((key >> np.uint64(40))[whole].astype(np.int64) % BUCKETS)
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(buckets)


def score_urls(texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """Probability that each ``host + path`` is one to block."""
    rows, buckets = hashed_ngrams(texts)
    total = np.bincount(rows, weights[buckets], len(texts))
    length = np.sqrt(np.maximum(1, np.bincount(rows, minlength=len(texts))))
    return 1 / (1 + np.exp(-(total / length + weights[-1])))


@lru_cache(maxsize=4)
def train_url_model(
    labelled: tuple[tuple[str, int], ...] = LABELLED_URLS, steps: int = 800, rate: float = 4.0, penalty: float = 2e-4
) -> np.ndarray:
    """Fit the regression by gradient descent; returns a weight per bucket and, last, the intercept."""
    texts, labels = zip(*labelled, strict=True)
    rows, buckets = hashed_ngrams(texts)
    features = np.zeros((len(texts), BUCKETS + 1))
    np.add.at(features, (rows, buckets), 1)
    features /= np.sqrt(np.maximum(1, features.sum(axis=1, keepdims=True)))
    features[:, -1] = 1
    target, weights = np.array(labels, float), np.zeros(BUCKETS + 1)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-features @ weights)) - target
        step = features.T @ error / len(target)
        step[:-1] += penalty * weights[:-1]
        weights -= rate * step
    return weights


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = RULES,
    labelled: tuple[tuple[str, int], ...] = LABELLED_URLS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to rows with a ``url``.

    A rule fits its host and every subdomain if the path starts with the rule's; the longest fitting rule
    decides. Other URLs are blocked where the model's ``score`` reaches ``threshold``. A null URL, or one
    without ``://``, has an empty host and path, which the model allows. ``rules`` is a list that a person
    keeps: it becomes part of the projection. Input columns with the new names are replaced.
    """
    weights = train_url_model(labelled)

    @F.pandas_udf("double")
    def score(host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series(score_urls((host + path).tolist(), weights), dtype="float64")

    host, path = url_parts(F.col("url"))
    split = pages.withColumns({"host": host, "path": path})
    longest_first = sorted(rules, key=lambda rule: (-len(rule.address), rule.address))
    fitting = [
        F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(rule.address), F.lit(rule.verdict)))
        for rule in longest_first
    ]
    chosen = F.coalesce(*fitting, F.lit(None).cast("struct<col1:string,col2:string>"))
    fit = spare_name(split, "fit")
    judged = split.withColumns({fit: chosen, "score": score("host", "path")})
    by_model = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return judged.withColumns(
        {"rule": F.col(fit)["col1"], "verdict": F.coalesce(F.col(fit)["col2"], by_model)}
    ).drop(fit)
