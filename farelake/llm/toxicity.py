"""Toxicity scores by gradient-boosted trees over dense features of a text, calibrated to probabilities."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.tables import lowest, saved

STEMS = (4, 5)
NEAR = 5
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".encode().split()
)
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
TO_SPACE = bytes.maketrans(MARKS, b" " * len(MARKS))
# Digits and signs that stand for letters they look like.
LOOKALIKES = bytes.maketrans(b"013457$@!", b"oieastsai")
DISGUISED = re.compile(rb"[^\sa-z\x80-\xff]*[a-z\x80-\xff]+[^\sa-z\x80-\xff]+[a-z\x80-\xff][^\s]*")
CAPITAL, MARK = re.compile(rb"[A-Z]+"), re.compile(rb"[!-/:-@\[-`{-~]+")


def plain_words(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased and without ASCII punctuation."""
    return text.lower().translate(TO_SPACE).split()


def word_weight(word: bytes, lexicon: dict[bytes, float]) -> float:
    """The highest weight of a word's stems, its first bytes; 0 if the lexicon has none."""
    return max(lexicon.get(word[:n], 0.0) for n in STEMS)


def features(text: bytes | None, lexicon: dict[bytes, float]) -> list[float]:
    """What the trees see: rates per word or byte, whatever the length of the text."""
    text = text or b""
    words = plain_words(text)
    n, size = max(len(words), 1), max(len(text), 1)
    found = {word: weight for word in set(words) if (weight := word_weight(word, lexicon))}
    hits = [i for i, word in enumerate(words) if word in found] if found else []
    weights = [found[words[i]] for i in hits]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    disguised = DISGUISED.findall(text.lower())
    revealed = sum(word_weight(word.translate(LOOKALIKES, b"*.-_+#'\""), lexicon) > 0 for word in disguised)
    capitals = sum(map(len, CAPITAL.findall(text)))
    marks = sum(map(len, MARK.findall(text)))
    return [
        len(hits) / n,
        sum(weights) / n,
        max(weights, default=0.0),
        math.log1p(len(hits)),
        near / n,
        revealed / n,
        len(disguised) / n,
        capitals / size,
        marks / size,
        text.count(b"!") / size,
    ]


class Trees:
    """Gradient-boosted decision trees for two classes, grown on binned features."""

    def __init__(self, depth: int = 3, rounds: int = 40, rate: float = 0.2, bins: int = 32, least: int = 10):
        self.depth, self.rounds, self.rate, self.bins, self.least = depth, rounds, rate, bins, least
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> Trees:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)])
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = math.log(share / (1 - share))
        margin = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(binned, edges, y - p, p * (1 - p), np.arange(len(y)), self.depth)
            self.trees.append(tree)
            margin += self._follow(tree, x)
        return self

    def _grow(self, binned, edges, slope, bend, rows, depth):
        """A leaf value, or (feature, threshold, tree up to it, tree above it)."""
        total, weight = slope[rows].sum(), bend[rows].sum() + 1
        best = (total**2 / weight + 1e-6, None, None)
        for feature in range(binned.shape[1]) if depth else ():
            values = binned[rows, feature]
            size = len(edges[feature]) + 1
            left = np.cumsum(np.bincount(values, slope[rows], size))[:-1]
            below = np.cumsum(np.bincount(values, bend[rows], size))[:-1] + 1
            count = np.cumsum(np.bincount(values, minlength=size))[:-1]
            gain = left**2 / below + (total - left) ** 2 / (weight - below + 1)
            gain[(count < self.least) | (len(rows) - count < self.least)] = 0
            if len(gain) and gain.max() > best[0]:
                best = gain.max(), feature, int(gain.argmax())
        _, feature, split = best
        if feature is None:
            return self.rate * total / weight
        low = binned[rows, feature] <= split
        sides = (self._grow(binned, edges, slope, bend, side, depth - 1) for side in (rows[low], rows[~low]))
        return feature, edges[feature][split], *sides

    def _follow(self, tree, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        feature, threshold, low, high = tree
        return np.where(x[:, feature] <= threshold, self._follow(low, x), self._follow(high, x))

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of class 1."""
        return self.start + sum((self._follow(tree, x) for tree in self.trees), np.zeros(len(x)))


def isotonic(margins: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Margins and the probabilities there: the closest rising curve to the labels ``y``."""
    order = np.argsort(margins, kind="stable")
    pools: list[list[float]] = []
    for at, label in zip(margins[order].tolist(), y[order].tolist(), strict=True):
        pools.append([label, 1, at, at])
        # Equal margins share a pool, as do neighbours in falling order.
        while len(pools) > 1 and (pools[-2][3] == pools[-1][2] or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            total, count, _, last = pools.pop()
            pools[-1][0] += total
            pools[-1][1] += count
            pools[-1][3] = last
    ends = [(at, total / count) for total, count, first, last in pools for at in dict.fromkeys((first, last))]
    return tuple(np.array(ends).T)


class ToxicityModel:
    """A lexicon of word stems, trees over :func:`features` and a calibration of their margins."""

    def __init__(self, lexicon: dict[bytes, float], x: np.ndarray, y: np.ndarray):
        self.lexicon, self.trees, self.curve = lexicon, None, None
        if len(y) >= 4 and 0 < y.sum() < len(y):
            calibrate = np.arange(len(y)) % 3 == 0
            self.trees = Trees().fit(x[~calibrate], y[~calibrate])
            self.curve = isotonic(self.trees.margins(x[calibrate]), y[calibrate])

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """The probability that each text is toxic; 0 without labels of both kinds to learn from."""
        if self.trees is None or not texts:
            return np.zeros(len(texts))
        x = np.array([features(text, self.lexicon) for text in texts])
        return np.interp(self.trees.margins(x), *self.curve)


def learn_lexicon(sample: DataFrame, least: int = 3, ratio: float = 8.0, most: int = 2000) -> dict[bytes, float]:
    """Stems that are ``ratio`` times as common in toxic texts as in others, with the log of that ratio."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stems = [{word[:n] for word in plain_words(text or b"") for n in STEMS} for text in batch["text"]]
            yield pd.DataFrame({"stem": [s for group in stems for s in group], "toxic": np.repeat(batch["toxic"].to_numpy(), [*map(len, stems)])})

    texts, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    seen = sample.select("text", "toxic").mapInPandas(run, "stem binary, toxic int").groupBy("stem")
    seen = seen.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    weight = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (texts - toxic + 1))
    found = seen.where(F.col("bad") >= least).select("stem", weight.alias("weight")).where(F.col("weight") >= math.log(ratio))
    return {bytes(row["stem"]): row["weight"] for row in found.orderBy(F.desc("weight"), "stem").limit(most).collect()}


def train_model(docs: DataFrame, labels: DataFrame, most_texts: int) -> ToxicityModel:
    """A model of at most ``most_texts`` labelled texts, those whose ids have the smallest hashes.

    One half teaches the lexicon, the other the trees and the calibration.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = lowest(known.withColumn("key", F.xxhash64("doc_id")), "key", most_texts)
    # most_texts rows of three numbers
    sample = docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(chosen), "doc_id")
    sample = saved(sample, "toxicity-sample")
    lexicon = learn_lexicon(sample.where("key % 2 = 0"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [features(text, lexicon) for text in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "toxic": batch["toxic"], "x": x})

    rows = sample.where("key % 2 != 0").select("key", "toxic", "text").mapInPandas(run, "key long, toxic int, x array<double>")
    rows = rows.orderBy("key", "x", "toxic").collect()
    return ToxicityModel(lexicon, np.array([row["x"] for row in rows]), np.array([row["toxic"] for row in rows]))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn_from: Column, threshold: float = 0.3, most_texts: int = 8000
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every row.

    The model learns ``labels.toxic`` of ids for which ``learn_from``, a condition on ``doc_id``, is true,
    from ``most_texts`` texts at most. Whole texts are scored; null and empty ones have no hits and low rates.
    A null label teaches nothing, repeated labels of an id count as toxic if one does. Without
    labels of both kinds all scores are 0. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_model(docs, labels.where(learn_from), most_texts))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.value.score(texts.tolist()))

    held_out = ~F.coalesce(learn_from, F.lit(False))
    scored = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), score(F.col("text").cast("binary")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
