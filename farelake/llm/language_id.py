"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.tables import lowest

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def windows_of(text: bytes, size: int) -> np.ndarray:
    """A text as rows of ``size`` bytes, one after the other; the last is filled with spaces."""
    rows = -(-len(text) // size)
    return np.frombuffer(text.ljust(rows * size), dtype=np.uint8).reshape(rows, size)


class ByteNetwork:
    """Filters of several widths over embedded bytes, their maxima over a window, and a softmax.

    A filter of width w is stored as w tables with one value for each byte, the product of the
    byte's embedding and the filter's weights at that place.
    """

    def __init__(self, languages: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages, self.widths = languages, widths
        self.tables = [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in widths]
        self.out = np.zeros((len(widths) * filters + 1, len(languages)), dtype=np.float32)

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The maximum of each filter over each window (ReLU), a constant 1, and where the maxima are."""
        maxima, places = [], []
        for width, table in zip(self.widths, self.tables, strict=True):
            steps = windows.shape[1] - width + 1
            total = table[0][windows[:, :steps]]
            for i in range(1, width):
                total += table[i][windows[:, i : i + steps]]
            at = total.argmax(axis=1)
            places.append(at)
            maxima.append(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
        values = np.maximum(np.concatenate(maxima, axis=1), 0)
        return np.column_stack([values, np.ones(len(windows), dtype=np.float32)]), places

    def probabilities(self, windows: np.ndarray, at_once: int = 256) -> np.ndarray:
        """The softmax of each window, a batch at a time."""
        batches = [self.features(windows[i : i + at_once])[0] @ self.out for i in range(0, len(windows), at_once)]
        logits = np.concatenate(batches)
        scores = np.exp(logits - logits.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 4, batch: int = 32, rate: float = 0.05) -> None:
        """Gradient descent on the cross entropy, scaled by past gradients (Adagrad)."""
        rng, past = np.random.default_rng(4), [np.full_like(x, 1e-3) for x in [*self.tables, self.out]]
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for rows in np.array_split(order, len(order) // batch + 1):
                self._step(windows[rows], labels[rows], past, rate)

    def _step(self, windows: np.ndarray, labels: np.ndarray, past: list[np.ndarray], rate: float) -> None:
        if not len(windows):
            return
        values, places = self.features(windows)
        logits = values @ self.out
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.out[:-1].T) * (values[:, :-1] > 0)
        slopes = [np.zeros_like(table) for table in self.tables]
        for n, (width, at) in enumerate(zip(self.widths, places, strict=True)):
            filters = at.shape[1]
            mine = back[:, n * filters : (n + 1) * filters]
            for i in range(width):
                seen = np.take_along_axis(windows, at + i, axis=1)
                np.add.at(slopes[n][i], (seen, np.arange(filters)), mine)
        for x, slope, squares in zip([*self.tables, self.out], [*slopes, values.T @ error], past, strict=True):
            squares += slope * slope
            x -= rate * slope / np.sqrt(squares)

    def predict(self, text: str | None, size: int) -> tuple[str, float]:
        """The language with the highest mean probability over all windows of a text."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        mean = self.probabilities(windows_of(text.encode(), size)).mean(axis=0)
        return self.languages[int(mean.argmax())], float(min(mean.max(), 1.0))


def train_network(labelled: DataFrame, most_texts: int, size: int) -> ByteNetwork:
    """A network fitted on one window of each of at most ``most_texts`` labelled texts.

    The texts with the smallest hashes are taken, and of each the window that its hash points to.
    """
    key = F.xxhash64("doc_id", "text")
    at = F.pmod(key, F.greatest(F.length("text") - size + 1, F.lit(1))).cast("int") + 1
    usable = labelled.where("lang is not null and text != ''")
    usable = usable.select(key.alias("key"), "lang", F.substring("text", at, F.lit(size)).alias("part"))
    rows = sorted(lowest(usable, "key", most_texts).collect())
    languages = sorted({row["lang"] for row in rows})
    network = ByteNetwork(languages)
    if rows:
        windows = np.concatenate([windows_of(row["part"].encode()[:size], size) for row in rows])
        network.train(windows, np.array([languages.index(row["lang"]) for row in rows]))
    return network


def identify_languages(docs: DataFrame, learn_from: Column, most_texts: int = 6000, window: int = 256) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, by a network that learns ``lang`` of the rows ``learn_from`` is true for.

    Whole texts are read, in windows of ``window`` bytes. ``score`` is the mean probability of the
    predicted language. A text that is null or has no letter is ``und`` with score 0, and so is every
    text if no row has a language to learn. The network is fitted on ``most_texts`` texts at most.
    Columns of ``docs`` with one of the two names are replaced.
    """
    network = train_network(docs.where(learn_from), most_texts, window)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([network.predict(text, window) for text in texts], columns=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = docs.select(*kept, identify("text").alias("_found"))
    return found.select(*kept, "_found.lang_pred", "_found.score")
