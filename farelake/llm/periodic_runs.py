"""Stretches of words that repeat with a fixed period, three times or more in a row.

A text is read once, word by word. An earlier occurrence of the words at hand sets their lag,
and one word after another with the same lag lengthens the match on that diagonal. When the lag
changes, the diagonal ends, and it is a run if the match was long enough.

A common word has many earlier occurrences, and following each would take time with the square
of the text. In a run of period p, the nearest earlier occurrence of p words or more is exactly
p words back. So words are taken in groups of 8, 16, 32, ... (for the default length), each group
size follows one diagonal, that of the nearest occurrence, and reports the periods it is the first to cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrow import text_slices
from farelake.llm.language_model import mixed

SCHEMA = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
REPEATS = 3
BYTES_AT_ONCE = 4 << 20


def diagonals(lag: np.ndarray, places: np.ndarray, size: int, periods: tuple[int, int], min_words: int) -> np.ndarray:
    """Start, length and period of the runs among places (ascending) whose lag stays the same.

    ``lag`` is how far back the nearest equal group of ``size`` words starts. Only periods above the
    first and up to the second of ``periods`` count.
    """
    ends = np.flatnonzero((places[1:] != places[:-1] + 1) | (lag[1:] != lag[:-1]))
    first, last = np.append(0, ends + 1), np.append(ends, len(places) - 1)
    period = lag[first]
    start, length = places[first] - period, places[last] - places[first] + period + size
    good = (period > periods[0]) & (period <= periods[1]) & (length >= np.maximum(min_words, REPEATS * period))
    return np.stack([start, length, period])[:, good]


def find_runs(words: np.ndarray, min_words: int = 24) -> np.ndarray:
    """Start, length and period of every run in ``words``, an array of 64-bit hashes, by start and period."""
    size, covered, found = 1, 0, [np.empty((3, 0), dtype=np.int64)]
    groups, alive = words.astype(np.uint64), np.arange(len(words))
    while len(alive):
        if 4 * size > min_words:
            order = np.argsort(groups[alive], kind="stable")
            ordered, places = groups[alive[order]], alive[order]
            same = ordered[1:] == ordered[:-1]
            again = places[1:][same]
            if len(again):
                lags = np.zeros(len(words), dtype=np.int64)
                lags[again] = again - places[:-1][same]
                again.sort()
                found.append(diagonals(lags[again], again, size, (covered, size), min_words))
            covered = size
            # What occurs once can't be part of a longer repeat.
            alive = np.sort(places[np.append(False, same) | np.append(same, False)])
        known = np.zeros(len(words) + size, dtype=bool)
        known[alive] = True
        alive = alive[known[alive + size]]
        groups[alive] = mixed(groups[alive] * np.uint64(3) + groups[alive + size])
        size *= 2
    runs = np.concatenate(found, axis=1)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def collapse(texts: list[bytes | None], min_words: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Each text's runs, and its words without repeats. The texts are searched together, as if in a row."""
    split, number = [(text or b"").split() for text in texts], {}
    begins = np.cumsum([0, *map(len, split)])
    ids = np.fromiter((number.setdefault(word, len(number)) for words in split for word in words), np.uint64, begins[-1])
    # Each text hashes words in its own way, so nothing is equal across texts.
    text_of = np.repeat(np.arange(len(split), dtype=np.uint64), np.diff(begins))
    runs = find_runs(mixed(mixed(text_of + np.uint64(1)) + ids), min_words)
    drops = np.bincount(runs[0] + runs[2], minlength=begins[-1] + 1) - np.bincount(runs[0] + runs[1], minlength=begins[-1] + 1)
    keep = np.cumsum(drops) == 0
    edges = np.searchsorted(runs[0], begins)
    for words, begin, low, high in zip(split, begins, edges, edges[1:], strict=False):
        left = compress(words, keep[begin : begin + len(words)].tolist()) if low < high else words
        yield runs[:, low:high] - np.array([[begin], [0], [0]]), b" ".join(left)


def periodic_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the words of ``text`` without what repeats in a run.

    A run is a stretch of ``min_words`` words or more that repeats its first ``period`` words three
    times or more and can't be extended; the period is the smallest one. ``start`` counts words from 0.
    Runs are ordered by start and period. The first ``period`` words of a run stay, unless another run
    drops them. Words are what ASCII white space separates; in ``collapsed``, single spaces do.

    Null, empty and blank texts have no run and an empty ``collapsed``. Every row is looked at on its own, so
    repeated rows and null ids make no difference. Extra columns stay; those with the two added names are replaced.
    """

    @F.arrow_udf(SCHEMA)
    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, left = [], []
            for rows in text_slices(texts, BYTES_AT_ONCE):
                for found, text in collapse(texts[rows].to_pylist(), min_words):
                    runs.append(found)
                    left.append(text)
            start, length, period = map(pa.array, np.concatenate([np.empty((3, 0), dtype=np.int64), *runs], axis=1))
            each = pa.StructArray.from_arrays([start, length, period], names=["start", "length", "period"])
            ends = np.cumsum([0, *(r.shape[1] for r in runs)]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), each), pa.array(left, pa.binary()).cast(pa.string())],
                names=["runs", "collapsed"],
            )

    docs = docs.drop("runs", "collapsed")
    found = docs.withColumn("_found", work(F.col("text").cast("binary")))
    return found.select(*(F.col(f"`{c}`") for c in docs.columns), "_found.runs", "_found.collapsed")
