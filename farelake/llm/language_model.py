"""A word-pair language model whose counts live in a log-frequency Bloom filter.

The filter holds no keys and no numbers. A count is quantised to a level on a logarithmic
scale, and the n-gram is put in once for each level up to its own; probing for level 1, 2, ...
until one is missing gives the level back. All n-grams of a corpus are held: the filter is cut by
key into segments of bounded size, and a task has only some of them in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.tables import saved, slices

# Stands for the end of a text, and before its first word; no word is hashed with this seed.
END = xxhash.xxh64_intdigest(b"", 1)
PROBES = 4
BITS_PER_ENTRY = 8
# More levels than any count has, true or by false hits.
LEVELS = 120
# The part of each word's known next words that goes to all words instead.
DISCOUNT = 0.4
# How far pairs are trusted against false hits of the filter: see `smoothed`.
TRUST = 0.3


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scattered over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tokens_of(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a UTF-8 text, A-Z lower-cased, and one of its end."""
    words = (text or b"").lower().split()
    return np.array([*map(xxhash.xxh64_intdigest, words), END], dtype=np.uint64)


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; the end stands before the first."""
    return mixed(np.concatenate([[np.uint64(END)], tokens[:-1]]) + np.uint64(1)) ^ tokens


class Filter(NamedTuple):
    """``parts`` hold the bits of ``segments`` segments, as many each.

    ``base`` is the ratio of levels. A key that wasn't put in is found with a chance of ``false_hit`` at each level.
    """

    parts: list[Broadcast]
    segments: int
    base: float
    false_hit: float

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key's count; 0 if it isn't held."""
        unique, place = np.unique(keys, return_inverse=True)
        segment = (unique % np.uint64(self.segments)).astype(np.min_scalar_type(self.segments))
        # Probes of one segment follow each other, so its bits stay in the processor's cache.
        order, each = np.argsort(segment, kind="stable"), self.segments // len(self.parts)
        ends = np.searchsorted(segment[order], np.arange(0, self.segments + 1, each))
        levels = np.zeros(len(unique), dtype=np.int64)
        for n, held in enumerate(self.parts):
            mine = order[ends[n] : ends[n + 1]]
            for alive in np.array_split(mine, len(mine) // (1 << 17) + 1):
                level = 1
                while len(alive := alive[probe(held.value, segment[alive] % each, unique[alive], level)]):
                    levels[alive] = level
                    level += 1
            if len(self.parts) > 1:
                # A broadcast keeps what it has read; without it, the next use reads the local file again.
                del held._value
        return levels[place]

    def least(self, levels: np.ndarray) -> np.ndarray:
        """The smallest count of these levels, 0 for level 0."""
        return np.where(levels > 0, np.ceil(self.base ** (levels - 1.0) - 1e-6), 0)

    def most(self, levels: np.ndarray) -> np.ndarray:
        """The largest count of these levels, 0 for level 0."""
        return np.ceil(self.base**levels - 1e-6) - 1


def probe(bits: np.ndarray, segment: np.ndarray, keys: np.ndarray, level: int) -> np.ndarray:
    """Whether each key was put into its segment, a row of ``bits``, for ``level``."""
    alive, (start, step) = np.arange(len(keys)), steps(keys, level)
    for n in range(PROBES):
        at = bit(start[alive], step[alive], n, bits.shape[1] * 8)
        hit = bits[segment[alive], at >> 3] >> (at & 7).astype(np.uint8) & 1
        alive = alive[hit.astype(bool)]
    found = np.zeros(len(keys), dtype=bool)
    found[alive] = True
    return found


def steps(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes of each key start at ``level``, and how far they are apart."""
    start = mixed(keys + np.uint64(level))
    return start, mixed(start) | np.uint64(1)


def bit(start: np.ndarray, step: np.ndarray, n: int, size: int) -> np.ndarray:
    """The bit of probe ``n`` in a segment of ``size`` bits, fewer than 2^32."""
    return ((start + np.uint64(n) * step >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def ngram_counts(texts: DataFrame) -> DataFrame:
    """How often each word (``words`` 1) and each pair of words (2) occurs; ``key`` is its hash."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            tokens = [tokens_of(text) for text in batch["text"]]
            for words, keys in ((1, tokens), (2, [pairs_of(t) for t in tokens])):
                key, count = np.unique(np.concatenate(keys), return_counts=True)
                yield pd.DataFrame({"words": np.int8(words), "key": key.view(np.int64), "count": count})

    counted = texts.select(F.col("text").cast("binary")).mapInPandas(run, "words byte, key long, count long")
    return counted.groupBy("words", "key").agg(F.sum("count").alias("count"))


def level_of(count: str, base: float) -> Column:
    """The level of a count on a scale where each level is ``base`` times the one before; 1 has level 1."""
    return F.floor(F.log(base, F.col(count)) + 1e-9).cast("int") + 1


def build_filter(counts: DataFrame, base: float, segment_entries: int, part_segments: int) -> Filter:
    """The filter of all ``counts``, each segment made by one task.

    A segment has about ``segment_entries`` entries at most; ``part_segments``, a power of two, are sent at once.
    """
    spark = counts.sparkSession
    held = counts.select("key", level_of("count", base).alias("level"))
    entries = held.agg(F.sum("level")).first()[0] or 0
    # Keys are unsigned 64-bit numbers held as signed ones; a power of two divides 2^64, so the remainder is the same.
    segments = 1 << (entries // segment_entries).bit_length()
    size = max(64, BITS_PER_ENTRY * entries // segments // 8 * 8)

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bits, keys, levels = np.zeros(size, dtype=bool), rows["key"].to_numpy().view(np.uint64), rows["level"].to_numpy()
        for level in range(1, levels.max() + 1):
            start, step = steps(keys[levels >= level], level)
            for n in range(PROBES):
                bits[bit(start, step, n, size)] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pd.DataFrame({"segment": rows["segment"][:1], "full": bits.mean(), "bits": [packed]})

    segment = F.pmod("key", F.lit(segments)).cast("int")
    filled = held.withColumn("segment", segment).groupBy("segment").applyInPandas(fill, "segment int, full double, bits binary")
    filled, parts, each = saved(filled, "filter"), [], min(segments, part_segments)
    for first in range(0, segments, each):
        bits = np.zeros((each, size // 8), dtype=np.uint8)
        for row in filled.where(F.col("segment").between(first, first + each - 1)).collect():
            bits[row["segment"] - first] = np.frombuffer(row["bits"], dtype=np.uint8)
        parts.append(spark.sparkContext.broadcast(bits))
    full = filled.agg(F.max("full")).first()[0] or 0.0
    return Filter(parts, segments, base, full**PROBES)


def single_words(words: DataFrame, mass: int, base: float) -> np.ndarray:
    """The add-one probability of a word by its level: that of an average training word of the level."""
    means = words.groupBy(level_of("count", base).alias("level")).agg(F.avg("count")).collect()
    counts = np.concatenate([[0.0], base ** np.arange(LEVELS - 1.0)])
    for level, mean in means:
        counts[level] = mean
    return (counts + 1) / mass


def smoothed(
    word: np.ndarray, pair: np.ndarray, before: np.ndarray, model: Filter, single: np.ndarray, prior: float
) -> np.ndarray:
    """The probability of words after others, by the levels of the words, the pairs and the words before.

    Counts of pairs are smoothed by the probabilities of ``single`` words, which weigh as much as ``prior``
    occurrences and the discount on all pairs. The probabilities of all words after one add up to 1 at most:
    counts of pairs are rounded down, that of the word before is rounded up, and false hits have a bound.

    Of the many pairs that never occurred some are found in the filter, the fewer the higher the level. So a
    pair of level n counts for no more than ``TRUST * prior`` times its word's probability times
    ``(TRUST / false_hit) ** n``. Over all words and levels, false hits then add up to the ``false`` below.
    """
    chance = single[np.minimum(word, LEVELS - 1)]
    trusted = TRUST * prior * chance * max(1.0, TRUST / max(model.false_hit, 1e-6)) ** np.minimum(pair, 30)
    seen = np.where(pair > 0, np.minimum(model.least(np.minimum(pair, np.minimum(word, before))), trusted), 0)
    total, false = model.most(before), prior * TRUST * TRUST / (1 - TRUST) if model.false_hit else 0.0
    return ((1 - DISCOUNT) * seen + (prior + DISCOUNT * total) * chance) / (total + prior + false)


def log_probabilities(texts: list[np.ndarray], model: Filter, single: np.ndarray, prior: float) -> np.ndarray:
    """The log10 probability of each text's tokens, each after the one before it."""
    tokens = np.concatenate(texts)
    word, pair = np.split(model.levels(np.concatenate([tokens, pairs_of(tokens)])), 2)
    # Every text ends with the end token, so the token before a first word is an end too.
    before = np.concatenate([word[-1:], word[:-1]])
    return np.add.reduceat(np.log10(smoothed(word, pair, before, model, single, prior)), np.cumsum([0, *map(len, texts[:-1])]))


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    frequent_share: float = 2.0**-18,
    base: float = 1.4,
    prior: float = 300.0,
    segment_entries: int = 1 << 20,
    part_segments: int = 64,
) -> DataFrame:
    """``docs`` scored by a model of the rows for which ``learn_from`` is true.

    Returns for each row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training
    rows hold), ``train_tokens``, ``base_score`` (add-one probability by exact counts of words,
    log10) and ``score`` (log10 probability by the filter's model).

    The filter holds all words and pairs of words of the training rows. It grows with the corpus and is
    broadcast in parts of ``part_segments`` segments of ``segment_entries`` bytes each; a task reads one part
    after another for each slice of texts. Exact counts of words that make up ``frequent_share`` of the
    tokens or more are broadcast too, ``1 / frequent_share`` at most; those of all other words are joined.

    Null and empty texts are one end token. Repeated rows are each scored, null ids too. Without training rows
    the model holds nothing and all tokens are equally likely. Other columns are ignored.
    """
    spark = docs.sparkSession
    held_out = ~F.coalesce(learn_from, F.lit(False))
    # As text, ids stay exact in pandas beside a null one.
    rows = docs.select(F.col("doc_id").cast("long").cast("string"), held_out.alias("held_out"), F.col("text").cast("binary"))
    counts = saved(ngram_counts(rows.where("not held_out")), "ngrams")
    words = counts.where("words = 1")
    types, tokens = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    mass = tokens + types + 1
    model, single = build_filter(counts, base, segment_entries, part_segments), single_words(words, mass, base)

    frequent_from = max(1.0, tokens * frequent_share)
    frequent = words.where(F.col("count") >= frequent_from).select("key", "count").toPandas()
    order = np.argsort(frequent["key"].to_numpy().view(np.uint64))
    keys = np.concatenate([frequent["key"].to_numpy().view(np.uint64)[order], [np.uint64(2**64 - 1)]])
    table = spark.sparkContext.broadcast((keys, np.concatenate([frequent["count"].to_numpy()[order], [0]])))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        keys, exact = table.value
        for batch in slices(batches, 4 << 20):
            found, texts = [], [tokens_of(text) for text in batch["text"]]
            scores = log_probabilities(texts, model, single, prior)
            for doc_id, held_out, text, score in zip(batch["doc_id"], batch["held_out"], texts, scores, strict=True):
                at = np.searchsorted(keys, text)
                count = np.where(keys[at] == text, exact[at], 0)
                rest = text[count == 0].view(np.int64)
                known = count[count > 0]
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                found.append((row, doc_id, held_out, len(text), len(known), np.log10(known + 1).sum(), score, rest))
                row += 1
            yield pd.DataFrame(found, columns=["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rest"], dtype=object)

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, rest array<long>"
    scored = saved(rows.mapInPandas(run, schema), "scores")
    others = scored.select("row", F.explode("rest").alias("key")).join(words.where(F.col("count") < frequent_from), "key")
    others = others.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    return scored.drop("rest").join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(mass)))).alias("base_score"),
        "score",
    )
