"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over each text, and the text is cut where the least hash of a stretch changes. Such cuts depend
on the bytes around them only, so insertions move no cut further on, and a passage is cut alike wherever it
stands. Chunks with equal digests are compared as one. Chunks that lie at the same cut but differ hold the end
of a passage: they are compared stretch by stretch, which gives its true ends and the first document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.digests import least
from farelake.llm.language_model import mixed
from farelake.llm.tables import saved, slices

BLOCK = 1 << 16
# The bytes that a 64-bit gear hash remembers.
REACH = 64
# More different chunks than this at one cut are compared across tasks.
CROWD = 20_000
BYTES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C13


class Digests:
    """64-bit digests of any parts of a text of ``longest`` bytes or less, from sums over its beginnings."""

    def __init__(self, longest: int):
        self.powers, self.inverse = (
            np.multiply.accumulate(np.array([1, *[f] * longest], dtype=np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64))
        )

    def sums(self, text: bytes) -> np.ndarray:
        """What ``of`` needs of a text."""
        data = np.frombuffer(text, dtype=np.uint8)
        return np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(BYTES[data] * self.powers[: len(data)])])

    def of(self, sums: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The digests of the parts of ``size`` bytes from ``start`` on."""
        return mixed((sums[start + size] - sums[start]) * self.inverse[start] + size.astype(np.uint64))

    def each(self, sums: np.ndarray, size: int) -> np.ndarray:
        """The digests of all parts of ``size`` bytes."""
        return mixed((sums[size:] - sums[:-size]) * self.inverse[: len(sums) - size] + np.uint64(size))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash of each ``REACH`` bytes: it doubles with every byte, whose own number is added, so older bytes drop out."""
    found, have = BYTES[data], 1
    while have < REACH:
        found, have = (found[:-have] << np.uint64(have)) + found[have:], 2 * have
    return found


def chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Each text's chunks: stretches of ``min_bytes`` in a row with the same least gear hash, the ``cut``.

    A chunk has the ``digest`` of all its bytes. Its first stretch begins at ``start``, the last just before ``stop``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digests = Digests(BLOCK + min_bytes)
        for batch in slices(batches):
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for begin in range(0, len(text) - min_bytes + 1, BLOCK):
                    part = text[begin : begin + BLOCK + min_bytes - 1]
                    cuts = least(gear_hashes(np.frombuffer(part, dtype=np.uint8)), min_bytes - REACH + 1)
                    start = np.concatenate([[0], np.flatnonzero(cuts[1:] != cuts[:-1]) + 1])
                    stop = np.append(start[1:], len(cuts))
                    digest = digests.of(digests.sums(part), start, stop - start + min_bytes - 1)
                    found.append((cuts[start], digest, np.full(len(start), doc_id), start + begin, stop + begin))
            if found:
                cut, digest, doc_id, start, stop = map(np.concatenate, zip(*found, strict=True))
                columns = {"cut": cut.view(np.int64), "digest": digest.view(np.int64), "doc_id": doc_id, "start": start, "stop": stop}
                yield pd.DataFrame(columns)

    return texts.mapInPandas(run, "cut long, digest long, doc_id long, start long, stop long")


def chunk_texts(texts: DataFrame, wanted: DataFrame, min_bytes: int) -> DataFrame:
    """The ``wanted`` chunks with their bytes as ``text``, in place of where they are."""
    names = [c for c in wanted.columns if c not in ("doc_id", "start", "stop")]
    spans = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", *names)).alias("spans"))
    rows = texts.join(spans, "doc_id").select("text", F.explode("spans").alias("span"))
    size = F.col("span.stop") - F.col("span.start") + min_bytes - 1
    part = F.substring("text", (F.col("span.start") + 1).cast("int"), size.cast("int"))
    return rows.select(*(f"span.{c}" for c in names), size.alias("size"), part.alias("text")).where("octet_length(text) = size").drop("size")


def stretches(rows: pd.DataFrame, digests: Digests, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digest of every stretch of the chunks, its row, and its place in the chunk."""
    each, row = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
    for n, (text, digest) in enumerate(zip(rows["text"], rows["digest"], strict=True)):
        sums = digests.sums(text)
        # Another text with the same id may have other bytes there.
        if digests.of(sums, np.array([0]), np.array([len(text)])).view(np.int64)[0] == digest:
            each.append(digests.each(sums, min_bytes))
            row.append(np.full(len(each[-1]), n))
    places = np.concatenate([np.arange(len(e)) for e in each])
    return np.concatenate(each), np.concatenate(row), places


def compare_chunks(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Where the chunks have stretches that two documents or more hold, and the first of these documents.

    Chunks come with their ``text`` and the lowest and highest document that has them, ``low`` and ``high``. Equal stretches
    lie at the same cut, so whole cuts are compared in a task, some thousand chunks at a time.
    """

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        each, row, place = stretches(rows, Digests(BLOCK + 2 * min_bytes), min_bytes)
        order = np.argsort(each, kind="stable")
        new = np.append(True, np.diff(each[order]) != 0)[: len(order)]
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        low, high = np.full(len(order), -1), np.full(len(order), -1)
        if len(order):
            low[order] = np.minimum.reduceat(rows["low"].to_numpy()[row[order]], first)[group]
            high[order] = np.maximum.reduceat(rows["high"].to_numpy()[row[order]], first)[group]
        shared = low < high
        starts = np.append(True, (np.diff(row) != 0) | (np.diff(low) != 0) | (shared[1:] != shared[:-1]))[: len(row)]
        begin = np.flatnonzero(starts)
        size = np.diff(np.append(begin, len(row)))
        begin, size = begin[shared[begin]], size[shared[begin]]
        return pd.DataFrame({"digest": rows["digest"].to_numpy()[row[begin]], "start": place[begin], "stop": place[begin] + size, "first_doc": low[begin]})

    buckets = max(1, rows.count() // CROWD)
    return rows.groupBy(F.pmod("cut", F.lit(buckets))).applyInPandas(work, "digest long, start long, stop long, first_doc long")


def compare_crowded(rows: DataFrame, min_bytes: int) -> DataFrame:
    """As :func:`compare_chunks`, for cuts at which more chunks lie than a task should hold: each stretch is a row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            each, row, place = stretches(batch, Digests(BLOCK + 2 * min_bytes), min_bytes)
            same = {c: batch[c].to_numpy()[row] for c in ("digest", "low", "high")}
            yield pd.DataFrame({"stretch": each.view(np.int64), "start": place, **same})

    each = rows.mapInPandas(run, "stretch long, start long, digest long, low long, high long")
    ends = each.groupBy("stretch").agg(F.min("low").alias("first_doc"), F.max("high").alias("last")).where("first_doc < last")
    held = each.join(ends, "stretch").select("digest", "start", (F.col("start") + 1).alias("stop"), "first_doc")
    return joined_runs(held, "digest")


def joined_runs(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` of a ``key`` that follow each other and have the same ``first_doc``, as one row."""
    order = Window.partitionBy(key).orderBy("start", "stop", "first_doc")
    follows = (F.lag("stop").over(order) >= F.col("start")) & (F.lag("first_doc").over(order) == F.col("first_doc"))
    rows = rows.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("new").over(order))
    return rows.groupBy(key, "run").agg(*(f(c).alias(c) for f, c in ((F.min, "start"), (F.max, "stop"), (F.min, "first_doc")))).drop("run")


def repeated_passages(docs: DataFrame, min_bytes: int = 180, crowd: int = CROWD) -> DataFrame:
    """Passages that other documents hold too: ``doc_id``, ``start``, ``bytes`` and ``first_doc``.

    Every passage of ``min_bytes`` or more is found, from its first to its last equal byte. ``first_doc`` is the
    smallest id that holds all of it: the document itself where the passage comes first. Where that
    changes, one passage ends and the next begins; the two overlap by less than ``min_bytes``.
    ``crowd`` is how many different chunks one cut may have in a task; it doesn't change the result.

    Null and empty texts and rows without an id have no passages; rows that repeat an id are
    one document. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null and text != ''").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    placed = saved(chunks(texts, min_bytes), "chunks")
    ends = F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    shared = placed.groupBy("cut").agg(*ends, (F.min("digest") == F.max("digest")).alias("equal")).where("low < high")
    found = saved(placed.join(shared.drop("high"), "cut"), "shared-chunks")

    # Chunks with equal bytes have equal stretches, so one document's are enough.
    differ = found.where("not equal").drop("low")
    one = differ.groupBy("cut", "digest").agg(F.min(F.struct("doc_id", "start", "stop")).alias("at"), *ends).select("cut", "digest", "at.*", "low", "high")
    crowded = one.groupBy("cut").agg((F.count(F.lit(1)) > crowd).alias("crowded"))
    compared = saved(chunk_texts(texts, one.join(crowded, "cut"), min_bytes), "chunk-texts")
    runs = compare_chunks(compared.where("not crowded"), min_bytes).unionByName(compare_crowded(compared.where("crowded"), min_bytes))
    runs = runs.select("digest", F.col("start").alias("from"), F.col("stop").alias("to"), "first_doc")
    places = differ.join(runs, "digest").select("doc_id", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("stop"), "first_doc")
    passages = joined_runs(found.where("equal").select("doc_id", "start", "stop", F.col("low").alias("first_doc")).union(places), "doc_id")
    return passages.select("doc_id", "start", (F.col("stop") - F.col("start") + min_bytes - 1).alias("bytes"), "first_doc")


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with each passage cut from ``text`` except in the document that holds it first.

    A document without passages is unchanged. A character that a cut would split goes with it.
    """
    later = passages.where("first_doc < doc_id").groupBy(F.col("doc_id").alias("_id"))
    later = later.agg(F.array_sort(F.collect_list(F.struct("start", "bytes"))).alias("_cuts"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        kept = []
        for text, spans in zip(texts, cuts, strict=True):
            if text is not None and spans is not None:
                data, end, parts = text.encode(), 0, []
                for span in spans:
                    parts.append(data[end : span["start"]].decode(errors="ignore"))
                    end = span["start"] + span["bytes"]
                text = "".join([*parts, data[end:].decode(errors="ignore")])
            kept.append(text)
        return pd.Series(kept, dtype=object)

    joined = docs.join(later, F.col("doc_id") == F.col("_id"), "left")
    return joined.select(*(cut("text", "_cuts").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns))
