"""How far the sources of a language differ in the words they use, and by which words.

Words are counted without making them strings: pointers to the places in the Arrow buffer where words
start are sorted by the text behind them, eight bytes at a time, with only ties going on to the next eight.
Equal words then lie in a row, and its length and its changes of document give the counts of a source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.arrow import joined, text_slices
from farelake.llm.tables import saved

BYTES_AT_ONCE = 16 << 20
SCALE = 10**9
SMOOTHING = 5
# ASCII letters and every byte of a character beyond ASCII.
IN_TERM = np.array([chr(b).isalpha() or b > 127 for b in range(256)])


def term_pointers(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each term starts, its bytes, and its text. Text ``i`` lies from ``ends[i]`` to ``ends[i + 1]``."""
    inside = np.append(IN_TERM[data], False)
    follows = np.append(False, inside[:-1])
    opens = np.zeros(len(inside), dtype=bool)
    opens[ends] = True
    start = np.flatnonzero(inside & (~follows | opens))
    stop = np.flatnonzero(follows & (~inside | opens))
    return start, stop - start, np.searchsorted(ends, start, side="right") - 1


def equal_terms(data: np.ndarray, start: np.ndarray, size: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal terms of a group lie in a row, by place, and where each such row begins."""
    words = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, dtype=np.uint8)), 8)

    def part(at: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(size[at] - depth, 0, 8)
        value = words[np.minimum(start[at] + depth, len(data))].view(">u8")[:, 0].astype(np.uint64)
        unused = (8 * (8 - left)).astype(np.uint64)
        return np.where(left > 0, value >> np.minimum(unused, np.uint64(63)) << unused, np.uint64(0))

    order = np.arange(len(start))
    keys = part(order, 0)
    order = np.lexsort((keys, group))
    new = np.append(True, (np.diff(keys[order]) != 0) | (np.diff(group[order]) != 0))[: len(order)]
    depth = 8
    while True:
        row = np.cumsum(new) - 1
        longer = np.zeros(row[-1] + 1 if len(row) else 0, dtype=bool)
        longer[row[size[order] > depth]] = True
        slots = np.flatnonzero(longer[row])
        if not len(slots):
            return order, np.flatnonzero(new)
        at, rows = order[slots], row[slots]
        keys = part(at, depth)
        again = np.lexsort((keys, rows))
        order[slots] = at[again]
        new[slots[1:]] |= (np.diff(keys[again]) != 0) & (np.diff(rows) == 0)
        depth += 8


def count_terms(texts: pa.Array, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """For each term of each group: the group, the term, its occurrences, and the texts that hold it."""
    data, ends = joined(texts)
    upper = (data >= ord("A")) & (data <= ord("Z"))
    data = data | (upper.astype(np.uint8) << 5)
    start, size, text = term_pointers(data, ends)
    order, first = equal_terms(data, start, size, group[text])
    if not len(order):
        return np.empty(0, dtype=np.int64), pa.array([], pa.string()), order, order
    counts = np.diff(np.append(first, len(order)))
    new_text = np.append(True, np.diff(text[order]) != 0)
    new_text[first] = True
    held = np.add.reduceat(new_text, first, dtype=np.int64)
    one = order[first]
    offsets = np.append(0, np.cumsum(size[one]))
    letters = np.repeat(start[one] - offsets[:-1], size[one]) + np.arange(offsets[-1])
    terms = pa.StringArray.from_buffers(len(one), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[letters]))
    return group[text[one]], terms, counts, held


def term_counts(docs: DataFrame) -> DataFrame:
    """``n``, the occurrences of each ``term`` by ``lang`` and ``source``, and ``docs``, the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], BYTES_AT_ONCE):
                part = batch[rows]
                label = pa.StructArray.from_arrays([part["lang"], part["source"]], names=["lang", "source"])
                number: dict[tuple, int] = {}
                group = np.array([number.setdefault(tuple(g.values()), len(number)) for g in label.to_pylist()], dtype=np.int64)
                code, terms, counts, held = count_terms(part["text"], group)
                names = [pa.array(side, pa.string()).take(pa.array(code)) for side in zip(*number, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*names, terms, pa.array(counts, pa.int64()), pa.array(held, pa.int64())], names=["lang", "source", "term", "n", "docs"]
                )

    rows = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, as a whole number from 1 on."""
    scaled = (count.cast("decimal(20,0)") + SMOOTHING) * F.lit(SCALE).cast("decimal(11,0)")
    whole = total.cast("decimal(20,0)") + SMOOTHING * terms.cast("decimal(12,0)")
    return 1 + F.call_function("div", scaled, whole)


def source_pairs(shares: DataFrame) -> DataFrame:
    """``lang``, ``i``, ``j`` and ``value``: how far apart the i-th and j-th entry of ``shares`` are, summed over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                rows = batch.filter(pa.compute.equal(batch["lang"], lang))["shares"]
                matrix = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
                n = matrix.shape[1]
                for i in range(n):
                    value = np.abs(matrix - matrix[:, i : i + 1]).sum(axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * n, pa.string()), pa.array([i] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(value)],
                        names=["lang", "i", "j", "value"],
                    )

    parts = shares.mapInArrow(run, "lang string, i int, j int, value long")
    return parts.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """How much the sources of each language differ: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of ASCII letters and characters beyond ASCII, A-Z lower-cased. A language keeps those that
    ``min_docs`` of its documents hold. Each source gives each of them a share in billionths, with 5
    added to every count. Part ``pair`` lists a source's distance to each other source of the language, the sum
    of the differences of shares; part ``term`` the ``top`` terms whose share exceeds that in the whole language most.
    Ranks go by value, then by item.

    Null texts, languages and sources count as empty ones, which are values like any other. Each row is a
    document, also one that repeats. A source without terms is compared as well; a language with one source has no pairs.
    Extra columns are ignored. Shares are exact as long as a term occurs less than 10^20 times.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = term_counts(docs).groupBy("lang", "term")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
    kept = saved(counts.where(F.col("docs") >= min_docs).drop("docs"), "shared-terms")

    totals = kept.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").withColumn("total", F.coalesce("total", F.lit(0)))
    sources = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("total"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    langs = saved(sources.join(terms, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0))), "sources")

    count = F.col("by_source")
    known = kept.join(langs.withColumnRenamed("total", "all"), "lang")
    each = F.transform("sources", lambda s: share(F.coalesce(count[s["source"]], F.lit(0)), s["total"], F.col("terms")))
    shares = saved(known.select("lang", "term", "by_source", each.alias("shares"), share(F.col("n"), F.col("all"), F.col("terms")).alias("usual")), "shares")

    names = langs.select("lang", F.posexplode("sources.source").alias("i", "source"))
    others = names.select("lang", F.col("i").alias("j"), F.col("source").alias("item"))
    pairs = names.join(others, "lang").where("i != j").join(source_pairs(shares.select("lang", "shares")), ["lang", "i", "j"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = shares.join(langs.select("lang", "sources.source"), "lang")
    used = used.select("lang", "term", "by_source", "usual", F.explode(F.arrays_zip("source", "shares")).alias("own"))
    used = used.where((F.col("own.shares") > F.col("usual")) & F.map_contains_key("by_source", F.col("own.source")))
    used = used.select("lang", F.col("own.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("own.shares") - F.col("usual")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).union(used.select("*", rank).where(F.col("rank") <= top))
