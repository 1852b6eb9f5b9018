"""SimHash fingerprints of texts, and groups of texts whose fingerprints are nearly equal.

Pairs are found by the pigeonring principle: with the 64 bits in ``max_bits + 1`` segments on
a ring, two fingerprints that differ in ``max_bits`` bits at most have a segment from which on
every chain of segments stays within its proportional share of the differing bits. So that
segment is equal, and the next one differs in one bit at most: one of its halves is equal too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.buckets import compare_buckets, in_blocks
from farelake.llm.components import component_ids, smallest_linked
from farelake.llm.tables import saved

SEED = 42
ROWS_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text's shingles of words, A-Z lower-cased, as a signed integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), ROWS_AT_ONCE):
        bits = np.unpackbits(hashes[i : i + ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a text without words has fingerprint 0."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, shingle) for t in batch["text"]]})

    # As text, ids stay exact in pandas beside a null one.
    texts = docs.select(F.col("doc_id").cast("long").cast("string"), F.col("text").cast("binary"))
    return texts.mapInPandas(run, "doc_id string, fingerprint long").withColumn("doc_id", F.col("doc_id").cast("long"))


def segments(count: int) -> list[tuple[int, int]]:
    """First bit and width of each of ``count`` segments of 64 bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def ring_keys(bits: Column, max_bits: int) -> Column:
    """Keys that two fingerprints share if a segment and a half of the next one are equal."""

    def part(first: int, width: int) -> Column:
        return F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << width) - 1))

    ring, keys = segments(max_bits + 1), []
    for i, own in enumerate(ring):
        first, width = ring[(i + 1) % len(ring)]
        for half in ((first, width // 2), (first + width // 2, width - width // 2)):
            keys.append(F.struct(F.lit(i).alias("segment"), F.lit(half[0]).alias("half"), part(*own).alias("own"), part(*half).alias("next")))
    return F.array(*keys)


def near_pairs(x: np.ndarray, segment: np.ndarray, max_bits: int) -> np.ndarray:
    """Which differences ``x`` (XOR of fingerprints) keep to the budget of every chain from ``segment`` on."""
    ring = np.array(segments(max_bits + 1))
    alive, total = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
    for step in range(len(ring)):
        first, width = ring[(segment[alive] + step) % len(ring)].T
        part = (x[alive] >> first.astype(np.uint64)) & ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))
        total[alive] += np.bitwise_count(part)
        alive = alive[total[alive] * len(ring) <= (step + 1) * max_bits]
    return alive


def near_groups(prints: DataFrame, max_bits: int = 2, block: int = 256) -> DataFrame:
    """``fingerprint`` and ``component_id`` for fingerprints that link with another one.

    Fingerprints that differ in ``max_bits`` bits or fewer (below 32) link; ``component_id`` is
    the smallest ``doc_id`` reachable, also through rows without an id. Copies are one row here, and large buckets are compared in blocks.
    """
    texts = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "simhash")
    keyed = texts.select("fingerprint", F.explode(ring_keys(F.col("fingerprint"), max_bits)).alias("key")).select("fingerprint", "key.*")
    key = ["segment", "half", "own", "next"]

    def compare(rows: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
        prints = rows["fingerprint"].to_numpy()
        bits = prints.view(np.uint64)
        near = near_pairs(bits[i] ^ bits[j], rows["segment"].to_numpy()[i], max_bits)
        label = smallest_linked(len(rows), i[near], j[near])
        linked = np.flatnonzero(label != np.arange(len(rows)))
        return pd.DataFrame({"a": prints[linked], "b": prints[label[linked]]})

    links = compare_buckets(in_blocks(keyed, key, "fingerprint", block), key, compare, "a long, b long")
    groups = texts.join(component_ids(links).withColumnRenamed("node", "fingerprint"), "fingerprint")
    firsts = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(firsts, "component").select("fingerprint", "component_id")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest id linked, for every row.

    Null and empty texts have fingerprint 0 and link like any other. Rows with a null id get
    the group of their fingerprint. Repeated rows stay; other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    groups = near_groups(prints, max_bits)
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = firsts.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of :func:`simhash_groups`: the one with the smallest id.

    Of rows that repeat that id, all stay; rows without an id stay.
    """
    groups = simhash_groups(docs, shingle, max_bits)
    later = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
