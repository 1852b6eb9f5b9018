"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.buckets import compare_buckets, in_blocks
from farelake.llm.components import component_ids, smallest_linked
from farelake.llm.tables import saved


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the row length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def cross_polytope(x: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Two bucket codes per table for each unit vector: its own, and that of its closest other bucket.

    A hash is the closest of the axes and their opposites after a pseudo-random rotation (three
    rounds of sign flips and a Hadamard transform). The second probe changes the hash whose two
    best axes are closest.
    """
    n, width = len(x), 1 << max(x.shape[1] - 1, 1).bit_length()
    padded = np.zeros((n, width))
    padded[:, : x.shape[1]] = x
    codes, rng = np.empty((n, tables, 2), dtype=np.int64), np.random.default_rng(7)
    for table in range(tables):
        best, second, gap = (np.empty((n, hashes), dtype=t) for t in (np.int64, np.int64, float))
        for h in range(hashes):
            y = padded
            for _ in range(3):
                y = hadamard(y * rng.choice([-1.0, 1.0], width))
            size, row = np.abs(y), np.arange(n)
            for place in (best, second):
                axis = size.argmax(axis=1)
                place[:, h] = 2 * axis + (y[row, axis] < 0)
                gap[:, h] = size[row, axis] if place is best else gap[:, h] - size[row, axis]
                size[row, axis] = -1
        turn, row = gap.argmin(axis=1), np.arange(n)
        other = best.copy()
        other[row, turn] = second[row, turn]
        for probe, axes in enumerate((best, other)):
            code = np.full(n, table, dtype=np.int64)
            for h in range(hashes):
                code = code * 2 * width + axes[:, h]
            codes[:, table, probe] = code
    return codes


def hashed(vectors: DataFrame, tables: int, hashes: int) -> DataFrame:
    """Unit vectors in double precision with their bucket codes; ``vectors`` must be usable."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [np.asarray(v, dtype=float) for v in batch["embedding"]]
            for size in {len(r) for r in rows}:
                at = [i for i, r in enumerate(rows) if len(r) == size]
                x = np.stack([rows[i] for i in at])
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
                codes = cross_polytope(x, tables, hashes).reshape(len(at), -1)
                ids, copies = (batch[c].to_numpy()[at] for c in ("vec_id", "copies"))
                yield pd.DataFrame({"vec_id": ids, "copies": copies, "size": size, "unit": list(x), "codes": list(codes)})

    return vectors.mapInPandas(run, "vec_id long, copies long, size int, unit array<double>, codes array<long>")


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each different usable ``embedding`` once, with the smallest ``vec_id`` that has it and its number of ``copies``."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull())
    return usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))


def near_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, tables: int = 12, hashes: int = 2, block: int = 256
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every id.

    Vectors that share a bucket are compared, and link at ``min_cosine`` or more, in double
    precision; ``n_links`` counts them, ``component_id`` is the smallest id reachable and
    ``kept`` marks it. A pair that shares several buckets counts in the first of them only.
    Equal vectors are compared as one and counted as many, so the work doesn't grow with the
    square of their number. Large buckets are compared in blocks.

    Null, empty and zero vectors and those with a null or non-finite component link with
    nothing, nor do vectors of different lengths. Rows that repeat an id are one vector, the
    smallest of them. Other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    vectors = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    different = saved(distinct_vectors(vectors), "distinct-vectors")
    placed = saved(hashed(different, tables, hashes), "vectors")
    keyed = placed.select("vec_id", "copies", "size", "unit", "codes", F.explode(F.array_distinct("codes")).alias("code"))

    def compare(rows: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
        ids = rows["vec_id"].to_numpy()
        if not len(i):
            return pd.DataFrame({"vec_id": ids[:0], "linked": ids[:0], "n": ids[:0]})
        # Every group holds vectors of one length, but a batch may hold groups of several.
        near = np.zeros(len(i), dtype=bool)
        for size, members in rows.groupby("size").indices.items():
            unit, place = np.stack(rows["unit"].to_numpy()[members]), np.empty(len(rows), dtype=np.int64)
            place[members] = np.arange(len(members))
            here = np.flatnonzero(rows["size"].to_numpy()[i] == size)
            for at in np.array_split(here, len(here) // 50_000 + 1):
                near[at] = np.einsum("ij,ij->i", unit[place[i[at]]], unit[place[j[at]]]) >= min_cosine
        i, j = i[near], j[near]
        codes, own = np.stack(rows["codes"].to_numpy()).reshape(len(rows), -1, 2), rows["code"].to_numpy()
        first = np.full(len(i), np.iinfo(np.int64).max)
        for table in range(codes.shape[1]):
            for p, q in ((0, 0), (0, 1), (1, 0), (1, 1)):
                a, b = codes[i, table, p], codes[j, table, q]
                first = np.where(a == b, np.minimum(first, a), first)
        i, j = i[first == own[i]], j[first == own[i]]
        label = smallest_linked(len(rows), i, j)
        copies, n = rows["copies"].to_numpy(), np.zeros(len(rows), dtype=np.int64)
        np.add.at(n, i, copies[j])
        np.add.at(n, j, copies[i])
        return pd.DataFrame({"vec_id": ids, "linked": ids[label], "n": n})[n > 0]

    blocks = in_blocks(keyed, ["code", "size"], "vec_id", block)
    links = saved(compare_buckets(blocks, ["code", "size"], compare, "vec_id long, linked long, n long"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = component_ids(links.select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    found = counts.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    found = different.join(found, "vec_id", "left").select(
        "embedding",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return vectors.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
