"""Connected components of links between rows, on a batch of links and on a whole table of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.tables import saved


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``n - 1`` linked by ``a[i]``-``b[i]``, the smallest node each can reach."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != (up := label[label])).any():
            label = up
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of the links ``a``-``b``.

    Each turn hangs every node's larger neighbours, then its smaller ones, onto the smallest
    node it knows, so chains shorten by half; it ends when only stars are left. Minima are
    taken before the shuffle, and links of a hub are joined by the hub's neighbours, so no
    task needs all links of a node. Nodes without links are absent; no links give no rows.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a != b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = saved(smaller.union(lowest.select("a", "low")).distinct(), "links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
