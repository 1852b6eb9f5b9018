"""Comparing rows that share a bucket, in blocks, so that a large bucket is spread over many tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Compare = Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame]


def in_blocks(rows: DataFrame, key: list[str], row_id: str, size: int) -> DataFrame:
    """Rows of every bucket with two rows or more, with ``low`` and ``high``, the pair of blocks to compare.

    A bucket of up to ``size`` rows is one block. A larger one has its rows dealt to blocks of
    about that many, and each pair of blocks becomes a group of its own. ``side`` is the row's block.
    """
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / size).cast("int")
    dealt = rows.join(counts, key).select(
        *rows.columns, blocks.alias("_blocks"), F.pmod(F.xxhash64(row_id), blocks).cast("int").alias("side")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    paired = dealt.select(*rows.columns, "side", other)
    return paired.select(
        *rows.columns, "side", F.least("side", "_other").alias("low"), F.greatest("side", "_other").alias("high")
    )


def compare_buckets(blocks: DataFrame, key: list[str], compare: Compare, schema: str) -> DataFrame:
    """``compare(rows, i, j)`` on all pairs of rows i < j that share a group of :func:`in_blocks`.

    Within a pair of blocks only rows of different blocks meet, within one block all do. A task
    holds one batch and one unfinished group at a time.
    """
    group = [*key, "low", "high"]

    def pairs(codes: np.ndarray, low: np.ndarray, high: np.ndarray, side: np.ndarray) -> Iterator[tuple]:
        at, step = np.arange(len(codes)), 1
        while len(at := at[at + step < len(codes)]) and len(at := at[codes[at] == codes[at + step]]):
            meets = (low[at] == high[at]) | (side[at] != side[at + step])
            yield at[meets], at[meets] + step
            step += 1

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows[group].to_numpy()
        codes = np.concatenate([[0], np.cumsum((values[1:] != values[:-1]).any(axis=1))])
        found = list(pairs(codes, *(rows[c].to_numpy() for c in ("low", "high", "side"))))
        none = np.empty(0, dtype=np.int64)
        return compare(rows, *(np.concatenate([none, *side]) for side in (zip(*found, strict=True) if found else ((), ()))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            values = batch[group].to_numpy()
            ends = np.flatnonzero((values != values[-1]).any(axis=1))
            cut = ends[-1] + 1 if len(ends) else 0
            if cut or (held and (held[-1][group].to_numpy()[-1] != values[-1]).any()):
                yield work(pd.concat([*held, batch[:cut]], ignore_index=True))
                held = []
            held.append(batch[cut:])
        if held:
            yield work(pd.concat(held, ignore_index=True))

    return blocks.repartition(*group).sortWithinPartitions(*group).mapInPandas(run, schema)
