"""Reading tables, and keeping intermediate ones in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import saved as saved
from farelake.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def lowest(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, those with the lowest ``key``, a 64-bit hash of the row.

    Rows that can't be among them go first, so that tasks hand on about twice as many in all.
    """
    share = min(1.0, 2 * most / max(1, rows.count()))
    return rows.where(F.col(key) <= int(2**63 * (2 * share - 1)) - 1).orderBy(key).limit(most)


def slices(batches: Iterator[pd.DataFrame], size: int = 8 << 20) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` with about ``size`` characters or bytes of ``text`` at a time, one row at least."""
    for batch in batches:
        seen = np.cumsum([len(text) if text is not None else 0 for text in batch["text"]])
        for _, rows in batch.groupby(seen // size, sort=False):
            yield rows
