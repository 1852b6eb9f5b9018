"""Exporting offers as price-sorted CSV or JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.schemas import OFFER_COLUMNS

EXPORT_FORMATS = ("csv", "json")


def sorted_offers(offers: DataFrame) -> DataFrame:
    """Offers without the snapshot stamp, cheapest first and unpriced last."""
    return offers.select(*OFFER_COLUMNS).orderBy(F.asc_nulls_last("price"))


def export_results(offers: DataFrame, path: str, fmt: str) -> int:
    """Write offers sorted by price to ``path`` as ``csv`` (with header) or ``json`` (JSON Lines).

    The sort range-partitions the rows, so part files hold consecutive price ranges
    and read in file order they are the sorted list; no single task writes all of
    it.  An empty input writes nothing.  Returns the number of rows written.
    """
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; expected one of {EXPORT_FORMATS}")
    ordered = sorted_offers(offers)
    rows = ordered.count()
    if rows == 0:
        return 0
    writer = ordered.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.json(path)
    return rows
