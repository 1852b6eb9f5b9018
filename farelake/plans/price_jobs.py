"""Jobs on what trips cost over time, from the raw history of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import trip_prices
from farelake.session import scratch_dir
from farelake.sources.lake import write_days
from farelake.sources.tables import read_table


def _site_prices(spark: SparkSession, root: str) -> DataFrame:
    return trip_prices.site_prices(read_table(spark, root, "fares"), read_table(spark, root, "rates"))


def build_trip_price_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each trip's best clean dollar fare per day, its fare before, and whether it is a record low.

    Writes the table to ``<out>/trip_prices``, partitioned by day, and the offers left out, each with its
    reason, to ``<out>/left_out``. Returns the table read back.
    """
    out = out or scratch_dir(spark, "trip-prices")
    table = trip_prices.trip_prices(_site_prices(spark, root))
    write_days(table, f"{out}/trip_prices")
    left_out = trip_prices.left_out_offers(read_table(spark, root, "fares"), read_table(spark, root, "rates"))
    left_out.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/left_out")
    return spark.read.schema(table.schema).parquet(f"{out}/trip_prices").select(table.columns)


def compare_source_prices(spark: SparkSession, root: str) -> DataFrame:
    """Which of two sites is cheaper for the same trip and day, how often and by how much."""
    return trip_prices.compare_sources(_site_prices(spark, root))


def search_weekday_effect(spark: SparkSession, root: str) -> DataFrame:
    """Whether fares look cheaper on some weekdays of searching."""
    return trip_prices.weekday_effect(read_table(spark, root, "fares"))


def build_route_fare_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A daily price index per route, written to ``<out>/fare_index`` and read back."""
    out = out or scratch_dir(spark, "fare-index")
    index = trip_prices.fare_index(trip_prices.trip_prices(_site_prices(spark, root)))
    index.write.mode("overwrite").parquet(f"{out}/fare_index")
    return spark.read.schema(index.schema).parquet(f"{out}/fare_index")


def low_fare_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long record-low fares last, per route."""
    return trip_prices.low_fare_survival(trip_prices.trip_prices(_site_prices(spark, root)))


def flexible_date_savings(spark: SparkSession, root: str) -> DataFrame:
    """What leaving or returning a day earlier or later would save."""
    return trip_prices.date_flexibility(trip_prices.trip_prices(_site_prices(spark, root)))
