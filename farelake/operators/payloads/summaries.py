"""Text-summary listings (flightpowers): prices, ``13 hr 5 min`` durations and year-less times.

Times come as ``8:35 PM on Thu, Oct 15``: the year is the one (of the leg date's
year and its two neighbours) that puts the date nearest the leg date, the leg
date being the search's depart or return date, one day later for arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.payloads.common import site_payloads, without_copies

LEGS = {"outbound": "departure_flight_", "return": "return_flight_"}
_FIELDS = ["airline", "stops", "duration", "departure_description", "arrival_description"]
LISTING_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("from_airport", T.StringType()),
            T.StructField("to_airport", T.StringType()),
            T.StructField("total_price_as_number", T.DoubleType()),
            T.StructField("price_range_in_relation_to_other_periods", T.StringType()),
            T.StructField("buy_link", T.StringType()),
        ]
        + [
            T.StructField(f"{prefix}{name}", T.IntegerType() if name == "stops" else T.StringType())
            for prefix in LEGS.values()
            for name in _FIELDS
        ]
    )
)
DURATION_PATTERN = r"^\s*(?:(\d+)\s*hr)?\s*(?:(\d+)\s*min)?\s*$"
MOMENT_PATTERN = r"^\s*(\d{1,2}):(\d{2})\s*([AP]M)\s+on\s+\w+,\s+([A-Za-z]{3})\s+(\d{1,2})\s*$"


def duration_minutes(text: Column) -> Column:
    """``H hr M min``, ``H hr`` or ``M min`` as minutes; anything else is NULL."""
    hours = F.regexp_extract(text, DURATION_PATTERN, 1)
    minutes = F.regexp_extract(text, DURATION_PATTERN, 2)
    valid = text.rlike(DURATION_PATTERN) & ((hours != "") | (minutes != ""))
    total = F.coalesce(F.when(hours != "", hours.cast("int") * 60), F.lit(0)) + F.coalesce(
        F.when(minutes != "", minutes.cast("int")), F.lit(0)
    )
    return F.when(valid, total)


def yearless_moment(text: Column, leg_date: Column) -> Column:
    """``h:mm AM|PM on Www, Mon d`` as a wall-clock timestamp in the year nearest ``leg_date``."""
    valid = text.rlike(MOMENT_PATTERN)
    hour12 = F.regexp_extract(text, MOMENT_PATTERN, 1).cast("int")
    minute = F.regexp_extract(text, MOMENT_PATTERN, 2).cast("int")
    pm = F.regexp_extract(text, MOMENT_PATTERN, 3) == "PM"
    month = F.regexp_extract(text, MOMENT_PATTERN, 4)
    day = F.regexp_extract(text, MOMENT_PATTERN, 5)
    hour = F.pmod(hour12, 12) + F.when(pm, 12).otherwise(0)
    year = F.year(leg_date)
    candidates = F.array(
        *[
            F.try_to_date(F.concat_ws("-", (year + offset).cast("string"), month, day), "yyyy-MMM-d")
            for offset in (-1, 0, 1)
        ]
    )
    nearest = F.array_min(
        F.transform(
            F.filter(candidates, lambda d: d.isNotNull()),
            lambda d: F.struct(F.abs(F.datediff(d, leg_date)).alias("distance"), d.alias("date")),
        )
    )["date"]
    moment = F.timestamp_add("MINUTE", hour * 60 + minute, nearest.cast("timestamp_ntz"))
    return F.when(valid & (hour12 >= 1) & (hour12 <= 12) & (minute < 60), moment)


def parse_summary_listings(payloads: DataFrame) -> DataFrame:
    """One row per priced listing: price and typed times, durations and stops of both legs."""
    answers = site_payloads(payloads, "flightpowers").select(
        "search_id", "pass_no", "arrival_no", "origin", "destination", "depart_date", "return_date", "nonstop_only", "fetched_at",
        F.from_json("body", LISTING_SCHEMA).alias("listings"),
    )
    items = answers.select("*", F.posexplode("listings").alias("position", "item")).where(
        F.col("item.total_price_as_number").isNotNull()
    )
    columns = []
    for leg, prefix in LEGS.items():
        leg_date = F.col("depart_date") if leg == "outbound" else F.col("return_date")
        item = F.col("item")
        columns += [
            yearless_moment(item[f"{prefix}departure_description"], leg_date).alias(f"{leg}_depart"),
            yearless_moment(item[f"{prefix}arrival_description"], F.date_add(leg_date, 1)).alias(f"{leg}_arrive"),
            duration_minutes(item[f"{prefix}duration"]).alias(f"{leg}_duration_min"),
            item[f"{prefix}stops"].alias(f"{leg}_stops"),
            item[f"{prefix}airline"].alias(f"{leg}_airline"),
        ]
    listings = items.select(
        "search_id",
        "pass_no",
        "arrival_no",
        F.col("position").cast("int").alias("position"),
        F.col("item.total_price_as_number").alias("price"),
        *columns,
        F.col("item.from_airport").alias("from_airport"),
        F.col("item.to_airport").alias("to_airport"),
        F.col("item.price_range_in_relation_to_other_periods").alias("price_level"),
        "origin", "destination", "depart_date", "return_date", "nonstop_only", "fetched_at",
    )
    return without_copies(listings, "position").drop("pass_no")


SUMMARY_LISTING_COLUMNS = [
    "search_id", "arrival_no", "position", "price",
    "outbound_depart", "outbound_arrive", "outbound_duration_min", "outbound_stops",
    "return_depart", "return_arrive", "return_duration_min", "return_stops",
]


def summary_offers(listings: DataFrame) -> DataFrame:
    """Listings in the offer layout; the return leg's endpoints are the outbound's, swapped."""

    def leg(prefix: str, start: str, end: str) -> list[Column]:
        return [
            F.col(f"{prefix}_airline"),
            F.lit(None).cast("string").alias(f"{prefix}_operated_by"),
            F.col(f"{prefix}_depart"),
            F.col(f"{prefix}_arrive"),
            F.col(start).alias(f"{prefix}_from"),
            F.col(end).alias(f"{prefix}_to"),
            F.col(f"{prefix}_stops"),
            F.col(f"{prefix}_duration_min"),
        ]

    return listings.select(
        "search_id", "fetched_at", "nonstop_only",
        F.lit("flightpowers").alias("site"), "origin", "destination", "depart_date", "return_date", "price",
        F.lit("USD").alias("currency"), F.lit("").alias("booking_provider"),
        *leg("outbound", "from_airport", "to_airport"),
        *leg("return", "to_airport", "from_airport"),
        F.col("price_level").alias("price_prediction"),
    )
