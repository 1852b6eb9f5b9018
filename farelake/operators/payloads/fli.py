"""Archived flight-library results (fli): each result is a combination of one-way legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.payloads.common import site_payloads, wall_clock, without_copies
from farelake.operators.payloads.legs import hop, journey, leg_columns, point, summary, total

_FLIGHT = T.StructType(
    [
        T.StructField("airline", T.StringType()),
        T.StructField("operating_airline", T.StringType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("departure_airport", T.StringType()),
        T.StructField("arrival_airport", T.StringType()),
        T.StructField("departure_datetime", T.StringType()),
        T.StructField("arrival_datetime", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("aircraft", T.StringType()),
    ]
)
_LEG = T.StructType(
    [
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("stops", T.IntegerType()),
        T.StructField(
            "layovers",
            T.ArrayType(T.StructType([T.StructField("airport", T.StringType()), T.StructField("duration", T.IntegerType())])),
        ),
        T.StructField("legs", T.ArrayType(_FLIGHT)),
    ]
)
RESULTS_SCHEMA = T.ArrayType(T.ArrayType(_LEG))


def fli_combinations(payloads: DataFrame) -> DataFrame:
    """Every combination of every archived answer, with its position."""
    answers = site_payloads(payloads, "fli").select(
        "search_id", "pass_no", "arrival_no", "origin", "destination", "depart_date", "return_date", "nonstop_only", "fetched_at",
        F.from_json("body", RESULTS_SCHEMA).alias("results"),
    )
    return answers.select("*", F.posexplode("results").alias("position", "combination")).drop("results")


def _leg(result: Column) -> Column:
    """A one-way result as a leg summary."""

    def flown(f: Column) -> Column:
        return hop(
            point(f["departure_airport"], wall_clock(f["departure_datetime"])),
            point(f["arrival_airport"], wall_clock(f["arrival_datetime"])),
            minutes=f["duration"],
            airline=f["airline"],
            operator=F.when(f["operating_airline"] != f["airline"], f["operating_airline"]),
            aircraft=f["aircraft"],
        )

    layovers = result["layovers"]
    stated = {
        "stops": result["stops"],
        "duration_min": result["duration"],
        "layover_airports": F.nullif(F.array_join(F.transform(layovers, lambda x: x["airport"]), ","), F.lit("")),
        "layover_min": total(F.transform(layovers, lambda x: x["duration"])),
    }
    return summary(journey(F.transform(result["legs"], flown), **stated))


def pair_fli_legs(payloads: DataFrame) -> DataFrame:
    """Two-leg combinations with their price and per-leg carrier, operator, stops and duration.

    The price is the return leg's when it has one (the combined fare), else the outbound's.
    """
    combos = fli_combinations(payloads).where(F.size("combination") == 2)
    out, back = F.get(F.col("combination"), 0), F.get(F.col("combination"), 1)
    pairs = combos.select(
        "search_id",
        "pass_no",
        "arrival_no",
        F.col("position").cast("int").alias("position"),
        F.coalesce(back["price"], out["price"]).alias("price"),
        _leg(out).alias("outbound"),
        _leg(back).alias("return"),
        F.coalesce(back["currency"], out["currency"]).alias("currency"),
        "origin", "destination", "depart_date", "return_date", "nonstop_only", "fetched_at",
    )
    flat = pairs.select("*", *leg_columns("outbound", F.col("outbound")), *leg_columns("return", F.col("return")))
    return without_copies(flat.drop("outbound", "return"), "position").drop("pass_no")


PAIR_FLI_LEGS_COLUMNS = [
    "search_id", "arrival_no", "position", "price",
    "outbound_airline", "outbound_operated_by", "outbound_stops", "outbound_duration_min",
    "return_airline", "return_operated_by", "return_stops", "return_duration_min",
]

PAIR_FLI_LEGS_SQL = """
WITH p AS (SELECT DISTINCT search_id, arrival_no, body FROM payloads WHERE site = 'fli'),
c AS (SELECT search_id, arrival_no, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS position, body FROM p),
x AS (SELECT search_id, arrival_no, CAST(position AS INTEGER) AS position,
             json_extract(body, '$[' || position || ']') AS combo FROM c)
SELECT search_id, arrival_no, position,
  coalesce(CASE WHEN json_type(combo, '$[1].price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(combo, '$[1].price') AS DOUBLE) END,
           CASE WHEN json_type(combo, '$[0].price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(combo, '$[0].price') AS DOUBLE) END) AS price,
  json_extract_string(combo, '$[0].legs[0].airline') AS outbound_airline,
  CASE WHEN json_extract_string(combo, '$[0].legs[0].operating_airline') <> json_extract_string(combo, '$[0].legs[0].airline')
       THEN json_extract_string(combo, '$[0].legs[0].operating_airline') END AS outbound_operated_by,
  CAST(json_extract(combo, '$[0].stops') AS INTEGER) AS outbound_stops,
  CAST(json_extract(combo, '$[0].duration') AS INTEGER) AS outbound_duration_min,
  json_extract_string(combo, '$[1].legs[0].airline') AS return_airline,
  CASE WHEN json_extract_string(combo, '$[1].legs[0].operating_airline') <> json_extract_string(combo, '$[1].legs[0].airline')
       THEN json_extract_string(combo, '$[1].legs[0].operating_airline') END AS return_operated_by,
  CAST(json_extract(combo, '$[1].stops') AS INTEGER) AS return_stops,
  CAST(json_extract(combo, '$[1].duration') AS INTEGER) AS return_duration_min
FROM x WHERE json_array_length(combo) = 2
"""


def fli_offers(pairs: DataFrame) -> DataFrame:
    """Two-leg combinations with a price, in the offer layout."""
    return pairs.where(F.col("price").isNotNull()).withColumn("site", F.lit("fli")).withColumn("booking_provider", F.lit("")).withColumn(
        "currency", F.coalesce("currency", F.lit("USD"))
    )
