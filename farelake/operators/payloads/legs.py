"""Journeys: one leg of a trip as a chain of hops, and its summary in the columns of an offer.

A source hands over its flights as hops, in order, and whatever it states about the whole leg, under the names of
the offer's columns. One walk along the chain gathers what the hops tell; a statement of the source wins over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.schemas import LEG_FIELDS, OFFER_FIELDS

POINT = "struct<airport: string, at: timestamp_ntz>"
HOP = f"struct<start: {POINT}, end: {POINT}, minutes: int, airline: string, operator: string, aircraft: string, cabin: string>"
STATED = f"struct<{', '.join(f'`{name}`: {dtype.simpleString()}' for name, dtype in LEG_FIELDS)}>"
JOURNEY = f"struct<hops: array<{HOP}>, stated: {STATED}>"
# What is known after some hops: the first and the last, minutes in the air and on the ground, and where one changed flights.
WALK = f"struct<first: {HOP}, last: {HOP}, flown: int, waited: int, stays: array<string>, moved: boolean>"


def point(airport: Column | None = None, at: Column | None = None) -> Column:
    """An end of a hop: an airport and the local time there."""
    return _struct({"airport": airport, "at": at}, {"airport": "string", "at": "timestamp_ntz"})


def _struct(values: dict, types: dict) -> Column:
    """A struct of given types, NULL where there is no value."""
    return F.struct(*((F.lit(None) if values.get(n) is None else values[n]).cast(t).alias(n) for n, t in types.items()))


def hop(start: Column, end: Column, **about: Column) -> Column:
    """A flight from one :func:`point` to another, with any of ``minutes``, ``airline``, ``operator``, ``aircraft`` and ``cabin``."""
    texts = dict.fromkeys(("airline", "operator", "aircraft", "cabin"), "string")
    return _struct({"start": start, "end": end, **about}, {"start": POINT, "end": POINT, "minutes": "int", **texts})


def journey(hops: Column, **stated: Column) -> Column:
    """A leg's hops, and what its source states about it by the names of :data:`~farelake.schemas.LEG_FIELDS`."""
    return F.struct(hops.alias("hops"), _struct(stated, dict(LEG_FIELDS)).alias("stated"))


def total(minutes: Column) -> Column:
    """The sum of some minutes; NULL if there are none, or one of them is unknown."""
    return F.when(F.size(minutes) > 0, F.aggregate(minutes, F.lit(0), lambda a, b: a + b.cast("int")))


def _step(walk: Column, hop_: Column, unknown_differs: bool) -> Column:
    """The walk with one more hop; between hops lies a stay."""
    before, here = walk["last"]["end"], hop_["start"]
    begins = walk["last"].isNull()
    same = before["airport"].eqNullSafe(here["airport"]) if unknown_differs else F.coalesce(before["airport"] == here["airport"], F.lit(True))
    stay = F.timestamp_diff("MINUTE", before["at"], here["at"]).cast("int")
    return F.struct(
        F.coalesce(walk["first"], hop_).alias("first"),
        hop_.alias("last"),
        (walk["flown"] + F.nullif(hop_["minutes"], F.lit(0))).alias("flown"),
        F.when(begins, 0).otherwise(walk["waited"] + stay).alias("waited"),
        F.when(begins, walk["stays"]).otherwise(F.array_append(walk["stays"], before["airport"])).alias("stays"),
        (walk["moved"] | (~begins & ~same)).alias("moved"),
    )


def summary(value: Column, unknown_differs: bool = True) -> Column:
    """A :func:`journey` as one struct with the leg columns of an offer, NULL where nothing tells.

    A leg without a stop has no layover and no airport change. An unstated duration is that of all flights and stays.
    With ``unknown_differs``, leaving a known airport after landing at an unknown one, or the other way round, is a change.
    """
    nowhere = F.struct(F.lit(None), F.lit(None), F.lit(0), F.lit(0), F.array().cast("array<string>"), F.lit(False)).cast(WALK)

    def told(walk: Column, stated: Column) -> Column:
        first, last, stays = walk["first"], walk["last"], walk["stays"]
        changes = F.size(stays)
        waited = F.coalesce(stated["layover_min"], F.when(changes > 0, walk["waited"]))
        stops = F.coalesce(stated["stops"], F.when(last.isNotNull(), changes))
        found = {
            "airline": first["airline"],
            "operated_by": first["operator"],
            "equipment": first["aircraft"],
            "from": first["start"]["airport"],
            "depart": first["start"]["at"],
            "to": last["end"]["airport"],
            "arrive": last["end"]["at"],
            "stops": stops,
            "duration_min": F.when(last.isNotNull(), walk["flown"]) + F.coalesce(waited, F.lit(0)),
            "layover_min": waited,
            "layover_airports": F.nullif(F.array_join(stays, ","), F.lit("")),
            "airport_change": F.when(changes > 0, walk["moved"]),
        }
        with_stops = ("layover_min", "layover_airports", "airport_change")
        merged = {name: F.coalesce(stated[name], found[name]) for name, _ in LEG_FIELDS}
        return F.struct(*(F.when(stops != 0, c).alias(n) if n in with_stops else c.alias(n) for n, c in merged.items()))

    def walked(known: Column) -> Column:
        hops = F.coalesce(known["hops"], F.array().cast(f"array<{HOP}>"))
        return F.aggregate(hops, nowhere, lambda walk, h: _step(walk, h, unknown_differs), lambda walk: told(walk, known["stated"]))

    # As an element of an array, the journey is put together once and not again for each of its fields.
    return F.get(F.transform(F.array(value), walked), F.lit(0))


def leg_columns(prefix: str, leg: Column) -> list[Column]:
    """The fields of a :func:`summary` as offer columns, such as ``outbound_airline``."""
    return [leg[name].alias(f"{prefix}_{name}") for name, _ in LEG_FIELDS]


def summarize_legs(itineraries: DataFrame) -> DataFrame:
    """Offers from itineraries with two journeys, ``outbound`` and ``inbound``.

    Offer columns that the itineraries have are taken over, ``price_level`` as the price prediction; others are NULL,
    but for a price in dollars and an unnamed seller. Further columns stay, in front.
    """
    cabins = F.flatten(F.array(*(F.transform(F.coalesce(f"{leg}.hops", F.array().cast(f"array<{HOP}>")), lambda h: h["cabin"]) for leg in ("outbound", "inbound"))))
    named = F.array_distinct(F.filter(cabins, lambda c: c != ""))
    flat = itineraries.select(
        *(c for c in itineraries.columns if c not in ("outbound", "inbound", "price_level")),
        summary(F.col("outbound")).alias("__outbound"),
        summary(F.col("inbound")).alias("__return"),
        F.nullif(F.array_join(named, ","), F.lit("")).alias("cabin_class"),
        *([F.col("price_level").alias("price_prediction")] if "price_level" in itineraries.columns else []),
    )
    flat = flat.select("*", *leg_columns("outbound", F.col("__outbound")), *leg_columns("return", F.col("__return"))).drop("__outbound", "__return")
    defaults = {"currency": F.lit("USD"), "booking_provider": F.lit("")}

    def value(field: T.StructField) -> Column:
        known = F.col(field.name) if field.name in flat.columns else F.lit(None)
        if field.name == "currency" or field.name not in flat.columns:
            known = F.coalesce(known, defaults.get(field.name, F.lit(None)))
        return known.cast(field.dataType).alias(field.name)

    names = {f.name for f in OFFER_FIELDS}
    return flat.select(*(c for c in flat.columns if c not in names), *map(value, OFFER_FIELDS))
