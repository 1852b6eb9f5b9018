"""One-way fare answers (skiplagged): options per direction, hidden-city checks, pairing into round trips.

An answer lists outbound and inbound one-way options, each pointing at a flight
in the ``flights`` lookup; prices are in cents and durations in seconds.  Round
trips are formed without any cross product: each outbound with the cheapest
return and each other return with the cheapest outbound (n + m - 1 pairs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.time import within_window
from farelake.operators.offers import metro_airports
from farelake.operators.payloads.common import site_payloads, wall_clock
from farelake.operators.payloads.legs import hop, journey, leg_columns, point, summary

_POINT = T.StructType([T.StructField("time", T.StringType()), T.StructField("airport", T.StringType())])
_SEGMENT = T.StructType(
    [
        T.StructField("airline", T.StringType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("duration", T.LongType()),
        T.StructField("departure", _POINT),
        T.StructField("arrival", _POINT),
    ]
)
_OPTION = T.StructType(
    [
        T.StructField("flight", T.StringType()),
        T.StructField("one_way_price", T.DoubleType()),
        T.StructField("min_round_trip_price", T.DoubleType()),
        T.StructField("round_trip_price", T.DoubleType()),
        T.StructField("data", T.StringType()),
        T.StructField(
            "inbound",
            T.ArrayType(
                T.StructType([T.StructField("flight", T.StringType()), T.StructField("round_trip_price", T.DoubleType())])
            ),
        ),
    ]
)
_AIRPORTS = T.StructType([T.StructField("airports", T.ArrayType(T.StringType()))])
ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("airlines", T.MapType(T.StringType(), T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("info", T.StructType([T.StructField("from", _AIRPORTS), T.StructField("to", _AIRPORTS)])),
        T.StructField(
            "flights",
            T.MapType(
                T.StringType(),
                T.StructType(
                    [
                        T.StructField("count", T.IntegerType()),
                        T.StructField("data", T.StringType()),
                        T.StructField("segments", T.ArrayType(_SEGMENT)),
                    ]
                ),
            ),
        ),
        T.StructField(
            "itineraries",
            T.StructType(
                [T.StructField("outbound", T.ArrayType(_OPTION)), T.StructField("inbound", T.ArrayType(_OPTION))]
            ),
        ),
    ]
)


def _with_trip_airports(answers: DataFrame, metros: DataFrame) -> DataFrame:
    """Add the airport sets of the searched origin and destination (payload list, else metro, else the code)."""
    lookup = metro_airports(metros)
    o = lookup.select(F.col("code").alias("__o_code"), F.col("airports").alias("__o_metro"))
    d = lookup.select(F.col("code").alias("__d_code"), F.col("airports").alias("__d_metro"))
    joined = answers.join(o, answers["origin"] == o["__o_code"], "left").join(
        d, answers["destination"] == d["__d_code"], "left"
    )

    def chosen(stated: Column, metro: Column, code: Column) -> Column:
        return F.when(F.coalesce(F.size(stated) > 0, F.lit(False)), stated).otherwise(F.coalesce(metro, F.array(code)))

    return joined.withColumn(
        "origin_airports", chosen(F.col("answer.info.from.airports"), F.col("__o_metro"), F.col("origin"))
    ).withColumn(
        "destination_airports", chosen(F.col("answer.info.to.airports"), F.col("__d_metro"), F.col("destination"))
    ).drop("__o_code", "__o_metro", "__d_code", "__d_metro")


def parsed_answers(payloads: DataFrame) -> DataFrame:
    """One-way answers parsed. Archived copies repeat their flights, which every summary below takes once."""
    return site_payloads(payloads, "skiplagged").select(
        "search_id",
        "arrival_no",
        "origin",
        "destination",
        "depart_date",
        "return_date",
        "nonstop_only",
        "fetched_at",
        "request_token",
        F.from_json("body", ANSWER_SCHEMA).alias("answer"),
    )


def source_rank(kind: int, *places: int | str) -> Column:
    """Where an offer was found, in an order that puts pairs (kind 0) before tickets (1)."""
    columns = (F.lit(p) if isinstance(p, int) else F.col(p) for p in places)
    return F.array(F.lit(kind).cast("long"), *(F.coalesce(c.cast("long"), F.lit(-1)) for c in columns))


def flight_usable(flight: Column, start_set: Column, end_set: Column) -> Column:
    """Whether a flight has segments, all of them are ridden, and it starts and ends at the given airports.

    A flight that doesn't say how many segments are ridden counts as ridden to its end.
    """
    segments = flight["segments"]
    first = F.get(segments, 0)
    last = F.get(segments, F.size(segments) - 1)
    has_segments = F.coalesce(F.size(segments) > 0, F.lit(False))
    return (
        has_segments
        & F.coalesce(flight["count"] >= F.size(segments), F.lit(True))
        & F.coalesce(F.array_contains(start_set, first["departure"]["airport"]), F.lit(False))
        & F.coalesce(F.array_contains(end_set, last["arrival"]["airport"]), F.lit(False))
    )


def one_way_flights(payloads: DataFrame, metros: DataFrame) -> DataFrame:
    """Every flight referenced by an outbound or inbound option, with its usability verdict.

    A flight is unusable when it has no segments, when it is ridden for fewer
    segments than it lists (a hidden-city ticket), or when it starts or ends
    outside the trip's airports for its direction.
    """
    answers = _with_trip_airports(parsed_answers(payloads), metros)
    directions = answers.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit("outbound").alias("direction"), F.col("answer.itineraries.outbound").alias("options")),
                F.struct(F.lit("inbound").alias("direction"), F.col("answer.itineraries.inbound").alias("options")),
            )
        ).alias("side"),
    )
    options = directions.select(
        "*", F.col("side.direction").alias("direction"), F.posexplode("side.options").alias("option_pos", "option")
    )
    flight = F.try_element_at(F.col("answer.flights"), F.col("option.flight"))
    outbound = F.col("direction") == "outbound"
    start_set = F.when(outbound, F.col("origin_airports")).otherwise(F.col("destination_airports"))
    end_set = F.when(outbound, F.col("destination_airports")).otherwise(F.col("origin_airports"))
    usable = flight_usable(flight, start_set, end_set)
    return options.select(
        "search_id",
        "arrival_no",
        "direction",
        "option_pos",
        F.col("option.flight").alias("flight_id"),
        usable.alias("usable"),
        F.col("option.one_way_price").alias("one_way_cents"),
        F.coalesce(F.col("option.min_round_trip_price"), F.col("option.round_trip_price")).alias("round_trip_cents"),
        "option",
        flight.alias("flight"),
        F.col("answer.airlines").alias("airlines"),
        "origin",
        "destination",
        "depart_date",
        "return_date",
        "nonstop_only",
        "fetched_at",
    )


def drop_hidden_city(payloads: DataFrame, metros: DataFrame) -> DataFrame:
    """One verdict per referenced flight of each answer and direction."""
    flights = one_way_flights(payloads, metros)
    return flights.groupBy("search_id", "arrival_no", "direction", "flight_id").agg(
        F.bool_and("usable").alias("usable")
    )


def _leg(flight: Column, airlines: Column) -> Column:
    """A flight of an answer as a leg summary, its airlines by name where the answer has one."""

    def flown(s: Column) -> Column:
        ends = (point(s[end]["airport"], wall_clock(s[end]["time"])) for end in ("departure", "arrival"))
        return hop(*ends, minutes=s["duration"] / 60, airline=F.coalesce(F.try_element_at(airlines, s["airline"])["name"], s["airline"]))

    return summary(journey(F.transform(flight["segments"], flown)))


def one_way_options(payloads: DataFrame, metros: DataFrame) -> DataFrame:
    """Usable one-way options, one per search, direction and flight, prices in dollars.

    The one-way and round-trip prices are independent minima over the answers
    that listed the flight; the flight's details follow its cheapest round trip.
    ``option_data`` and ``flight_data`` are what the source wants back to list the flight's
    returns; they follow the cheapest round trip that has them.
    """
    usable = one_way_flights(payloads, metros).where(F.col("usable"))
    detailed = usable.select(
        "search_id",
        "direction",
        "flight_id",
        "origin",
        "destination",
        "depart_date",
        "return_date",
        "nonstop_only",
        "fetched_at",
        (F.col("one_way_cents") / 100).alias("one_way_price"),
        (F.col("round_trip_cents") / 100).alias("round_trip_price"),
        _leg(F.col("flight"), F.col("airlines")).alias("leg"),
        F.nullif("option.data", F.lit("")).alias("option_data"),
        F.nullif("flight.data", F.lit("")).alias("flight_data"),
        "arrival_no",
        "option_pos",
    )
    order = F.struct(F.coalesce("round_trip_price", F.lit(float("inf"))), "arrival_no", "option_pos")
    return detailed.groupBy("search_id", "direction", "flight_id").agg(
        F.min("one_way_price").alias("one_way_price"),
        F.min("round_trip_price").alias("round_trip_price"),
        F.min_by(
            F.struct("origin", "destination", "depart_date", "return_date", "nonstop_only", "fetched_at", "leg"),
            order,
        ).alias("info"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in ("option_data", "flight_data")],
        F.min(F.struct("arrival_no", "option_pos")).alias("first_seen"),
    ).select("search_id", "direction", "flight_id", "one_way_price", "round_trip_price", "info.*", "first_seen", "option_data", "flight_data")


def wanted_flights(flights: DataFrame, searches: DataFrame) -> DataFrame:
    """Flights of one direction each that meet, on their own, the limits of a search of their route and dates.

    Limits are a nonstop flag and the direction's windows for takeoff and landing, see
    :func:`~farelake.functions.time.within_window`. Flights have ``direction``, ``stops``, ``depart`` and ``arrive``.
    """
    route = ["origin", "destination", "depart_date", "return_date"]
    sides = F.array(
        *(
            F.struct(F.lit(direction).alias("direction"), F.col(f"{leg}_takeoff").alias("takeoff"), F.col(f"{leg}_landing").alias("landing"))
            for direction, leg in (("outbound", "outbound"), ("inbound", "return"))
        )
    )
    limits = searches.where("site = 'skiplagged'").select(F.struct(*route, "nonstop_only").alias("search"), F.explode(sides).alias("side"))
    day = F.when(F.col("direction") == "outbound", F.col("depart_date")).otherwise(F.col("return_date"))
    meets = F.col("direction") == F.col("side.direction")
    for c in route:
        meets &= F.col(c) == F.col(f"search.{c}")
    meets &= ~F.coalesce("search.nonstop_only", F.lit(False)) | F.coalesce(F.col("stops") == 0, F.lit(True))
    meets &= within_window(F.col("side.takeoff"), day, F.col("depart")) & within_window(F.col("side.landing"), day, F.col("arrive"))
    return flights.join(limits, meets, "left_semi")


def paired(outbound: Column, inbound: Column) -> Column:
    """Each outbound with the first inbound, and each other inbound with the first outbound, of two lists by price.

    Pairs have the fields ``o`` and ``i``; there are none if a list is empty.
    """

    def pair(o: Column, i: Column) -> Column:
        return F.struct(o.alias("o"), i.alias("i"))

    first_out, first_in = F.get(outbound, F.lit(0)), F.get(inbound, F.lit(0))
    others = F.slice(inbound, F.lit(2), F.greatest(F.size(inbound) - 1, F.lit(0)))
    pairs = F.concat(F.transform(outbound, lambda o: pair(o, first_in)), F.transform(others, lambda i: pair(first_out, i)))
    return F.when((F.size(outbound) > 0) & (F.size(inbound) > 0), pairs)


def by_direction(flights: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """The flights of each key in two sorted lists, ``outbound`` and ``inbound``, of structs with ``fields``."""
    flight = F.struct(*fields)
    sides = (F.array_sort(F.collect_list(F.when(F.col("direction") == d, flight))).alias(d) for d in ("outbound", "inbound"))
    return flights.groupBy(*keys).agg(*sides)


def pair_one_ways(options: DataFrame) -> DataFrame:
    """Round trips from one-way options: every outbound with the cheapest return, and every
    other return with the cheapest outbound, priced as the sum.

    Gives n + m - 1 pairs, none when either side is empty. A search's options, some hundreds, are
    gathered in one row and paired there, so the responses are read and parsed once.
    """
    shared = ["origin", "destination", "depart_date", "return_date", "nonstop_only"]
    fields = ["one_way_price", "first_seen", "flight_id", *shared, "fetched_at", "leg"]
    sides = by_direction(options.where("one_way_price is not null"), ["search_id"], fields)
    pairs = sides.select("search_id", F.explode(paired(F.col("outbound"), F.col("inbound"))).alias("pair")).select("search_id", "pair.*")
    return pairs.select(
        "search_id",
        F.col("o.flight_id").alias("outbound_flight"),
        F.col("i.flight_id").alias("return_flight"),
        F.round(F.col("o.one_way_price") + F.col("i.one_way_price"), 2).alias("price"),
        *(f"o.{c}" for c in shared),
        F.greatest("o.fetched_at", "i.fetched_at").alias("fetched_at"),
        F.col("o.leg").alias("outbound_leg"),
        F.col("i.leg").alias("return_leg"),
        source_rank(0, 0, 0, 0).alias("source_rank"),
    )


def one_way_trips(payloads: DataFrame, searches: DataFrame, metros: DataFrame) -> DataFrame:
    """Round trips from the one-way fares of each response, of flights that can be used and that a search asks for.

    Flights are dropped first, so each is paired with the cheapest one that is left; of equal fares the flight
    listed first is the cheapest. ``lookup`` is what the source wants back to price the outbound as a round trip.
    """
    response = ["search_id", "arrival_no"]
    route = ["origin", "destination", "depart_date", "return_date"]
    flight, option = F.col("flight"), F.col("option")
    options = one_way_flights(payloads, metros).select(
        *response, *route, "direction", "flight_id", "usable", "option_pos", "one_way_cents",
        option["min_round_trip_price"].alias("ticket"), option["data"].alias("data"), _leg(flight, F.create_map().cast("map<string, struct<name: string>>")).alias("leg"),
    )
    ticket = F.when(F.col("ticket").isNotNull(), F.struct("ticket", "option_pos"))
    # An archived copy of a response repeats its flights; each counts once here.
    flights = options.groupBy(*response, *route, "direction", "flight_id").agg(
        F.bool_and("usable").alias("usable"),
        F.min("one_way_cents").alias("cents"),
        F.min(F.when(F.col("one_way_cents").isNotNull(), F.col("option_pos"))).alias("listed"),
        F.min_by("data", ticket).alias("lookup"),
        F.first("leg").alias("leg"),
    )
    usable = flights.where("usable and cents is not null").select("*", "leg.stops", "leg.depart", "leg.arrive", "leg.airport_change")
    sides = by_direction(wanted_flights(usable, searches), response, ["cents", "listed", "flight_id", "airport_change", "lookup"])
    pairs = sides.select(*response, F.explode(paired(F.col("outbound"), F.col("inbound"))).alias("pair")).select(*response, "pair.*")
    return pairs.select(
        *response,
        F.col("o.flight_id").alias("outbound_flight"),
        F.col("i.flight_id").alias("return_flight"),
        ((F.col("o.cents") + F.col("i.cents")) / 100).alias("price"),
        F.col("o.airport_change").alias("outbound_airport_change"),
        F.col("i.airport_change").alias("return_airport_change"),
        "o.lookup",
    )


def round_trip_candidates(options: DataFrame, k: int = 3) -> DataFrame:
    """The k cheapest outbounds whose round-trip ticket may beat pairing them with the cheapest return.

    A candidate has a round-trip price, and one below one-way + cheapest return − $1 where both
    are known; these are worth a follow-up fetch of their returns, the cheapest ticket first.
    That fetch needs ``option_data`` and ``flight_data``, so flights without them are left out.
    """
    cheapest_return = (
        options.where((F.col("direction") == "inbound") & F.col("one_way_price").isNotNull())
        .groupBy("search_id")
        .agg(F.min("one_way_price").alias("cheapest_return"))
    )
    outs = options.where(F.col("direction") == "outbound").join(cheapest_return, "search_id", "left")
    paired = F.col("one_way_price") + F.col("cheapest_return")
    fetchable = F.col("option_data").isNotNull() & F.col("flight_data").isNotNull()
    worth = fetchable & F.col("round_trip_price").isNotNull() & F.coalesce(F.col("round_trip_price") < paired - 1, F.lit(True))
    ranked = outs.where(worth).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("search_id").orderBy("round_trip_price", "first_seen", "flight_id")
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "search_id", "flight_id", "one_way_price", "round_trip_price", "cheapest_return", "rank", "option_data", "flight_data"
    )


def round_trip_tickets(payloads: DataFrame, metros: DataFrame) -> DataFrame:
    """Round-trip tickets from follow-up answers that nest priced returns under an outbound.

    Both flights must be usable: a hidden-city ticket or one to another city is left out.
    An archived copy of an answer repeats its tickets; :func:`merge_cheapest_pairs` keeps one.
    """
    answers = _with_trip_airports(parsed_answers(payloads), metros)
    outs = answers.select("*", F.posexplode("answer.itineraries.outbound").alias("out_pos", "out"))
    nested = outs.select("*", F.posexplode("out.inbound").alias("in_pos", "ret")).where(
        F.col("ret.round_trip_price").isNotNull()
    )
    flights = F.col("answer.flights")
    out_flight = F.try_element_at(flights, F.col("out.flight"))
    in_flight = F.try_element_at(flights, F.col("ret.flight"))
    start, end = F.col("origin_airports"), F.col("destination_airports")
    usable = flight_usable(out_flight, start, end) & flight_usable(in_flight, end, start)
    return nested.where(usable).select(
        "search_id",
        F.col("out.flight").alias("outbound_flight"),
        F.col("ret.flight").alias("return_flight"),
        (F.col("ret.round_trip_price") / 100).alias("price"),
        "origin",
        "destination",
        "depart_date",
        "return_date",
        "nonstop_only",
        "fetched_at",
        _leg(out_flight, F.col("answer.airlines")).alias("outbound_leg"),
        _leg(in_flight, F.col("answer.airlines")).alias("return_leg"),
        source_rank(1, "arrival_no", "out_pos", "in_pos").alias("source_rank"),
    )


def merge_cheapest_pairs(pairs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Pairs and round-trip tickets together, the cheapest per search and leg pair; the first wins ties."""
    both = pairs.unionByName(tickets.select(*pairs.columns))
    best = both.groupBy("search_id", "outbound_flight", "return_flight").agg(
        F.min_by(F.struct(*both.columns), F.struct(F.coalesce("price", F.lit(float("inf"))), "source_rank")).alias("row")
    )
    return best.select("row.*")


def one_way_offers(merged: DataFrame) -> DataFrame:
    """Merged pairs in the offer layout (site, route, price and both legs)."""
    return merged.select(
        "search_id",
        "fetched_at",
        "nonstop_only",
        F.lit("skiplagged").alias("site"),
        "origin",
        "destination",
        "depart_date",
        "return_date",
        F.round("price", 2).alias("price"),
        F.lit("USD").alias("currency"),
        F.lit("").alias("booking_provider"),
        *leg_columns("outbound", F.col("outbound_leg")),
        *leg_columns("return", F.col("return_leg")),
    )
