"""Rules for archived responses with answers worked out by hand; all responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from farelake.operators.payloads import fli, legs, oneway, summaries
from farelake.plans import ingest_jobs
from farelake.schemas import PAYLOADS_SCHEMA, SEARCHES_SCHEMA, TABLE_SCHEMAS

OUT, BACK = dt.date(2027, 1, 8), dt.date(2027, 1, 10)


def _payloads(spark, site, *bodies, copies=2):
    """Responses of one search in order of arrival, each archived ``copies`` times; a body may come with its token."""
    rows = []
    for n, body in enumerate(bodies, start=1):
        token, body = body if isinstance(body, tuple) else (None, body)
        at = dt.datetime(2026, 12, 1, 12, n, tzinfo=dt.timezone.utc)
        values = {
            "search_id": "s", "site": site, "origin": "AAA", "destination": "BBB", "depart_date": OUT, "return_date": BACK,
            "nonstop_only": False, "fetched_at": at, "pass_no": 1, "arrival_no": n, "request_token": token, "body": json.dumps(body),
        }
        rows += [tuple(values[f.name] for f in PAYLOADS_SCHEMA.fields)] * copies
    return spark.createDataFrame(rows, PAYLOADS_SCHEMA)


def _agency_answer():
    def section(n, start, end, day, hour):
        times = {"departureDate": f"{day}T{hour:02}:00:00", "arrivalDate": f"{day}T{hour + 1:02}:00:00"}
        return {"id": n, "section": {"departureId": start, "destinationId": end, "carrierId": "XX", "duration": 60, **times}}

    fee = [{"type": "MEMBER_PRICE_POLICY_UNDISCOUNTED", "price": {"amount": 90.0, "currency": "EUR"}}]
    trips = [("via", "back"), ("away", "back"), ("via", "missing")]
    return {
        "itineraries": [{"legs": [{"segmentId": a}, {"segmentId": b}], "fees": fee} for a, b in trips],
        "segments": [
            {"id": "via", "segment": {"sections": ["1", "2"], "duration": 240}},
            {"id": "away", "segment": {"sections": ["1"], "duration": 60}},
            {"id": "back", "segment": {"sections": ["3"], "duration": 60}},
        ],
        "sections": [
            section("1", "a", "unknown", OUT, 8), section("2", "unknown", "b", OUT, 11), section("3", "b", "a", BACK, 8),
        ],
        "locations": [{"id": "a", "location": {"iata": "AAA"}}, {"id": "b", "location": {"iata": "BBB"}}],
        "carriers": [{"id": "XX", "carrier": {}}],
    }


def test_summaries_carry_the_price_level(spark):
    listing = {"total_price_as_number": 80, "price_range_in_relation_to_other_periods": "low"}
    payloads = _payloads(spark, "flightpowers", [listing, {"total_price_as_number": None}])
    rows = summaries.summary_offers(summaries.parse_summary_listings(payloads)).collect()
    assert [(r["price"], r["price_prediction"]) for r in rows] == [(80.0, "low")]


def test_nonstop_flights_have_no_airport_change(spark):
    def leg(price, *airports):
        flights = [{"departure_airport": a, "arrival_airport": b} for a, b in airports]
        return {"price": price, "stops": len(airports) - 1, "legs": flights}

    change = leg(70, ("BBB", "CCC"), ("DDD", "AAA"))
    payloads = _payloads(spark, "fli", [[leg(50, ("AAA", "BBB")), change], [leg(None, ("AAA", "BBB")), leg(None, ("BBB", "AAA"))]])
    rows = fli.fli_offers(fli.pair_fli_legs(payloads)).collect()
    assert [(r["price"], r["outbound_airport_change"], r["return_airport_change"]) for r in rows] == [(70.0, None, True)]


def test_one_ways_are_paired_within_the_search_windows(spark):
    """The cheapest return leaves at 06:00, before the window opens, so each outbound gets the one at 12:00."""

    def flight(start, end, day, hour):
        at = {"airport": start, "time": f"{day}T{hour:02}:00:00"}, {"airport": end, "time": f"{day}T{hour + 1:02}:00:00"}
        return {"count": 1, "segments": [{"airline": "XX", "departure": at[0], "arrival": at[1], "duration": 3600}]}

    flights = {"o1": flight("AAA", "BBB", OUT, 8), "o2": flight("AAA", "BBB", OUT, 9)}
    flights |= {"early": flight("BBB", "AAA", BACK, 6), "noon": flight("BBB", "AAA", BACK, 12)}
    priced = {"o1": 5000, "o2": 6000, "early": 1000, "noon": 3000}
    sides = {"outbound": ("o1", "o2"), "inbound": ("early", "noon")}
    body = {"flights": flights, "itineraries": {k: [{"flight": f, "one_way_price": priced[f]} for f in v] for k, v in sides.items()}}
    window = tuple({"start_min": 600, "end_min": 1439}.get(f.name, 0) for f in SEARCHES_SCHEMA["return_takeoff"].dataType.fields)
    search = {
        "site": "skiplagged", "origin": "AAA", "destination": "BBB", "depart_date": OUT, "return_date": BACK,
        "nonstop_only": False, "return_takeoff": window,
    }
    searches = spark.createDataFrame([tuple(search.get(f.name) for f in SEARCHES_SCHEMA.fields)], SEARCHES_SCHEMA)
    none = (spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in ("metros", "rates"))
    rows = ingest_jobs.one_way_offers(_payloads(spark, "skiplagged", body), *none, searches).collect()
    assert sorted((r["price"], r["return_depart"].hour) for r in rows) == [(80.0, 12), (90.0, 12)]


def test_one_way_options_tell_airport_changes_and_carry_lookup_data(spark):
    def segment(start, end, hour):
        times = ({"airport": a, "time": f"{OUT}T{h:02}:00:00"} for a, h in ((start, hour), (end, hour + 1)))
        return dict(zip(("departure", "arrival"), times, strict=True), airline="XX", duration=3600)

    flight = {"count": 2, "data": "flight", "segments": [segment("AAA", "CCC", 8), segment("DDD", "BBB", 11)]}
    listed = [{"flight": "o", "min_round_trip_price": 9000, "data": "dear"}, {"flight": "o", "min_round_trip_price": 8000, "data": "cheap"}]
    body = {"airlines": {"XX": {"name": "Air X"}}, "flights": {"o": flight}, "itineraries": {"outbound": listed}}
    metros = spark.createDataFrame([], TABLE_SCHEMAS["metros"])
    (row,) = oneway.one_way_options(_payloads(spark, "skiplagged", body), metros).collect()
    assert (row["option_data"], row["flight_data"], row["round_trip_price"]) == ("cheap", "flight", 80.0)
    leg = row["leg"]
    assert (leg["airline"], leg["stops"], leg["airport_change"], leg["layover_airports"]) == ("Air X", 1, True, "CCC")
    assert (leg["layover_min"], leg["duration_min"]) == (120, 240)


def test_one_way_trips_pair_what_is_left_after_dropping_flights(spark):
    def flight(start, end, day, hour, via=None, count=2):
        def segment(a, b, at):
            ends = ({"airport": x, "time": f"{day}T{h:02}:00:00-05:00"} for x, h in ((a, at), (b, at + 1)))
            return dict(zip(("departure", "arrival"), ends, strict=True), airline="XX", duration=3600)

        return {"count": count, "segments": [segment(start, via[0], hour), segment(via[1], end, hour + 2)] if via else [segment(start, end, hour)]}

    flights = {
        "o1": flight("AAA", "BBB", OUT, 8, via=("CCC", "DDD")), "o2": flight("AAA", "BBB", OUT, 9, via=("CCC", "CCC")),
        "hidden": flight("AAA", "BBB", OUT, 9, via=("CCC", "CCC"), count=1), "unpriced": flight("AAA", "BBB", OUT, 9),
        "early": flight("BBB", "AAA", BACK, 6), "noon": flight("BBB", "AAA", BACK, 12), "late": flight("BBB", "AAA", BACK, 13),
    }
    outbound = [("o2", 6000, 9000, "dear"), ("o1", 6000, None, "no ticket"), ("o2", 6500, 8000, "cheap"), ("hidden", 100, None, None), ("unpriced", None, 50, "x")]
    inbound = [("late", 3000, None, None), ("early", 1000, None, None), ("noon", 3000, None, None)]
    names = ("flight", "one_way_price", "min_round_trip_price", "data")
    body = {"flights": flights, "itineraries": {side: [dict(zip(names, o, strict=True)) for o in listed] for side, listed in (("outbound", outbound), ("inbound", inbound))}}
    search = {"site": "skiplagged", "origin": "AAA", "destination": "BBB", "depart_date": OUT, "return_date": BACK, "return_takeoff": (600, 1439)}
    searches = spark.createDataFrame([tuple(search.get(f.name) for f in SEARCHES_SCHEMA.fields)] * 2, SEARCHES_SCHEMA)
    metros = spark.createDataFrame([], TABLE_SCHEMAS["metros"])
    rows = oneway.one_way_trips(_payloads(spark, "skiplagged", body), searches, metros).collect()
    # Of equal fares, the flight listed first is the cheapest: o2 and late.
    assert sorted(tuple(r)[2:] for r in rows) == [
        ("o1", "late", 90.0, True, None, None), ("o2", "late", 90.0, False, None, "cheap"), ("o2", "noon", 90.0, False, None, "cheap")
    ]
