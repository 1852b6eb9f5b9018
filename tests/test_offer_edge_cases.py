"""Hand-made edge cases for leg summaries, one-way pairing, the pass merge and currency."""

from __future__ import annotations

import datetime as dt

from farelake.operators import offers
from farelake.operators.payloads import  legs, oneway
from farelake.schemas import FARES_SCHEMA


def test_leg_summary_with_airport_change(spark):
    """Flights of 210 and 780 min, landing JFK 10:30 and leaving LGA 12:00: one stop, 90 min, a change, 1,080 min."""
    day = dt.datetime(2027, 1, 8)

    def hop(start, leaves, end, lands, minutes, airline, cabin):
        return (start, day + dt.timedelta(hours=leaves)), (end, day + dt.timedelta(hours=lands)), minutes, airline, None, None, cabin

    hops = [hop("SFO", 4, "JFK", 10.5, 210, "A1", "Economy"), hop("LGA", 12, "LHR", 25, 780, "A2", "Premium")]
    row = ("serpapi", "SFO", "LON", dt.date(2027, 1, 8), dt.date(2027, 1, 15), 800.0, "USD", (hops, None), ([], None))
    schema = (
        "site string, origin string, destination string, depart_date date, return_date date, price double, currency string, "
        f"outbound {legs.JOURNEY}, inbound {legs.JOURNEY}"
    )
    out = legs.summarize_legs(spark.createDataFrame([row], schema)).collect()[0]
    assert out["outbound_stops"] == 1 and out["outbound_layover_min"] == 90
    assert out["outbound_airport_change"] is True and out["outbound_duration_min"] == 1080
    assert out["outbound_layover_airports"] == "JFK" and out["cabin_class"] == "Economy,Premium"
    assert out["return_stops"] is None and out["return_airport_change"] is None


def _option(search, direction, flight, price, stops=0, first_seen=0):
    leg = {"airline": "Air", "depart": None, "arrive": None, "from": "AAA", "to": "BBB", "stops": stops,
           "layover_airports": "", "layover_min": 0, "flown_min": 60}
    return (search, direction, flight, price, None, "AAA", "BBB", dt.date(2027, 1, 8), dt.date(2027, 1, 10), True,
            dt.datetime(2026, 12, 1, 12, 0), leg, (0, first_seen))


OPTION_SCHEMA = (
    "search_id string, direction string, flight_id string, one_way_price double, round_trip_price double, "
    "origin string, destination string, depart_date date, return_date date, nonstop_only boolean, fetched_at timestamp, "
    "leg struct<airline:string, depart:timestamp_ntz, arrive:timestamp_ntz, `from`:string, `to`:string, stops:int, "
    "layover_airports:string, layover_min:int, flown_min:int>, first_seen struct<arrival_no:int, option_pos:int>"
)


def test_pairing_gives_n_plus_m_minus_one(spark):
    """Outbounds 89.50 and 99 with returns 70 and 120 (a 39 hidden-city fare already dropped): 159.50, 169, 209.50."""
    rows = [
        _option("s", "outbound", "o1", 89.5, first_seen=0),
        _option("s", "outbound", "o2", 99.0, first_seen=1),
        _option("s", "inbound", "i1", 70.0, first_seen=2),
        _option("s", "inbound", "i2", 120.0, first_seen=3),
    ]
    pairs = oneway.pair_one_ways(spark.createDataFrame(rows, OPTION_SCHEMA))
    assert sorted(r["price"] for r in pairs.collect()) == [159.5, 169.0, 209.5]
    empty = oneway.pair_one_ways(spark.createDataFrame(rows[:2], OPTION_SCHEMA))
    assert empty.count() == 0


def test_euro_fares_convert_at_the_day_rate(spark):
    """A pair at EUR 200 and 190 at rate 1.1: the cheaper one becomes USD 209; a day with rate 0 stays in EUR."""
    base = {c: None for c in FARES_SCHEMA.fieldNames()}
    day = dt.date(2026, 12, 1)
    rows = [
        dict(base, snapshot_date=day, site="opodo", price=200.0, currency="EUR"),
        dict(base, snapshot_date=day, site="opodo", price=190.0, currency="EUR"),
        dict(base, snapshot_date=day + dt.timedelta(days=1), site="opodo", price=50.0, currency="EUR"),
        dict(base, snapshot_date=day, site="kayak", price=10.0, currency="USD"),
    ]
    rates = spark.createDataFrame([(day, 1.1), (day + dt.timedelta(days=1), 0.0)], "rate_date date, usd_per_eur double")
    out = offers.convert_currency(spark.createDataFrame(rows, FARES_SCHEMA), rates).collect()
    got = sorted((r["price"], r["currency"]) for r in out)
    assert got == [(10.0, "USD"), (50.0, "EUR"), (209.0, "USD"), (220.0, "USD")]


def _payload(search_id, site, arrival_no, token, body):
    import json

    return (search_id, site, "AAA", "BBB", dt.date(2027, 1, 8), dt.date(2027, 1, 10), False,
            dt.datetime(2026, 12, 1, 12, arrival_no, tzinfo=dt.timezone.utc), 1, arrival_no, token, json.dumps(body))


def _flight(src, dst, start, end):
    return {"departure_airport": {"id": src, "time": start}, "arrival_airport": {"id": dst, "time": end},
            "duration": 60, "airline": "Air", "flight_number": "A 1", "travel_class": "Economy"}
