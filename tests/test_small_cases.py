"""Rules with cases worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from farelake.operators.payloads import oneway
from farelake.schemas import  TABLE_SCHEMAS

DAY = dt.date(2026, 11, 1)


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def _flight(start, end, count=1):
    leg = {"airport": start, "time": "2026-12-01T08:00:00"}, {"airport": end, "time": "2026-12-01T10:00:00"}
    return {"count": count, "segments": [{"airline": "X", "departure": leg[0], "arrival": leg[1], "duration": 7200}]}


def _answer(spark, body):
    payloads = _rows(
        spark,
        TABLE_SCHEMAS["payloads"],
        {"search_id": "s", "site": "skiplagged", "origin": "AAA", "destination": "BBB", "arrival_no": 1, "body": json.dumps(body)},
    )
    return payloads, _rows(spark, TABLE_SCHEMAS["metros"])


def test_tickets_with_an_unusable_flight_are_left_out(spark):
    flights = {"out": _flight("AAA", "BBB"), "back": _flight("BBB", "AAA"), "hidden": _flight("BBB", "AAA", 0), "away": _flight("CCC", "AAA")}
    returns = [{"flight": name, "round_trip_price": 10000} for name in ("back", "hidden", "away")]
    body = {"flights": flights, "itineraries": {"outbound": [{"flight": "out", "inbound": returns}]}}
    assert [r["return_flight"] for r in oneway.round_trip_tickets(*_answer(spark, body)).collect()] == ["back"]


def test_candidates_have_a_round_trip_price_that_beats_pairing(spark):
    options = spark.createDataFrame(
        [
            ("s", "inbound", "r", 50.0, None, 0, None, None),
            ("s", "outbound", "no ticket", 10.0, None, 1, "o", "f"),
            ("s", "outbound", "dear", 60.0, 109.5, 2, "o", "f"),
            ("s", "outbound", "second", 60.0, 100.0, 3, "o", "f"),
            ("s", "outbound", "first", 70.0, 90.0, 4, "o", "f"),
            ("s", "outbound", "can't be looked up", 70.0, 80.0, 5, "o", None),
        ],
        "search_id string, direction string, flight_id string, one_way_price double, round_trip_price double, first_seen int, "
        "option_data string, flight_data string",
    )
    found = oneway.round_trip_candidates(options).orderBy("rank").collect()
    assert [r["flight_id"] for r in found] == ["first", "second"]
