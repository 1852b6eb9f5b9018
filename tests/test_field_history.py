"""The history of response fields, against counting in Python; the small bodies are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from zoneinfo import ZoneInfo

from farelake.operators.payloads.fields import field_history, fields_of
from farelake.sources.tables import read_table


def test_fields_of_bodies():
    body = {"legs": {"a1": {"duration": 5}, "b2": {"duration": None}}, "results": [{"type": "x", "legs": {"a1": 1.5}}, 3, [True]]}
    assert fields_of(json.dumps(body)) == [
        ("legs", "object"), ("legs.*", "object"), ("legs.*.duration", "null"), ("legs.*.duration", "number"),
        ("results", "array"), ("results[]", "array"), ("results[]", "number"), ("results[]", "object"),
        ("results[].legs", "object"), ("results[].legs.a1", "number"), ("results[].type", "string"), ("results[][]", "boolean"),
    ]
    assert fields_of('[{"price": 1}, {"price": "2"}]') == [("[]", "object"), ("[].price", "number"), ("[].price", "string")]
    assert fields_of("[]") == []
    assert [fields_of(b) for b in (None, "", "<html>", '{"a": [1', "3", '"text"', '{"a": NaN}')] == [None] * 7


def test_history_equals_counting_in_python(spark, odd_dir):
    payloads = read_table(spark, odd_dir, "payloads")
    once = {(r["search_id"], r["pass_no"], r["arrival_no"]): r for r in payloads.collect()}
    seen, sites = defaultdict(list), defaultdict(int)
    for row in once.values():
        found = fields_of(row["body"])
        if found is not None:
            sites[row["site"]] += 1
            day = row["fetched_at"].replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/New_York")).date()
            for field in found:
                seen[row["site"], *field].append(day)
    expected = {(*key, len(days), sites[key[0]], min(days), max(days)) for key, days in seen.items()}
    assert {tuple(r) for r in field_history(payloads).collect()} == expected
