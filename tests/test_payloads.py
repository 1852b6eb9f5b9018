"""Payload normalisers against reference SQL or a plain-Python reading of the same bodies."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from farelake.operators.payloads import fli, oneway, summaries
from farelake.sources.tables import read_table
from tests.compare import assert_same_bag, normalised

FOLDERS = ["sf_dir", "odd_dir"]


def _rows(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def _distinct_payloads(root, site):
    seen = {}
    for r in _rows(root, "payloads"):
        if r["site"] == site:
            seen[(r["search_id"], r["pass_no"], r["arrival_no"])] = r
    return list(seen.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_pair_fli_legs(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = fli.pair_fli_legs(read_table(spark, root, "payloads")).select(*fli.PAIR_FLI_LEGS_COLUMNS)
    assert_same_bag(out, root, fli.PAIR_FLI_LEGS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_drop_hidden_city_by_hand(spark, request, folder):
    root = request.getfixturevalue(folder)
    metros = {m["code"]: m["airports"] for m in _rows(root, "metros")}
    expected = set()
    for p in _distinct_payloads(root, "skiplagged"):
        body = json.loads(p["body"])
        info = body.get("info") or {}
        src = (info.get("from") or {}).get("airports") or metros.get(p["origin"]) or [p["origin"]]
        dst = (info.get("to") or {}).get("airports") or metros.get(p["destination"]) or [p["destination"]]
        for direction, start, end in (("outbound", src, dst), ("inbound", dst, src)):
            for option in (body.get("itineraries") or {}).get(direction) or []:
                flight = (body.get("flights") or {}).get(option.get("flight")) or {}
                segs = flight.get("segments") or []
                usable = bool(segs) and (flight.get("count") is None or flight["count"] >= len(segs))
                usable = usable and segs[0]["departure"]["airport"] in start and segs[-1]["arrival"]["airport"] in end
                expected.add((p["search_id"], p["arrival_no"], direction, option.get("flight"), usable))
    got = {tuple(r) for r in oneway.drop_hidden_city(read_table(spark, root, "payloads"), read_table(spark, root, "metros")).collect()}
    assert got == expected


MONTHS = {m: i for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(), 1)}


def _moment(text, leg_date):
    m = re.match(r"^(\d{1,2}):(\d{2}) ([AP]M) on \w+, (\w{3}) (\d{1,2})$", text or "")
    if not m:
        return None
    hour = int(m.group(1)) % 12 + (12 if m.group(3) == "PM" else 0)
    options = []
    for year in (leg_date.year - 1, leg_date.year, leg_date.year + 1):
        try:
            d = dt.date(year, MONTHS[m.group(4)], int(m.group(5)))
        except ValueError:
            continue
        options.append((abs((d - leg_date).days), d))
    d = min(options)[1]
    return dt.datetime(d.year, d.month, d.day, hour, int(m.group(2)))


def _minutes(text):
    m = re.match(r"^(?:(\d+) hr)?\s*(?:(\d+) min)?$", (text or "").strip())
    if not m or not (m.group(1) or m.group(2)):
        return None
    return int(m.group(1) or 0) * 60 + int(m.group(2) or 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_summary_listings_by_hand(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = []
    for p in _distinct_payloads(root, "flightpowers"):
        for pos, item in enumerate(json.loads(p["body"])):
            if not isinstance(item.get("total_price_as_number"), (int, float)):
                continue
            row = [p["search_id"], p["arrival_no"], pos, float(item["total_price_as_number"])]
            for prefix, leg_date in (("departure_flight_", p["depart_date"]), ("return_flight_", p["return_date"])):
                row += [
                    _moment(item.get(prefix + "departure_description"), leg_date),
                    _moment(item.get(prefix + "arrival_description"), leg_date + dt.timedelta(days=1)),
                    _minutes(item.get(prefix + "duration")),
                    item.get(prefix + "stops"),
                ]
            expected.append(tuple(row))
    got = summaries.parse_summary_listings(read_table(spark, root, "payloads")).select(*summaries.SUMMARY_LISTING_COLUMNS)
    assert normalised(got.collect()) == normalised(expected)


def test_summary_year_nearest_leg_date(spark):
    df = spark.createDataFrame([("6:10 AM on Sat, Jan 2", dt.date(2026, 12, 31), "13 hr 5 min")], "t string, d date, x string")
    row = df.select(summaries.yearless_moment(df.t, df.d).alias("m"), summaries.duration_minutes(df.x).alias("n")).collect()[0]
    assert row["m"] == dt.datetime(2027, 1, 2, 6, 10) and row["n"] == 785
