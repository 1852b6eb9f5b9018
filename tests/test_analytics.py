"""Fare analytics checked against their reference SQL on the generated tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake.operators import analytics as A
from farelake.schemas import FARES_SCHEMA
from farelake.sources.tables import read_table
from tests.compare import assert_same_bag, duckdb_rows

CASES = {
    "cheapest_series": (A.cheapest_series, A.CHEAPEST_SERIES_SQL),
    "price_change": (A.price_change, A.PRICE_CHANGE_SQL),
    "prediction_backtest": (A.prediction_backtest, A.PREDICTION_BACKTEST_SQL),
    "cheapest_offer_rows": (A.cheapest_offer_rows, A.CHEAPEST_OFFER_ROWS_SQL),
    "price_by_days_out": (A.price_by_days_out, A.PRICE_BY_DAYS_OUT_SQL),
    "cheapest_airline_per_route": (A.cheapest_airline_per_route, A.CHEAPEST_AIRLINE_PER_ROUTE_SQL),
    "reseller_spread": (A.reseller_spread, A.RESELLER_SPREAD_SQL),
    "fare_new_lows": (A.fare_new_lows, A.FARE_NEW_LOWS_SQL),
    "seller_win_rate": (A.seller_win_rate, A.SELLER_WIN_RATE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    operator, sql = CASES[name]
    result = operator(read_table(spark, root, "fares"))
    assert_same_bag(result, root, sql)


def test_approx_distinct_within_five_percent(spark, odd_dir):
    result = A.approx_distinct_itineraries(read_table(spark, odd_dir, "fares")).collect()
    _, exact = duckdb_rows(
        odd_dir,
        """SELECT snapshot_date, count(*),
             count(DISTINCT struct_pack(origin, destination, depart_date, return_date, outbound_depart,
                                        return_depart, outbound_airline)),
             count(DISTINCT struct_pack(site, origin, destination, depart_date, return_date))
           FROM fares GROUP BY 1""",
    )
    want = {r[0]: r[1:] for r in exact}
    assert len(result) == len(want)
    for row in result:
        rows, itineraries, searches = want[row["snapshot_date"]]
        assert row["rows"] == rows
        assert abs(row["itineraries_est"] - itineraries) <= 0.05 * itineraries
        assert abs(row["searches_est"] - searches) <= 0.05 * searches


def test_route_quantiles_rank_error(spark, sf_dir):
    fares = read_table(spark, sf_dir, "fares")
    result = {(r["origin"], r["destination"]): r for r in A.approx_route_price_quantiles(fares).collect()}
    series = A.cheapest_series(fares).where(F.col("cheapest").isNotNull()).collect()
    groups: dict = {}
    for r in series:
        groups.setdefault((r["origin"], r["destination"]), []).append(r["cheapest"])
    assert set(groups) == set(result)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert result[key]["series"] == n
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            got = result[key][col]
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= target <= hi + slack, (key, q, got)


def test_cheapest_series_ignores_costlier_rows(spark):
    """Adding a row above a group's minimum leaves the series unchanged."""
    base = {c: None for c in FARES_SCHEMA.fieldNames()}
    day = dt.date(2026, 12, 1)
    rows = [
        dict(base, snapshot_date=day, origin="AAA", destination="BBB", depart_date=day, return_date=day, price=100.0),
        dict(base, snapshot_date=day, origin="AAA", destination="BBB", depart_date=day, return_date=day, price=None),
        dict(base, snapshot_date=day, origin=None, destination="BBB", depart_date=day, return_date=day, price=None),
    ]
    fares = spark.createDataFrame(rows, FARES_SCHEMA)
    more = fares.unionByName(spark.createDataFrame([dict(rows[0], price=150.0)], FARES_SCHEMA))
    a = sorted(map(tuple, A.cheapest_series(fares).collect()), key=str)
    b = sorted(map(tuple, A.cheapest_series(more).collect()), key=str)
    assert a == b
    assert sorted(r["cheapest"] is None for r in A.cheapest_series(fares).collect()) == [False, True]


FIRST, SECOND = (dt.date(2027, 1, 8), dt.date(2027, 1, 10)), (dt.date(2027, 1, 15), dt.date(2027, 1, 17))


@pytest.fixture(scope="module")
def two_days(spark):
    """Fares of one route: a cheap one of an earlier day, and five of the latest day."""
    columns = "day price trip cabin_class outbound_airline stops minutes checked_bag_fee carry_on_fee".split()
    listed = [
        (1, 10.0, FIRST, "Economy", "A1", (0, 0), (60, 60), None, None),
        (2, 100.0, FIRST, "Economy", "A1", (1, 0), (1200, 300), 30.0, None),
        (2, 150.0, FIRST, "Economy", "A2", (0, 0), (300, 300), None, None),
        (2, 120.0, FIRST, "Economy", "A1", (1, 1), (1080, 1080), None, 5.0),
        (2, 50.0, FIRST, "Business", "A2", (0, 0), (300, 300), 200.0, None),
        (2, 40.0, SECOND, "First", "A3", (0, 0), (300, 300), None, None),
    ]
    rows = []
    for values in listed:
        row = dict(zip(columns, values, strict=True), origin="AAA", destination="BBB")
        row["snapshot_date"] = dt.date(2026, 12, row["day"])
        row["depart_date"], row["return_date"] = row["trip"]
        row["outbound_stops"], row["return_stops"] = row["stops"]
        row["outbound_duration_min"], row["return_duration_min"] = row["minutes"]
        rows.append(tuple(row.get(c) for c in FARES_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, FARES_SCHEMA)


def test_cheapest_by_class_of_the_latest_day(two_days):
    assert [tuple(r) for r in A.cheapest_by_class(two_days).collect()] == [(*FIRST, 150.0, 120.0, 100.0)]


def test_cheapest_weekends_come_cheapest_first(two_days):
    found = [tuple(r) for r in A.cheapest_weekends(two_days, "AAA", "BBB").collect()]
    assert found == [(*SECOND, 40.0), (*FIRST, 50.0)]
    assert [tuple(r) for r in A.cheapest_weekends(two_days, "AAA", "BBB", k=1).collect()] == found[:1]
    assert A.cheapest_weekends(two_days, "BBB", "AAA").count() == 0


def test_all_in_fares_add_the_known_bag_fees(two_days):
    found = [(r["outbound_airline"], r["all_in"]) for r in A.all_in_fares(two_days).collect()]
    assert found == [("A3", 40.0), ("A1", 125.0), ("A2", 150.0)]


def test_daily_inventory_counts_rows_routes_and_departures(two_days):
    found = A.daily_inventory(two_days).orderBy("snapshot_date").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 1, 1), (5, 1, 2)]
