"""Trip prices and the reports on them: against reference SQL on the tables, and on days worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from farelake.operators import trip_prices as T
from farelake.plans import price_jobs
from farelake.schemas import TABLE_SCHEMAS
from farelake.sources.tables import read_table
from tests.compare import assert_same_bag

JOBS = {
    "build_trip_price_table": (price_jobs.build_trip_price_table, T.TRIP_PRICES_SQL),
    "compare_source_prices": (price_jobs.compare_source_prices, T.COMPARE_SOURCES_SQL),
    "search_weekday_effect": (price_jobs.search_weekday_effect, T.WEEKDAY_EFFECT_SQL),
    "build_route_fare_index": (price_jobs.build_route_fare_index, T.FARE_INDEX_SQL),
    "low_fare_survival": (price_jobs.low_fare_survival, T.LOW_FARE_SURVIVAL_SQL),
    "flexible_date_savings": (price_jobs.flexible_date_savings, T.DATE_FLEXIBILITY_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_jobs_equal_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    job, sql = JOBS[name]
    compared = assert_same_bag(job(spark, root), root, sql)
    # Sites rarely price the same trip on the same day, see the next test.
    assert compared or name == "compare_source_prices"


def test_sources_that_share_trips_equal_reference_sql(spark, data_root):
    root = f"{data_root}/sf0.1"
    assert assert_same_bag(price_jobs.compare_source_prices(spark, root), root, T.COMPARE_SOURCES_SQL) > 0


def day(n):
    return dt.date(2026, 11, 1) + dt.timedelta(n)


def offers(spark, *rows):
    """Made-up offers of trip AAA-BBB: day, hour, site, price, and other columns."""
    schema = TABLE_SCHEMAS["fares"]
    base = {"origin": "AAA", "destination": "BBB", "depart_date": day(60), "return_date": day(67), "currency": "USD"}
    full = []
    for n, hour, site, price, *more in rows:
        row = base | {"snapshot_date": day(n), "snapshot_datetime": dt.datetime.combine(day(n), dt.time(hour)), "site": site, "price": price}
        row |= more[0] if more else {}
        full.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def rates(spark):
    return spark.createDataFrame([(day(1), 1.5), (day(2), 0.0)], TABLE_SCHEMAS["rates"])


def test_trip_table_by_hand(spark):
    stops = {"outbound_stops": 0, "return_stops": 0}
    fares = offers(
        spark,
        (0, 8, "a", 100.0), (0, 9, "a", 120.0), (0, 9, "a", 120.0), (0, 8, "b", 130.0, stops), (0, 8, "b", 5.0),
        (1, 8, "a", 70.0, {"currency": "EUR"}), (1, 8, "b", 110.0),
        (2, 8, "a", 60.0, {"currency": "EUR"}), (2, 8, "b", 90.0), (2, 9, "b", None),
        (5, 8, "b", 105.0),
    )
    prices = T.site_prices(fares, rates(spark))
    table = [tuple(r)[4:] for r in T.trip_prices(prices).orderBy("snapshot_date").collect()]
    # The later run at 9 replaces that at 8, also where it has no clean offer; 60 euros have no rate.
    assert table == [
        (day(0), 60, 120.0, 130.0, 3, 2, None, None, False),
        (day(1), 59, 105.0, None, 2, 2, 120.0, 120.0, True),
        (day(5), 55, 105.0, None, 1, 1, 105.0, 105.0, False),
    ]
    left_out = {(r["snapshot_date"], r["site"], r["price"], r["reason"]) for r in T.left_out_offers(fares, rates(spark)).collect()}
    assert left_out == {
        (day(0), "a", 100.0, "superseded_run"), (day(0), "b", 5.0, "price_below_20"), (day(2), "a", 60.0, "not_in_dollars"),
        (day(2), "b", 90.0, "superseded_run"), (day(2), "b", None, "price_null_or_nonpositive"),
    }
    assert [tuple(r) for r in T.compare_sources(prices).collect()] == [("a", "b", 2, 2, 0, -7.5)]


def trip_days(spark, **trips):
    """Made-up trips by name: pairs of a day and a price."""
    rows = [(5, 7, "x", p, {"snapshot_date": day(n), "depart_date": day(60 + i)}) for i, t in enumerate(trips.values()) for n, p in t]
    return T.trip_prices(T.site_prices(offers(spark, *rows), rates(spark)))


def test_index_compares_each_trip_with_itself(spark):
    trips = trip_days(spark, doubles_in_two_days=[(0, 100.0), (2, 200.0)], stays=[(1, 900.0), (2, 900.0)], once=[(4, 50.0)])
    found = [tuple(r)[2:] for r in T.fare_index(trips).orderBy("index_date").collect()]
    factors = [1, math.sqrt(2), 2**0.25, 1, 1]
    assert [(d, n) for d, n, *_ in found] == [(day(0), 0), (day(1), 1), (day(2), 2), (day(3), 0), (day(4), 0)]
    assert [f for *_, f, _ in found] == pytest.approx(factors)
    assert [i for *_, i in found] == pytest.approx([100 * math.prod(factors[: n + 1]) for n in range(5)])


def test_lows_end_with_a_higher_price_only(spark):
    trips = trip_days(
        spark,
        two_lows=[(0, 100.0), (1, 90.0), (2, 90.0), (3, 80.0), (5, 95.0)],
        runs_on=[(0, 100.0), (1, 50.0), (4, 50.0)],
        ends=[(0, 100.0), (1, 50.0), (2, 60.0)],
    )
    found = [tuple(r)[2:] for r in T.low_fare_survival(trips).orderBy("days_after").collect()]
    # Lengths: 4 and 2 (ended), 3 (still running), 1 (ended).
    assert found == [(1, 4, 1, 0.75), (2, 3, 1, 0.5), (4, 1, 1, 0.0)]


def test_weekdays_need_a_week_of_prices(spark):
    fares = offers(spark, *((n, 8, "a", 10.0 if n == 2 else 20.0) for n in range(7)), *((n, 8, "b", 99.0) for n in range(6)))
    found = {r["weekday"]: tuple(r)[1:] for r in T.weekday_effect(fares).collect()}
    assert sorted(found) == list(range(7)) and found[day(2).weekday()] == (1, 1, pytest.approx(10 * 7 / 130))
