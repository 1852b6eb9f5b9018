"""Audit checks against reference SQL, plus planted defects that each check must catch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators import audit as Q
from farelake.schemas import FARES_SCHEMA
from farelake.sources.tables import read_table
from tests.compare import assert_same_bag

FARES_ONLY = {
    "audit_snapshots": (Q.audit_snapshots, Q.AUDIT_SNAPSHOTS_SQL),
    "audit_null_rates": (Q.audit_null_rates, Q.AUDIT_NULL_RATES_SQL),
    "column_null_trend": (Q.column_null_trend, Q.COLUMN_NULL_TREND_SQL),
    "audit_shape": (Q.audit_shape, Q.AUDIT_SHAPE_SQL),
    "audit_anomalies": (Q.audit_anomalies, Q.AUDIT_ANOMALIES_SQL),
    "quarantine": (lambda f: Q.quarantine_split(f)[1], Q.QUARANTINE_SQL),
}
WITH_RECORDS = {
    "audit_coverage": (Q.audit_coverage, Q.AUDIT_COVERAGE_SQL),
    "coverage_gaps_by_route": (Q.coverage_gaps_by_route, Q.COVERAGE_GAPS_BY_ROUTE_SQL),
    "records_vs_history": (Q.records_vs_history, Q.RECORDS_VS_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(FARES_ONLY))
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_fares_checks(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    operator, sql = FARES_ONLY[name]
    assert_same_bag(operator(read_table(spark, root, "fares")), root, sql)


@pytest.mark.parametrize("name", sorted(WITH_RECORDS))
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_record_checks(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    operator, sql = WITH_RECORDS[name]
    result = operator(read_table(spark, root, "fares"), read_table(spark, root, "search_records"))
    assert_same_bag(result, root, sql)


def _row(**values):
    row = {c: None for c in FARES_SCHEMA.fieldNames()}
    day = dt.date(2026, 10, 1)
    row.update(
        snapshot_date=day, site="kayak", origin="AAA", destination="BBB", depart_date=day,
        return_date=day + dt.timedelta(days=3), price=300.0, outbound_stops=0, return_stops=0,
        outbound_duration_min=770, return_duration_min=120,
        outbound_depart=dt.datetime(2026, 10, 1, 16, 50), outbound_arrive=dt.datetime(2026, 10, 2, 15, 40),
        return_depart=dt.datetime(2026, 10, 4, 9, 0), return_arrive=dt.datetime(2026, 10, 4, 11, 0),
    )
    row.update(values)
    return row


def test_date_line_crossing_is_clean_and_moved_arrival_is_flagged(spark):
    """A leg leaving 16:50 and landing 15:40 next day in 770 min is consistent; 7 min later is not."""
    clean = spark.createDataFrame([_row()], FARES_SCHEMA)
    moved = spark.createDataFrame([_row(outbound_arrive=dt.datetime(2026, 10, 2, 15, 47))], FARES_SCHEMA)
    counts = {r["check_name"]: r["rows"] for r in Q.audit_anomalies(clean).collect()}
    assert sum(counts.values()) == 0
    counts = {r["check_name"]: r["rows"] for r in Q.audit_anomalies(moved).collect()}
    assert counts["timestamps_disagree_with_duration"] == 1
    assert sum(counts.values()) == 1


def test_each_planted_defect_fires(spark):
    defects = {
        "price_below_20": dict(price=5.0),
        "price_above_20000": dict(price=25000.0),
        "price_null_or_nonpositive": dict(price=None),
        "leg_under_30_min": dict(return_duration_min=20, return_arrive=dt.datetime(2026, 10, 4, 9, 20)),
        "negative_stops": dict(return_stops=-1),
        "nonstop_with_layover": dict(outbound_layover_min=60),
        "connection_without_layover": dict(return_stops=1),
        "return_before_outbound_arrival": dict(return_depart=dt.datetime(2026, 10, 2, 10, 0), return_arrive=dt.datetime(2026, 10, 2, 12, 0)),
    }
    for name, change in defects.items():
        df = spark.createDataFrame([_row(**change)], FARES_SCHEMA)
        counts = {r["check_name"]: r["rows"] for r in Q.audit_anomalies(df).collect()}
        assert counts[name] == 1, name
        clean, quarantine = Q.quarantine_split(df)
        assert clean.count() == 0 and quarantine.count() == 1


def test_verdict_fails_without_nonstops_and_on_empty(spark):
    with_connections = spark.createDataFrame([_row(outbound_stops=1, outbound_layover_min=45)], FARES_SCHEMA)
    verdict = [r for r in Q.audit_report(with_connections).collect() if r["check"] == "verdict"][0]
    assert verdict["level"] == "fail"
    empty = spark.createDataFrame([], FARES_SCHEMA)
    verdict = [r for r in Q.audit_report(empty).collect() if r["check"] == "verdict"][0]
    assert verdict["level"] == "fail"


def test_reseller_rows_count_once_per_itinerary(spark):
    """Four sellers of one itinerary and one of another: two itineraries, 2.5 rows each."""
    rows = [_row(booking_provider=f"seller{i}") for i in range(4)]
    rows.append(_row(outbound_airline="Other Air"))
    shape = Q.audit_shape(spark.createDataFrame(rows, FARES_SCHEMA)).collect()[0]
    assert shape["distinct_itineraries"] == 2
    assert shape["rows_per_itinerary"] == 2.5


def test_coverage_window_options(spark, sf_dir):
    fares, records = read_table(spark, sf_dir, "fares"), read_table(spark, sf_dir, "search_records")
    full = {r["snapshot_date"]: r for r in Q.audit_coverage(fares, records).collect()}
    last = {r["snapshot_date"]: r for r in Q.audit_coverage(fares, records, last_days=3).collect()}
    assert len(last) == 3 and all(full[d]["expected"] == r["expected"] for d, r in last.items())
    since = Q.audit_coverage(fares, records, since="2026-12-01").collect()
    assert all(r["snapshot_date"] >= dt.date(2026, 12, 1) for r in since)
    every = Q.audit_coverage(fares, records, every_expected_day=True).count()
    assert every >= len(full)


def test_absent_columns_are_reported_not_failed(spark, sf_dir):
    fares = read_table(spark, sf_dir, "fares").withColumn("outbound_equipment", F.lit(None).cast("string"))
    rows = {r["column_name"]: r for r in Q.audit_null_rates(fares, absent_columns=("outbound_equipment",)).collect()}
    assert rows["outbound_equipment"]["null_share"] == 1.0 and rows["outbound_equipment"]["failed"] is False


def test_anomalies_only_warn(spark):
    """A day with a nonstop fare and an implausible price passes with a warning."""
    rows = [_row(), _row(price=5.0, booking_provider="x")]
    fill = {
        T.StringType: "x", T.BooleanType: False, T.IntegerType: 0, T.DoubleType: 0.0,
        T.TimestampNTZType: dt.datetime(2026, 10, 1, 8, 0), T.DateType: dt.date(2026, 10, 1),
    }
    for r in rows:
        for field in FARES_SCHEMA.fields:
            if r[field.name] is None:
                r[field.name] = fill[type(field.dataType)]
    findings = {r["check"]: r["level"] for r in Q.audit_report(spark.createDataFrame(rows, FARES_SCHEMA)).collect()}
    assert findings["anomaly:price_below_20"] == "warn"
    assert findings["verdict"] == "pass", [k for k, v in findings.items() if v == "fail"]


def test_report_on_generated_tables_has_a_verdict(spark, sf_dir):
    report = Q.audit_report(read_table(spark, sf_dir, "fares"), read_table(spark, sf_dir, "search_records")).collect()
    levels = {r["check"]: r["level"] for r in report}
    assert levels["verdict"] in ("pass", "fail")
    assert any(name.startswith("coverage:") for name in levels)
    assert set(levels.values()) <= {"ok", "warn", "fail", "pass"}
