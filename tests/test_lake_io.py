"""The snapshot lake and sinks: reading files of different ages, publishing, flushing and exporting."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farelake.operators.history import latest_run
from farelake.schemas import FARES_SCHEMA
from farelake.sources.export import export_results
from farelake.sources.lake import OPEN_FILES, publish_snapshot, replace_searches, scan_snapshots, stored_columns, write_days_in_place
from tests.compare import normalised


def _fare(day, hour=8, price=100.0, **values):
    row = {c: None for c in FARES_SCHEMA.fieldNames()}
    row.update(snapshot_date=day, snapshot_datetime=dt.datetime(day.year, day.month, day.day, hour), site="kayak",
               origin="AAA", destination="BBB", depart_date=dt.date(2027, 1, 8), return_date=dt.date(2027, 1, 10),
               price=price, outbound_equipment="Jet", currency="USD")
    row.update(values)
    return row


def test_scan_reads_old_files_by_name(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    old_day, new_day = dt.date(2026, 9, 20), dt.date(2026, 10, 20)
    old = spark.createDataFrame([_fare(old_day)], FARES_SCHEMA).drop("outbound_equipment", "snapshot_date")
    # An older file: fewer columns and a different column order.
    old.select(*reversed(old.columns)).write.parquet(os.path.join(lake, f"snapshot_date={old_day}"))
    publish_snapshot(spark.createDataFrame([_fare(new_day, price=120.0)], FARES_SCHEMA), lake, new_day)
    rows = {r["snapshot_date"]: r for r in scan_snapshots(spark, lake).collect()}
    assert rows[old_day]["outbound_equipment"] is None and rows[old_day]["price"] == 100.0
    assert rows[new_day]["outbound_equipment"] == "Jet"
    assert scan_snapshots(spark, lake, new_day).count() == 1
    assert scan_snapshots(spark, lake).columns == FARES_SCHEMA.fieldNames()
    assert "outbound_equipment" in stored_columns(spark, lake)


def test_publish_replaces_a_day_and_skips_empty_days(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    day = dt.date(2026, 12, 27)
    fares = spark.createDataFrame([_fare(day), _fare(day), _fare(dt.date(2026, 12, 26))], FARES_SCHEMA)
    first = publish_snapshot(fares, lake, day).count()
    again = publish_snapshot(fares, lake, day).count()
    assert first == again == scan_snapshots(spark, lake).count() == 2
    folder = os.path.join(lake, f"snapshot_date={day}")
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert files and all(".zstd." in f for f in files)
    assert not os.path.exists(os.path.join(lake, "snapshot_date=2026-12-26"))
    assert publish_snapshot(fares, lake, dt.date(2026, 12, 1)).count() == 0
    assert not os.path.exists(os.path.join(lake, "snapshot_date=2026-12-01"))


def test_export_writes_sorted_csv_and_json_lines(spark):
    out = tempfile.mkdtemp(prefix="export-")
    rows = [_fare(dt.date(2026, 12, 1), price=p) for p in (300.0, None, 100.0, 200.0)]
    df = spark.createDataFrame(rows, FARES_SCHEMA)
    assert export_results(df, os.path.join(out, "a.csv"), "csv") == 4
    assert export_results(df, os.path.join(out, "a.json"), "json") == 4
    csv_lines = []
    for name in sorted(os.listdir(os.path.join(out, "a.csv"))):
        if name.endswith(".csv"):
            with open(os.path.join(out, "a.csv", name)) as handle:
                lines = handle.read().splitlines()
            csv_lines += lines[1:]
            assert lines[0].startswith("site,origin,destination")
    prices = [line.split(",")[5] for line in csv_lines]
    assert prices == ["100.0", "200.0", "300.0", ""]
    json_rows = []
    for name in sorted(os.listdir(os.path.join(out, "a.json"))):
        if name.endswith(".json"):
            with open(os.path.join(out, "a.json", name)) as handle:
                json_rows += [json.loads(line) for line in handle if line.strip()]
    assert [r.get("price") for r in json_rows] == [100.0, 200.0, 300.0, None]
    assert "snapshot_date" not in json_rows[0]
    assert export_results(df.limit(0), os.path.join(out, "empty.csv"), "csv") == 0
    assert not os.path.exists(os.path.join(out, "empty.csv"))
    with pytest.raises(ValueError):
        export_results(df, os.path.join(out, "a.xlsx"), "xlsx")


def test_latest_run_keeps_ties_and_unstamped_keys(spark):
    day = dt.date(2026, 12, 1)
    rows = [_fare(day, 8), _fare(day, 14), _fare(day, 14), _fare(day, snapshot_datetime=None, origin="CCC"),
            _fare(day, snapshot_datetime=None, origin="CCC")]
    out = latest_run(spark.createDataFrame(rows, FARES_SCHEMA))
    assert out.count() == 4
    assert normalised(latest_run(out).collect()) == normalised(out.collect())
    assert out.where(F.col("origin") == "AAA").select(F.max("snapshot_datetime")).first()[0].hour == 14


def test_searches_of_new_days_are_written_without_a_staged_copy(spark, tmp_path):
    lake, staging = str(tmp_path / "lake"), tmp_path / "staging"
    for day, copied in ((1, False), (2, False), (2, True)):
        replace_searches(spark.createDataFrame([_fare(dt.date(2026, 12, day))], FARES_SCHEMA), lake, str(staging))
        assert staging.exists() == copied
    assert scan_snapshots(spark, lake).count() == 2


def _no_shuffled_days(*args, **kwargs):
    raise AssertionError("rows of whole days need not be shuffled")


def test_writing_in_place_replaces_only_the_days_it_has(spark, tmp_path):
    first, second = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
    for rows in ([_fare(first, price=1.0), _fare(second, price=2.0)], [_fare(second, price=3.0)]):
        write_days_in_place(spark.createDataFrame(rows, FARES_SCHEMA), str(tmp_path / "lake"))
    assert sorted(r["price"] for r in scan_snapshots(spark, str(tmp_path / "lake")).collect()) == [1.0, 3.0]
    assert spark.conf.get(OPEN_FILES, "0") == "0"
