"""BUY/WAIT calls: backward-looking features, and held-out accuracy at least the majority baseline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelake.operators import forecast
from farelake.schemas import FARES_SCHEMA
from farelake.sources.tables import read_table


def test_accuracy_not_below_majority(spark, data_root):
    fares = read_table(spark, f"{data_root}/sf0.1", "fares")
    calls = forecast.buy_wait_calls(fares, "2026-12-01")
    examples = forecast.labelled_examples(forecast.trip_series(fares))
    test = examples.where(F.col("snapshot_date") >= "2026-12-01").select(*forecast.TRIP_KEY, "snapshot_date", "label")
    share = examples.where(F.col("snapshot_date") < "2026-12-01").agg(F.avg("label")).first()[0]
    majority = 1.0 if share > 0.5 else 0.0
    joined = calls.join(test, forecast.TRIP_KEY + ["snapshot_date"])
    assert joined.count() == test.count() == calls.count()
    accuracy = joined.agg(F.avg(((F.col("call") == "BUY").cast("double") == F.col("label")).cast("double"))).first()[0]
    baseline = test.agg(F.avg((F.col("label") == majority).cast("double"))).first()[0]
    assert accuracy >= baseline
    assert calls.where((F.col("p_buy") < 0) | (F.col("p_buy") > 1)).count() == 0


def test_features_ignore_the_future(spark):
    """Changing a later day's price never changes an earlier day's features."""
    base = {c: None for c in FARES_SCHEMA.fieldNames()}
    trip = dict(origin="AAA", destination="BBB", depart_date=dt.date(2027, 1, 30), return_date=dt.date(2027, 2, 2))
    days = [dt.date(2026, 12, 1) + dt.timedelta(days=i) for i in range(15)]
    rows = [dict(base, **trip, snapshot_date=d, price=100.0 + i) for i, d in enumerate(days)]
    changed = [dict(r) for r in rows]
    changed[-1]["price"] = 1.0
    a = forecast.labelled_examples(forecast.trip_series(spark.createDataFrame(rows, FARES_SCHEMA)))
    b = forecast.labelled_examples(forecast.trip_series(spark.createDataFrame(changed, FARES_SCHEMA)))
    cols = ["snapshot_date"] + forecast.FEATURES
    early = F.col("snapshot_date") < days[-1]
    assert sorted(map(tuple, a.where(early).select(*cols).collect())) == sorted(map(tuple, b.where(early).select(*cols).collect()))
