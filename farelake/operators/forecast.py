"""BUY/WAIT calls learned from history: will a trip's cheapest fare be higher a week later?

Examples are (trip, day) pairs of the cheapest-fare series that have a value
exactly ``horizon`` days later; the label is BUY when that later value is
higher.  Features look only backwards (the trip's own series up to the day, and
the source's own call that day), computed with windows over the pre-aggregated
series, so no feature sees the future.  The classifier is Spark MLlib's
gradient-boosted trees; a held-out slice at the end of the training period
decides between it and always answering the training majority, so the calls are
never worse than that baseline on data like the training data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.schemas import TRIP_KEY
from farelake.session import checkpoint_dir

HORIZON_DAYS = 7
FEATURES = [
    "days_out",
    "nights",
    "log_cheapest",
    "change_prev",
    "days_since_prev",
    "vs_running_min",
    "vs_first_seen",
    "observations",
    "source_call",
    "depart_weekday",
]


def trip_series(fares: DataFrame) -> DataFrame:
    """Per trip and day: cheapest price and the source's call (BUY = 1, WAIT = -1, none = 0)."""
    call = F.when(F.col("price_prediction") == "BUY", 1.0).when(F.col("price_prediction") == "WAIT", -1.0)
    return (
        fares.where(F.col("snapshot_date").isNotNull())
        .groupBy(*TRIP_KEY, "snapshot_date")
        .agg(F.min("price").alias("cheapest"), F.avg(call).alias("source_call"))
        .where(F.col("cheapest").isNotNull())
    )


def labelled_examples(series: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Series rows with backward-looking features and, where the later value exists, the label."""
    by_trip = Window.partitionBy(*TRIP_KEY).orderBy("snapshot_date")
    so_far = by_trip.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = series.select(
        *TRIP_KEY, F.date_sub("snapshot_date", horizon).alias("snapshot_date"), F.col("cheapest").alias("later")
    )
    featured = (
        series.withColumn("prev", F.lag("cheapest").over(by_trip))
        .withColumn("prev_day", F.lag("snapshot_date").over(by_trip))
        .withColumn("running_min", F.min("cheapest").over(so_far))
        .withColumn("first_seen", F.first("cheapest").over(so_far))
        .withColumn("observations", F.count(F.lit(1)).over(so_far).cast("double"))
        .select(
            *TRIP_KEY,
            "snapshot_date",
            "cheapest",
            F.datediff("depart_date", "snapshot_date").cast("double").alias("days_out"),
            F.coalesce(F.datediff("return_date", "depart_date").cast("double"), F.lit(0.0)).alias("nights"),
            F.log1p(F.greatest(F.col("cheapest"), F.lit(0.0))).alias("log_cheapest"),
            F.coalesce(F.try_divide(F.col("cheapest") - F.col("prev"), F.abs(F.col("prev"))), F.lit(0.0)).alias("change_prev"),
            F.coalesce(F.datediff("snapshot_date", "prev_day").cast("double"), F.lit(-1.0)).alias("days_since_prev"),
            F.coalesce(F.try_divide(F.col("cheapest"), F.col("running_min")), F.lit(1.0)).alias("vs_running_min"),
            F.coalesce(F.try_divide(F.col("cheapest"), F.col("first_seen")), F.lit(1.0)).alias("vs_first_seen"),
            "observations",
            F.coalesce(F.col("source_call"), F.lit(0.0)).alias("source_call"),
            F.coalesce(F.weekday("depart_date").cast("double"), F.lit(-1.0)).alias("depart_weekday"),
        )
    )
    joined = featured.join(later, TRIP_KEY + ["snapshot_date"], "inner")
    return joined.withColumn("label", (F.col("later") > F.col("cheapest")).cast("double"))


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=7)
    return Pipeline(stages=[assembler, model])


def _accuracy(predicted: DataFrame, column: str) -> float:
    return predicted.agg(F.avg((F.col(column) == F.col("label")).cast("double"))).first()[0] or 0.0


def buy_wait_calls(
    fares: DataFrame, cutoff: str | dt.date = "2026-12-01", validation_days: int = 14, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """BUY/WAIT calls with the probability of BUY for every example on or after ``cutoff``."""
    cutoff_date = dt.date.fromisoformat(str(cutoff))
    # Several fits and scores reuse the examples: cut their lineage once, into the
    # shared checkpoint folder, instead of recomputing them from the fares each time.
    checkpoint_dir(fares.sparkSession)
    examples = labelled_examples(trip_series(fares), horizon).checkpoint()
    train = examples.where(F.col("snapshot_date") < F.lit(cutoff_date))
    test = examples.where(F.col("snapshot_date") >= F.lit(cutoff_date))
    # The majority label of the training examples, as one number.
    buy_share = train.agg(F.avg("label")).first()[0]
    majority = 1.0 if (buy_share or 0.0) > 0.5 else 0.0

    split = cutoff_date - dt.timedelta(days=validation_days)
    fit_part = train.where(F.col("snapshot_date") < F.lit(split))
    held_out = train.where(F.col("snapshot_date") >= F.lit(split))
    use_model = False
    if fit_part.limit(1).count() and held_out.limit(1).count() and fit_part.select("label").distinct().count() == 2:
        trial = _pipeline().fit(fit_part).transform(held_out).withColumn("majority", F.lit(majority))
        use_model = _accuracy(trial, "prediction") >= _accuracy(trial, "majority")

    if use_model and train.select("label").distinct().count() == 2:
        scored = _pipeline().fit(train).transform(test)
        result = scored.withColumn("p_buy", vector_to_array("probability")[1])
        call = F.when(F.col("p_buy") > 0.5, "BUY").otherwise("WAIT")
    else:
        result = test.withColumn("p_buy", F.lit(float(buy_share or 0.0)))
        call = F.lit("BUY" if majority == 1.0 else "WAIT")
    return result.select(*TRIP_KEY, "snapshot_date", call.alias("call"), F.col("p_buy").cast("double").alias("p_buy"))
