"""Price analytics over the fares history.

A row is one seller's price for one round trip seen on one day, and resellers list
the same itinerary many times, so fares are always aggregated with MIN, never a
mean.  Every report is one lazy plan: grouped aggregates run with map-side
partial aggregation, so a hot route or trip never lands whole in one task, and
windows only run over rows that were aggregated first (one row per trip and day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.keys import join_null_safe
from farelake.schemas import FARE_COLUMNS, TRIP_KEY

SERIES_KEY = ["snapshot_date"] + TRIP_KEY


def latest_snapshot(fares: DataFrame) -> DataFrame:
    """Rows whose snapshot_date equals the table's maximum snapshot_date.

    The maximum is a scalar subquery, so on a partitioned lake the filter becomes a
    runtime partition filter and only the latest day's files are read.
    """
    latest_day = fares.select(F.max("snapshot_date")).scalar()
    return fares.where(F.col("snapshot_date") == latest_day)


def cheapest_series(fares: DataFrame) -> DataFrame:
    """Minimum price per snapshot day and round trip, across every site and seller."""
    return fares.groupBy(*SERIES_KEY).agg(F.min("price").alias("cheapest"))


CHEAPEST_SERIES_SQL = """
SELECT snapshot_date, origin, destination, depart_date, return_date, min(price) AS cheapest
FROM fares GROUP BY ALL
"""


def daily_inventory(fares: DataFrame) -> DataFrame:
    """Per snapshot day: offer rows, distinct routes and distinct departure dates."""
    return fares.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.concat("origin", F.lit("-"), "destination")).alias("routes"),
        F.count_distinct("depart_date").alias("departures_tracked"),
    )


def price_change(fares: DataFrame) -> DataFrame:
    """Each trip's daily minimum and its change from the trip's previous observed day.

    The trip series is aggregated first, so the window sorts at most one row per
    trip and day however many listings a trip has.
    """
    daily = (
        fares.where(F.col("snapshot_date").isNotNull())
        .groupBy(*TRIP_KEY, "snapshot_date")
        .agg(F.min("price").alias("cheapest"))
    )
    by_trip = Window.partitionBy(*TRIP_KEY).orderBy("snapshot_date")
    return daily.withColumn("change", F.col("cheapest") - F.lag("cheapest").over(by_trip))


PRICE_CHANGE_SQL = """
WITH daily AS (
  SELECT origin, destination, depart_date, return_date, snapshot_date, min(price) AS cheapest
  FROM fares WHERE snapshot_date IS NOT NULL GROUP BY ALL)
SELECT *, cheapest - lag(cheapest) OVER (
  PARTITION BY origin, destination, depart_date, return_date ORDER BY snapshot_date) AS change
FROM daily
"""


def cheapest_by_class(fares: DataFrame, cabin: str = "Economy", max_leg_min: int = 1080) -> DataFrame:
    """Latest snapshot, one cabin: cheapest nonstop, cheapest with each leg short enough, cheapest overall.

    All routes and sites are pooled per travel-date pair.
    """
    nonstop = (F.col("outbound_stops") == 0) & (F.col("return_stops") == 0)
    short = (F.col("outbound_duration_min") <= max_leg_min) & (F.col("return_duration_min") <= max_leg_min)
    return (
        latest_snapshot(fares)
        .where(F.col("cabin_class") == cabin)
        .groupBy("depart_date", "return_date")
        .agg(
            F.min(F.when(nonstop, F.col("price"))).alias("cheapest_nonstop"),
            F.min(F.when(short, F.col("price"))).alias("cheapest_under_18h_per_leg"),
            F.min("price").alias("cheapest_any"),
        )
    )


def cheapest_weekends(fares: DataFrame, origin: str, destination: str, k: int = 10) -> DataFrame:
    """The k cheapest date pairs of one route in the latest snapshot (a top-k report)."""
    return (
        latest_snapshot(fares)
        .where((F.col("origin") == origin) & (F.col("destination") == destination))
        .groupBy("depart_date", "return_date")
        .agg(F.min("price").alias("cheapest"))
        .orderBy(F.asc_nulls_last("cheapest"), "depart_date", "return_date")
        .limit(k)
    )


def all_in_price() -> Column:
    """Price plus first checked bag plus carry-on; a missing fee counts as zero."""
    return F.col("price") + F.coalesce(F.col("checked_bag_fee"), F.lit(0.0)) + F.coalesce(
        F.col("carry_on_fee"), F.lit(0.0)
    )


def all_in_fares(fares: DataFrame, k: int = 20) -> DataFrame:
    """Latest snapshot: the k lowest all-in fares per route, departure date and outbound airline."""
    return (
        latest_snapshot(fares)
        .groupBy("origin", "destination", "depart_date", "outbound_airline")
        .agg(F.min(all_in_price()).alias("all_in"))
        .orderBy(F.asc_nulls_last("all_in"), "origin", "destination", "depart_date", "outbound_airline")
        .limit(k)
    )


def prediction_backtest(fares: DataFrame, days: int = 7, keys: list[str] | None = None) -> DataFrame:
    """Did BUY/WAIT calls hold?  Mean move of the daily minimum ``days`` later, per call.

    ``keys`` are the travel columns a daily group pools over; by default all routes
    and sites of a date pair are pooled.  Pass ``TRIP_KEY`` for a per-route backtest.
    """
    keys = keys or ["depart_date", "return_date"]
    daily = (
        fares.where(F.col("price_prediction").isNotNull())
        .groupBy("snapshot_date", *keys)
        .agg(F.min("price").alias("cheapest"), F.min("price_prediction").alias("called"))
    )
    later = daily.select(
        F.date_sub("snapshot_date", days).alias("call_date"),
        *keys,
        F.col("cheapest").alias("later_cheapest"),
    )
    pairs = daily.join(
        later,
        [daily["snapshot_date"] == later["call_date"]] + [daily[c] == later[c] for c in keys],
        "inner",
    )
    return pairs.groupBy("called").agg(
        F.count(F.lit(1)).alias("calls"),
        F.round(F.avg(F.col("later_cheapest") - F.col("cheapest")), 2).alias("avg_move_after"),
    )


PREDICTION_BACKTEST_SQL = """
WITH daily AS (
  SELECT snapshot_date, depart_date, return_date, min(price) AS cheapest, min(price_prediction) AS called
  FROM fares WHERE price_prediction IS NOT NULL GROUP BY ALL)
SELECT a.called, count(*) AS calls, round(avg(b.cheapest - a.cheapest), 2) AS avg_move_after
FROM daily a JOIN daily b
  ON b.depart_date = a.depart_date AND b.return_date = a.return_date
 AND b.snapshot_date = a.snapshot_date + INTERVAL 7 DAY
GROUP BY a.called
"""


def cheapest_offer_rows(fares: DataFrame) -> DataFrame:
    """The full rows carrying each trip's cheapest price on each day; ties and repeats kept.

    The group minimum is a partial aggregate joined back on the group key, so the
    join (not a window over a possibly huge group) does the matching and adaptive
    execution can split a hot group across tasks.  No price is below the minimum, so
    ``<=`` matches the same rows as equality, but keeps the price out of the hash: a
    trip's rows stay together in the shuffle, where they compress well.
    """
    minima = cheapest_series(fares).where(F.col("cheapest").isNotNull())
    joined = join_null_safe(fares, minima, SERIES_KEY, "inner", F.col("price") <= F.col("cheapest"))
    return joined.select(*FARE_COLUMNS)


CHEAPEST_OFFER_ROWS_SQL = """
SELECT f.* FROM fares f JOIN (
  SELECT snapshot_date, origin, destination, depart_date, return_date, min(price) AS cheapest
  FROM fares GROUP BY ALL) m
 ON f.snapshot_date IS NOT DISTINCT FROM m.snapshot_date AND f.origin IS NOT DISTINCT FROM m.origin
AND f.destination IS NOT DISTINCT FROM m.destination AND f.depart_date IS NOT DISTINCT FROM m.depart_date
AND f.return_date IS NOT DISTINCT FROM m.return_date AND f.price = m.cheapest
"""


def price_by_days_out(fares: DataFrame) -> DataFrame:
    """Fare curve by lead time: cheapest per route and days between snapshot and departure."""
    return (
        fares.where(
            F.col("snapshot_date").isNotNull() & F.col("depart_date").isNotNull() & F.col("price").isNotNull()
        )
        .withColumn("days_out", F.datediff("depart_date", "snapshot_date"))
        .groupBy("origin", "destination", "days_out")
        .agg(
            F.min("price").alias("cheapest"),
            F.count_distinct(F.struct("depart_date", "return_date", "snapshot_date")).alias("trips"),
        )
    )


PRICE_BY_DAYS_OUT_SQL = """
SELECT origin, destination, CAST(depart_date - snapshot_date AS INTEGER) AS days_out,
       min(price) AS cheapest,
       count(DISTINCT struct_pack(depart_date, return_date, snapshot_date)) AS trips
FROM fares
WHERE snapshot_date IS NOT NULL AND depart_date IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
"""


def cheapest_airline_per_route(fares: DataFrame) -> DataFrame:
    """Latest snapshot: each route's cheapest outbound airline against its next-best airline."""
    per_airline = (
        latest_snapshot(fares)
        .where(F.col("price").isNotNull() & F.col("outbound_airline").isNotNull())
        .groupBy("origin", "destination", "outbound_airline")
        .agg(F.min("price").alias("best"))
    )
    # One row per route and airline: a route's window holds at most its airline count.
    by_route = Window.partitionBy("origin", "destination")
    ranked = per_airline.withColumn(
        "rank", F.row_number().over(by_route.orderBy("best", "outbound_airline"))
    ).withColumn("airlines", F.count(F.lit(1)).over(by_route))
    return (
        ranked.where(F.col("rank") <= 2)
        .groupBy("origin", "destination")
        .agg(
            F.min_by("outbound_airline", "rank").alias("airline"),
            F.min(F.when(F.col("rank") == 1, F.col("best"))).alias("best_price"),
            F.min(F.when(F.col("rank") == 2, F.col("best"))).alias("runner_up_price"),
            F.max("airlines").cast("bigint").alias("airlines"),
        )
    )


CHEAPEST_AIRLINE_PER_ROUTE_SQL = """
WITH a AS (
  SELECT origin, destination, outbound_airline, min(price) AS best FROM fares
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM fares)
    AND price IS NOT NULL AND outbound_airline IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY origin, destination ORDER BY best, outbound_airline) AS rk,
             count(*) OVER (PARTITION BY origin, destination) AS n FROM a)
SELECT origin, destination,
  max(outbound_airline) FILTER (WHERE rk = 1) AS airline,
  max(best) FILTER (WHERE rk = 1) AS best_price,
  max(best) FILTER (WHERE rk = 2) AS runner_up_price,
  max(n) AS airlines
FROM r GROUP BY origin, destination
"""

ITINERARY_KEY = [
    "snapshot_date",
    "site",
    "origin",
    "destination",
    "depart_date",
    "return_date",
    "outbound_depart",
    "return_depart",
    "outbound_airline",
    "return_airline",
]


def reseller_spread(fares: DataFrame) -> DataFrame:
    """Per itinerary listing: how many sellers list it and how far their prices spread."""
    return (
        fares.groupBy(*ITINERARY_KEY)
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("booking_provider").alias("sellers"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn("spread", F.col("max_price") - F.col("min_price"))
    )


RESELLER_SPREAD_SQL = """
SELECT snapshot_date, site, origin, destination, depart_date, return_date, outbound_depart, return_depart,
       outbound_airline, return_airline, count(*) AS listings, count(DISTINCT booking_provider) AS sellers,
       min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS spread
FROM fares GROUP BY ALL
"""


def fare_new_lows(fares: DataFrame) -> DataFrame:
    """Trips whose latest cheapest fare is below every cheapest fare seen for them before."""
    latest_day = fares.select(F.max("snapshot_date")).scalar()
    daily = (
        fares.where(F.col("snapshot_date") <= latest_day)
        .groupBy(*TRIP_KEY, "snapshot_date")
        .agg(F.min("price").alias("cheapest"))
    )
    is_latest = F.col("snapshot_date") == latest_day
    per_trip = daily.groupBy(*TRIP_KEY).agg(
        F.min(F.when(is_latest, F.col("cheapest"))).alias("latest_cheapest"),
        F.min(F.when(F.col("snapshot_date") < latest_day, F.col("cheapest"))).alias("previous_low"),
        F.count("snapshot_date").alias("days_seen"),
    )
    return per_trip.where(F.col("latest_cheapest") < F.col("previous_low")).select(
        *TRIP_KEY,
        "latest_cheapest",
        "previous_low",
        (F.col("previous_low") - F.col("latest_cheapest")).alias("drop"),
        "days_seen",
    )


FARE_NEW_LOWS_SQL = """
WITH d AS (
  SELECT origin, destination, depart_date, return_date, snapshot_date, min(price) AS cheapest
  FROM fares GROUP BY ALL),
t AS (
  SELECT origin, destination, depart_date, return_date,
    min(cheapest) FILTER (WHERE snapshot_date = (SELECT max(snapshot_date) FROM fares)) AS latest_cheapest,
    min(cheapest) FILTER (WHERE snapshot_date < (SELECT max(snapshot_date) FROM fares)) AS previous_low,
    count(snapshot_date) AS days_seen
  FROM d GROUP BY ALL)
SELECT origin, destination, depart_date, return_date, latest_cheapest, previous_low,
       previous_low - latest_cheapest AS "drop", days_seen
FROM t WHERE latest_cheapest < previous_low
"""


def seller_win_rate(fares: DataFrame) -> DataFrame:
    """Per seller: itineraries it lists and how often it offers the itinerary's lowest price."""
    per_seller = (
        fares.where(
            F.col("price").isNotNull()
            & F.col("booking_provider").isNotNull()
            & (F.col("booking_provider") != "")
        )
        .groupBy(*ITINERARY_KEY, "booking_provider")
        .agg(F.min("price").alias("seller_min"))
    )
    itinerary_min = per_seller.groupBy(*ITINERARY_KEY).agg(F.min("seller_min").alias("itinerary_min"))
    scored = join_null_safe(per_seller, itinerary_min, ITINERARY_KEY)
    return (
        scored.groupBy("booking_provider")
        .agg(
            F.count(F.lit(1)).alias("itineraries"),
            F.count_if(F.col("seller_min") == F.col("itinerary_min")).alias("wins"),
        )
        .withColumn("win_rate", F.col("wins") / F.col("itineraries"))
    )


SELLER_WIN_RATE_SQL = """
WITH f AS (SELECT * FROM fares WHERE price IS NOT NULL AND booking_provider IS NOT NULL
           AND booking_provider <> ''),
s AS (SELECT snapshot_date, site, origin, destination, depart_date, return_date, outbound_depart,
             return_depart, outbound_airline, return_airline, booking_provider, min(price) AS p
      FROM f GROUP BY ALL),
w AS (SELECT *, min(p) OVER (PARTITION BY snapshot_date, site, origin, destination, depart_date,
             return_date, outbound_depart, return_depart, outbound_airline, return_airline) AS m FROM s)
SELECT booking_provider, count(*) AS itineraries, count(*) FILTER (WHERE p = m) AS wins,
       count(*) FILTER (WHERE p = m) / count(*) AS win_rate
FROM w GROUP BY booking_provider
"""


def approx_distinct_itineraries(fares: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per snapshot day: exact rows and HyperLogLog estimates of distinct itineraries and searches.

    The sketches merge map-side, so this is one scan and a tiny shuffle at any scale.
    """
    itinerary = F.struct(
        "origin", "destination", "depart_date", "return_date", "outbound_depart", "return_depart", "outbound_airline"
    )
    search = F.struct("site", "origin", "destination", "depart_date", "return_date")
    return fares.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(itinerary, rsd).alias("itineraries_est"),
        F.approx_count_distinct(search, rsd).alias("searches_est"),
    )


def approx_route_price_quantiles(fares: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each route's cheapest-per-trip series."""
    series = cheapest_series(fares).where(F.col("cheapest").isNotNull())
    quantiles = F.percentile_approx("cheapest", [0.1, 0.5, 0.9], accuracy)
    return (
        series.groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("series"), quantiles.alias("q"))
        .select(
            "origin",
            "destination",
            "series",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )
