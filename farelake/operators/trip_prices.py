"""What a trip cost on each day, from clean offers in dollars, and reports that build on it.

A trip is a route with its travel dates, whatever site priced it. Offers shrink to one row per collection run
before anything is shuffled, and windows only run over a trip's or a route's days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.keys import join_null_safe
from farelake.operators.audit import first_failed_check
from farelake.operators.offers import convert_currency
from farelake.schemas import SEARCH_KEY

ROUTE = ["origin", "destination"]
TRIP = [*ROUTE, "depart_date", "return_date"]
TRIP_DAY = [*TRIP, "snapshot_date"]

# Two prices differ when half a cent or more lies between them.
SAME_PRICE = 0.005


def checked_offers(fares: DataFrame, rates: DataFrame) -> DataFrame:
    """Offers with prices in dollars and ``reason``, why an offer can't be used (NULL for a clean one).

    The reason is the first plausibility check that the stored row fails, or ``not_in_dollars`` where
    the day has no rate for its currency.
    """
    converted = convert_currency(fares.withColumn("reason", first_failed_check()), rates)
    other = F.when(~F.col("currency").eqNullSafe("USD"), "not_in_dollars")
    return converted.withColumn("reason", F.coalesce("reason", other))


def left_out_offers(fares: DataFrame, rates: DataFrame) -> DataFrame:
    """The stored rows that no price is taken from, each with its ``reason``; rows of replaced runs have ``superseded_run``."""
    stored = fares.withColumn("stored", F.struct("price", "currency"))
    latest = fares.groupBy(*SEARCH_KEY).agg(F.max("snapshot_datetime").alias("latest_at"))
    known = join_null_safe(checked_offers(stored, rates), latest, SEARCH_KEY)
    old = F.when(~F.col("snapshot_datetime").eqNullSafe(F.col("latest_at")), "superseded_run")
    columns = [F.col(f"stored.{c}").alias(c) if c in ("price", "currency") else F.col(c) for c in fares.columns]
    return known.withColumn("reason", F.coalesce(old, "reason")).where("reason is not null").select(*columns, "reason")


def site_prices(fares: DataFrame, rates: DataFrame) -> DataFrame:
    """Per trip, day and site: the lowest clean price, also of nonstop offers, and the number of clean offers.

    Only the latest run of a search counts, even if it has no clean offer.
    """
    clean = F.col("reason").isNull()
    nonstop = clean & (F.col("outbound_stops") == 0) & (F.col("return_stops") == 0)
    runs = checked_offers(fares, rates).groupBy(*SEARCH_KEY, "snapshot_datetime").agg(
        F.min(F.when(clean, F.col("price"))).alias("best_price"),
        F.min(F.when(nonstop, F.col("price"))).alias("best_nonstop"),
        F.count_if(clean).alias("offers"),
    )
    latest = runs.groupBy(*SEARCH_KEY).agg(F.max(F.struct("snapshot_datetime", "best_price", "best_nonstop", "offers")).alias("run"))
    return latest.select(*SEARCH_KEY, "run.best_price", "run.best_nonstop", "run.offers").where("offers > 0")


def trip_prices(prices: DataFrame) -> DataFrame:
    """One row per trip and day from :func:`site_prices`, with the price before and whether it is a new low."""
    days = prices.groupBy(*TRIP_DAY).agg(
        F.min("best_price").alias("best_price"),
        F.min("best_nonstop").alias("best_nonstop"),
        F.sum("offers").alias("offers"),
        F.count(F.lit(1)).alias("sites"),
    )
    order = Window.partitionBy(*TRIP).orderBy("snapshot_date")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        *TRIP_DAY,
        F.datediff("depart_date", "snapshot_date").alias("days_out"),
        "best_price",
        "best_nonstop",
        "offers",
        "sites",
        F.lag("best_price").over(order).alias("previous_price"),
        F.min("best_price").over(before).alias("lowest_before"),
    ).withColumn("new_low", F.coalesce(F.col("best_price") < F.col("lowest_before"), F.lit(False)))


# Clean offers in dollars, and the trip table made of them.
CLEAN_OFFERS_SQL = """
run AS (SELECT * FROM fares QUALIFY snapshot_datetime IS NOT DISTINCT FROM max(snapshot_datetime) OVER (
  PARTITION BY snapshot_date, site, origin, destination, depart_date, return_date)),
gap AS (SELECT *,
    outbound_duration_min - date_diff('minute', date_trunc('minute', outbound_depart), date_trunc('minute', outbound_arrive)) AS og,
    return_duration_min - date_diff('minute', date_trunc('minute', return_depart), date_trunc('minute', return_arrive)) AS rg
  FROM run),
plausible AS (SELECT * FROM gap WHERE price BETWEEN 20 AND 20000 AND NOT coalesce(
  outbound_duration_min < 30 OR return_duration_min < 30 OR outbound_duration_min > 3000 OR return_duration_min > 3000, false)
  AND NOT coalesce(og % 15 <> 0 OR abs(og) > 1560, false) AND NOT coalesce(rg % 15 <> 0 OR abs(rg) > 1560, false)
  AND NOT coalesce(return_depart < outbound_arrive, false)
  AND NOT coalesce(outbound_stops < 0, false) AND NOT coalesce(return_stops < 0, false)
  AND NOT coalesce(outbound_stops = 0 AND outbound_layover_min > 0, false)
  AND NOT coalesce(return_stops = 0 AND return_layover_min > 0, false)
  AND NOT coalesce(outbound_stops > 0 AND outbound_layover_min IS NULL, false)
  AND NOT coalesce(return_stops > 0 AND return_layover_min IS NULL, false)),
rate AS (SELECT rate_date, max(CASE WHEN usd_per_eur <> 0 THEN usd_per_eur END) AS usd FROM rates GROUP BY rate_date),
clean AS (SELECT p.* REPLACE (CASE WHEN currency = 'EUR' THEN round_even(price * usd, 2) ELSE price END AS price)
  FROM plausible p LEFT JOIN rate ON rate_date = snapshot_date
  WHERE currency = 'USD' OR (currency = 'EUR' AND usd IS NOT NULL)),
trip_day AS (SELECT origin, destination, depart_date, return_date, snapshot_date, min(price) AS best_price,
    min(price) FILTER (WHERE outbound_stops = 0 AND return_stops = 0) AS best_nonstop, count(*) AS offers, count(DISTINCT site) AS sites
  FROM clean GROUP BY ALL),
trips AS (SELECT origin, destination, depart_date, return_date, snapshot_date,
    CAST(depart_date - snapshot_date AS INT) AS days_out, best_price, best_nonstop, offers, sites,
    lag(best_price) OVER w AS previous_price,
    min(best_price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lowest_before,
    coalesce(best_price < min(best_price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS new_low
  FROM trip_day WINDOW w AS (PARTITION BY origin, destination, depart_date, return_date ORDER BY snapshot_date))
"""

TRIP_PRICES_SQL = f"WITH {CLEAN_OFFERS_SQL} SELECT * FROM trips"


def compare_sources(prices: DataFrame) -> DataFrame:
    """How each pair of sites priced the trips that both had on the same day, from :func:`site_prices`.

    A trip's sites, a handful, are gathered in one row and paired there, so the history isn't joined with itself.
    """
    sites = prices.groupBy(*TRIP_DAY).agg(F.array_sort(F.collect_list(F.struct("site", F.col("best_price").alias("price")))).alias("sites"))
    firsts = sites.where(F.size("sites") > 1).select("sites", F.posexplode("sites").alias("pos", "a"))
    pairs = firsts.select("a", F.explode(F.slice("sites", F.col("pos") + 2, F.size("sites"))).alias("b"))
    gap = F.col("a.price") - F.col("b.price")
    return pairs.groupBy(F.col("a.site").alias("site_a"), F.col("b.site").alias("site_b")).agg(
        F.count(F.lit(1)).alias("trip_days"),
        F.count_if(gap <= -SAME_PRICE).alias("a_cheaper"),
        F.count_if(gap >= SAME_PRICE).alias("b_cheaper"),
        F.avg(gap).alias("mean_gap"),
    )


COMPARE_SOURCES_SQL = f"""
WITH {CLEAN_OFFERS_SQL},
s AS (SELECT origin, destination, depart_date, return_date, snapshot_date, site, min(price) AS price FROM clean GROUP BY ALL)
SELECT a.site AS site_a, b.site AS site_b, count(*) AS trip_days, count(*) FILTER (WHERE b.price - a.price >= 0.005) AS a_cheaper,
  count(*) FILTER (WHERE a.price - b.price >= 0.005) AS b_cheaper, avg(a.price - b.price) AS mean_gap
FROM s a JOIN s b USING (origin, destination, depart_date, return_date, snapshot_date) WHERE a.site < b.site GROUP BY ALL
"""


def weekday_effect(fares: DataFrame, min_days: int = 7) -> DataFrame:
    """Per weekday of searching (0 is Monday), the mean price relative to the same trips' own average.

    Here each site's price of a trip is a series of its own, in the currency it was stored in. Only
    those seen on ``min_days`` days or more count.
    """
    series = ["site", *TRIP]
    days = fares.where("price > 0").groupBy(*series, "snapshot_date").agg(F.min("price").alias("price"))
    own = Window.partitionBy(*series)
    known = days.select("*", F.count(F.lit(1)).over(own).alias("days"), F.avg("price").over(own).alias("mean")).where(F.col("days") >= min_days)
    weekdays = known.groupBy(*series, F.weekday("snapshot_date").alias("weekday"))
    weekdays = weekdays.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price") / F.col("mean")).alias("relative"))
    return weekdays.groupBy("weekday").agg(
        F.sum("n").alias("observations"), F.count(F.lit(1)).alias("trips"), (F.sum("relative") / F.sum("n")).alias("mean_relative")
    )


WEEKDAY_EFFECT_SQL = """
WITH d AS (SELECT site, origin, destination, depart_date, return_date, snapshot_date, min(price) AS price
           FROM fares WHERE price > 0 GROUP BY ALL),
r AS (SELECT *, hash(site, origin, destination, depart_date, return_date) AS trip, price / avg(price) OVER w AS relative
      FROM d WINDOW w AS (PARTITION BY site, origin, destination, depart_date, return_date) QUALIFY count(*) OVER w >= 7)
SELECT CAST(isodow(snapshot_date) - 1 AS INT) AS weekday, count(*) AS observations, count(DISTINCT trip) AS trips,
  avg(relative) AS mean_relative FROM r GROUP BY ALL
"""


def fare_index(trips: DataFrame) -> DataFrame:
    """A daily price index per route that compares each trip with itself only, from :func:`trip_prices`.

    Between two days on which a trip was priced, its price changes by the same factor every day. A day's ``factor`` is
    the geometric mean over the ``trips`` under way, so trips that appear or depart don't move the index.
    """
    order = Window.partitionBy(*TRIP).orderBy("snapshot_date")
    steps = trips.select(*ROUTE, "snapshot_date", F.lag("snapshot_date").over(order).alias("since"), (F.ln("best_price") - F.ln(F.lag("best_price").over(order))).alias("change"))
    daily = F.col("change") / F.datediff("snapshot_date", "since")
    # A step begins on the day after the earlier price and ends with the day of the later one.
    marks = F.array(
        F.struct(F.date_add("since", 1).alias("index_date"), F.lit(1).alias("trips"), daily.alias("change")),
        F.struct(F.date_add("snapshot_date", 1).alias("index_date"), F.lit(-1).alias("trips"), (-daily).alias("change")),
    )
    marks = steps.where("since is not null").select(*ROUTE, F.explode(marks).alias("mark")).groupBy(*ROUTE, "mark.index_date")
    marks = marks.agg(F.sum("mark.trips").alias("trips"), F.sum("mark.change").alias("change"))
    days = trips.groupBy(*ROUTE).agg(F.sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias("days"))
    days = days.select(*ROUTE, F.explode("days").alias("index_date"))
    so_far = Window.partitionBy(*ROUTE).orderBy("index_date").rowsBetween(Window.unboundedPreceding, 0)
    open_ = join_null_safe(days, marks, [*ROUTE, "index_date"], "left").select(
        *ROUTE, "index_date", F.coalesce(F.sum("trips").over(so_far), F.lit(0)).alias("trips"), F.sum("change").over(so_far).alias("change")
    )
    change = F.when(F.col("trips") > 0, F.col("change") / F.col("trips")).otherwise(0.0)
    known = open_.withColumn("change", change)
    return known.select(*ROUTE, "index_date", "trips", F.exp("change").alias("factor"), (100 * F.exp(F.sum("change").over(so_far))).alias("fare_index"))


FARE_INDEX_SQL = f"""
WITH {CLEAN_OFFERS_SQL},
step AS (SELECT *, lag(snapshot_date) OVER w AS since, lag(best_price) OVER w AS was FROM trips
         WINDOW w AS (PARTITION BY origin, destination, depart_date, return_date ORDER BY snapshot_date)),
moved AS (SELECT origin, destination, CAST(unnest(generate_series(since + 1, snapshot_date, INTERVAL 1 DAY)) AS DATE) AS index_date,
            ln(best_price / was) / (snapshot_date - since) AS change FROM step WHERE since IS NOT NULL),
day AS (SELECT origin, destination, CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS index_date
        FROM trips GROUP BY origin, destination),
f AS (SELECT d.origin, d.destination, d.index_date, count(change) AS trips, coalesce(avg(change), 0) AS change
      FROM day d LEFT JOIN moved m ON d.origin = m.origin AND d.destination = m.destination AND d.index_date = m.index_date GROUP BY ALL)
SELECT origin, destination, index_date, trips, exp(change) AS factor,
  100 * exp(sum(change) OVER (PARTITION BY origin, destination ORDER BY index_date)) AS fare_index FROM f
"""


def low_fare_survival(trips: DataFrame) -> DataFrame:
    """Per route, the share of record lows still on offer after so many days, from :func:`trip_prices`.

    A low ends on the trip's first later day with a higher price. One that no higher price follows was last seen
    on the trip's last day; it counts as at risk until then and never as ended (the Kaplan-Meier estimate).
    A trip's days, a year of them at most, are compared within one row.
    """
    days = trips.groupBy(*TRIP).agg(F.array_sort(F.collect_list(F.struct("snapshot_date", "best_price", "new_low"))).alias("days"))

    def outcome(low: Column) -> Column:
        end = F.filter("days", lambda d: (d["snapshot_date"] > low["snapshot_date"]) & (d["best_price"] > low["best_price"]))
        until = F.coalesce(F.get(end, F.lit(0))["snapshot_date"], F.element_at("days", -1)["snapshot_date"])
        return F.struct(F.datediff(until, low["snapshot_date"]).alias("days_after"), (F.size(end) > 0).alias("ended"))

    lows = days.select(*ROUTE, F.explode(F.transform(F.filter("days", lambda d: d["new_low"]), outcome)).alias("low"))
    lengths = lows.groupBy(*ROUTE, "low.days_after").agg(F.count(F.lit(1)).alias("lows"), F.count_if("low.ended").alias("ended"))
    order = Window.partitionBy(*ROUTE).orderBy("days_after")
    left = F.sum("lows").over(order.rowsBetween(0, Window.unboundedFollowing))
    ends = lengths.withColumn("at_risk", left).where("ended > 0")
    still = F.product(1 - F.col("ended") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return ends.select(*ROUTE, "days_after", "at_risk", "ended", still.alias("still_available"))


LOW_FARE_SURVIVAL_SQL = f"""
WITH {CLEAN_OFFERS_SQL},
low AS (SELECT l.origin, l.destination, l.snapshot_date AS day, min(t.snapshot_date) FILTER (WHERE t.best_price > l.best_price) AS ends,
          max(t.snapshot_date) AS last
        FROM trips l JOIN trips t ON t.origin = l.origin AND t.destination = l.destination AND t.depart_date = l.depart_date
          AND t.return_date = l.return_date AND t.snapshot_date >= l.snapshot_date
        WHERE l.new_low GROUP BY l.origin, l.destination, l.depart_date, l.return_date, l.snapshot_date),
n AS (SELECT origin, destination, CAST(coalesce(ends, last) - day AS INT) AS days_after, count(*) AS lows, count(ends) AS ended FROM low GROUP BY ALL),
r AS (SELECT *, CAST(sum(lows) OVER (PARTITION BY origin, destination ORDER BY days_after DESC) AS BIGINT) AS at_risk FROM n)
SELECT origin, destination, days_after, at_risk, ended,
  product(1 - ended / at_risk) OVER (PARTITION BY origin, destination ORDER BY days_after) AS still_available
FROM r WHERE ended > 0
"""


def date_flexibility(trips: DataFrame, days: int = 1) -> DataFrame:
    """Each trip's price beside the cheapest trip whose dates differ by ``days`` at most, seen the same day, from :func:`trip_prices`.

    Every price is handed to the dates around it and reduced there, so the table isn't joined with itself.
    """
    shifts = [(a, b) for a in range(-days, days + 1) for b in range(-days, days + 1)]
    price = F.struct("best_price", "depart_date", "return_date")
    around = F.array(
        *(
            F.struct(F.date_add("depart_date", a).alias("depart_date"), F.date_add("return_date", b).alias("return_date"), F.lit(a == b == 0).alias("own"))
            for a, b in shifts
        )
    )
    seen = trips.select(*ROUTE, "snapshot_date", price.alias("price"), F.explode(around).alias("at"))
    near = F.when(~F.col("at.own"), F.col("price"))
    found = seen.groupBy(*ROUTE, "at.depart_date", "at.return_date", "snapshot_date").agg(
        F.max(F.when(F.col("at.own"), F.col("price.best_price"))).alias("best_price"), F.count(near).alias("neighbours"), F.min(near).alias("near")
    )
    return found.where("best_price is not null").select(
        *TRIP_DAY,
        "best_price",
        "neighbours",
        F.col("near.best_price").alias("nearby_price"),
        F.col("near.depart_date").alias("nearby_depart"),
        F.col("near.return_date").alias("nearby_return"),
        (F.col("best_price") - F.col("near.best_price")).alias("saving"),
    )


DATE_FLEXIBILITY_SQL = f"""
WITH {CLEAN_OFFERS_SQL}
SELECT t.origin, t.destination, t.depart_date, t.return_date, t.snapshot_date, t.best_price, count(n.best_price) AS neighbours,
  min(n.best_price) AS nearby_price,
  (list(n.depart_date ORDER BY n.best_price, n.depart_date, n.return_date))[1] AS nearby_depart,
  (list(n.return_date ORDER BY n.best_price, n.depart_date, n.return_date))[1] AS nearby_return,
  any_value(t.best_price) - min(n.best_price) AS saving
FROM trips t LEFT JOIN trips n ON n.origin = t.origin AND n.destination = t.destination AND n.snapshot_date = t.snapshot_date
  AND abs(n.depart_date - t.depart_date) <= 1 AND abs(n.return_date - t.return_date) <= 1
  AND (n.depart_date, n.return_date) <> (t.depart_date, t.return_date)
GROUP BY ALL
"""
