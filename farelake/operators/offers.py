"""Offer-level filters and lookups: airports of a city, search constraints, currency.

These recheck what a source returned against what was asked for, since sites do
not always honour their own filters.  Lookups (metros, rates) are small dimension
tables joined as the planner sees fit; search constraints are a
semi-join, so an offer passing several matching searches is kept once and exact
repeats of an offer are kept as they came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.time import within_window
from farelake.schemas import ROUTE_KEY


def metro_airports(metros: DataFrame) -> DataFrame:
    """One row per city code with its airport list (a repeated code keeps its first list)."""
    return metros.groupBy("code").agg(F.first("airports", ignorenulls=True).alias("airports"))


def _with_airports(df: DataFrame, metros: DataFrame, code: str, out: str) -> DataFrame:
    lookup = metro_airports(metros).select(
        F.col("code").alias(f"__{out}_code"), F.col("airports").alias(f"__{out}_list")
    )
    joined = df.join(lookup, df[code] == lookup[f"__{out}_code"], "left")
    airports = F.when(F.col(code).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col(f"__{out}_list"), F.array(F.col(code)))
    )
    return joined.withColumn(out, airports).drop(f"__{out}_code", f"__{out}_list")


def expand_metro_airports(searches: DataFrame, metros: DataFrame) -> DataFrame:
    """Every origin-airport by destination-airport pair of each search (city codes expanded).

    An unknown code stands for itself.  The per-row product is bounded by the sizes
    of two airport lists.
    """
    with_ends = _with_airports(searches.select(*ROUTE_KEY), metros, "origin", "__from")
    with_ends = _with_airports(with_ends, metros, "destination", "__to")
    return (
        with_ends.select(*ROUTE_KEY, F.explode("__from").alias("from_airport"), "__to")
        .select(*ROUTE_KEY, "from_airport", F.explode("__to").alias("to_airport"))
        .distinct()
    )


EXPAND_METRO_AIRPORTS_SQL = """
WITH s AS (
  SELECT DISTINCT s.site, s.origin, s.destination, s.depart_date, s.return_date,
         coalesce(mo.airports, [s.origin]) AS fa, coalesce(md.airports, [s.destination]) AS ta
  FROM searches s LEFT JOIN metros mo ON mo.code = s.origin LEFT JOIN metros md ON md.code = s.destination)
SELECT DISTINCT site, origin, destination, depart_date, return_date, f.a AS from_airport, t.a AS to_airport
FROM s, unnest(fa) AS f(a), unnest(ta) AS t(a)
"""


def filter_own_airports(offers: DataFrame, metros: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Keep offers whose legs start and end at airports of the searched cities.

    Outbound runs origin city → destination city and the return the other way.
    With ``keep_unknown`` a NULL endpoint passes; otherwise it drops the offer.
    """
    columns = offers.columns
    df = _with_airports(offers, metros, "origin", "__origin_airports")
    df = _with_airports(df, metros, "destination", "__destination_airports")

    def inside(airport: str, airports: str) -> Column:
        test = F.array_contains(F.col(airports), F.col(airport))
        if keep_unknown:
            return F.col(airport).isNull() | F.coalesce(test, F.lit(False))
        return F.coalesce(test, F.lit(False))

    keep = (
        inside("outbound_from", "__origin_airports")
        & inside("outbound_to", "__destination_airports")
        & inside("return_from", "__destination_airports")
        & inside("return_to", "__origin_airports")
    )
    return df.where(keep).select(*columns)


FILTER_OWN_AIRPORTS_SQL = """
WITH f AS (
  SELECT f.*, coalesce(mo.airports, [f.origin]) AS oa, coalesce(md.airports, [f.destination]) AS da
  FROM fares f LEFT JOIN metros mo ON mo.code = f.origin LEFT JOIN metros md ON md.code = f.destination)
SELECT * EXCLUDE (oa, da) FROM f
WHERE origin IS NOT NULL AND destination IS NOT NULL
  AND coalesce(list_contains(oa, outbound_from), false) AND coalesce(list_contains(da, outbound_to), false)
  AND coalesce(list_contains(da, return_from), false) AND coalesce(list_contains(oa, return_to), false)
"""


def passes_search(leg: str | None = None) -> Column:
    """Whether an offer (columns of offer and search side by side) honours the search.

    Nonstop searches accept stops of 0 or NULL; each set window must hold relative
    to its leg's date.  ``leg`` restricts the check to 'outbound' or 'return'.
    """
    checks = []
    for name, leg_date in (("outbound", "depart_date"), ("return", "return_date")):
        if leg is not None and leg != name:
            continue
        stops_ok = ~F.coalesce(F.col("__nonstop_only"), F.lit(False)) | F.coalesce(
            F.col(f"{name}_stops") == 0, F.lit(True)
        )
        takeoff = within_window(F.col(f"__{name}_takeoff"), F.col(leg_date), F.col(f"{name}_depart"))
        landing = within_window(F.col(f"__{name}_landing"), F.col(leg_date), F.col(f"{name}_arrive"))
        checks.append(stops_ok & takeoff & landing)
    result = checks[0]
    for check in checks[1:]:
        result = result & check
    return result


def _constraints(searches: DataFrame) -> DataFrame:
    windows = ["outbound_takeoff", "return_takeoff", "outbound_landing", "return_landing"]
    return searches.select(
        *[F.col(c).alias(f"__{c}") for c in ROUTE_KEY],
        F.col("nonstop_only").alias("__nonstop_only"),
        *[F.col(c).alias(f"__{c}") for c in windows],
    ).distinct()


def filter_constraints(offers: DataFrame, searches: DataFrame, leg: str | None = None) -> DataFrame:
    """Offers passing at least one search with their route key; each offer kept once.

    A left semi-join on the route key with the constraint check as its residual:
    offers whose route has no search are dropped, and an offer matching several
    searches is not multiplied.
    """
    rules = _constraints(searches)
    on = [offers[c] == rules[f"__{c}"] for c in ROUTE_KEY]
    condition = on[0]
    for c in on[1:]:
        condition = condition & c
    return offers.join(rules, condition & passes_search(leg), "left_semi")


def constraint_counts(offers: DataFrame, searches: DataFrame, by_day: bool = False) -> DataFrame:
    """Offers kept and dropped by their search's filters, per route key (and day).

    Only route keys with a search definition are counted.  Kept and total counts
    are two partial aggregates joined on the (small) key set.
    """
    keys = (["snapshot_date"] if by_day else []) + ROUTE_KEY
    defined = searches.select(*ROUTE_KEY).distinct()
    candidates = offers.join(defined, ROUTE_KEY, "left_semi")
    total = candidates.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    kept = filter_constraints(candidates, searches).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_kept"))
    return (
        total.join(kept, keys, "left")
        .withColumn("rows_kept", F.coalesce("rows_kept", F.lit(0)).cast("bigint"))
        .withColumn("rows_dropped_by_filters", F.col("rows") - F.col("rows_kept"))
    )


FILTER_DROP_COUNTS_SQL = """
WITH c AS (SELECT f.* FROM fares f WHERE EXISTS (
  SELECT 1 FROM searches s WHERE s.site = f.site AND s.origin = f.origin AND s.destination = f.destination
    AND s.depart_date = f.depart_date AND s.return_date = f.return_date)),
t AS (SELECT snapshot_date, site, origin, destination, depart_date, return_date, count(*) AS rows FROM c GROUP BY ALL),
k AS (SELECT snapshot_date, site, origin, destination, depart_date, return_date, count(*) AS rows_kept
      FROM ({kept}) GROUP BY ALL)
SELECT t.*, coalesce(k.rows_kept, 0) AS rows_kept, t.rows - coalesce(k.rows_kept, 0) AS rows_dropped_by_filters
FROM t LEFT JOIN k USING (snapshot_date, site, origin, destination, depart_date, return_date)
"""


def daily_rates(rates: DataFrame) -> DataFrame:
    """One usable rate per day: NULL and zero rates are not usable."""
    usable = F.when(F.col("usd_per_eur") != 0, F.col("usd_per_eur"))
    return rates.groupBy("rate_date").agg(F.max(usable).alias("usd_per_eur"))


def convert_currency(offers: DataFrame, rates: DataFrame, day_column: str = "snapshot_date") -> DataFrame:
    """EUR prices times that day's rate, rounded half-even to cents and relabelled USD.

    Rows of a day without a usable rate stay in EUR; bag fees are not converted.
    """
    lookup = daily_rates(rates).select(F.col("rate_date").alias("__rate_date"), F.col("usd_per_eur").alias("__rate"))
    joined = offers.join(lookup, offers[day_column] == lookup["__rate_date"], "left")
    convert = (F.col("currency") == "EUR") & F.col("__rate").isNotNull()
    return (
        joined.withColumn("price", F.when(convert, F.bround(F.col("price") * F.col("__rate"), 2)).otherwise(F.col("price")))
        .withColumn("currency", F.when(convert, F.lit("USD")).otherwise(F.col("currency")))
        .select(*offers.columns)
    )


CONVERT_EUR_FARES_SQL = """
WITH r AS (SELECT rate_date, max(CASE WHEN usd_per_eur <> 0 THEN usd_per_eur END) AS rate
           FROM rates GROUP BY rate_date)
SELECT f.* REPLACE (
  CASE WHEN f.currency = 'EUR' AND r.rate IS NOT NULL THEN round_even(f.price * r.rate, 2) ELSE f.price END AS price,
  CASE WHEN f.currency = 'EUR' AND r.rate IS NOT NULL THEN 'USD' ELSE f.currency END AS currency)
FROM fares f LEFT JOIN r ON r.rate_date = f.snapshot_date
"""


FILTER_SEARCH_CONSTRAINTS_SQL = """
SELECT f.* FROM fares f
WHERE EXISTS (
  SELECT 1 FROM searches s
  WHERE s.site = f.site AND s.origin = f.origin AND s.destination = f.destination
    AND s.depart_date = f.depart_date AND s.return_date = f.return_date
    AND (NOT coalesce(s.nonstop_only, false)
         OR (coalesce(f.outbound_stops = 0, true) AND coalesce(f.return_stops = 0, true)))
    AND (s.outbound_takeoff IS NULL OR coalesce(f.outbound_depart BETWEEN
         f.depart_date + to_minutes(s.outbound_takeoff.start_min) AND
         f.depart_date + to_minutes(s.outbound_takeoff.end_min), false))
    AND (s.outbound_landing IS NULL OR coalesce(f.outbound_arrive BETWEEN
         f.depart_date + to_minutes(s.outbound_landing.start_min) AND
         f.depart_date + to_minutes(s.outbound_landing.end_min), false))
    AND (s.return_takeoff IS NULL OR coalesce(f.return_depart BETWEEN
         f.return_date + to_minutes(s.return_takeoff.start_min) AND
         f.return_date + to_minutes(s.return_takeoff.end_min), false))
    AND (s.return_landing IS NULL OR coalesce(f.return_arrive BETWEEN
         f.return_date + to_minutes(s.return_landing.start_min) AND
         f.return_date + to_minutes(s.return_landing.end_min), false)))
"""

FILTER_DROP_COUNTS_SQL = FILTER_DROP_COUNTS_SQL.replace("{kept}", FILTER_SEARCH_CONSTRAINTS_SQL)
