"""Data-quality audit of the fares history.

Each check is one aggregate over one scan (all NULL counts together, all ten
plausibility checks together) followed by an unpivot, so the audit costs a
handful of scans whatever the number of checks.  Coverage compares the search
keys the collector attempted with those that reached the history as distinct-key
joins; only the final verdict ever reaches the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.keys import all_set, join_null_safe
from farelake.functions.time import whole_minutes_between
from farelake.operators.analytics import latest_snapshot
from farelake.schemas import FARE_COLUMNS, ROUTE_KEY, SEARCH_KEY

# NULL-share limits per column: columns that must always be filled, then those
# allowed 1% and 5% gaps.  Any other column fails only when (nearly) always NULL.
NULL_SHARE_LIMITS: dict[str, float] = {
    "price": 0.0,
    "currency": 0.0,
    "outbound_depart": 0.0,
    "outbound_arrive": 0.0,
    "outbound_stops": 0.0,
    "return_stops": 0.0,
    "outbound_airline": 0.01,
    "return_airline": 0.01,
    "outbound_duration_min": 0.01,
    "return_duration_min": 0.01,
    "outbound_from": 0.01,
    "outbound_to": 0.01,
    "return_from": 0.01,
    "return_to": 0.01,
    "cabin_class": 0.05,
}
# Columns that are legitimately empty on many sources (nonstops have no layovers,
# only one site predicts prices, fees are often unknown).
CONDITIONAL_COLUMNS = frozenset(
    {
        "outbound_layover_min",
        "return_layover_min",
        "outbound_layover_airports",
        "return_layover_airports",
        "outbound_operated_by",
        "return_operated_by",
        "price_prediction",
        "carry_on_fee",
        "checked_bag_fee",
        "second_checked_bag_fee",
    }
)
ALWAYS_NULL_SHARE = 0.999


def audit_snapshots(fares: DataFrame) -> DataFrame:
    """Per snapshot day: rows, distinct searches, distinct departures, first/last departure, horizon."""
    return (
        fares.groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*ROUTE_KEY)).alias("searches"),
            F.count_distinct("depart_date").alias("departures"),
            F.min("depart_date").alias("first_departure"),
            F.max("depart_date").alias("last_departure"),
        )
        .withColumn("horizon_days", F.datediff("last_departure", "snapshot_date"))
    )


AUDIT_SNAPSHOTS_SQL = """
SELECT snapshot_date, count(*) AS rows,
       count(DISTINCT struct_pack(site, origin, destination, depart_date, return_date)) AS searches,
       count(DISTINCT depart_date) AS departures, min(depart_date) AS first_departure,
       max(depart_date) AS last_departure, CAST(max(depart_date) - snapshot_date AS INTEGER) AS horizon_days
FROM fares GROUP BY snapshot_date
"""


def _search_label() -> Column:
    return F.concat_ws(
        "|",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ROUTE_KEY],
    )


# Buckets a day's missing searches are spread over before the few earliest are picked.
MISSING_BUCKETS = 64


def _first_missing(missing: DataFrame, examples: int) -> DataFrame:
    """The few earliest missing searches per day, as labels, without ranking a whole day in one task.

    Missing searches are first ranked within hash buckets of a day, keeping a few
    per bucket; the day's final pick ranks only those candidates.
    """
    order = [F.asc_nulls_last(c) for c in ["depart_date", "return_date", "site", "origin", "destination"]]
    bucket = F.pmod(F.xxhash64(*ROUTE_KEY), F.lit(MISSING_BUCKETS))
    candidates = (
        missing.withColumn("__bucket", bucket)
        .withColumn("__rank", F.row_number().over(Window.partitionBy("snapshot_date", "__bucket").orderBy(*order)))
        .where(F.col("__rank") <= examples)
    )
    picked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("snapshot_date").orderBy(*order))).where(
        F.col("rank") <= examples
    )
    return (
        picked.groupBy("snapshot_date")
        .agg(F.array_sort(F.collect_list(F.struct("rank", _search_label().alias("label")))).alias("items"))
        .select("snapshot_date", F.transform("items", lambda x: x["label"]).alias("first_missing"))
    )


def audit_coverage(
    fares: DataFrame,
    records: DataFrame,
    examples: int = 5,
    since: str | None = None,
    last_days: int | None = None,
    every_expected_day: bool = False,
) -> DataFrame:
    """Per snapshot day in the history: searches attempted against searches stored.

    ``serious`` flags a shortfall above max(2, 5% of expected, rounded half-even);
    ``first_missing`` lists a few missing searches by travel dates.  ``since``
    and ``last_days`` limit the days checked; ``every_expected_day`` also checks
    days that have expected searches but no stored rows at all.
    """
    if since is not None:
        fares = fares.where(F.col("snapshot_date") >= F.lit(since).cast("date"))
        records = records.where(F.col("snapshot_date") >= F.lit(since).cast("date"))
    if last_days is not None:
        first_day = F.date_sub(fares.select(F.max("snapshot_date")).scalar(), last_days - 1)
        fares = fares.where(F.col("snapshot_date") >= first_day)
        records = records.where(F.col("snapshot_date") >= first_day)
    expected = records.select(*SEARCH_KEY).distinct()
    found = fares.select(*SEARCH_KEY).distinct()
    matched = expected.join(found, SEARCH_KEY, "inner").groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("matched")
    )
    expected_n = expected.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("expected"))
    found_n = found.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("found"))
    missing = expected.join(found, SEARCH_KEY, "left_anti")
    first_missing = _first_missing(missing, examples)
    days = fares.select("snapshot_date").distinct()
    if every_expected_day:
        days = days.unionByName(expected.select("snapshot_date")).distinct()
    report = (
        days.join(expected_n, ["snapshot_date"], "left")
        .join(found_n, ["snapshot_date"], "left")
        .join(matched, ["snapshot_date"], "left")
        .join(first_missing, ["snapshot_date"], "left")
    )
    expected_c = F.coalesce("expected", F.lit(0)).cast("bigint")
    found_c = F.coalesce("found", F.lit(0)).cast("bigint")
    matched_c = F.coalesce("matched", F.lit(0)).cast("bigint")
    missing_c = expected_c - matched_c
    limit = F.greatest(F.lit(2).cast("double"), F.bround(expected_c * 0.05, 0))
    return report.select(
        "snapshot_date",
        expected_c.alias("expected"),
        found_c.alias("found"),
        missing_c.alias("missing"),
        (found_c - matched_c).alias("extra"),
        (missing_c > limit).alias("serious"),
        F.coalesce("first_missing", F.array().cast("array<string>")).alias("first_missing"),
    )


AUDIT_COVERAGE_SQL = """
WITH e AS (SELECT DISTINCT snapshot_date, site, origin, destination, depart_date, return_date FROM search_records),
f AS (SELECT DISTINCT snapshot_date, site, origin, destination, depart_date, return_date FROM fares),
m AS (SELECT e.* FROM e WHERE NOT EXISTS (
        SELECT 1 FROM f WHERE f.snapshot_date = e.snapshot_date AND f.site = e.site AND f.origin = e.origin
          AND f.destination = e.destination AND f.depart_date = e.depart_date AND f.return_date = e.return_date)),
mr AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY depart_date NULLS LAST,
              return_date NULLS LAST, site NULLS LAST, origin NULLS LAST, destination NULLS LAST) AS rk FROM m),
fm AS (SELECT snapshot_date, list(concat_ws('|', coalesce(site, ''), coalesce(origin, ''), coalesce(destination, ''),
              coalesce(CAST(depart_date AS VARCHAR), ''), coalesce(CAST(return_date AS VARCHAR), '')) ORDER BY rk)
              AS first_missing FROM mr WHERE rk <= 5 GROUP BY snapshot_date),
c AS (SELECT d.snapshot_date,
        (SELECT count(*) FROM e WHERE e.snapshot_date = d.snapshot_date) AS expected,
        (SELECT count(*) FROM f WHERE f.snapshot_date = d.snapshot_date) AS found,
        (SELECT count(*) FROM m WHERE m.snapshot_date = d.snapshot_date) AS missing
      FROM (SELECT DISTINCT snapshot_date FROM fares) d)
SELECT c.snapshot_date, expected, found, missing, found - (expected - missing) AS extra,
       missing > greatest(2, round_even(0.05 * expected, 0)) AS serious,
       coalesce(fm.first_missing, []) AS first_missing
FROM c LEFT JOIN fm ON fm.snapshot_date = c.snapshot_date
"""


def audit_null_rates(fares: DataFrame, absent_columns: tuple[str, ...] = ()) -> DataFrame:
    """Latest snapshot: NULL share per column and whether it breaks that column's limit.

    ``absent_columns`` are columns the stored files do not have at all (see
    :func:`farelake.sources.lake.stored_columns`): they are reported, never failed.
    """
    latest = latest_snapshot(fares)
    wide = latest.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in FARE_COLUMNS],
    )
    long = wide.unpivot(["__rows"], FARE_COLUMNS, "column_name", "nulls").where(F.col("__rows") > 0)
    limits = F.create_map(*[x for k, v in NULL_SHARE_LIMITS.items() for x in (F.lit(k), F.lit(v))])
    share = F.col("nulls") / F.col("__rows")
    threshold = F.try_element_at(limits, F.col("column_name"))
    conditional = F.col("column_name").isin(*sorted(CONDITIONAL_COLUMNS))
    failed = F.when(threshold.isNotNull(), share > threshold).otherwise(
        (share >= ALWAYS_NULL_SHARE) & ~conditional
    )
    if absent_columns:
        failed = F.when(F.col("column_name").isin(*absent_columns), F.lit(False)).otherwise(failed)
    return long.select("column_name", share.alias("null_share"), threshold.alias("threshold"), failed.alias("failed"))


def column_null_trend(fares: DataFrame) -> DataFrame:
    """NULL share of every column per snapshot day, to date when a parser stopped filling a field."""
    wide = fares.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__{c}") for c in FARE_COLUMNS],
    )
    long = wide.unpivot(
        ["snapshot_date", "rows"], [f"__{c}" for c in FARE_COLUMNS], "column_name", "nulls"
    )
    return long.select(
        "snapshot_date",
        F.expr("substring(column_name, 3)").alias("column_name"),
        "rows",
        "nulls",
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def audit_shape(fares: DataFrame, top: int = 6) -> DataFrame:
    """Whole-history shape: rows, nonstop share, distinct itineraries, rows per itinerary, top cabins."""
    itinerary = F.struct(
        "snapshot_date",
        "origin",
        "destination",
        "depart_date",
        "return_date",
        "outbound_depart",
        "return_depart",
        "outbound_airline",
    )
    cabins = (
        fares.groupBy("cabin_class")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("cabin_class"))
        .limit(top)
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        (-F.col("n")).alias("order"),
                        F.coalesce("cabin_class", F.lit("(null)")).alias("cabin"),
                        F.col("n"),
                    )
                )
            ).alias("items")
        )
        .select(F.transform("items", lambda x: F.concat(x["cabin"], F.lit("="), x["n"].cast("string"))))
    )
    stats = fares.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("outbound_stops") == 0) & (F.col("return_stops") == 0)).alias("nonstop"),
        F.count_distinct(itinerary).alias("distinct_itineraries"),
    )
    return stats.select(
        "rows",
        F.try_divide(F.col("nonstop"), F.col("rows")).alias("nonstop_share"),
        "distinct_itineraries",
        F.try_divide(F.col("rows"), F.col("distinct_itineraries")).alias("rows_per_itinerary"),
        cabins.scalar().alias("top_cabins"),
    )


AUDIT_SHAPE_SQL = """
WITH c AS (SELECT coalesce(cabin_class, '(null)') AS cabin, count(*) AS n, cabin_class IS NULL AS null_cabin
           FROM fares GROUP BY cabin_class ORDER BY n DESC, null_cabin DESC, cabin_class LIMIT 6)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE outbound_stops = 0 AND return_stops = 0) / count(*) AS nonstop_share,
       count(DISTINCT struct_pack(snapshot_date, origin, destination, depart_date, return_date, outbound_depart,
                                  return_depart, outbound_airline)) AS distinct_itineraries,
       count(*) / count(DISTINCT struct_pack(snapshot_date, origin, destination, depart_date, return_date,
                                  outbound_depart, return_depart, outbound_airline)) AS rows_per_itinerary,
       (SELECT list(cabin || '=' || n ORDER BY n DESC, null_cabin DESC, cabin) FROM c) AS top_cabins
FROM fares
"""


def _leg_gap_bad(leg: str) -> Column:
    gap = F.col(f"{leg}_duration_min") - whole_minutes_between(F.col(f"{leg}_depart"), F.col(f"{leg}_arrive"))
    return (gap % 15 != 0) | (F.abs(gap) > 1560)


def _either(check) -> Column:
    return check("outbound") | check("return")


# The plausibility checks in reporting order; a quarantined row names the first it fails.
ANOMALY_CHECKS: list[tuple[str, callable]] = [
    ("price_below_20", lambda: F.col("price") < 20),
    ("price_above_20000", lambda: F.col("price") > 20000),
    ("price_null_or_nonpositive", lambda: F.col("price").isNull() | (F.col("price") <= 0)),
    ("leg_under_30_min", lambda: _either(lambda leg: F.col(f"{leg}_duration_min") < 30)),
    ("leg_over_3000_min", lambda: _either(lambda leg: F.col(f"{leg}_duration_min") > 3000)),
    ("timestamps_disagree_with_duration", lambda: _either(_leg_gap_bad)),
    ("return_before_outbound_arrival", lambda: F.col("return_depart") < F.col("outbound_arrive")),
    ("negative_stops", lambda: _either(lambda leg: F.col(f"{leg}_stops") < 0)),
    (
        "nonstop_with_layover",
        lambda: _either(lambda leg: (F.col(f"{leg}_stops") == 0) & (F.col(f"{leg}_layover_min") > 0)),
    ),
    (
        "connection_without_layover",
        lambda: _either(lambda leg: (F.col(f"{leg}_stops") > 0) & F.col(f"{leg}_layover_min").isNull()),
    ),
]


def audit_anomalies(fares: DataFrame) -> DataFrame:
    """Rows failing each of ten plausibility checks, over all history, in one scan."""
    wide = fares.agg(*[F.count_if(F.coalesce(check(), F.lit(False))).alias(name) for name, check in ANOMALY_CHECKS])
    return wide.unpivot([], [name for name, _ in ANOMALY_CHECKS], "check_name", "rows")


AUDIT_ANOMALIES_SQL = """
WITH g AS (
  SELECT *,
    outbound_duration_min - date_diff('minute', date_trunc('minute', outbound_depart),
                                      date_trunc('minute', outbound_arrive)) AS og,
    return_duration_min - date_diff('minute', date_trunc('minute', return_depart),
                                    date_trunc('minute', return_arrive)) AS rg
  FROM fares)
UNPIVOT (
  SELECT
    count(*) FILTER (WHERE price < 20) AS price_below_20,
    count(*) FILTER (WHERE price > 20000) AS price_above_20000,
    count(*) FILTER (WHERE price IS NULL OR price <= 0) AS price_null_or_nonpositive,
    count(*) FILTER (WHERE outbound_duration_min < 30 OR return_duration_min < 30) AS leg_under_30_min,
    count(*) FILTER (WHERE outbound_duration_min > 3000 OR return_duration_min > 3000) AS leg_over_3000_min,
    count(*) FILTER (WHERE og % 15 <> 0 OR abs(og) > 1560 OR rg % 15 <> 0 OR abs(rg) > 1560)
      AS timestamps_disagree_with_duration,
    count(*) FILTER (WHERE return_depart < outbound_arrive) AS return_before_outbound_arrival,
    count(*) FILTER (WHERE outbound_stops < 0 OR return_stops < 0) AS negative_stops,
    count(*) FILTER (WHERE (outbound_stops = 0 AND outbound_layover_min > 0)
                        OR (return_stops = 0 AND return_layover_min > 0)) AS nonstop_with_layover,
    count(*) FILTER (WHERE (outbound_stops > 0 AND outbound_layover_min IS NULL)
                        OR (return_stops > 0 AND return_layover_min IS NULL)) AS connection_without_layover
  FROM g)
ON COLUMNS(*) INTO NAME check_name VALUE rows
"""


def first_failed_check() -> Column:
    """Name of the first plausibility check a row fails, NULL for a clean row."""
    return F.coalesce(*[F.when(F.coalesce(check(), F.lit(False)), F.lit(name)) for name, check in ANOMALY_CHECKS])


def quarantine_split(fares: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): quarantine rows carry ``reason``, the first failed check.

    Both come from the same tagged projection, so together they are the input bag.
    """
    tagged = fares.withColumn("reason", first_failed_check())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


QUARANTINE_SQL = """
WITH g AS (
  SELECT *,
    outbound_duration_min - date_diff('minute', date_trunc('minute', outbound_depart),
                                      date_trunc('minute', outbound_arrive)) AS og,
    return_duration_min - date_diff('minute', date_trunc('minute', return_depart),
                                    date_trunc('minute', return_arrive)) AS rg
  FROM fares),
t AS (
  SELECT * EXCLUDE (og, rg), CASE
    WHEN price < 20 THEN 'price_below_20'
    WHEN price > 20000 THEN 'price_above_20000'
    WHEN price IS NULL OR price <= 0 THEN 'price_null_or_nonpositive'
    WHEN outbound_duration_min < 30 OR return_duration_min < 30 THEN 'leg_under_30_min'
    WHEN outbound_duration_min > 3000 OR return_duration_min > 3000 THEN 'leg_over_3000_min'
    WHEN og % 15 <> 0 OR abs(og) > 1560 OR rg % 15 <> 0 OR abs(rg) > 1560 THEN 'timestamps_disagree_with_duration'
    WHEN return_depart < outbound_arrive THEN 'return_before_outbound_arrival'
    WHEN outbound_stops < 0 OR return_stops < 0 THEN 'negative_stops'
    WHEN (outbound_stops = 0 AND outbound_layover_min > 0) OR (return_stops = 0 AND return_layover_min > 0)
      THEN 'nonstop_with_layover'
    WHEN (outbound_stops > 0 AND outbound_layover_min IS NULL) OR (return_stops > 0 AND return_layover_min IS NULL)
      THEN 'connection_without_layover'
  END AS reason FROM g)
SELECT * FROM t WHERE reason IS NOT NULL
"""


def coverage_gaps_by_route(fares: DataFrame, records: DataFrame) -> DataFrame:
    """Per route: attempted searches over all days that never reached the history."""
    expected = records.select(*SEARCH_KEY).distinct()
    found = fares.select(*SEARCH_KEY).distinct()
    missing_flag = expected.join(
        found.withColumn("__found", F.lit(True)), SEARCH_KEY, "left"
    )
    per_route = missing_flag.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.col("__found").isNull()).alias("missing"),
    )
    failures = records.groupBy("origin", "destination").agg(
        F.count_if(F.col("outcome") == "failed").alias("failed_records")
    )
    joined = join_null_safe(per_route, failures, ["origin", "destination"], "left")
    return joined.select(
        "origin",
        "destination",
        "expected",
        "missing",
        (F.col("missing") / F.col("expected")).alias("missing_share"),
        F.coalesce("failed_records", F.lit(0)).cast("bigint").alias("failed_records"),
    )


COVERAGE_GAPS_BY_ROUTE_SQL = """
WITH e AS (SELECT DISTINCT snapshot_date, site, origin, destination, depart_date, return_date FROM search_records),
f AS (SELECT DISTINCT snapshot_date, site, origin, destination, depart_date, return_date FROM fares),
m AS (SELECT e.origin, e.destination, count(*) AS expected,
             count(*) FILTER (WHERE f.site IS NULL) AS missing
      FROM e LEFT JOIN f USING (snapshot_date, site, origin, destination, depart_date, return_date)
      GROUP BY e.origin, e.destination),
r AS (SELECT origin, destination, count(*) FILTER (WHERE outcome = 'failed') AS failed_records
      FROM search_records GROUP BY ALL)
SELECT m.origin, m.destination, expected, missing, missing / expected AS missing_share,
       coalesce(failed_records, 0) AS failed_records
FROM m LEFT JOIN r ON m.origin IS NOT DISTINCT FROM r.origin AND m.destination IS NOT DISTINCT FROM r.destination
"""


def records_vs_history(fares: DataFrame, records: DataFrame) -> DataFrame:
    """Per search and day: rows the collector reported keeping against rows stored."""
    reported = (
        records.where(all_set(SEARCH_KEY))
        .groupBy(*SEARCH_KEY)
        .agg(F.sum("rows_kept").cast("bigint").alias("reported"), F.lit(True).alias("__in_records"))
    )
    stored = (
        fares.where(all_set(SEARCH_KEY))
        .groupBy(*SEARCH_KEY)
        .agg(
            F.count(F.lit(1)).alias("stored"),
            F.count_distinct("snapshot_datetime").alias("runs"),
            F.lit(True).alias("__in_history"),
        )
    )
    both = reported.join(stored, SEARCH_KEY, "full_outer")
    status = (
        F.when(F.col("__in_records") & F.col("__in_history"), "both")
        .when(F.col("__in_records"), "records_only")
        .otherwise("history_only")
    )
    return both.select(
        *SEARCH_KEY,
        F.coalesce("reported", F.lit(0)).cast("bigint").alias("reported"),
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        status.alias("status"),
    )


RECORDS_VS_HISTORY_SQL = """
WITH r AS (SELECT snapshot_date, site, origin, destination, depart_date, return_date, sum(rows_kept) AS reported
           FROM search_records WHERE snapshot_date IS NOT NULL AND site IS NOT NULL AND origin IS NOT NULL
             AND destination IS NOT NULL AND depart_date IS NOT NULL AND return_date IS NOT NULL GROUP BY ALL),
h AS (SELECT snapshot_date, site, origin, destination, depart_date, return_date, count(*) AS stored,
             count(DISTINCT snapshot_datetime) AS runs
      FROM fares WHERE snapshot_date IS NOT NULL AND site IS NOT NULL AND origin IS NOT NULL
        AND destination IS NOT NULL AND depart_date IS NOT NULL AND return_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(r.snapshot_date, h.snapshot_date) AS snapshot_date, coalesce(r.site, h.site) AS site,
       coalesce(r.origin, h.origin) AS origin, coalesce(r.destination, h.destination) AS destination,
       coalesce(r.depart_date, h.depart_date) AS depart_date, coalesce(r.return_date, h.return_date) AS return_date,
       coalesce(r.reported, 0) AS reported, coalesce(h.stored, 0) AS stored, coalesce(h.runs, 0) AS runs,
       CASE WHEN r.site IS NOT NULL AND h.site IS NOT NULL THEN 'both'
            WHEN r.site IS NOT NULL THEN 'records_only' ELSE 'history_only' END AS status
FROM r FULL OUTER JOIN h USING (snapshot_date, site, origin, destination, depart_date, return_date)
"""


def audit_report(fares: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Findings of the whole audit with a level each, plus an overall verdict row.

    Fails on an empty table, a serious coverage shortfall, a completeness failure,
    or no nonstop offers at all.  Plausibility anomalies only warn.
    """
    shape = audit_shape(fares).select(
        F.lit("shape").alias("check"),
        F.when(F.col("rows") == 0, "fail")
        .when(F.coalesce(F.col("nonstop_share"), F.lit(0.0)) == 0, "fail")
        .otherwise("ok")
        .alias("level"),
        F.format_string(
            "rows=%d nonstop_share=%.4f itineraries=%d", "rows", F.coalesce("nonstop_share", F.lit(0.0)), "distinct_itineraries"
        ).alias("detail"),
    )
    nulls = audit_null_rates(fares).select(
        F.concat(F.lit("null_rate:"), "column_name").alias("check"),
        F.when(F.col("failed"), "fail").otherwise("ok").alias("level"),
        F.format_string("null_share=%.4f", "null_share").alias("detail"),
    )
    anomalies = audit_anomalies(fares).select(
        F.concat(F.lit("anomaly:"), "check_name").alias("check"),
        F.when(F.col("rows") > 0, "warn").otherwise("ok").alias("level"),
        F.format_string("rows=%d", "rows").alias("detail"),
    )
    days = audit_snapshots(fares).select(
        F.concat(F.lit("snapshot:"), F.col("snapshot_date").cast("string")).alias("check"),
        F.lit("ok").alias("level"),
        F.format_string("rows=%d searches=%d horizon=%d", "rows", "searches", F.coalesce("horizon_days", F.lit(0))).alias(
            "detail"
        ),
    )
    parts = [shape, nulls, anomalies, days]
    if records is not None:
        coverage = audit_coverage(fares, records).select(
            F.concat(F.lit("coverage:"), F.col("snapshot_date").cast("string")).alias("check"),
            F.when(F.col("serious"), "fail").when(F.col("missing") > 0, "warn").otherwise("ok").alias("level"),
            F.format_string("expected=%d found=%d missing=%d", "expected", "found", "missing").alias("detail"),
        )
        parts.append(coverage)
    findings = reduce(DataFrame.unionByName, parts)
    # The rollup's total row is the verdict, so the checks run once for both.
    counted = findings.select(F.struct("check", "level", "detail").alias("finding"), "level").rollup("finding").agg(
        F.grouping("finding").alias("total"),
        F.count_if(F.col("level") == "fail").alias("failed"),
        F.count_if(F.col("level") == "warn").alias("warned"),
    )
    verdict = F.struct(
        F.lit("verdict").alias("check"),
        F.when(F.col("failed") > 0, "fail").otherwise("pass").alias("level"),
        F.format_string("failed_checks=%d warnings=%d", "failed", "warned").alias("detail"),
    )
    return counted.select(F.when(F.col("total") == 1, verdict).otherwise(F.col("finding")).alias("row")).select("row.*")


def _null_share_sql() -> str:
    counts = ",\n  ".join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in FARE_COLUMNS)
    limits = ", ".join(f"('{k}', {v})" for k, v in NULL_SHARE_LIMITS.items())
    conditional = ", ".join(f"'{c}'" for c in sorted(CONDITIONAL_COLUMNS))
    return f"""
WITH w AS (SELECT count(*) AS __rows,
  {counts}
  FROM fares WHERE snapshot_date = (SELECT max(snapshot_date) FROM fares)),
l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (__rows)) INTO NAME column_name VALUE nulls),
t AS (SELECT * FROM (VALUES {limits}) AS t(column_name, threshold))
SELECT l.column_name, nulls / __rows AS null_share, t.threshold,
  CASE WHEN t.threshold IS NOT NULL THEN nulls / __rows > t.threshold
       ELSE nulls / __rows >= {ALWAYS_NULL_SHARE} AND l.column_name NOT IN ({conditional}) END AS failed
FROM l LEFT JOIN t USING (column_name) WHERE __rows > 0
"""


def _null_trend_sql() -> str:
    counts = ",\n  ".join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in FARE_COLUMNS)
    return f"""
WITH w AS (SELECT snapshot_date AS __day, count(*) AS __rows,
  {counts}
  FROM fares GROUP BY snapshot_date),
l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (__day, __rows)) INTO NAME column_name VALUE nulls)
SELECT __day AS snapshot_date, column_name, __rows AS rows, nulls, nulls / __rows AS null_share FROM l
"""


AUDIT_NULL_RATES_SQL = _null_share_sql()
COLUMN_NULL_TREND_SQL = _null_trend_sql()
