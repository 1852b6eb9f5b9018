"""Read-only report jobs over a table folder: fare analytics, audit and telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import analytics, audit, telemetry
from farelake.sources.tables import read_table

# Example parameters of the parameterised reports.
WEEKEND_ROUTE = ("VRM", "KOA")
WEEKEND_PAIRS = 10
ALL_IN_TOP = 20
BACKTEST_DAYS = 7
REDACTION_SALT = "pepper-7"


def run_daily_inventory(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_inventory(read_table(spark, root, "fares"))


def run_cheapest_series(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cheapest_series(read_table(spark, root, "fares"))


def run_price_change(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_change(read_table(spark, root, "fares"))


def run_cheapest_by_class(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cheapest_by_class(read_table(spark, root, "fares"))


def run_cheapest_weekends(
    spark: SparkSession, root: str, origin: str = WEEKEND_ROUTE[0], destination: str = WEEKEND_ROUTE[1], k: int = WEEKEND_PAIRS
) -> DataFrame:
    return analytics.cheapest_weekends(read_table(spark, root, "fares"), origin, destination, k)


def run_all_in_fares(spark: SparkSession, root: str, k: int = ALL_IN_TOP) -> DataFrame:
    return analytics.all_in_fares(read_table(spark, root, "fares"), k)


def run_prediction_backtest(spark: SparkSession, root: str, days: int = BACKTEST_DAYS) -> DataFrame:
    return analytics.prediction_backtest(read_table(spark, root, "fares"), days)


def run_cheapest_offer_rows(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cheapest_offer_rows(read_table(spark, root, "fares"))


def run_price_by_days_out(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_by_days_out(read_table(spark, root, "fares"))


def run_cheapest_airline_per_route(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cheapest_airline_per_route(read_table(spark, root, "fares"))


def run_reseller_spread(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reseller_spread(read_table(spark, root, "fares"))


def run_fare_new_lows(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fare_new_lows(read_table(spark, root, "fares"))


def run_seller_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_win_rate(read_table(spark, root, "fares"))


def run_approx_distinct_itineraries(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_itineraries(read_table(spark, root, "fares"))


def run_approx_route_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_route_price_quantiles(read_table(spark, root, "fares"))


def run_audit_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_snapshots(read_table(spark, root, "fares"))


def run_audit_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_coverage(read_table(spark, root, "fares"), read_table(spark, root, "search_records"))


def run_audit_null_rates(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_null_rates(read_table(spark, root, "fares"))


def run_audit_shape(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_shape(read_table(spark, root, "fares"))


def run_audit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_anomalies(read_table(spark, root, "fares"))


def run_audit_fare_history(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_report(read_table(spark, root, "fares"), read_table(spark, root, "search_records"))


def run_column_null_trend(spark: SparkSession, root: str) -> DataFrame:
    return audit.column_null_trend(read_table(spark, root, "fares"))


def run_coverage_gaps_by_route(spark: SparkSession, root: str) -> DataFrame:
    return audit.coverage_gaps_by_route(read_table(spark, root, "fares"), read_table(spark, root, "search_records"))


def run_records_vs_history(spark: SparkSession, root: str) -> DataFrame:
    return audit.records_vs_history(read_table(spark, root, "fares"), read_table(spark, root, "search_records"))


def run_derive_search_records(spark: SparkSession, root: str) -> DataFrame:
    """Search records from what collectors reported and the statistics of their passes."""
    return telemetry.search_records(read_table(spark, root, "search_reports"), read_table(spark, root, "pass_stats"))


def run_source_block_spells(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.block_spells(read_table(spark, root, "search_records"))


def run_failure_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.failure_breakdown(read_table(spark, root, "search_records"))


def run_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.latency_percentiles(read_table(spark, root, "search_records"))


def run_approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.approx_latency_percentiles(read_table(spark, root, "search_records"))


def run_page_cap_gap(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.page_cap_gap(read_table(spark, root, "search_records"))


def run_route_costs(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.route_costs(read_table(spark, root, "search_records"))


def run_weekday_spread(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.weekday_spread(read_table(spark, root, "search_records"))


def run_run_summaries(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.run_summaries(read_table(spark, root, "search_records"), read_table(spark, root, "run_log"))


def run_merge_run_log(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.merge_run_log(read_table(spark, root, "run_log"))


def run_run_totals(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.run_totals(read_table(spark, root, "run_log"))


def run_redact_search_records(spark: SparkSession, root: str, salt: str = REDACTION_SALT) -> DataFrame:
    return telemetry.redact_records(read_table(spark, root, "search_records"), salt)


def run_collection_run_report(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.collection_run_report(read_table(spark, root, "search_records"), read_table(spark, root, "run_log"))


def calendar_period(spark: SparkSession, root: str):
    """First and last day of the collected period (from the search records), as scalar subqueries."""
    from pyspark.sql import functions as F

    period = read_table(spark, root, "search_records").select(
        F.struct(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))
    ).scalar()
    return period["first"], period["last"]


def run_plan_expected_searches(spark: SparkSession, root: str) -> DataFrame:
    """The search calendar over the collected period, from the routes and tiers tables."""
    from farelake.operators import calendar

    first, last = calendar_period(spark, root)
    return calendar.expected_searches(read_table(spark, root, "routes"), read_table(spark, root, "tiers"), first, last)


def run_daily_workload(spark: SparkSession, root: str) -> DataFrame:
    """Projected load of the calendar over the collected period, priced with measured route costs."""
    from farelake.operators import calendar

    first, last = calendar_period(spark, root)
    expected = calendar.expected_searches(read_table(spark, root, "routes"), read_table(spark, root, "tiers"), first, last)
    return calendar.daily_workload(expected, telemetry.route_costs(read_table(spark, root, "search_records")))


# Day from which BUY/WAIT calls are made; earlier days train the model.
FORECAST_CUTOFF = "2026-12-01"


def run_buy_wait_model(spark: SparkSession, root: str, cutoff: str = FORECAST_CUTOFF) -> DataFrame:
    """Learned BUY/WAIT calls for every trip and day from ``cutoff`` on."""
    from farelake.operators import forecast

    return forecast.buy_wait_calls(read_table(spark, root, "fares"), cutoff)
