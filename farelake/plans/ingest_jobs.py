"""Ingest jobs: archived responses of each source to stored fares rows, and the daily track job.

Each source's normaliser yields offers tagged with their search; the common
finish applies the search's nonstop flag and windows, stamps every row of a
search with one Eastern snapshot time (its last response), conforms to the
fares schema and merges the rows into a history lake, replacing searches that
were collected again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.time import instant_to_wall_clock
from farelake.operators import history, offers
from farelake.operators.payloads import fli, itineraries, kayak, legs, oneway, summaries
from farelake.schemas import FARE_COLUMNS, FARES_SCHEMA, OFFER_COLUMNS, SEARCHES_SCHEMA, WINDOW_COLUMNS
from farelake.session import scratch_dir
from farelake.sources.lake import replace_searches, scan_snapshots
from farelake.sources.legacy import backfill_legacy_csv
from farelake.sources.tables import read_table

SITES = ("kayak", "serpapi", "searchapi", "skiplagged", "opodo", "flightpowers", "fli", "apify_google")


def _snapshot_day(at: Column) -> Column:
    """The Eastern snapshot day of an instant: the day whose exchange rate applies."""
    return F.to_date(instant_to_wall_clock(at))


def search_definitions(payloads: DataFrame, searches: DataFrame | None = None) -> DataFrame:
    """The searches behind the responses: route key and nonstop flag, windows from ``searches`` when given."""
    defined = payloads.select("site", "origin", "destination", "depart_date", "return_date", "nonstop_only").distinct()
    if searches is None:
        return defined.select(
            *[F.col(f.name) if f.name in defined.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SEARCHES_SCHEMA.fields]
        )
    windows = searches.select("site", "origin", "destination", "depart_date", "return_date", "nonstop_only", *WINDOW_COLUMNS)
    with_windows = defined.join(windows, ["site", "origin", "destination", "depart_date", "return_date", "nonstop_only"], "left")
    return with_windows.select(*SEARCHES_SCHEMA.fieldNames())


def finish(offer_rows: DataFrame, payloads: DataFrame, searches: DataFrame | None = None) -> DataFrame:
    """Constraints, one snapshot stamp per search, and the fares schema."""
    stamps = payloads.groupBy("search_id").agg(F.max("fetched_at").alias("__at"))
    present = set(offer_rows.columns)
    shaped = offer_rows.select(
        "search_id",
        *[F.col(c) if c in present else F.lit(None).alias(c) for c in OFFER_COLUMNS],
    )
    kept = offers.filter_constraints(shaped, search_definitions(payloads, searches))
    stamped = history.stamp_snapshot(kept.join(stamps, "search_id"), F.col("__at"))
    return history.conform_schema(stamped)


def kayak_offers(payloads: DataFrame) -> DataFrame:
    """Seller-site offers: selected pages flattened, booking ids deduplicated, passes merged, prediction attached."""
    merged = kayak.merge_pass_offers(kayak.seller_offers(payloads))
    prediction = kayak.attach_prediction(payloads)
    return merged.drop("price_prediction", "price_prediction_change", "price_prediction_days").join(
        prediction, "search_id", "left"
    )


def serp_offers(payloads: DataFrame) -> DataFrame:
    return legs.summarize_legs(itineraries.normalize_token_pairs(payloads))


def wanted_options(options: DataFrame, searches: DataFrame) -> DataFrame:
    """One-way options that honour their search: nonstop flights if it asks for them, within its windows."""
    flights = options.select("*", "leg.stops", "leg.depart", "leg.arrive")
    nonstop = ~F.coalesce("nonstop_only", F.lit(False)) | F.coalesce(F.col("stops") == 0, F.lit(True))
    return oneway.wanted_flights(flights.where(nonstop), searches).select(options.columns)


def one_way_offers(payloads: DataFrame, metros: DataFrame, rates: DataFrame, searches: DataFrame | None = None) -> DataFrame:
    """Pairs of wanted one-way options and round-trip tickets, merged.

    Options are filtered before pairing, so that each is paired with the cheapest one that the search accepts.
    """
    options = wanted_options(oneway.one_way_options(payloads, metros), search_definitions(payloads, searches))
    merged = oneway.merge_cheapest_pairs(oneway.pair_one_ways(options), oneway.round_trip_tickets(payloads, metros))
    rows = oneway.one_way_offers(merged).withColumn("snapshot_date", _snapshot_day(F.col("fetched_at")))
    return offers.convert_currency(rows, rates).drop("snapshot_date")


def agency_offers(payloads: DataFrame, metros: DataFrame, rates: DataFrame) -> DataFrame:
    """Travel-agency itineraries at the searched airports, in dollars, cheapest per search and leg pair."""
    linked = itineraries.normalize_linked_itineraries(payloads, kayak.select_responses(payloads))
    flat = legs.summarize_legs(linked)
    own = offers.filter_own_airports(flat, metros)
    dollars = offers.convert_currency(own.withColumn("snapshot_date", _snapshot_day(F.col("fetched_at"))), rates).drop(
        "snapshot_date"
    )
    best = dollars.groupBy("search_id", "outbound_segment", "return_segment").agg(
        F.min_by(F.struct(*dollars.columns), F.struct(F.coalesce("price", F.lit(float("inf"))), "itinerary_pos")).alias("row")
    )
    return best.select("row.*")


def summary_offers(payloads: DataFrame) -> DataFrame:
    return summaries.summary_offers(summaries.parse_summary_listings(payloads))


def fli_offers(payloads: DataFrame) -> DataFrame:
    return fli.fli_offers(fli.pair_fli_legs(payloads))


def nested_offers(payloads: DataFrame, metros: DataFrame) -> DataFrame:
    flat = legs.summarize_legs(itineraries.normalize_nested_returns(payloads))
    return offers.filter_own_airports(flat, metros, keep_unknown=True)


def site_offers(
    site: str, payloads: DataFrame, metros: DataFrame, rates: DataFrame, searches: DataFrame | None = None
) -> DataFrame:
    """Offers of one source, before constraints and stamping."""
    if site == "kayak":
        return kayak_offers(payloads)
    if site in ("serpapi", "searchapi"):
        return serp_offers(payloads.where(F.col("site") == site))
    if site == "skiplagged":
        return one_way_offers(payloads, metros, rates, searches)
    if site == "opodo":
        return agency_offers(payloads, metros, rates)
    if site == "flightpowers":
        return summary_offers(payloads)
    if site == "fli":
        return fli_offers(payloads)
    if site == "apify_google":
        return nested_offers(payloads, metros)
    raise ValueError(f"unknown site {site!r}")


def ingest(
    spark: SparkSession, root: str, sites: tuple[str, ...], history_lake: str | None = None, searches: DataFrame | None = None
) -> DataFrame:
    """Normalise the given sources' archived responses and merge them into a history lake."""
    lake = history_lake or scratch_dir(spark, "history")
    payloads = read_table(spark, root, "payloads")
    metros, rates = read_table(spark, root, "metros"), read_table(spark, root, "rates")
    parts = [finish(site_offers(site, payloads, metros, rates, searches), payloads, searches) for site in sites]
    # A batch may hold two runs of a search on one day: the later one counts.
    rows = history.latest_run(reduce(DataFrame.unionByName, parts).select(*FARE_COLUMNS))
    staging = scratch_dir(spark, "ingest-staging")
    written = f"{staging}/incoming"
    rows.write.mode("overwrite").parquet(written)
    incoming = spark.read.parquet(written).select(*FARE_COLUMNS)
    replace_searches(incoming, lake, f"{staging}/merged")
    return incoming


def run_ingest_kayak_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, ("kayak",))


def run_ingest_serp_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, ("serpapi", "searchapi"))


def run_ingest_skiplagged_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, ("skiplagged",))


def run_ingest_opodo_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, ("opodo",))


def run_ingest_flightpowers_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, ("flightpowers",))


def run_ingest_fli_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, ("fli",))


def run_ingest_apify_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, ("apify_google",))


def import_exports(spark: SparkSession, folders: list[str], history_lake: str) -> DataFrame:
    """Load old offer exports into the history lake, each file by its own header; returns their rows.

    Searches that the files hold replace the same ones in the lake, so loading a folder again changes nothing.
    """
    staging = scratch_dir(spark, "import-staging")
    backfill_legacy_csv(spark, folders).write.parquet(f"{staging}/incoming")
    incoming = spark.read.schema(FARES_SCHEMA).parquet(f"{staging}/incoming")
    replace_searches(incoming, history_lake, f"{staging}/merged")
    return incoming


def track_daily_snapshot(spark: SparkSession, root: str, history_lake: str, day: str | None = None) -> DataFrame:
    """The daily track job: one day's responses of every source merged into the history lake.

    ``day`` is a snapshot day (Eastern); by default the last day any response
    arrived.  Searches collected again replace their earlier rows of that day.
    Returns the history of the day after the merge.
    """
    payloads = read_table(spark, root, "payloads")
    with_day = history.stamp_snapshot(payloads, F.col("fetched_at"))
    chosen = F.lit(day).cast("date") if day else with_day.select(F.max("snapshot_date")).scalar()
    searches_of_day = with_day.where(F.col("snapshot_date") == chosen).select("search_id").distinct()
    day_payloads = payloads.join(searches_of_day, "search_id", "left_semi")
    metros, rates = read_table(spark, root, "metros"), read_table(spark, root, "rates")
    searches = read_table(spark, root, "searches")
    parts = [finish(site_offers(site, day_payloads, metros, rates, searches), day_payloads, searches) for site in SITES]
    # A search may have run twice that day: the later run counts.
    rows = history.latest_run(reduce(DataFrame.unionByName, parts).select(*FARE_COLUMNS))
    staging = scratch_dir(spark, "track-staging")
    rows.write.mode("overwrite").parquet(f"{staging}/incoming")
    incoming = spark.read.parquet(f"{staging}/incoming").select(*FARE_COLUMNS)
    replace_searches(incoming, history_lake, f"{staging}/merged")
    days = incoming.select("snapshot_date").distinct()
    return scan_snapshots(spark, history_lake).join(days, ["snapshot_date"], "left_semi")
