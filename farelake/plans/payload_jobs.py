"""Jobs over archived responses: choosing polls, parsing each source's answers, building offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.payloads import fields, fli, kayak, oneway, price_levels, summaries
from farelake.sources.tables import read_table


def run_select_final_responses(spark: SparkSession, root: str) -> DataFrame:
    return kayak.select_responses(read_table(spark, root, "payloads"))


def run_attach_price_prediction(spark: SparkSession, root: str) -> DataFrame:
    return kayak.attach_prediction(read_table(spark, root, "payloads"))


def run_dedup_booking_ids(spark: SparkSession, root: str) -> DataFrame:
    payloads, columns = read_table(spark, root, "payloads"), ["search_id", "pass_no", "page", "result_pos", "option_pos", "booking_id"]
    listings = kayak.booking_listings(kayak.complete_pages(payloads)).select("arrival_no", *columns)
    return kayak.dedup_booking_ids(kayak.in_final_polls(listings, payloads)).select(*columns)


def run_flatten_seller_offers(spark: SparkSession, root: str) -> DataFrame:
    return kayak.seller_offers(read_table(spark, root, "payloads"))


def run_merge_pass_offers(spark: SparkSession, root: str) -> DataFrame:
    return kayak.merge_pass_offers(kayak.seller_offers(read_table(spark, root, "payloads")))


def run_drop_hidden_city(spark: SparkSession, root: str) -> DataFrame:
    return oneway.drop_hidden_city(read_table(spark, root, "payloads"), read_table(spark, root, "metros"))


def run_collect_one_way_options(spark: SparkSession, root: str) -> DataFrame:
    return oneway.one_way_options(read_table(spark, root, "payloads"), read_table(spark, root, "metros"))


def run_pair_one_ways(spark: SparkSession, root: str) -> DataFrame:
    options = oneway.one_way_options(read_table(spark, root, "payloads"), read_table(spark, root, "metros"))
    return oneway.pair_one_ways(options)


def run_round_trip_candidates(spark: SparkSession, root: str) -> DataFrame:
    options = oneway.one_way_options(read_table(spark, root, "payloads"), read_table(spark, root, "metros"))
    return oneway.round_trip_candidates(options)


def run_merge_cheapest_pairs(spark: SparkSession, root: str) -> DataFrame:
    payloads, metros = read_table(spark, root, "payloads"), read_table(spark, root, "metros")
    pairs = oneway.pair_one_ways(oneway.one_way_options(payloads, metros))
    return oneway.merge_cheapest_pairs(pairs, oneway.round_trip_tickets(payloads, metros))


def build_one_way_trips(spark: SparkSession, root: str) -> DataFrame:
    """Round trips from one-way fares, without unusable flights and those outside the search's windows."""
    return oneway.one_way_trips(*(read_table(spark, root, name) for name in ("payloads", "searches", "metros")))


def source_price_levels(spark: SparkSession, root: str) -> DataFrame:
    """What flight-search sources say of a search's prices (low, typical, high), and how often."""
    return price_levels.price_levels(read_table(spark, root, "payloads"))


def payload_field_history(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the archived responses with its types, how often it came, and its first and last day."""
    return fields.field_history(read_table(spark, root, "payloads"))


def run_pair_fli_legs(spark: SparkSession, root: str) -> DataFrame:
    return fli.pair_fli_legs(read_table(spark, root, "payloads")).select(*fli.PAIR_FLI_LEGS_COLUMNS)


def run_parse_summary_listings(spark: SparkSession, root: str) -> DataFrame:
    return summaries.parse_summary_listings(read_table(spark, root, "payloads")).select(
        *summaries.SUMMARY_LISTING_COLUMNS
    )


def run_summarize_itinerary_legs(spark: SparkSession, root: str) -> DataFrame:
    """Flat leg columns of every nested itinerary the token-paired and nested-return sources give."""
    from farelake.operators.payloads import itineraries, legs

    payloads = read_table(spark, root, "payloads")
    nested = itineraries.normalize_token_pairs(payloads).unionByName(
        itineraries.normalize_nested_returns(payloads), allowMissingColumns=True
    )
    return legs.summarize_legs(nested)


def run_pair_return_tokens(spark: SparkSession, root: str) -> DataFrame:
    from farelake.operators.payloads import itineraries, legs

    return legs.summarize_legs(itineraries.normalize_token_pairs(read_table(spark, root, "payloads")))


def run_resolve_linked_itineraries(spark: SparkSession, root: str) -> DataFrame:
    from farelake.operators.payloads import itineraries, legs

    payloads = read_table(spark, root, "payloads")
    linked = itineraries.normalize_linked_itineraries(payloads, kayak.select_responses(payloads))
    return legs.summarize_legs(linked)


def run_expand_nested_returns(spark: SparkSession, root: str) -> DataFrame:
    from farelake.operators.payloads import itineraries, legs

    return legs.summarize_legs(itineraries.normalize_nested_returns(read_table(spark, root, "payloads")))
