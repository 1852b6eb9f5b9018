"""Declared schemas of every table the library reads or writes.

Schemas are declared once and used for every read, so that files written before
a column existed read that column as NULL and columns are always matched by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The per-leg columns, repeated with the prefixes ``outbound_`` and ``return_``.
LEG_FIELDS: list[tuple[str, T.DataType]] = [
    ("airline", T.StringType()),
    ("operated_by", T.StringType()),
    ("depart", T.TimestampNTZType()),
    ("arrive", T.TimestampNTZType()),
    ("from", T.StringType()),
    ("to", T.StringType()),
    ("stops", T.IntegerType()),
    ("duration_min", T.IntegerType()),
    ("layover_airports", T.StringType()),
    ("layover_min", T.IntegerType()),
    ("airport_change", T.BooleanType()),
    ("equipment", T.StringType()),
]


def _leg(prefix: str) -> list[T.StructField]:
    return [T.StructField(f"{prefix}_{name}", dtype, True) for name, dtype in LEG_FIELDS]


# One offer without the two snapshot columns: what a source yields for a search.
OFFER_FIELDS: list[T.StructField] = (
    [
        T.StructField("site", T.StringType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("depart_date", T.DateType(), True),
        T.StructField("return_date", T.DateType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("booking_provider", T.StringType(), True),
    ]
    + _leg("outbound")
    + _leg("return")
    + [
        T.StructField("cabin_class", T.StringType(), True),
        T.StructField("carry_on_status", T.StringType(), True),
        T.StructField("carry_on_fee", T.DoubleType(), True),
        T.StructField("checked_bag_status", T.StringType(), True),
        T.StructField("checked_bag_fee", T.DoubleType(), True),
        T.StructField("second_checked_bag_fee", T.DoubleType(), True),
        T.StructField("free_cancellation", T.BooleanType(), True),
        T.StructField("virtual_interline", T.BooleanType(), True),
        T.StructField("self_transfer_protection", T.BooleanType(), True),
        T.StructField("price_prediction", T.StringType(), True),
        T.StructField("price_prediction_change", T.DoubleType(), True),
        T.StructField("price_prediction_days", T.IntegerType(), True),
    ]
)

OFFER_SCHEMA = T.StructType(OFFER_FIELDS)

# The stored fares table: 46 columns, snapshot stamp first.
FARES_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("snapshot_datetime", T.TimestampNTZType(), True),
    ]
    + OFFER_FIELDS
)

FARE_COLUMNS: list[str] = FARES_SCHEMA.fieldNames()
OFFER_COLUMNS: list[str] = OFFER_SCHEMA.fieldNames()

# Columns of older layouts that are no longer stored.
RETIRED_FARE_COLUMNS = ("booking_url", "carry_on_included", "is_split_ticket")

# Route key: one search definition.  Search key: a route key on one snapshot day.
ROUTE_KEY = ["site", "origin", "destination", "depart_date", "return_date"]
SEARCH_KEY = ["snapshot_date"] + ROUTE_KEY
# A round trip regardless of the site that sold it.
TRIP_KEY = ["origin", "destination", "depart_date", "return_date"]

WINDOW_TYPE = T.StructType(
    [
        T.StructField("start_min", T.IntegerType(), True),
        T.StructField("end_min", T.IntegerType(), True),
    ]
)
WINDOW_COLUMNS = ["outbound_takeoff", "return_takeoff", "outbound_landing", "return_landing"]

SEARCHES_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("depart_date", T.DateType(), True),
        T.StructField("return_date", T.DateType(), True),
        T.StructField("nonstop_only", T.BooleanType(), True),
    ]
    + [T.StructField(name, WINDOW_TYPE, True) for name in WINDOW_COLUMNS]
)

SEARCH_LINE_COLUMNS = [
    "origin",
    "destination",
    "depart",
    "return_date",
    "nonstop",
    "outbound_takeoff",
    "return_takeoff",
    "outbound_landing",
    "return_landing",
    "site",
]
SEARCH_LINES_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType(), True), T.StructField("line_no", T.IntegerType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in SEARCH_LINE_COLUMNS]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.StringType(), True),
        T.StructField("site", T.StringType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("depart_date", T.DateType(), True),
        T.StructField("return_date", T.DateType(), True),
        T.StructField("nonstop_only", T.BooleanType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("pass_no", T.IntegerType(), True),
        T.StructField("arrival_no", T.IntegerType(), True),
        T.StructField("request_token", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

_INT_RECORD_COLUMNS = [
    "attempts",
    "pages_fetched",
    "pages_available",
    "results_reported",
    "nonstop_pages_fetched",
    "nonstop_pages_available",
    "ignored_polls",
    "unreadable_polls",
    "rows_kept",
    "rows_dropped_by_filters",
    "in_page_clicks",
    "days_out",
]

SEARCH_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("depart_date", T.DateType(), True),
        T.StructField("return_date", T.DateType(), True),
    ]
    + [
        T.StructField(name, T.StringType(), True)
        for name in [
            "run_id",
            "shard",
            "site",
            "origin",
            "destination",
            "outcome",
            "error_type",
            "error_message",
        ]
    ]
    + [T.StructField(name, T.BooleanType(), True) for name in ["nonstop_only", "nonstop_pass", "truncated"]]
    + [
        T.StructField(name, T.DoubleType(), True)
        for name in ["seconds", "first_page_seconds", "nonstop_first_page_seconds"]
    ]
    + [T.StructField(name, T.IntegerType(), True) for name in _INT_RECORD_COLUMNS]
)

RUN_LOG_COUNT_COLUMNS = [
    "searches",
    "succeeded",
    "failed",
    "bot_blocked",
    "rows",
    "max_pages",
    "seconds",
    "partial",
    "in_page_clicks",
    "start_delay_min",
    "skipped",
]
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("shard", T.StringType(), True),
        T.StructField("error_types", T.StringType(), True),
        T.StructField("stopped", T.StringType(), True),
    ]
    + [T.StructField(name, T.IntegerType(), True) for name in RUN_LOG_COUNT_COLUMNS]
)

PUBLISH_QUEUE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("saved_by", T.StringType(), True),
        T.StructField("snapshot_date", T.DateType(), True),
    ]
    + [f for f in SEARCHES_SCHEMA.fields if f.name in ROUTE_KEY]
)

ROUTES_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("nights", T.IntegerType(), True),
        T.StructField("base_weekday", T.IntegerType(), True),
        T.StructField("nonstop", T.StringType(), True),
    ]
    + [T.StructField(name, T.StringType(), True) for name in WINDOW_COLUMNS]
    + [T.StructField("site", T.StringType(), True)]
)

TIERS_SCHEMA = T.StructType(
    [
        T.StructField("max_days_out", T.IntegerType(), True),
        T.StructField("every_days", T.IntegerType(), True),
        T.StructField("day_offsets", T.ArrayType(T.IntegerType(), True), True),
        T.StructField("combos_per_visit", T.IntegerType(), True),
    ]
)

METROS_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType(), True),
        T.StructField("airports", T.ArrayType(T.StringType(), True), True),
    ]
)

RATES_SCHEMA = T.StructType(
    [
        T.StructField("rate_date", T.DateType(), True),
        T.StructField("usd_per_eur", T.DoubleType(), True),
    ]
)


def _columns(**types: str) -> T.StructType:
    """A schema from lists of column names by type."""
    kinds = {"long": T.LongType(), "text": T.StringType(), "date": T.DateType(), "flag": T.BooleanType(), "number": T.DoubleType(), "count": T.IntegerType()}
    return T.StructType([T.StructField(name, kinds[kind]) for kind, names in types.items() for name in names.split()])


# What a collector reports when a search ends, and the statistics of each of its passes.
SEARCH_REPORTS_SCHEMA = _columns(
    long="report_id",
    date="snapshot_date depart_date return_date",
    text="run_id shard site origin destination error_type error_message",
    flag="nonstop_only attempted",
    number="seconds",
    count="attempts rows_kept rows_dropped_by_filters in_page_clicks",
)
PASS_STATS_SCHEMA = _columns(
    long="report_id",
    text="pass_name",
    number="first_page_seconds",
    count="page_size results_reported pages_fetched ignored_polls unreadable_polls",
    flag="truncated",
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "fares": FARES_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "searches": SEARCHES_SCHEMA,
    "search_lines": SEARCH_LINES_SCHEMA,
    "search_records": SEARCH_RECORDS_SCHEMA,
    "search_reports": SEARCH_REPORTS_SCHEMA,
    "pass_stats": PASS_STATS_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "publish_queue": PUBLISH_QUEUE_SCHEMA,
    "routes": ROUTES_SCHEMA,
    "tiers": TIERS_SCHEMA,
    "metros": METROS_SCHEMA,
    "rates": RATES_SCHEMA,
}
