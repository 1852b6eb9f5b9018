"""Helpers shared by the payload normalisers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_KEY = ["search_id", "pass_no", "arrival_no"]


def site_payloads(payloads: DataFrame, *sites: str) -> DataFrame:
    """Payloads of the given sites, archived copies included (copies share search, pass and arrival).

    Dropping copies here would move whole bodies through a shuffle, so jobs drop the rows
    that copies repeat after parsing, see :func:`without_copies`.
    """
    return payloads.where(F.col("site").isin(*sites))


def without_copies(rows: DataFrame, *places: str) -> DataFrame:
    """Parsed rows once each, however often their response was archived.

    ``places`` are the columns that say where in the response a row was.
    """
    return rows.dropDuplicates([*PAYLOAD_KEY, *places])


def parsed_once(payloads: DataFrame, sites: tuple[str, ...], *fields: Column) -> DataFrame:
    """Small parsed projections of each body, archived copies removed after parsing.

    Bodies are parsed where they lie and only the extracted fields are shuffled to
    drop copies, so a large archive never moves its bodies across the cluster.
    """
    return (
        payloads.where(F.col("site").isin(*sites))
        .select("search_id", "site", "pass_no", "arrival_no", *fields)
        .dropDuplicates(PAYLOAD_KEY)
    )


def is_json_object(body: Column) -> Column:
    """Whether a body is a complete JSON object (challenge pages and cut-off bodies are not)."""
    return F.ltrim(body).startswith("{") & F.try_parse_json(body).isNotNull()


def is_json_array(body: Column) -> Column:
    """Whether a body is a complete JSON array."""
    return F.ltrim(body).startswith("[") & F.try_parse_json(body).isNotNull()


def wall_clock(text: Column) -> Column:
    """A local wall-clock timestamp from ISO text; a UTC offset is dropped, never applied.

    Casting text to TIMESTAMP_NTZ involves no session time zone; bad text is NULL.
    """
    local = F.regexp_extract(text, r"^\s*(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)", 1)
    return F.when(local != "", local).try_cast("timestamp_ntz")
