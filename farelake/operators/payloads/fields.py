"""Which fields the archived responses of each source have, to date a change of format."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.time import instant_to_wall_clock
from farelake.operators.payloads.common import PAYLOAD_KEY

# Objects at the top of an answer whose members are named by ids, not by fields.
KEYED_BY_ID = ("airlines", "flights", "legs", "providers", "segments")
KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def fields_of(body: str | None) -> list[tuple[str, str]] | None:
    """Each field of a JSON object or array with its type, once; None if the body is neither.

    A field is the path from the top: names joined by dots, ``[]`` for a step into an array, and ``*`` for an id.
    """
    try:
        top = json.loads(body or "", parse_constant=_no_number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(top, (dict, list)):
        return None
    found, open_ = set(), [("", top)]
    while open_:
        path, value = open_.pop()
        if isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        else:
            by_id = path in KEYED_BY_ID and isinstance(top, dict)
            inner = [(f"{path}.{'*' if by_id else name}" if path else name, v) for name, v in value.items()]
        found.update((name, KINDS[type(v)]) for name, v in inner)
        open_ += [(name, v) for name, v in inner if isinstance(v, (dict, list))]
    return sorted(found)


def field_history(payloads: DataFrame) -> DataFrame:
    """Per site, field and type: how many responses have it, of how many, and its first and last day (US Eastern).

    The shape of a body isn't known beforehand, so a Python function walks through it; only the names it finds are
    shuffled. Bodies that aren't JSON objects or arrays count nowhere, and archived copies count once.
    """

    @F.arrow_udf("array<struct<field: string, type: string>>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("field", pa.string()), ("type", pa.string())]))
        for bodies in batches:
            found = (fields_of(b.as_py()) for b in bodies)
            yield pa.array([None if f is None else [{"field": n, "type": t} for n, t in f] for f in found], kind)

    answers = payloads.select(*PAYLOAD_KEY, "site", "fetched_at", read("body").alias("fields")).where("fields is not null")
    answers = answers.dropDuplicates(PAYLOAD_KEY)
    one_each = answers.select("site", "fetched_at", F.explode(F.concat(F.array(F.lit(None).cast("struct<field: string, type: string>")), "fields")).alias("of"))
    counts = one_each.groupBy("site", "of").agg(F.count(F.lit(1)).alias("responses"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    # The row without a field counts all responses of the site.
    known = counts.groupBy("site").agg(F.max(F.when(F.col("of").isNull(), F.col("responses"))).alias("site_responses"))
    return counts.where("of is not null").join(known, "site").select(
        "site", "of.field", "of.type", "responses", "site_responses", *(F.to_date(instant_to_wall_clock(F.col(c))).alias(f"{c}_day") for c in ("first", "last"))
    )
