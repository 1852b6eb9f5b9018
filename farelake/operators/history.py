"""Maintaining the snapshot history: conforming, stamping, replacing and merging searches.

The unit of replacement is a whole search on a day (the search key, SK), never a
single row: a re-collected search drops every older row of that search.  All
matching is done with joins on key columns with NULL equal to NULL, after the
incoming side has been reduced to distinct keys, so adaptive execution can turn a
small key set into a broadcast at run time and split a hot key otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.keys import join_null_safe
from farelake.functions.time import instant_to_wall_clock
from farelake.schemas import FARE_COLUMNS, FARES_SCHEMA, ROUTE_KEY, SEARCH_KEY
from farelake.session import saved


def conform_schema(df: DataFrame, schema: T.StructType = FARES_SCHEMA) -> DataFrame:
    """Bring a frame of any older or foreign layout to ``schema``.

    Columns are matched by name: missing ones become typed NULLs, extra (retired)
    ones are dropped, and present ones are cast leniently (a bad value becomes NULL).
    """
    present = set(df.columns)
    columns = []
    for field in schema.fields:
        if field.name in present:
            source = df[field.name]
            if df.schema[field.name].dataType == field.dataType:
                columns.append(source.alias(field.name))
            else:
                columns.append(source.try_cast(field.dataType).alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def stamp_snapshot(offers: DataFrame, at: Column, snapshot_date: Column | None = None) -> DataFrame:
    """Stamp offers with the Eastern wall-clock snapshot time of instant ``at``.

    A pinned ``snapshot_date`` replaces only the date: a run that finished after
    midnight still belongs to the day it was scheduled for.
    """
    moment = instant_to_wall_clock(at)
    day = F.to_date(moment) if snapshot_date is None else F.coalesce(snapshot_date, F.to_date(moment))
    return offers.withColumn("snapshot_datetime", moment).withColumn("snapshot_date", day)


def search_keys(df: DataFrame) -> DataFrame:
    """The distinct search keys of a frame."""
    return df.select(*SEARCH_KEY).distinct()


def latest_run(fares: DataFrame) -> DataFrame:
    """Every row at the latest ``snapshot_datetime`` of its search key; ties and repeats kept.

    Only searches that ran more than once lose rows.  They are found first, by an
    aggregate of the key columns, and kept as a table of known size: while they are few,
    they are broadcast and no fares row is shuffled.  Rows without a stamp only
    survive when their whole key has none.
    """
    stamp = F.col("snapshot_datetime")
    runs = fares.groupBy(*SEARCH_KEY).agg(F.max(stamp).alias("latest_at"), F.min(stamp).alias("first_at"), F.bool_or(stamp.isNull()).alias("unstamped"))
    repeated = saved(runs.where("first_at < latest_at or (unstamped and latest_at is not null)").select(*SEARCH_KEY, "latest_at"), "repeated-searches")
    return join_null_safe(fares, repeated, SEARCH_KEY, "left_anti", ~stamp.eqNullSafe(F.col("latest_at")))


LATEST_RUN_SQL = """
SELECT * FROM fares
QUALIFY snapshot_datetime IS NOT DISTINCT FROM max(snapshot_datetime) OVER (
  PARTITION BY snapshot_date, site, origin, destination, depart_date, return_date)
"""


def replace_snapshot(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """History without any row of an incoming search key, plus all incoming rows.

    Other sites, routes and days stay.  Empty incoming leaves history unchanged and
    applying the same incoming twice gives the same result.
    """
    kept = join_null_safe(history, search_keys(incoming), SEARCH_KEY, "left_anti")
    return kept.unionByName(incoming.select(*history.columns))


def missing_searches(local: DataFrame, published: DataFrame) -> DataFrame:
    """The latest run of each published search of which the local copy has no row."""
    held = saved(search_keys(local), "local-searches")
    return latest_run(join_null_safe(published, held, SEARCH_KEY, "left_anti"))


def merge_published(local: DataFrame, published: DataFrame) -> DataFrame:
    """Local rows plus the latest run of each published search the local copy lacks.

    Local rows always win, even where the published run is newer; merging the
    result again with the same published history adds nothing.
    """
    return local.unionByName(missing_searches(local, published).select(*local.columns))


def pending_searches(searches: DataFrame, fares: DataFrame, day) -> DataFrame:
    """Defined searches with no fares on ``day``: what a resumed run still has to do.

    Failed and empty searches stay pending; a NULL in the route key never matches.
    """
    done = fares.where(F.col("snapshot_date") == F.lit(day).cast("date")).select(*ROUTE_KEY).distinct()
    wanted = searches.select(*ROUTE_KEY, "nonstop_only").distinct()
    return wanted.join(done, ROUTE_KEY, "left_anti")


PENDING_SEARCHES_SQL = """
SELECT DISTINCT s.site, s.origin, s.destination, s.depart_date, s.return_date, s.nonstop_only
FROM searches s
WHERE NOT EXISTS (
  SELECT 1 FROM fares f WHERE f.snapshot_date = DATE '2026-12-27' AND f.site = s.site
    AND f.origin = s.origin AND f.destination = s.destination
    AND f.depart_date = s.depart_date AND f.return_date = s.return_date)
"""


def queued_groups(queue: DataFrame) -> DataFrame:
    """Per queued search key: first and last sequence number and the run that first saved it."""
    return queue.groupBy(*SEARCH_KEY).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("saved_by", "seq").alias("saved_by"),
    )


def changed_groups(fares: DataFrame, queue: DataFrame) -> DataFrame:
    """Stored fares of queued, unpublished searches, labelled with the queue entry that first saved them."""
    joined = join_null_safe(fares, queued_groups(queue), SEARCH_KEY, "inner")
    return joined.select(*FARE_COLUMNS, "first_seq", "last_seq", "saved_by")


CHANGED_GROUPS_SQL = """
WITH q AS (
  SELECT snapshot_date, site, origin, destination, depart_date, return_date,
         min(seq) AS first_seq, max(seq) AS last_seq, arg_min(saved_by, seq) AS saved_by
  FROM publish_queue GROUP BY ALL)
SELECT f.*, q.first_seq, q.last_seq, q.saved_by
FROM fares f JOIN q
  ON f.snapshot_date IS NOT DISTINCT FROM q.snapshot_date AND f.site IS NOT DISTINCT FROM q.site
 AND f.origin IS NOT DISTINCT FROM q.origin AND f.destination IS NOT DISTINCT FROM q.destination
 AND f.depart_date IS NOT DISTINCT FROM q.depart_date AND f.return_date IS NOT DISTINCT FROM q.return_date
"""


def flushed_rows(fares: DataFrame, queue: DataFrame) -> DataFrame:
    """The rows a flush publishes: latest run of every search on each day the queue touches."""
    days = queue.select("snapshot_date").distinct()
    return latest_run(fares.join(days, ["snapshot_date"], "left_semi"))


FLUSHED_ROWS_SQL = """
SELECT * FROM fares
WHERE snapshot_date IN (SELECT snapshot_date FROM publish_queue)
QUALIFY snapshot_datetime IS NOT DISTINCT FROM max(snapshot_datetime) OVER (
  PARTITION BY snapshot_date, site, origin, destination, depart_date, return_date)
"""


def remaining_queue(queue: DataFrame, flushed_up_to: int) -> DataFrame:
    """Queue entries saved after the flush began (sequence above the flushed maximum)."""
    return queue.where(F.col("seq") > F.lit(flushed_up_to))
