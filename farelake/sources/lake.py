"""The snapshot lake: Parquet partitioned by ``snapshot_date``, read by column name.

Layout: ``<root>/snapshot_date=YYYY-MM-DD/part-*.parquet``.  Reads always use the
declared schema, so files written before a column existed read it as NULL and no
file is ever inferred.  A day filter on the partition column prunes every other
day's folder before any file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.schemas import FARE_COLUMNS, FARES_SCHEMA, SEARCH_KEY

# Files a task may hold open at once; it only sorts the rows of further partitions.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 128


def scan_snapshots(
    spark: SparkSession,
    root: str,
    day: str | dt.date | None = None,
    schema: T.StructType = FARES_SCHEMA,
) -> DataFrame:
    """Read a snapshot lake into ``schema`` (columns by name), optionally one day only."""
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    df = df.select(*schema.fieldNames())
    if day is not None:
        df = df.where(F.col("snapshot_date") == F.lit(str(day)).cast("date"))
    return df


def stored_columns(spark: SparkSession, root: str) -> list[str]:
    """The columns the lake's files actually hold (merged across files of all ages)."""
    return spark.read.option("mergeSchema", True).parquet(root).columns


def write_days(df: DataFrame, root: str, add: bool = False) -> None:
    """Write rows into the lake, replacing exactly the day partitions present in ``df``, or with ``add`` adding to them.

    Dynamic partition overwrite stages the new files and swaps each touched day at
    job commit, so other days are never rewritten and a failed job leaves the old
    day in place.  Rows are range-partitioned on the search key (the key columns
    the table has): one task writes a
    contiguous key range, so a large day is spread over many tasks (no single task
    per day) while each file stays sorted by search and Parquet row-group
    statistics prune route filters.  All rows of a search land in one file, so a search
    is there whole or not at all, even after a write that broke off.
    """
    cluster = [c for c in SEARCH_KEY if c in df.columns]
    (
        df.repartitionByRange(*cluster)
        .sortWithinPartitions(*cluster)
        .write.mode("append" if add else "overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("snapshot_date")
        .parquet(root)
    )


def write_days_in_place(df: DataFrame, root: str, by: tuple[str, ...] = ("snapshot_date",)) -> None:
    """Replace the partitions present in ``df`` as :func:`write_days` does, without moving rows between tasks.

    Every task adds a file to each partition that it has rows of, so no row is shuffled or sorted.  Use it
    for large parts of a history; searches lie in the order they came in, and may be spread over files.
    """
    spark = df.sparkSession
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, str(MAX_OPEN_FILES))
    try:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(*by)
            .parquet(root)
        )
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES)
        else:
            spark.conf.set(OPEN_FILES, before)


def publish_snapshot(df: DataFrame, root: str, day: str | dt.date) -> DataFrame:
    """Publish one day of history as zstd Parquet under ``snapshot_date=<day>``.

    Returns the rows read back from the written partition.  An empty day writes
    nothing; publishing the same day again replaces it, never duplicates it.
    """
    day_rows = df.where(F.col("snapshot_date") == F.lit(str(day)).cast("date")).select(*FARE_COLUMNS)
    if day_rows.isEmpty():
        return day_rows.limit(0)
    write_days(day_rows, root)
    return scan_snapshots(df.sparkSession, root, day)


def replace_searches(incoming: DataFrame, root: str, staging: str) -> None:
    """Merge incoming searches into the lake: every incoming search key replaces all its older rows.

    Only the days the incoming rows touch are rewritten.  They are assembled in
    ``staging`` first (a folder this job owns), so the lake is never overwritten
    while it is being read, and the swap is a dynamic partition overwrite.  Where the
    lake has no rows of these days, the incoming rows are written as they are.
    """
    from farelake.operators.history import replace_snapshot

    spark = incoming.sparkSession
    days = incoming.select("snapshot_date").distinct()
    try:
        current = scan_snapshots(spark, root).join(days, ["snapshot_date"], "left_semi")
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        current = None
    if current is None or current.isEmpty():
        write_days(incoming.select(*FARE_COLUMNS), root)
        return
    replace_snapshot(current, incoming.select(*FARE_COLUMNS)).write.mode("overwrite").parquet(staging)
    write_days(spark.read.schema(FARES_SCHEMA).parquet(staging), root)
