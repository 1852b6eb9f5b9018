"""Dropping lines that many documents share, in built-in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.tables import saved

WHITE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of ``min_chars`` code points or more: 128 bits of hash, document and position."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), lines_of(F.col("text")).alias("lines"))
    rows = lines.select("doc_id", "version", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "line"))
    rows = rows.withColumn("line", F.btrim("line", F.lit(WHITE))).where(F.char_length("line") >= min_chars)
    key = F.translate("line", UPPER, UPPER.lower())
    hashes = F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")
    return rows.select(*hashes, "doc_id", "version", "n_lines", "pos")


def kept_runs(dropped: Column, n_lines: Column) -> Column:
    """The keep bitmap as runs of kept lines, from the sorted positions of dropped ones."""

    def run(i: Column) -> Column:
        first = F.when(i == 0, F.lit(0)).otherwise(F.get(dropped, i - 1) + 1)
        return F.struct(first.alias("first"), (F.coalesce(F.get(dropped, i), n_lines) - first).alias("lines"))

    return F.filter(F.transform(F.sequence(F.lit(0), F.size(dropped)), run), lambda r: r["lines"] > 0)


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines to keep, for each document that loses any: ``doc_id``, ``version``, ``n_dropped``, ``keep``.

    Lines are compared without white space at their ends and with A-Z lower-cased. One of
    ``min_chars`` code points or more that ``min_docs`` documents hold stays in the document
    with the largest id only. ``keep`` is a run-length compressed bitmap: runs of kept lines.
    ``version`` is a hash of the text, which tells rows with the same id apart; they count as one document.

    Hashes are dealt out by ranges of hash and document, so the places of a very common line
    lie in many tasks. Sorted by document and position, each task streams over its range and
    marks the first place of a line in each document; only those are counted.
    """
    ranged = long_lines(docs, min_chars).repartitionByRange("h1", "h2", "doc_id")
    in_document = Window.partitionBy("h1", "h2", "doc_id").orderBy("version", "pos")
    places = saved(ranged.withColumn("first", F.row_number().over(in_document) == 1), "line-places")
    common = (
        places.where("first")
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    lost = places.join(common, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    lost = lost.groupBy("doc_id", "version").agg(F.first("n_lines").alias("n_lines"), F.collect_set("pos").alias("dropped"))
    keep = kept_runs(F.col("dropped"), F.col("n_lines"))
    return lost.withColumn("dropped", F.array_sort("dropped")).select(
        "doc_id", "version", F.size("dropped").cast("long").alias("n_dropped"), keep.alias("keep")
    )


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with the common lines (see :func:`keep_bitmaps`) cut from ``text``.

    Adds ``n_lines`` (before) and ``n_dropped``. Other lines stay, joined by line feeds; a
    document of which no line stays has an empty text, a null text stays null. Extra columns
    stay, but those with one of the two added names are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lost = keep_bitmaps(docs, min_chars, min_docs).select(F.struct("*").alias("_lost"))
    same = F.col("doc_id").eqNullSafe(F.col("_lost.doc_id")) & (F.xxhash64("text") == F.col("_lost.version"))
    lines = lines_of(F.col("text"))
    left = F.flatten(F.transform("_lost.keep", lambda r: F.slice(lines, r["first"] + 1, r["lines"])))
    text = F.when(F.col("_lost").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return docs.join(lost, same, "left").select(
        *(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("_lost.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
