"""Cutting bytes that stand in a stretch of text which occurs earlier in the corpus.

Stretches of ``min_bytes`` are dealt out by their least digest of a short part, so equal ones meet
wherever they are. Neighbours with the same least digest travel as one piece. Equal pieces need no
comparison: only the first of them can hold something new. Where pieces differ, their suffixes are sorted and the
Burrows-Wheeler transform is read backwards: intervals of suffixes with a common beginning are extended byte
by byte, breadth first, so common prefixes come out by increasing length. At ``min_bytes`` that stops, and
the suffixes that are still together are the equal stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.arrow import joined, sizes, text_slices
from farelake.llm.digests import grams, least
from farelake.llm.language_model import mixed
from farelake.llm.tables import saved

BYTES_AT_ONCE = 8 << 20
BLOCK = 1 << 18
# A place is a start in the text below this bit; from it on, 24 bits of the text's hash tell rows with the same id apart.
VERSION_BIT = 39
PIECE = "bucket long, digest long, doc_id long, place long, count int"
SPAN = "doc_id long, place long, count int, digest long"


def pieces_of(data: np.ndarray, ends: np.ndarray, min_bytes: int, part: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket, digest, start and count of each piece: ``count`` stretches of ``min_bytes`` from ``start`` on."""
    crossing = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(crossing, np.maximum(ends[1:] - min_bytes + 1, ends[:-1]), 1)
    np.add.at(crossing, ends[1:], -1)
    crossing = np.cumsum(crossing) > 0
    for begin in range(0, len(data) - min_bytes + 1, BLOCK):
        each = mixed(grams(data[begin : begin + BLOCK + min_bytes - 1], part))
        # The least digest, and where it is: its last bits give way to the place.
        place = np.arange(len(each), dtype=np.uint64)
        low = np.uint64(2 * BLOCK - 1)
        anchor = (least((each & ~low) | place, min_bytes - part + 1) & low).astype(np.int64)
        anchor[crossing[begin : begin + len(anchor)]] = -1
        start = np.append(0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
        count = np.diff(np.append(start, len(anchor)))
        start, count = (x[anchor[start] >= 0] for x in (start, count))
        # Parts from both ends cover all bytes of the piece.
        digest = count.astype(np.uint64)
        stop = start + count + min_bytes - 1
        for n in range(-(-min_bytes // part)):
            digest = mixed(digest + each[np.minimum(start + n * part, stop - part)]) * np.uint64(3) + each[np.maximum(stop - (n + 1) * part, start)]
        yield each[anchor[start]], mixed(digest), start + begin, count


def runs(doc_id: np.ndarray, place: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans, ordered by document and place, with those that follow each other made one."""
    new = np.append(True, (doc_id[1:] != doc_id[:-1]) | (place[1:] != place[:-1] + count[:-1]))[: len(place)]
    first = np.flatnonzero(new)
    return doc_id[first], place[first], np.add.reduceat(count, first) if len(first) else count


def pieces(texts: DataFrame, min_bytes: int, part: int) -> DataFrame:
    """The pieces of all texts. Those that repeat an earlier one of the same slice of rows have no ``digest`` and a bucket of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], BYTES_AT_ONCE):
                data, ends = joined(batch["text"][rows])
                found = list(pieces_of(data, ends, min_bytes, part))
                if not found:
                    continue
                bucket, digest, start, count = map(np.concatenate, zip(*found, strict=True))
                text = np.searchsorted(ends, start, side="right") - 1
                doc_id = batch["doc_id"][rows].to_numpy()[text]
                place = batch["version"][rows].to_numpy()[text] + start - ends[text]
                order = np.lexsort((place, doc_id, digest))
                bucket, digest, doc_id, place, count = (x[order] for x in (bucket, digest, doc_id, place, count))
                again = np.append(False, digest[1:] == digest[:-1])[: len(order)]
                same = again & np.append(False, (doc_id[1:] == doc_id[:-1]) & (place[1:] == place[:-1]))[: len(order)]
                later = np.flatnonzero(again & ~same)
                later = later[np.lexsort((place[later], doc_id[later]))]
                spans = runs(doc_id[later], place[later], count[later])
                own = mixed(spans[0].astype(np.uint64) * np.uint64(3) + spans[1].astype(np.uint64))
                columns = [np.append(bucket[~again], own).view(np.int64), np.append(digest[~again], own).view(np.int64)]
                columns += [np.append(x[~again], y) for x, y in zip((doc_id, place, count), spans, strict=True)]
                arrays = [pa.array(c) for c in columns]
                arrays[1] = pa.array(columns[1], mask=np.arange(len(columns[1])) >= len(order) - again.sum())
                arrays[4] = arrays[4].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(arrays, names=["bucket", "digest", "doc_id", "place", "count"])

    return texts.mapInArrow(run, PIECE)


def suffix_order(text: np.ndarray, left: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each suffix starts, in order, and the rank of the suffix at each place.

    ``text`` holds bytes plus 1, and 0 as the end of each piece; ``left`` is the way to that end. Ends sort by ``piece``.
    """
    n, known = len(text), 7
    wide = np.append(text, np.zeros(known, dtype=text.dtype)).astype(np.int64)
    key = np.zeros(n, dtype=np.int64)
    for i in range(known):
        key = key << 9 | wide[i : i + n]
    beyond = 9 * (known - np.minimum(left, known))
    key = key >> beyond << beyond
    order = np.argsort(key, kind="stable")
    first = np.append(np.append(True, np.diff(key[order]) != 0), True)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first[:-1], np.arange(n), 0))
    while len(slots := np.flatnonzero(~(first[:-1] & first[1:]))):
        at = order[slots]
        inside = left[at] >= known
        then = np.where(inside, rank[np.where(inside, at + known, 0)] + n, piece[at])
        key = rank[at] * (2 * n) + then
        again = np.argsort(key, kind="stable")
        order[slots], key = at[again], key[again]
        first[slots[1:]] |= np.diff(key) != 0
        rank[order[slots]] = np.maximum.accumulate(np.where(first[slots], slots, 0))
        known *= 2
    return order, rank


def common_prefixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray, min_bytes: int) -> np.ndarray:
    """Whether each suffix shares fewer than ``min_bytes`` bytes with the one before it in ``order``.

    Intervals are extended backwards: a byte before the suffixes of an interval leads to an interval of suffixes that
    are one byte longer. It begins a new one unless a shorter prefix ended there already.
    """
    n = len(text)
    before = np.where(order > 0, text[order - 1], 0)
    by_byte = np.argsort(before, kind="stable")
    earlier = np.full(n, -1)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    earlier[by_byte[1:][same]] = by_byte[:-1][same]
    head = text[order]
    cut = np.append(np.append(True, (head[1:] != head[:-1]) | (head[1:] == 0)), True)
    new = np.flatnonzero(cut[:-1])
    for _ in range(1, min_bytes):
        cuts = np.flatnonzero(cut)
        size = cuts[np.searchsorted(cuts, new, side="right")] - new
        begin = np.repeat(new, size)
        slot = begin + np.arange(len(begin)) - np.repeat(np.cumsum(size) - size, size)
        slot = slot[(earlier[slot] < begin) & (before[slot] > 0)]
        longer = rank[order[slot] - 1]
        new = np.unique(longer[~cut[longer]])
        if not len(new):
            break
        cut[new] = True
    return cut[:-1]


def later_stretches(data: np.ndarray, ends: np.ndarray, min_bytes: int) -> np.ndarray:
    """For each byte of the pieces, whether the stretch of ``min_bytes`` that starts there also starts earlier."""
    n, count = len(data), len(ends) - 1
    piece = np.repeat(np.arange(count), np.diff(ends) + 1)
    text = np.zeros(n + count, dtype=np.uint16)
    at = np.arange(n) + np.repeat(np.arange(count), np.diff(ends))
    text[at] = data.astype(np.uint16) + 1
    left = (ends[1:] + np.arange(count))[piece] - np.arange(n + count)
    order, rank = suffix_order(text, left, piece)
    first = np.flatnonzero(common_prefixes(text, order, rank, min_bytes))
    later = np.ones(n + count, dtype=bool)
    later[np.minimum.reduceat(order, first)] = False
    return later[at]


def compare_pieces(pieces: DataFrame, min_bytes: int, part: int) -> DataFrame:
    """Stretches of the ``pieces`` of a ``bucket`` and ``block`` that start earlier in one of them, without a ``digest``.

    If a bucket has several blocks (``split``), the other stretches come with their digest, to be compared across blocks.
    """

    def work(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("doc_id", "ascending"), ("place", "ascending")]).combine_chunks()
        # A row that repeats an id and a text brings its pieces again.
        at = np.stack([rows["doc_id"].to_numpy(), rows["place"].to_numpy()])
        rows = rows.filter(pa.array(np.append(True, (at[:, 1:] != at[:, :-1]).any(axis=0)))).combine_chunks()
        data, ends = joined(rows["text"].combine_chunks())
        later = later_stretches(data, ends, min_bytes)
        row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        place = rows["place"].to_numpy()[row] + np.arange(len(data)) - ends[row]
        doc_id, again = rows["doc_id"].to_numpy()[row], np.flatnonzero(later)
        spans = runs(doc_id[again], place[again], np.ones(len(again), dtype=np.int64))
        single = ~later & rows["split"].to_numpy()[row] & (np.arange(len(data)) + min_bytes <= ends[row + 1])
        open_ = np.flatnonzero(single)
        digest = np.zeros(len(open_), dtype=np.uint64)
        if len(open_):
            each = grams(data, part)
            for offset in (*range(0, min_bytes - part, part), min_bytes - part):
                digest = mixed(digest * np.uint64(3) + each[open_ + offset])
        columns = [np.append(x, y[open_]) for x, y in zip(spans, (doc_id, place, np.ones(len(data), dtype=np.int64)), strict=True)]
        digests = np.append(np.zeros(len(spans[0]), dtype=np.uint64), digest).view(np.int64)
        arrays = [*map(pa.array, columns), pa.array(digests, mask=np.arange(len(digests)) < len(spans[0]))]
        arrays[2] = arrays[2].cast(pa.int32())
        return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "place", "count", "digest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            bucket, block = rows["bucket"].to_numpy(), rows["block"].to_numpy()
            ends = np.flatnonzero((bucket != bucket[-1]) | (block != block[-1])) if len(rows) else []
            cut = int(ends[-1]) + 1 if len(ends) else 0
            if cut:
                yield work(rows[:cut])
            held = rows[cut:]
        if held is not None and len(held):
            yield work(held)

    return pieces.repartition("bucket", "block").sortWithinPartitions("bucket", "block").mapInArrow(run, SPAN)


def texts_of(texts: DataFrame, pieces: DataFrame, min_bytes: int) -> DataFrame:
    """``pieces`` with their ``text``."""
    columns = ("bucket", "block", "split", "place", "count")
    wanted = pieces.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("pieces"))
    rows = texts.join(wanted, "doc_id").select("doc_id", "text", "version", F.explode("pieces").alias("piece"))
    start = F.col("piece.place") - F.col("version")
    # Another text with the same id has its own pieces.
    rows = rows.where((start >= 0) & (start < F.lit(1 << VERSION_BIT)))
    text = F.substring("text", (start + 1).cast("int"), F.col("piece.count") + min_bytes - 1)
    return rows.select("doc_id", *(f"piece.{c}" for c in columns[:-1]), text.alias("text"))


def repeated_stretches(texts: DataFrame, min_bytes: int, part: int, block: int) -> DataFrame:
    """``doc_id``, ``place`` and ``count`` of stretches of ``min_bytes`` that start earlier too."""
    order = Window.partitionBy("bucket").orderBy("digest", "doc_id", "place")
    last = F.lag(F.struct("digest", "doc_id", "place")).over(order).alias("last")
    rows = pieces(texts, min_bytes, part).select("*", last)
    new = F.col("last").isNull() | (F.col("last.digest") != F.col("digest"))
    rows = rows.withColumn("new", new & F.col("digest").isNotNull()).where("last is null or last != struct(digest, doc_id, place)")
    number = F.sum(F.col("new").cast("int")).over(order).alias("number")
    rows = rows.select("*", number, F.sum(F.col("new").cast("int")).over(Window.partitionBy("bucket")).alias("kinds"))
    found = saved(
        rows.where("not new or kinds > 1").select(
            "doc_id", "place", "count", "new", "bucket", F.floor((F.col("number") - 1) / block).cast("int").alias("block"), (F.col("kinds") > block).alias("split")
        ),
        "shared-pieces",
    )
    compared = saved(compare_pieces(texts_of(texts, found.where("new"), min_bytes), min_bytes, part), "compared-pieces")
    # A block names each stretch once, so a digest has as many rows here as its bucket has blocks.
    across = compared.where("digest is not null").withColumn("n", F.row_number().over(Window.partitionBy("digest").orderBy("doc_id", "place")))
    spans = found.where("not new").select("doc_id", "place", "count")
    return spans.union(compared.where("digest is null").drop("digest")).union(across.where("n > 1").select("doc_id", "place", "count"))


def cut_repeats(docs: DataFrame, min_bytes: int = 100, part: int = 32, block: int = 20_000) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes of ``text`` that no stretch of ``min_bytes`` found earlier covers.

    Adds ``n_bytes`` (before), ``n_removed`` and ``n_spans``, the number of gaps. Earlier means in a document with a smaller
    id, or further up in the same one; overlapping stretches count, and all are judged by the texts as they came.
    ``part``, a power of two, and ``block`` decide what is compared at once; they don't change the result.

    A null text is empty. Rows without an id are kept whole and are not searched. Rows that repeat an id and a text are
    one document; rows with the same id and other texts are ordered by a hash of the text. As a cut may split a
    character, ``kept`` is binary. Extra columns stay; those with one of the added names are replaced.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*added)
    version = F.shiftleft(F.xxhash64("text").bitwiseAND(F.lit((1 << 24) - 1)), VERSION_BIT)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text.alias("text"), version.alias("version"))
    spans = repeated_stretches(texts.where(F.octet_length("text") >= min_bytes), min_bytes, part, block)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("place", "count")).alias("_spans")).withColumnRenamed("doc_id", "_id")

    @F.arrow_udf("removed long, spans long, kept binary")
    def cut(texts: pa.Array, versions: pa.Array, spans: pa.Array) -> pa.Array:
        data, ends = joined(texts)
        row = np.repeat(np.arange(len(texts)), pa.compute.list_value_length(spans).fill_null(0).to_numpy(zero_copy_only=False))
        found = spans.flatten()
        start = found.field("place").to_numpy() - versions.to_numpy()[row]
        mine = (start >= 0) & (start < 1 << VERSION_BIT)
        row, start = row[mine], start[mine] + ends[row[mine]]
        depth = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(depth, start, 1)
        np.add.at(depth, start + found.field("count").to_numpy()[mine] + min_bytes - 1, -1)
        gone = np.cumsum(depth)[:-1] > 0
        opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
        opens[ends[:-1][sizes(texts) > 0]] = gone[ends[:-1][sizes(texts) > 0]]
        removed, gaps = (np.append(0, np.cumsum(x))[ends] for x in (gone, opens))
        left = pa.py_buffer((ends - removed).astype(np.int32)), pa.py_buffer(data[~gone])
        kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, *left])
        return pa.StructArray.from_arrays([pa.array(np.diff(removed)), pa.array(np.diff(gaps)), kept], names=["removed", "spans", "kept"])

    rows = docs.withColumn("_version", version).join(spans, F.col("doc_id") == F.col("_id"), "left")
    touched = F.when(F.col("_spans").isNotNull(), text)
    rows = rows.withColumn("_cut", cut(touched, "_version", "_spans"))
    whole = F.col("_spans").isNull()
    return rows.select(
        *(F.col(f"`{c}`") for c in docs.columns),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.col("_cut.removed").alias("n_removed"),
        F.col("_cut.spans").alias("n_spans"),
        F.when(whole, text).otherwise(F.col("_cut.kept")).alias("kept"),
    )
