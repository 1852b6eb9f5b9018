"""Passages of benchmark items in documents, found by embedding edit distance into Hamming distance.

The CGK embedding reads a word sequence by a random walk that repeats or leaves the current
word by a coin tossed for each step and word. Two sequences a few edits apart soon walk in step,
so their embeddings are equal in most places. Samples of a few places, taken from several walks,
are then equal in at least one case with the wanted probability; equal samples are candidates,
and the edit distance itself decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.tables import slices

PUNCTUATION = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))
MATCHES = "doc_id long, item_id long, first_word long, edits int, item_words int"


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text without ASCII punctuation, A-Z lower-cased."""
    return (text or b"").lower().translate(PUNCTUATION).split()


def places_of(item: list[int]) -> dict[int, int]:
    """The places of each word of an item, as bits."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    return dict(places)


def edits_within(places: dict[int, int], length: int, words: list[int]) -> int:
    """Fewest word edits between an item and any part of ``words``, by bit-parallel columns."""
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, edits = full, 0, length
    best = edits
    for word in words:
        equal = places.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(rise & top) - bool(fall & top)
        best = min(best, edits)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
    return best


class ItemIndex:
    """Benchmark items by samples of their embeddings.

    ``similarity`` is the least share of unedited words. Samples have ``places`` places each; their number
    follows from ``recall``, the probability of finding a passage whose embedding differs in half of its places.
    """

    def __init__(self, items: list[tuple[int | None, list[bytes]]], similarity: float, recall: float, places: int = 3, walks: int = 6):
        self.number: dict[bytes, int] = {}
        self.similarity, rng = similarity, np.random.default_rng(5)
        self.items = [(i, [self.number.setdefault(w, len(self.number) + 1) for w in words]) for i, words in items if words]
        self.places = [places_of(ids) for _, ids in self.items]
        # 0 is any word that no item has, the last number stands behind the end of a sequence.
        self.end, self.longest = len(self.number) + 1, max((len(ids) for _, ids in self.items), default=0)
        self.coins = rng.random((walks, 2 * self.longest, self.end + 1)) < 0.5
        self.samples = math.ceil(math.log(1 - recall) / math.log(1 - 0.5**places) / walks)
        self.pairs = np.unique([a * (self.end + 1) + b for _, ids in self.items for a, b in zip(ids, ids[1:], strict=False)] or [-1])
        self.lengths: dict[int, tuple] = {}
        by_length: dict[int, list[int]] = defaultdict(list)
        for at, (_, ids) in enumerate(self.items):
            by_length[len(ids)].append(at)
        for length, members in by_length.items():
            # One step from each third (for three places), as neighbouring steps often read the same word.
            span = max(1, 3 * length // 2 // places)
            steps = rng.integers(0, span, (walks, self.samples, places)) + span * np.arange(places)
            words = np.array([self.items[m][1] for m in members])
            found = [defaultdict(list) for _ in range(walks * self.samples)]
            for n, keys in enumerate(self.keys(*self.walk(words), np.arange(len(words)), length, steps)):
                for member, key in zip(members, keys.tolist(), strict=True):
                    found[n][key].append(member)
            self.lengths[length] = steps, [(np.fromiter(keys, dtype=np.int64), dict(keys)) for keys in found]

    def walk(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word and its index at each step of each walk over each row of ``windows``."""
        padded = np.column_stack([windows, np.full(len(windows), self.end)])
        rows, last = np.arange(len(windows)), windows.shape[1]
        words = np.empty((len(self.coins), self.coins.shape[1], len(windows)), dtype=np.int32)
        places = np.empty_like(words)
        for walk, coins in enumerate(self.coins):
            at = np.zeros(len(windows), dtype=np.int64)
            for step, coin in enumerate(coins):
                words[walk, step], places[walk, step] = padded[rows, at], at
                at = np.minimum(at + coin[words[walk, step]], last)
        return words, places

    def keys(
        self, words: np.ndarray, places: np.ndarray, rows: np.ndarray, length: int, steps: np.ndarray
    ) -> Iterator[np.ndarray]:
        """The samples of the walked ``rows``, as sequences that end after ``length`` words, as one number each."""
        for walk, samples in enumerate(steps):
            for sample in samples:
                key = np.zeros(len(rows), dtype=np.int64)
                for step in sample:
                    key = key * (self.end + 1) + np.where(places[walk, step][rows] < length, words[walk, step][rows], self.end)
                yield key

    def allowed(self, length: int) -> int:
        """Most edits of an item of ``length`` words."""
        return int((1 - self.similarity) * length + 1e-9)

    def search(self, texts: list[bytes | None]) -> list[tuple[int, int | None, int, int, int]]:
        """Passages in ``texts``: the text, the item, the first word near the passage, its edits and the item's words."""
        if not self.items:
            return []
        # All texts in one sequence, so far apart that no window reaches from one to the next.
        gap, parts, begins, size = [b""] * self.longest, [], [], 0
        for text in texts:
            words = words_of(text)
            begins.append(size)
            parts += [*words, *gap]
            size += len(words) + len(gap)
        ids = np.fromiter(map(self.number.get, parts, repeat(0)), dtype=np.int64, count=size)
        pairs = ids[:-1] * (self.end + 1) + ids[1:]
        known = self.pairs[np.searchsorted(self.pairs, pairs) % len(self.pairs)] == pairs
        shared = np.concatenate([[0], np.cumsum(known)])
        # An edit costs an item two pairs of words at most: a replaced or missing word breaks both of
        # its own, an added one breaks one and moves another out of the window. Where a passage
        # starts, the window has all other pairs; windows with fewer can't be the start of any.
        leasts = {length: length - 1 - 2 * self.allowed(length) for length in self.lengths}
        every = np.arange(size - self.longest)
        every = every[shared[self.longest - 1 : -1] - shared[: len(every)] >= min(leasts.values())]
        starts: dict[int, np.ndarray] = {}
        for length, least in leasts.items():
            at = every[np.flatnonzero(shared[every + length - 1] - shared[every] >= least)]
            if len(at):
                starts[length] = at
        found: dict[tuple, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        every = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *starts.values()]))
        begins = np.array(begins)
        for block in np.array_split(every, len(every) // 4096 + 1):
            words, places = self.walk(ids[block[:, None] + np.arange(self.longest)])
            for length, at in starts.items():
                mine = np.flatnonzero(np.isin(block, at, assume_unique=True))
                steps, table = self.lengths[length]
                for keys, (known, members) in zip(self.keys(words, places, mine, length, steps), table, strict=True):
                    for place in np.flatnonzero(np.isin(keys, known)):
                        start = int(block[mine[place]])
                        text = int(np.searchsorted(begins, start, side="right")) - 1
                        for member in members[int(keys[place])]:
                            if (start, member) not in tried:
                                tried.add((start, member))
                                self.verify(ids, start, text, member, found)
        return [
            (text, None if unnamed else item, start - int(begins[text]), edits, size)
            for (text, unnamed, item), (start, edits, size) in sorted(found.items())
        ]

    def verify(self, ids: np.ndarray, start: int, text: int, member: int, found: dict[tuple, tuple[int, int, int]]) -> None:
        """Keep the candidate if a part of the text around it is close enough to the item."""
        item_id, item = self.items[member]
        # Items without an id are told apart by their words.
        key = (text, True, tuple(item)) if item_id is None else (text, False, item_id)
        best = found.get(key)
        if best and (best[1] == 0 or abs(best[0] - start) <= len(item)):
            return
        slack = self.allowed(len(item))
        edits = edits_within(self.places[member], len(item), ids[max(0, start - slack) : start + len(item) + slack].tolist())
        if edits <= slack and (best is None or edits < best[1]):
            found[key] = start, edits, len(item)


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """The benchmark in blocks of about ``block_bytes`` of text, one at a time."""
    rows = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    block, size = [], 0
    for row in rows.toLocalIterator():
        text = bytes(row["text"] or b"")
        block.append((row["item_id"], words_of(text)))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99, block_bytes: int = 4 << 20
) -> DataFrame:
    """Each document and benchmark item it holds a passage of: ``doc_id``, ``item_id``, ``first_word``, ``edits``, ``item_words``.

    A passage is a part of the text that becomes the item by editing at most ``1 - similarity``
    of the item's words. Words are compared without case and ASCII punctuation.
    The benchmark is a set of queries against all documents: it is broadcast in blocks of
    ``block_bytes`` of text, and each block is one pass over the documents.

    Null and empty texts and items without words match nothing. Repeated documents are each
    reported; a repeated item once. Items without an id are searched too and have a null ``item_id``. Without documents or items there are no rows.
    """
    spark, found = docs.sparkSession, None
    # As text, ids stay exact in pandas beside a null one.
    texts = docs.select(F.col("doc_id").cast("long").cast("string"), F.col("text").cast("binary"))
    for items in item_blocks(benchmark, block_bytes):
        index = spark.sparkContext.broadcast(ItemIndex(items, similarity, recall))

        def run(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in slices(batches):
                ids = [None if i is None else int(i) for i in batch["doc_id"]]
                found = index.value.search(batch["text"].tolist())
                rows = [(ids[text], *passage) for text, *passage in found]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "edits", "item_words"], dtype=object)

        block = texts.mapInPandas(run, MATCHES)
        found = block if found is None else found.union(block)
    return spark.createDataFrame([], MATCHES) if found is None else found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a passage of ``benchmark``; rows without an id stay."""
    leaks = benchmark_passages(docs, benchmark, similarity).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
