"""Packing documents into token sequences that each hold the sources in target proportions.

Every source has a queue of tokens. A round of deficit round-robin visits all queues and
takes from each its share of one sequence; the fraction of a token that a visit can't take
is its deficit and is carried to the next round. As the shares are known, what a queue has
given after r rounds is a plain function of r, so each task can tell where its own tokens
go without waiting for the tasks before it, and deficits carry over between partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.tables import saved, slices
from farelake.llm.tokens import encode

# Ids are text here: pandas turns whole numbers beside a null one into floats.
TOKENS = "doc_id string, queue int, part int, ahead long, doc_tokens long, ids binary"
PIECES = "doc_id string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Rounds:
    """What each queue has given after any number of rounds.

    ``totals`` are the queues' tokens and ``weights`` their target proportions. A queue that
    runs empty leaves its share to the others, in their proportions.
    """

    def __init__(self, totals: list[int], weights: list[float], size: int):
        self.totals = np.array(totals, dtype=np.int64)
        weight = np.where(self.totals > 0, np.array(weights, dtype=float), 0.0)
        at, given = 0.0, np.zeros(len(totals))
        turns, served = [at], [given]
        while (weight > 0).any():
            rate = size * weight / weight.sum()
            left = np.where(weight > 0, (self.totals - given) / np.where(rate > 0, rate, 1), np.inf)
            first = left.min()
            at, given = at + first, given + rate * first
            weight = np.where(left <= first * (1 + 1e-12), 0.0, weight)
            given = np.where((weight == 0) & (self.totals > 0), self.totals, given)
            turns.append(at)
            served.append(given)
        self.turns, self.served = np.array(turns), np.array(served).T

    def given(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Tokens that ``queue`` has given before each of ``rounds``."""
        exact = np.interp(rounds, self.turns, self.served[queue])
        done = rounds >= self.turns[-1]
        return np.where(done, self.totals[queue], np.minimum(np.floor(exact), self.totals[queue])).astype(np.int64)

    def round_of(self, queue: int, token: np.ndarray) -> np.ndarray:
        """The round in which ``queue`` gives its token number ``token``."""
        # Past its end a queue's curve is flat; only the rising part can be inverted.
        rising = np.concatenate([[True], np.diff(self.served[queue]) > 0])
        guess = np.floor(np.interp(token, self.served[queue][rising], self.turns[rising])).astype(np.int64)
        guess = np.maximum(guess - 1, 0)
        while (late := self.given(queue, guess + 1) <= token).any():
            guess = guess + late
        return guess


def source_queues(docs: DataFrame, most: int = 1024) -> list[str]:
    """The sources with a queue of their own: those with most text, one fewer than ``most``.

    The others share the last queue, so a corpus may have any number of sources.
    """
    known = docs.where(F.col("source").isNotNull()).groupBy("source")
    ranked = known.agg(F.sum(F.octet_length("text")).alias("bytes")).orderBy(F.desc_nulls_last("bytes"), "source")
    return [row["source"] for row in ranked.limit(most - 1).collect()]


def tokenized(docs: DataFrame, tokenizer: str, queues: list[str], end: int) -> DataFrame:
    """Ids of each document with its place in the queue of its own partition (``part``, ``ahead``)."""
    number = {source: n for n, source in enumerate(queues)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, ahead = TaskContext.get().partitionId(), [0] * (len(queues) + 1)
        last = np.array([end], dtype="<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for doc_id, text, source in zip(batch["doc_id"], batch["text"], batch["source"], strict=True):
                ids, queue = encode(tokenizer, text or "") + last, number.get(source, len(queues))
                rows.append((doc_id, queue, part, ahead[queue], len(ids) // 4, ids))
                ahead[queue] += len(ids) // 4
            yield pd.DataFrame(rows, columns=["doc_id", "queue", "part", "ahead", "doc_tokens", "ids"], dtype=object)

    return docs.select(F.col("doc_id").cast("long").cast("string"), "text", "source").mapInPandas(run, TOKENS)


def cut(rounds: Rounds, size: int, queue: int, first: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of documents that lie in ``queue`` from ``first`` on: document, start, length, stream position."""
    low, high = rounds.round_of(queue, first), rounds.round_of(queue, first + tokens - 1)
    visits = high - low + 1
    doc = np.repeat(np.arange(len(first)), visits)
    turn = np.repeat(low - (np.cumsum(visits) - visits), visits) + np.arange(visits.sum())
    unique, place = np.unique(turn, return_inverse=True)
    before = sum(rounds.given(q, unique + (q < queue)) for q in range(len(rounds.totals)))
    opened = rounds.given(queue, unique)[place]
    closed = rounds.given(queue, unique + 1)[place]
    start = np.maximum(opened, first[doc])
    length = np.minimum(closed, (first + tokens)[doc]) - start
    at = before[place] + start - opened
    # A visit takes one sequence at most, so a piece crosses one border between sequences at most.
    head = np.minimum(length, size - at % size)
    tail = length - head
    doc, start, length, at = (
        np.concatenate(pair)
        for pair in ((doc, doc), (start, start + head), (head, tail), (at, at + head))
    )
    keep = length > 0
    return doc[keep], (start - first[doc])[keep], length[keep], at[keep]


def pack(
    docs: DataFrame,
    tokenizer: str,
    size: int = 2048,
    end: int = 1,
    mixture: dict[str, float] | None = None,
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """All documents as pieces of sequences of ``size`` tokens, gapless from the first to the last.

    ``tokenizer`` is the path of a byte-level BPE vocabulary that every worker can read;
    ``end`` is the id put after each document. ``mixture`` gives the proportions of sources
    in each sequence (sources it does not name share the smallest given proportion); without
    it, they are those of the whole corpus. A piece has its document's number of tokens, its own
    ``start`` and ``length`` there, its sequence and ``offset``, its ``ids`` as little-endian
    unsigned 32-bit integers, and ``padded_length``, the length to pad its sequence to: only
    the last sequence can be short, and a power of two needs no padding.

    A null or empty text is a document of the end id alone; null sources share a queue; repeated
    rows are packed each; no documents give no rows. Other columns are ignored.
    """
    queues = list(mixture) if mixture else source_queues(docs)
    placed = saved(tokenized(docs, tokenizer, queues, end), "packing")
    parts = placed.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("tokens"))
    parts = saved(parts, "packing-parts")
    found = {row["queue"]: row["tokens"] for row in parts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    totals = [found.get(q, 0) for q in range(len(queues) + 1)]
    weights = [*mixture.values(), min(mixture.values())] if mixture else totals
    rounds, total = Rounds(totals, weights, size), sum(totals)

    order = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("queue", "part", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("base"))
    # One row for each partition and queue: small unless the corpus has very many partitions.
    bases = F.broadcast(bases) if parts.count() <= broadcast_rows else bases
    queued = placed.join(bases, ["queue", "part"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for queue, rows in batch.groupby("queue"):
                doc_ids, texts = rows["doc_id"].to_numpy(), rows["ids"].to_numpy()
                tokens = rows["doc_tokens"].to_numpy()
                doc, start, length, at = cut(rounds, size, queue, (rows["base"] + rows["ahead"]).to_numpy(), tokens)
                yield pd.DataFrame(
                    {
                        "doc_id": doc_ids[doc],
                        "start": start,
                        "length": length,
                        "doc_tokens": tokens[doc],
                        "sequence_id": at // size,
                        "offset": at % size,
                        "ids": [
                            texts[d][4 * s : 4 * (s + n)]
                            for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)
                        ],
                    }
                )

    pieces = queued.select("queue", "base", "ahead", "doc_id", "doc_tokens", "ids").mapInPandas(run, PIECES)
    pieces = pieces.withColumn("doc_id", F.col("doc_id").cast("long"))
    short = total % size
    last = short if short and short & (short - 1) == 0 else size
    is_last = F.col("sequence_id") == total // size
    return pieces.withColumn("padded_length", F.when(is_last, F.lit(last)).otherwise(F.lit(size)).cast("long"))
