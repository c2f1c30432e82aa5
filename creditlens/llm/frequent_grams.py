"""Exact corpus counts of the most frequent words and word pairs, in tables of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.shared_tables import keep
from creditlens.llm.words import buffers, gram_codes, slices, word_codes

# A table holds at most so many entries of 16 bytes, small enough to send to every task.
FREQUENT = 1 << 20
# Codes that are gathered before they are merged into a summary.
PENDING = 1 << 20
_COUNTS = "length int, code long, count long"


class GramTable:
    """Counts of n-grams, looked up by the low bits of their codes.

    Of codes that share their low bits, the one with the greatest count stays in
    the table; the others are left to the exact way for n-grams outside it.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        order = np.argsort(counts, kind="stable")
        slots = 2 << max(0, len(codes) - 1).bit_length()
        self.low_bits = np.uint64(slots - 1)
        at = np.full(slots, -1)
        at[codes[order] & self.low_bits] = order
        kept = at[at >= 0]
        self.codes, self.counts = codes[kept], counts[kept]

    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and count of each slot; an empty one has count 0."""
        codes, counts = np.zeros(int(self.low_bits) + 1, np.uint64), np.zeros(int(self.low_bits) + 1, np.int64)
        codes[self.codes & self.low_bits] = self.codes
        counts[self.codes & self.low_bits] = self.counts
        return codes, counts

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that gives the count of each code, 0 if it isn't in the table."""
        held, counts = self.slots()

        def find(codes: np.ndarray) -> np.ndarray:
            at = codes & self.low_bits
            return np.where(held[at] == codes, counts[at], 0)

        return find


class Summary:
    """The most frequent codes of a stream, by the method of Misra and Gries.

    At most `limit` codes are held. Their counts may be too low, by less than the
    stream's length divided by `limit`, so no code with a larger share is lost.
    """

    def __init__(self, limit: int):
        self.limit, self.pending, self.waiting = limit, [], 0
        self.codes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, codes: np.ndarray) -> None:
        self.pending.append(codes)
        self.waiting += len(codes)
        if self.waiting >= PENDING:
            self.merge()

    def merge(self) -> None:
        new, times = np.unique(np.concatenate([*self.pending, self.codes[:0]]), return_counts=True)
        codes, counts = np.concatenate([self.codes, new]), np.concatenate([self.counts, times])
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else order
        codes, counts = codes[starts], np.add.reduceat(counts, starts) if len(codes) else counts
        if len(codes) > self.limit:
            counts = counts - np.partition(counts, -self.limit - 1)[-self.limit - 1]
            codes, counts = codes[counts > 0], counts[counts > 0]
        self.codes, self.counts, self.pending, self.waiting = codes, counts, [], 0


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of all words, and of all word pairs within a text, a buffer at a time."""
    for batch in slices(batches):
        for _, texts in buffers(batch["text"].to_pylist()):
            codes, bounds = word_codes(texts)
            inside = np.ones(max(0, len(codes) - 1), bool)
            edges = bounds[1:-1] - 1
            inside[edges[(edges >= 0) & (edges < len(inside))]] = False
            yield codes, gram_codes(codes, (0, 1))[inside]


def _count_rows(length: int, codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    lengths = np.full(len(codes), length, np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(lengths), pa.array(codes.view(np.int64)), pa.array(counts)], ["length", "code", "count"]
    )


def _candidates(texts: DataFrame, limit: int) -> list[GramTable]:
    """Words and pairs that are among the most frequent ones, at most `limit` of each."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = Summary(limit), Summary(limit)
        for grams in _grams(batches):
            for summary, codes in zip(summaries, grams, strict=True):
                summary.add(codes)
        for length, summary in enumerate(summaries, 1):
            summary.merge()
            # What a task has only once is rare, or other tasks have it more often.
            often = summary.counts > 1
            yield _count_rows(length, summary.codes[often], summary.counts[often])

    sums = texts.mapInArrow(summarise, _COUNTS).groupBy("length", "code").agg(F.sum("count").alias("count"))
    level = F.floor(8 * F.log2("count")).cast("int")
    sums = keep(sums.withColumn("level", level), "frequent-grams")
    room, lowest = {1: limit, 2: limit}, {}
    for row in sums.groupBy("length", "level").count().orderBy(F.desc("level")).collect():
        room[row["length"]] -= row["count"]
        if room[row["length"]] >= 0:
            lowest[row["length"]] = row["level"]
    chosen = [(F.col("length") == length) & (F.col("level") >= least) for length, least in lowest.items()]
    found = sums.where(reduce(or_, chosen, F.lit(False))).select("length", "code", "count").toArrow()
    return _tables(found)


def _tables(counted: pa.Table) -> list[GramTable]:
    """The tables of single words and of pairs."""
    lengths, codes, counts = (counted[name].to_numpy() for name in ("length", "code", "count"))
    return [GramTable(codes[lengths == n].view(np.uint64), counts[lengths == n]) for n in (1, 2)]


def frequent_grams(documents: DataFrame, limit: int = FREQUENT) -> tuple[GramTable, GramTable, int]:
    """Exact counts of frequent words and of frequent pairs, and the number of all words.

    A first pass finds which words and pairs are frequent, a second one counts
    them. Each task passes on at most `limit` sums of either kind, and the driver
    gets at most as many, whatever the size of the corpus.
    """
    texts = documents.select("text")
    tables = _candidates(texts, limit) if limit else [GramTable(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_words = [table.slots()[0] for table in tables], 0
        sums = [np.zeros(len(codes), np.int64) for codes in held]
        for grams in _grams(batches):
            n_words += len(grams[0])
            for table, slots, times, codes in zip(tables, held, sums, grams, strict=True):
                at = codes & table.low_bits
                np.add.at(times, at[slots[at] == codes], 1)
        yield _count_rows(0, np.zeros(1, np.uint64), np.array([n_words]))
        for length, (slots, times) in enumerate(zip(held, sums, strict=True), 1):
            yield _count_rows(length, slots[times > 0], times[times > 0])

    counted = texts.mapInArrow(count, _COUNTS).groupBy("length", "code").agg(F.sum("count").alias("count")).toArrow()
    words, pairs = _tables(counted)
    return words, pairs, int(counted["count"].to_numpy()[counted["length"].to_numpy() == 0].sum())
