"""Stupid-backoff scores of documents against the rest of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.frequent_grams import FREQUENT, GramTable, frequent_grams
from creditlens.llm.words import buffers, gram_codes, slices, word_codes
from creditlens.sources.tables import load_table

BACKOFF = 0.4
# Count that a word gets if no other document has it.
UNKNOWN_WORD = 0.5
# Gains are passed on as small positive integers, which compress well: in steps of
# 1/64, above the lowest one possible.
GAIN_STEPS = 64
LOWEST_GAIN = -64
SUM_STEPS = 1024

# What a row stands for: a text's own score, a rare word, or a pair: of frequent
# words, with a rare first word, or with a rare second one. If both are rare, one
# more row of the pair names the second.
TEXT, WORD, PAIR, FIRST, SECOND, SECOND_TOO = range(6)
# 56 bits tell n-grams apart, and a byte less is shuffled.
KEY_BITS = np.uint64((1 << 64) - (1 << 8))


def _document_rows(
    codes: np.ndarray, word_totals: np.ndarray, pairs: np.ndarray, pair_totals: np.ndarray, total: int
) -> tuple[float, list[tuple]]:
    """A document's score as far as frequent n-grams settle it, and rows for all others.

    A row has kind, key, number of occurrences, gain and word. The gain is what each
    occurrence of a pair adds to the score, apart from the logarithms of counts
    that aren't known yet, if other documents have the pair.
    """
    words, place, number, own = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    known = word_totals > 0
    elsewhere = word_totals - own[number]
    context = np.where(known, np.log(np.maximum(elsewhere, 1)), 0)
    alone = np.where(known, np.log(np.maximum(elsewhere, UNKNOWN_WORD)), 0) - np.log(max(total - len(codes), 1))
    backed_off = alone[1:] + np.log(BACKOFF)

    grams, at, counts = np.unique(pairs, return_index=True, return_counts=True)
    gains = -(context[:-1] + backed_off)[at]
    rare_first, rare_second = ~known[at], ~known[at + 1]
    totals = pair_totals[at]
    settled = (totals > 0) & ~rare_first & ~rare_second
    seen = settled & (totals > counts)
    score = alone[:1].sum() + backed_off.sum() + (counts[seen] * (np.log((totals - counts)[seen]) + gains[seen])).sum()

    both, usual = rare_first & rare_second, ~(settled | rare_first | rare_second)
    rows = [(PAIR, grams[usual], counts[usual], gains[usual], None)]
    rare = ~known[place]
    if rare.any():
        rows += [
            (WORD, words[rare], own[rare], None, None),
            (FIRST, grams[rare_first], counts[rare_first], gains[rare_first], codes[at[rare_first]]),
            (SECOND_TOO, grams[both], counts[both], None, codes[at[both] + 1]),
        ]
        second = rare_second & ~rare_first
        rows.append((SECOND, grams[second], counts[second], gains[second], codes[at[second] + 1]))
    return float(score), rows


def _exploded(documents: DataFrame, words: GramTable, pairs: GramTable, total: int) -> DataFrame:
    """One row per text, and one per n-gram of a text that isn't frequent in the corpus."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_word, find_pair = words.reader(), pairs.reader()
        for batch in slices(batches):
            spread = batch["spread"].to_numpy().view(np.uint64)
            for first, texts in buffers(batch["text"].to_pylist()):
                codes, bounds = word_codes(texts)
                grams = gram_codes(codes, (0, 1))
                word_totals, pair_totals = find_word(codes), find_pair(grams)
                owners, kinds, keys, own, gains, rare = [], [], [], [], [], []
                for i in range(len(texts)):
                    start, end = bounds[i], bounds[i + 1]
                    inside = slice(start, max(start, end - 1))
                    score, rows = _document_rows(
                        codes[start:end], word_totals[start:end], grams[inside], pair_totals[inside], total
                    )
                    text = (TEXT, spread[first + i : first + i + 1], np.array([end - start]), np.array([score]), None)
                    for kind, key, count, gain, word in [text, *rows]:
                        owners.append(np.full(len(key), first + i))
                        kinds.append(np.full(len(key), kind, np.int8))
                        keys.append(key)
                        own.append(count)
                        gains.append(np.full(len(key), LOWEST_GAIN) if gain is None else gain)
                        rare.append(np.zeros(len(key), np.uint64) if word is None else word)
                kinds = np.concatenate(kinds)
                steps = np.round((np.concatenate(gains) - np.where(kinds == TEXT, 0, LOWEST_GAIN)) * GAIN_STEPS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(np.concatenate(owners))),
                        pa.array(kinds),
                        pa.array(np.concatenate(own).astype(np.int32)),
                        pa.array((np.concatenate(keys) & KEY_BITS).view(np.int64)),
                        pa.array(steps.astype(np.int64)),
                        pa.array((np.concatenate(rare) & KEY_BITS).view(np.int64)),
                    ],
                    ["doc_id", "kind", "own", "key", "gain", "word"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("doc_id").alias("spread")).mapInArrow(
        explode, f"doc_id {id_type}, kind byte, own int, key long, gain long, word long"
    )


def score_documents(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Mean log score of each text's words under a model of all other documents.

    `documents` has doc_id and text; words are runs of characters other than
    ASCII white space, A-Z lower-cased. A word scores count(pair) /
    count(word before) if another document has the pair, else 0.4 times its own
    share of all words. What a document itself adds to the counts is taken off
    first, so it doesn't vouch for itself.

    All counts are exact. Those of up to `frequent` words and as many pairs are
    worked out first and sent to every task, so n-grams that many documents have
    are never shuffled. The others are dealt out by hash; each task counts those of
    its range next to the documents that have them, and passes on one sum per
    document. The size of `frequent` changes the amount of work, not the result.

    Returns doc_id, n_words and score (at most 0, higher for more usual text;
    null without words), one row per distinct doc_id: rows that repeat a doc_id
    are scored together, and vouch for each other. Other columns are not read. An
    empty table gives an empty result.
    """
    kind, own, gain = F.col("kind"), F.col("own"), F.col("gain") / GAIN_STEPS
    counted = F.when(kind.isin(TEXT, SECOND_TOO), 0).otherwise(own)
    total = F.sum(counted).over(Window.partitionBy("key"))
    seen = F.col("elsewhere") > 0
    # Whole steps add up to the same sum in any order.
    added = F.when(kind == TEXT, gain).when(
        kind.isin(PAIR, FIRST, SECOND), own * (F.log("elsewhere") + gain + LOWEST_GAIN)
    )
    by_word = (
        _exploded(documents, *frequent_grams(documents, frequent))
        .withColumn("elsewhere", total - own)
        .where((kind == TEXT) | (kind == WORD) | seen)
        .groupBy("doc_id", F.when(kind == WORD, F.col("key")).otherwise(F.col("word")).alias("word"))
        .agg(
            F.sum(F.round(added * SUM_STEPS).cast("long")).alias("steps"),
            F.sum(F.when(kind == TEXT, own)).alias("n_words"),
            F.max(F.when(kind == WORD, F.col("elsewhere"))).alias("elsewhere"),
            F.sum(F.when(kind == FIRST, own).otherwise(0)).alias("firsts"),
            # Occurrences that don't follow a word as part of a known pair.
            F.sum(F.when(kind == WORD, own).when(kind.isin(SECOND, SECOND_TOO), -own).otherwise(0)).alias("alone"),
        )
    )
    rare = F.col("alone") * F.log(F.greatest("elsewhere", F.lit(UNKNOWN_WORD))) - F.col("firsts") * F.log(
        F.greatest("elsewhere", F.lit(1))
    )
    steps = F.coalesce("steps", F.lit(0)) + F.when(F.col("word") != 0, F.round(rare * SUM_STEPS).cast("long")).otherwise(0)
    sums = by_word.groupBy("doc_id").agg(F.sum(steps).alias("steps"), F.sum("n_words").alias("n_words"))
    mean = F.when(F.col("n_words") > 0, F.col("steps") / SUM_STEPS / F.col("n_words"))
    return sums.select("doc_id", "n_words", mean.alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual the wording of every document is in the corpus."""
    return score_documents(load_table(spark, data_dir, "documents"))
