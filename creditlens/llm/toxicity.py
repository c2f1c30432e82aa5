"""Toxicity classifier: logistic regression over hashed n-grams, learned by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.shared_tables import keep
from creditlens.llm.words import PUNCTUATION, buffers, distinct, gram_codes, slices, word_codes
from creditlens.sources.tables import load_table

FEATURES = 1 << 20
# Words, pairs of neighbours, and pairs with one word skipped.
PATTERNS = ((0,), (0, 1), (0, 2))
# Words also count by their first bytes, which other endings share.
STEM_BYTES = 6
# About so many labelled documents, chosen by hash, are learned from.
TRAINING_DOCUMENTS = 20_000
PASSES = 5
THRESHOLD = 0.3
# Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 0.1


def text_features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Numbers of the features that each text has, each once."""
    for _, encoded in buffers(texts):
        codes, bounds = word_codes(encoded, PUNCTUATION)
        stems, _ = word_codes(encoded, PUNCTUATION, STEM_BYTES)
        for i in range(len(encoded)):
            own = slice(bounds[i], bounds[i + 1])
            grams = np.concatenate([stems[own], *(gram_codes(codes[own], pattern) for pattern in PATTERNS)])
            yield distinct((grams & np.uint64(FEATURES - 1)).astype(np.int32))


class Ftrl:
    """FTRL-proximal: every feature has its own learning rate, L1 keeps most weights at 0."""

    def __init__(self) -> None:
        self.z = np.zeros(FEATURES + 1)
        self.n = np.zeros(FEATURES + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * L1 - z
        return np.where(np.abs(z) <= L1, 0.0, shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, features: np.ndarray, label: float) -> None:
        at = np.append(features, FEATURES)
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        rate = (np.sqrt(self.n[at] + error * error) - np.sqrt(self.n[at])) / ALPHA
        self.z[at] += error - rate * weights
        self.n[at] += error * error


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # All features lie in one array, whose memory goes back to the system after the fit.
    parts, sizes, labels = [np.empty(0, np.int32)], [0], []
    for batch in slices(batches):
        found = list(text_features(batch["text"].to_pylist()))
        parts.append(np.concatenate(found))
        sizes += map(len, found)
        labels += batch["toxic"].to_pylist()
    features, bounds = np.concatenate(parts), np.cumsum(sizes)
    del parts
    model = Ftrl()
    order = np.random.default_rng(5)
    for _ in range(PASSES):
        for i in order.permutation(len(labels)):
            model.learn(features[bounds[i] : bounds[i + 1]], labels[i])
    weights = model.weights(slice(None))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["feature", "weight"])


def fit_weights(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights learned from (doc_id, text, toxic); the last one is the bias.

    If there are more than `training_documents` rows, about that many are taken
    by a hash of doc_id. They are learned from in one task, which their number
    bounds. Rows without a label are left out. Without any row all weights are 0.
    """
    labelled = labelled.where("toxic IS NOT NULL")
    share = training_documents / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    examples = labelled.select("doc_id", "text", F.col("toxic").cast("double").alias("toxic"))
    in_order = examples.repartition(1).sortWithinPartitions("doc_id", "text")
    learned = in_order.mapInArrow(_fit, "feature long, weight double").toPandas()
    weights = np.zeros(FEATURES + 1)
    weights[learned["feature"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def with_toxicity(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score, from 0 to 1, of every row of `documents` (doc_id, text)."""
    used = np.flatnonzero(weights)
    values = weights[used]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FEATURES + 1)
        table[used] = values
        for batch in slices(batches):
            totals = [table[found].sum() + table[-1] for found in text_features(batch["text"].to_pylist())]
            scores = 1 / (1 + np.exp(-np.clip(np.array(totals, np.float64), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the toxicity of every text with a model learned from some labels.

    `documents` has doc_id and text, `labels` doc_id and toxic (0 or 1). Returns
    doc_id, held_out, score and predicted (1 from a score of 0.3), one row per
    input row. Only the text counts for the score. A null or empty text gets the
    score of a text without features. Rows that repeat a doc_id are scored each
    by its text, and learned from each. Other columns are not read. An empty
    table gives an empty result; without labels every score is 0.5.
    """
    learnable = labels.where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    weights = fit_weights(documents.select("doc_id", "text").join(learnable, "doc_id"))
    scored = with_toxicity(documents, weights)
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `documents` whose text is not predicted to be toxic."""
    scored = keep(score_toxicity(documents, labels), "toxicity")
    rejected = scored.where("predicted = 1").select(F.col("doc_id").alias("__toxic_id"))
    return documents.join(rejected.distinct(), documents["doc_id"].eqNullSafe(F.col("__toxic_id")), "left_anti")
