"""Probabilities from scores by isotonic regression.

The fit is the function of the score that never decreases and is closest to the
labels in squares.  It is found by pooling neighbours: as long as a lower score has a
greater share of positives than the next one, both become one block with their
common share.  Neighbours that are pooled within a range of scores stay so in
the whole fit, so ranges are pooled by separate tasks first, and then their blocks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators.evaluation import NEG, POS, score_counts
from creditlens.operators.prefix import bucket_count, quantile_bucket

# Functions for tasks travel with the code that calls them; executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distinct scores that one task pools in the first step.
SCORES_PER_RANGE = 200_000


def pool_neighbours(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge blocks (low, high, pos, total) until their shares of positives grow with the score."""
    pooled: list[list] = []
    for block in blocks.sort_values("low")[["low", "high", "pos", "total"]].itertuples(index=False):
        low, high, pos, total = block
        while pooled and pooled[-1][2] * total >= pos * pooled[-1][3]:
            low, _, lower_pos, lower_total = pooled.pop()
            pos, total = pos + lower_pos, total + lower_total
        pooled.append([low, high, pos, total])
    return pd.DataFrame(pooled, columns=["low", "high", "pos", "total"])


def isotonic_blocks(rows: DataFrame, group: str, label: str, score: str, scores_per_range: int = SCORES_PER_RANGE) -> DataFrame:
    """The fitted blocks of each group: group, low, high, pos and total, with a share of pos / total."""
    counts = score_counts(rows, label, score, [group])
    ranged = quantile_bucket(counts, [group], score, bucket_count(counts.count(), scores_per_range), "range")
    schema = f"{group} string, low double, high double, pos long, total long"

    def pool(blocks: pd.DataFrame) -> pd.DataFrame:
        pooled = pool_neighbours(blocks)
        pooled.insert(0, group, blocks[group].iloc[0])
        return pooled

    single = ranged.select(
        group, "range", F.col(score).alias("low"), F.col(score).alias("high"),
        F.col(POS).alias("pos"), (F.col(POS) + F.col(NEG)).alias("total"),
    )
    return single.groupBy(group, "range").applyInPandas(pool, schema).groupBy(group).applyInPandas(pool, schema)


def interpolate(fit: tuple[np.ndarray, np.ndarray], scores: np.ndarray) -> np.ndarray:
    """Fitted values at ``scores``: straight lines between known ones, level beyond the ends."""
    known, values = fit
    after = np.clip(np.searchsorted(known, scores), 0, len(known) - 1)
    # Rounding must not lift a value above that of the next known score.
    return np.minimum(np.interp(scores, known, values), values[after])


def calibrate(rows: DataFrame, blocks: DataFrame, group: str, score: str, out: str) -> DataFrame:
    """Add ``out``, the fitted probability of each row's score; null for groups without a fit.

    Blocks have different shares of whole counts, so n labelled rows make at most
    about 2 * n ** (2 / 3) of them: two million for a billion rows.  They are sent to all tasks.
    """
    fits: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for name, part in blocks.toPandas().sort_values([group, "low"]).groupby(group):
        ends = part[["low", "high"]].to_numpy().ravel()
        values = np.repeat((part["pos"] / part["total"]).to_numpy(), 2)
        first = np.append(True, ends[1:] != ends[:-1])
        fits[name] = ends[first], values[first]
    known = rows.sparkSession.sparkContext.broadcast(fits)

    def add(frames):
        for frame in frames:
            result = pd.Series(np.nan, frame.index)
            for name, scores in frame.groupby(group)[score]:
                if name in known.value:
                    result[scores.index] = interpolate(known.value[name], scores.to_numpy())
            yield frame.assign(**{out: result.astype("Float64")})

    return rows.mapInPandas(add, T.StructType([*rows.schema.fields, T.StructField(out, T.DoubleType())]))
