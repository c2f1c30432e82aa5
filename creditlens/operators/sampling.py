"""Reproducible exact splits and class weights.

Rows are ordered by a seeded 64-bit hash of their key (ties by key), so the
assignment depends only on the seed and the keys, never on partitioning or
row order.  Quotas are exact: a label's share of a cut is rounded down and
the rows left over go to the labels with the largest remainders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.prefix import bucket_count, exact_rank


def ceil_fraction(n: int, numerator: int, denominator: int) -> int:
    """ceil(n * numerator / denominator) in exact integer arithmetic."""
    return -((-n * numerator) // denominator)


def largest_remainder_quotas(counts: Mapping[int, int], size: int) -> dict[int, int]:
    """Split ``size`` over labels in proportion to ``counts``.

    Each label gets floor(count / total * size); the remaining units go one each
    to the largest remainders, ties to the smaller label.
    """
    total = sum(counts.values())
    if total == 0:
        return {k: 0 for k in counts}
    base = {k: (n * size) // total for k, n in counts.items()}
    rem = {k: (n * size) % total for k, n in counts.items()}
    left = size - sum(base.values())
    for k in sorted(counts, key=lambda k: (-rem[k], k))[:left]:
        base[k] += 1
    return base


def seeded_hash(key: str, seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(key))


def label_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label value (a few rows of metadata)."""
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(
    df: DataFrame, key: str, label: str, seed: int = 42, held_fraction=(3, 10), test_fraction=(1, 2)
) -> DataFrame:
    """Add ``split``: train / valid / test with exact stratified quotas.

    held = ceil(held_fraction * N) rows leave train, test = ceil(test_fraction *
    held) of them form the test set and the rest the validation set; both cuts
    are stratified by ``label`` with largest-remainder quotas.
    """
    counts = label_counts(df, label)
    n = sum(counts.values())
    held = ceil_fraction(n, *held_fraction)
    held_q = largest_remainder_quotas(counts, held)
    test_q = largest_remainder_quotas(held_q, ceil_fraction(held, *test_fraction))
    ranked = exact_rank(
        df.withColumn("__h", seeded_hash(key, seed, "stratified")), [label], "__h", [key], bucket_count(n), "__rank"
    )
    lab = F.col(label)
    held_limit = F.lit(None).cast("long")
    test_limit = F.lit(None).cast("long")
    for k in counts:
        held_limit = F.when(lab == F.lit(k), F.lit(held_q[k])).otherwise(held_limit)
        test_limit = F.when(lab == F.lit(k), F.lit(test_q[k])).otherwise(test_limit)
    r = F.col("__rank")
    split = F.when(r <= test_limit, F.lit("test")).when(r <= held_limit, F.lit("valid")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("__h", "__rank")


def holdout_split(df: DataFrame, key: str, seed: int = 42, fraction=(15, 100), column: str = "inner_split") -> DataFrame:
    """Add ``column``: 'holdout' for ceil(fraction * N) rows chosen without regard to label, else 'fit'."""
    n = df.count()
    size = ceil_fraction(n, *fraction)
    ranked = exact_rank(df.withColumn("__h", seeded_hash(key, seed, "holdout")), [], "__h", [key], bucket_count(n), "__rank")
    return ranked.withColumn(
        column, F.when(F.col("__rank") <= size, F.lit("holdout")).otherwise(F.lit("fit"))
    ).drop("__h", "__rank")


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per label: n and weight = N / (k * n), so every label carries the same total weight."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    stats = counts.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("k")).first()
    return counts.select(
        label, F.col("n").cast("long"),
        (F.lit(float(stats["N"] or 0)) / (F.lit(float(stats["k"] or 1)) * F.col("n"))).alias("weight"),
    )


def weight_column(label: Column, weights: Mapping[int, float], default: float | None = None) -> Column:
    """Weight per row from a small label -> weight mapping."""
    out = F.lit(default).cast("double") if default is not None else F.lit(None).cast("double")
    for k, w in weights.items():
        out = F.when(label == F.lit(k), F.lit(float(w))).otherwise(out)
    return out


def fixed_weights(label: Column, repaid: float = 1.0, defaulted: float = 11.0) -> Column:
    """1 for label 0 and 11 otherwise: the fixed cost ratio of a missed default."""
    return F.when(label == 0, F.lit(float(repaid))).otherwise(F.lit(float(defaulted)))
