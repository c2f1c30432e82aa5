"""Exact order statistics per group, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.prefix import bucket_count, quantile_bucket, running_totals


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """For each group and p, the ceil(p * n)-th smallest non-null value (1-based, at least 1).

    Returns ``*by, n, p<i>`` columns named ``q_<index>`` in the order of ``probs``.
    Values are first counted per distinct value, so heavy ties cost nothing.
    With ``weight_col`` each row stands for that many rows (a table already
    counted per value).
    """
    size = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*by, value_col).agg(size.alias("__n"))
    n_buckets = bucket_count(counts.count())
    bucketed = quantile_bucket(counts, by, value_col, n_buckets, bucket_col="__qbucket")
    cum = running_totals(bucketed, by, [value_col], ["__n"], "__qbucket", prefix="cum")
    totals = counts.groupBy(*by).agg(F.sum("__n").alias("__total"))
    if by:
        cum = cum.join(totals, list(by), "inner")
    else:
        total = totals.first()["__total"] or 0
        cum = cum.withColumn("__total", F.lit(total).cast("long"))
    aggs = []
    for i, p in enumerate(probs):
        k = F.greatest(F.ceil(F.lit(float(p)) * F.col("__total")), F.lit(1))
        aggs.append(F.min(F.when(F.col("cum__n") >= k, F.col(value_col))).alias(f"q_{i}"))
    return cum.groupBy(*by).agg(F.first("__total").cast("long").alias("n"), *aggs)
