"""Exact running totals and ranks without a single-task window.

A window ordered over a whole group runs in one task per group; for a binary
label or a handful of model runs that is one task for most of the data.  The
helpers here split each group into ordered buckets, total every bucket (a
small table: groups x buckets), turn those totals into offsets with a window
over the small table, and then run the ordered window only inside each
(group, bucket).  Results equal those of the plain window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket aimed at when the number of buckets is chosen from the data.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096


def bucket_count(n_rows: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """Number of ordered buckets for ``n_rows`` rows."""
    return int(min(MAX_BUCKETS, max(1, math.ceil(n_rows / rows_per_bucket))))


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column | None:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def running_totals(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    bucket_col: str,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``<prefix><v>``: inclusive running sum of each value column.

    Rows are ordered by ``order_cols`` within ``partition_cols``.  ``bucket_col``
    must be an integer that never decreases along that order (rows tied on the
    order share a bucket); the ordered window then only spans one bucket.
    Ties on ``order_cols`` must not occur, or the running sum between them is
    arbitrary, exactly as with a plain ``rowsBetween`` window.
    """
    parts = list(partition_cols)
    totals = df.groupBy(*parts, bucket_col).agg(
        *[F.sum(v).alias(f"__bucket_{v}") for v in value_cols]
    )
    before = (
        Window.partitionBy(*parts)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *parts,
        bucket_col,
        *[
            F.coalesce(F.sum(f"__bucket_{v}").over(before), F.lit(0)).alias(f"__offset_{v}")
            for v in value_cols
        ],
    )
    o = offsets.alias("__o")
    d = df.alias("__d")
    joined = d.join(o, _join_keys(d, o, [*parts, bucket_col]), "inner").select(
        "__d.*", *[F.col(f"__o.__offset_{v}") for v in value_cols]
    )
    inside = (
        Window.partitionBy(*parts, bucket_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *df.columns,
        *[(F.sum(v).over(inside) + F.col(f"__offset_{v}")).alias(f"{prefix}{v}") for v in value_cols],
    )


def boundary_runs(bounds: Column, n_bounds: int) -> Column:
    """An ascending array cut into about as many runs as each run has entries.

    Null without entries.
    """
    length = F.lit(math.isqrt(max(1, n_bounds)))
    starts = F.when(F.size(bounds) > 0, F.sequence(F.lit(1), F.size(bounds), length))
    return F.transform(starts, lambda start: F.slice(bounds, start, length))


def boundaries_below(runs: Column, first_of_runs: Column, value: Column) -> Column:
    """How many entries of :func:`boundary_runs` are less than ``value``.

    Only the first entry of each run and the entries of one run are compared.
    """
    run = F.size(F.filter(first_of_runs, lambda x: x < value))
    inside = F.size(F.filter(F.element_at(runs, run), lambda x: x < value))
    return F.when(run > 0, (run - 1) * F.size(runs[0]) + inside).otherwise(run)


def quantile_bucket(
    df: DataFrame,
    partition_cols: Sequence[str],
    value_col: str,
    n_buckets: int,
    bucket_col: str = "__bucket",
    accuracy: int = 10_000,
) -> DataFrame:
    """Add ``bucket_col``: the approximate ``n_buckets``-quantile of ``value_col``.

    The bucket is the number of quantile boundaries below the value, so it never
    decreases as the value grows and equal values share a bucket.
    """
    parts = list(partition_cols)
    if n_buckets <= 1:
        return df.withColumn(bucket_col, F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    quantiles = F.percentile_approx(F.col(value_col), probs, accuracy).alias("__bounds")
    if not parts:
        # One list of n_buckets - 1 boundaries: bounded metadata, kept as a literal.
        row = df.agg(quantiles).first()
        values = [v for v in (row["__bounds"] or []) if v is not None]
        if not values:
            return df.withColumn(bucket_col, F.lit(0))
        length = math.isqrt(len(values))
        runs = [[float(v) for v in values[i : i + length]] for i in range(0, len(values), length)]
        bucket = boundaries_below(F.lit(runs), F.lit([run[0] for run in runs]), F.col(value_col))
        return df.withColumn(bucket_col, bucket)
    bounds = (
        df.groupBy(*parts)
        .agg(quantiles)
        .select(*parts, boundary_runs(F.col("__bounds"), n_buckets - 1).alias("__runs"))
        .withColumn("__firsts", F.transform("__runs", lambda run: run[0]))
    )
    b = bounds.alias("__b")
    d = df.alias("__d")
    bucket = boundaries_below(F.col("__b.__runs"), F.col("__b.__firsts"), F.col(f"__d.{value_col}"))
    joined = d.join(b, _join_keys(d, b, parts), "inner")
    return joined.select("__d.*", bucket.alias(bucket_col))


def hash_order(hash_col: Column) -> Column:
    """The top 63 bits of a hash, never negative: the order in which rows are ranked."""
    return F.shiftrightunsigned(hash_col, 1)


def hash_bucket(order: Column, n_buckets: int) -> Column:
    """Ordered bucket of a value of :func:`hash_order`: its top bits."""
    bits = max(0, math.ceil(math.log2(max(1, n_buckets))))
    return F.shiftrightunsigned(order, 63 - bits).cast("int") if bits else F.lit(0)


def exact_rank(
    df: DataFrame,
    partition_cols: Sequence[str],
    hash_col: str,
    tie_cols: Sequence[str],
    n_buckets: int,
    rank_col: str = "rank",
) -> DataFrame:
    """1-based rank of each row within ``partition_cols`` by (hash bucket, hash, ties).

    ``hash_col`` is a 64-bit hash of the row key; its top bits give buckets of
    equal expected size, so no group is ranked in a single task.  The rank is the
    same for any number of buckets.
    """
    ordered = df.withColumn("__order", hash_order(F.col(hash_col)))
    bucketed = ordered.withColumn("__bucket", hash_bucket(F.col("__order"), n_buckets)).withColumn("__one", F.lit(1))
    ranked = running_totals(
        bucketed,
        partition_cols,
        ["__bucket", "__order", *tie_cols],
        ["__one"],
        "__bucket",
        prefix="__cum",
    )
    return ranked.withColumn(rank_col, F.col("__cum__one").cast("long")).drop(
        "__bucket", "__order", "__one", "__cum__one"
    )
