"""Population stability of many columns across the groups of a table.

Two ways to the bins, one way from the bins to the index:

- exact (:func:`population_stability`): the columns are unpivoted into
  (column, group, value) rows and counted per distinct value; bin edges are
  exact percentiles of the base group, found from those counts with bucketed
  running totals (no column is sorted in one task).  The shuffle is bounded by
  the distinct values per column.
- approximate (:func:`approx_population_stability`): edges from
  ``percentile_approx``, values binned a column at a time, and only (column, group,
  bin) counts shuffled, so the cost stays one scan and a tiny shuffle however
  many distinct values there are.

Text columns (:func:`category_population_stability`) take one bin per
category value, so their shuffle is bounded by the categories per column.

Everything after the bins is a table of columns x groups x bins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.quantiles import exact_percentiles

# Above this many columns the edge table (one row per column) is joined, not broadcast.
MAX_BROADCAST_COLUMNS = 100_000

# Usual reading of a stability index: below 0.1 stable, below 0.25 moderate shift.
STABLE_BELOW = 0.1
MODERATE_BELOW = 0.25

MISSING_BIN = -1


def drift_level(psi: F.Column) -> F.Column:
    """'stable', 'moderate' or 'major' for a population stability index."""
    return (
        F.when(psi < STABLE_BELOW, F.lit("stable"))
        .when(psi < MODERATE_BELOW, F.lit("moderate"))
        .otherwise(F.lit("major"))
    )


def value_counts(df: DataFrame, columns: Sequence[str], group_col: str) -> DataFrame:
    """Rows per (column, group, value): the columns unpivoted and counted per distinct value.

    Values are cast to double; NaN becomes null, so null stands for missing.
    """
    cols = list(columns)
    if not cols:
        raise ValueError("no columns to compare")
    values = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols]
    long = df.select(F.col(group_col).alias("group"), *values).unpivot(["group"], cols, "column", "value")
    return long.groupBy("column", "group", "value").agg(F.count(F.lit(1)).alias("n"))


def stability_from_counts(counted: DataFrame, base: str, n_bins: int = 10, n_columns: int | None = None) -> DataFrame:
    """Stability index per (column, group) from :func:`value_counts` output, with
    exact edges.

    ``n_columns`` bounds the number of columns; when it is known and small the
    per-column edge table is broadcast.
    """
    if n_bins < 2:
        raise ValueError("n_bins must be at least 2")
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = exact_percentiles(counted.where(F.col("group") == base), "value", probs, ["column"], weight_col="n")
    edges = edges.drop("n")
    if n_columns is not None and n_columns <= MAX_BROADCAST_COLUMNS:
        edges = F.broadcast(edges)
    value = F.col("value")
    above = [F.coalesce((value > F.col(f"q_{i}")).cast("int"), F.lit(0)) for i in range(len(probs))]
    bin_expr = F.when(value.isNull(), F.lit(MISSING_BIN)).otherwise(reduce(lambda a, b: a + b, above))
    binned = (
        counted.join(edges, "column", "left")
        .groupBy("column", "group", bin_expr.alias("bin"))
        .agg(F.sum("n").alias("n"))
    )
    return stability_from_bins(binned, base)


def stability_from_bins(binned: DataFrame, base: str) -> DataFrame:
    """Stability index per (column, group) from rows per (column, group, bin).

    A bin that only one of group and base fills counts with half a row on the other
    side, so a feed whose values are all new stands out.  ``n_unmatched`` counts the
    group's rows in bins the base never fills (for text columns: categories the base
    never shows), ``n_bins_compared`` the bins that both fill.

    The input is a table of columns x groups x bins and is read once: each bin
    gathers its groups' counts, and every group of the column looks its own up.
    """
    n_rows = F.sum("n").over(Window.partitionBy("column", "group"))
    groups = F.collect_set(F.struct("group", "n_rows")).over(Window.partitionBy("column"))
    bins = (
        binned.where(F.col("group").isNotNull()).withColumn("n_rows", n_rows).withColumn("groups", groups).groupBy("column", "bin")
        .agg(F.first("groups").alias("groups"), F.map_from_entries(F.collect_list(F.struct("group", "n"))).alias("counts"))
    )
    base_rows = F.filter("groups", lambda g: g["group"] == base)[0]["n_rows"]
    each = bins.select(
        "column", base_rows.alias("n_base"), F.coalesce(F.col("counts")[base], F.lit(0)).alias("e"), "counts",
        F.explode("groups").alias("own"),
    ).where(F.col("own.group") != base).select(
        "column", "own.group", "own.n_rows", "n_base", "e", F.coalesce(F.col("counts")[F.col("own.group")], F.lit(0)).alias("a")
    )
    a, e = F.col("a"), F.col("e")

    def share(rows, total):
        return F.greatest(rows, F.lit(0.5)) / F.col(total)

    change = (share(a, "n_rows") - share(e, "n_base")) * F.log(share(a, "n_rows") / share(e, "n_base"))
    result = each.groupBy("column", "group").agg(
        F.coalesce(F.max("n_base"), F.lit(0)).cast("long").alias("n_base"),
        F.max("n_rows").cast("long").alias("n_rows"),
        F.count_if((a > 0) & (e > 0)).cast("int").alias("n_bins_compared"),
        F.coalesce(F.sum(F.when(e == 0, a)), F.lit(0)).cast("long").alias("n_unmatched"),
        F.coalesce(F.sum(F.when(a + e > 0, change)), F.lit(0.0)).alias("psi"),
    )
    return result.withColumn("drift", drift_level(F.col("psi")))


def population_stability(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    base: str,
    n_bins: int = 10,
) -> DataFrame:
    """Stability index of each column in every group against the ``base`` group.

    Edges are the exact 1/n_bins, ..., (n_bins-1)/n_bins percentiles of the
    column over the base group's non-missing values (the ceil(p * n)-th
    smallest); a value's bin is the number of edges below it, and missing
    values (null or NaN) form a bin of their own.  With a and e the group's and
    the base's share of rows in a bin, the index is the sum of
    (a - e) * ln(a / e) over the bins that either side fills.

    Returns ``column, <group_col>, n_base, n_rows, n_bins_compared,
    n_unmatched, psi, drift`` for every column and every group other than the base.  The counts
    are read several times; callers with an expensive input should write
    :func:`value_counts` to a table and call :func:`stability_from_counts`.
    """
    counted = value_counts(df, columns, group_col)
    result = stability_from_counts(counted, base, n_bins, n_columns=len(list(columns)))
    return result.withColumnRenamed("group", group_col)


def approx_population_stability(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    base: str,
    n_bins: int = 10,
    accuracy: int = 10_000,
) -> DataFrame:
    """:func:`population_stability` with approximate edges, for very large tables.

    The edges are ``percentile_approx`` of the base group (rank error at most
    1/accuracy of its rows): one aggregate whose state per task is a small
    summary per column.  Tasks then bin whole columns at a time and send only
    their (column, group, bin) counts, whatever the number of rows and distinct values.
    """
    cols = list(columns)
    if not cols:
        raise ValueError("no columns to compare")
    if n_bins < 2:
        raise ValueError("n_bins must be at least 2")
    probs = [i / n_bins for i in range(1, n_bins)]
    names = [f"__v{i}" for i in range(len(cols))]
    values = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(n) for c, n in zip(cols, names)]
    clean = df.select(F.col(group_col).cast("string").alias("group"), *values)
    # n_bins - 1 numbers per column: a table whose size is fixed by the column list.
    found = clean.where(F.col("group") == base).agg(*[F.percentile_approx(n, probs, accuracy).alias(n) for n in names]).first()
    edges = [np.array(found[n] or []) for n in names]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch["group"].dictionary_encode()
            group = coded.indices.fill_null(len(coded.dictionary)).to_numpy(zero_copy_only=False)
            rows = []
            for column, name, own in zip(cols, names, edges):
                value = batch[name].to_numpy(zero_copy_only=False)
                # Bin 0 is for missing values, the others have one more than the edges below them.
                place = np.where(np.isnan(value), 0, 1 + np.searchsorted(own, value))
                counts = np.bincount(group * (n_bins + 1) + place)
                rows += [(column, *divmod(int(i), n_bins + 1), int(counts[i])) for i in np.flatnonzero(counts)]
            labels = [*coded.dictionary.to_pylist(), None]
            yield pa.RecordBatch.from_pylist(
                [{"column": c, "group": labels[g], "bin": b - 1, "n": n} for c, g, b, n in rows],
                pa.schema([("column", pa.string()), ("group", pa.string()), ("bin", pa.int32()), ("n", pa.int64())]),
            )

    counted = clean.mapInArrow(count, "column string, group string, bin int, n long")
    binned = counted.groupBy("column", "group", "bin").agg(F.sum("n").alias("n"))
    return stability_from_bins(binned, base).withColumnRenamed("group", group_col)


def category_population_stability(df: DataFrame, columns: Sequence[str], group_col: str, base: str) -> DataFrame:
    """:func:`population_stability` for text columns: each category value is a bin
    and missing (null) values are a bin of their own.

    Only (column, group, category) counts are shuffled, combined map-side, so
    the shuffle is bounded by the categories per column and the groups.
    ``n_bins_compared`` counts the categories seen on both sides.
    """
    cols = list(columns)
    if not cols:
        raise ValueError("no columns to compare")
    text = [F.col(c).cast("string").alias(c) for c in cols]
    long = df.select(F.col(group_col).alias("group"), *text).unpivot(["group"], cols, "column", "bin")
    binned = long.groupBy("column", "group", "bin").agg(F.count(F.lit(1)).alias("n"))
    return stability_from_bins(binned, base).withColumnRenamed("group", group_col)
