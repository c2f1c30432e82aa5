"""How well single columns separate the two labels: information value over rank bins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.prefix import bucket_count, quantile_bucket, running_totals


def _counts(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Rows per column and value, by label: column_name, value, n_0, n_1."""
    long = df.select(F.col(label).alias("__label"), *columns).unpivot(["__label"], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(
        F.count_if(F.col("__label") == 0).alias("n_0"), F.count_if(F.col("__label") == 1).alias("n_1")
    )


def _rank_bins(counts: DataFrame, bins: int) -> DataFrame:
    """Numeric values put into bins by the share of the column's rows that have a smaller value."""
    known = counts.where(F.col("value").isNotNull()).withColumn("n", F.col("n_0") + F.col("n_1"))
    ranged = quantile_bucket(known, ["column_name"], "value", bucket_count(known.count()), "__range")
    below = running_totals(ranged, ["column_name"], ["value"], ["n"], "__range")
    sizes = known.groupBy("column_name").agg(F.sum("n").alias("size"))
    number = F.expr(f"{bins} * (cum_n - n) div size").cast("string")
    return below.join(F.broadcast(sizes), "column_name").select("column_name", number.alias("value"), "n_0", "n_1")


def information_values(
    df: DataFrame, label: str, numeric: Sequence[str], text: Sequence[str] = (),
    sentinels: Mapping[str, float] | None = None, bins: int = 10,
) -> DataFrame:
    """Rank columns by how differently the labels 0 and 1 are spread over their bins.

    A text column has one bin per value.  A number's bin follows from the exact share
    of rows with a smaller value, so only the order of values matters.  Nulls, NaN and a
    column's sentinel are missing values, which share a bin.  With g and d the shares of
    each label's rows in a bin, half a row added to both, the value is the sum of
    (g - d) * ln(g / d).

    All columns are counted in one scan per kind; from then on rows are distinct
    values.  Returns column_name, n_missing, n_bins, information_value and rank.
    """
    clean = []
    for name in numeric:
        value = F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
        if sentinels and name in sentinels:
            value = F.when(value != sentinels[name], value)
        clean.append(value.alias(name))
    parts = []
    if numeric:
        counts = _counts(df.select(label, *clean), label, numeric)
        missing = counts.where(F.col("value").isNull()).withColumn("value", F.lit(None).cast("string"))
        parts.append(_rank_bins(counts, bins).unionByName(missing))
    if text:
        parts.append(_counts(df, label, text))
    filled = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    filled = filled.groupBy("column_name", "value").agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"))
    whole = Window.partitionBy("column_name")
    good = (F.col("n_0") + 0.5) / F.nullif(F.sum("n_0").over(whole), F.lit(0))
    bad = (F.col("n_1") + 0.5) / F.nullif(F.sum("n_1").over(whole), F.lit(0))
    values = filled.select("*", good.alias("g"), bad.alias("d")).groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n_0") + F.col("n_1"))), F.lit(0)).alias("n_missing"),
        F.count("*").alias("n_bins"),
        F.sum((F.col("g") - F.col("d")) * F.log(F.col("g") / F.col("d"))).alias("information_value"),
    )
    # One row per column of the table: a window over all of them is small.
    rank = F.row_number().over(Window.orderBy(F.desc("information_value"), "column_name"))
    return values.withColumn("rank", rank)
