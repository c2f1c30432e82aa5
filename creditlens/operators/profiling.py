"""Profiling operators: missing values, duplicates, shares, segments, histograms.

Each profile is one scan with partial (map-side) aggregation; wide profiles
compute every column's figure inside a single ``agg`` and unpivot the one
resulting row with ``stack``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.text import fold_text


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stack(pairs: Sequence[tuple[str, str]], names: str) -> Column:
    body = ", ".join(f"{_sql_string(label)}, `{col}`" for label, col in pairs)
    return F.expr(f"stack({len(pairs)}, {body}) as ({names})")


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: ``column_name, n_missing, pct_missing`` (percent of all rows)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(cols)
    ]
    one = df.agg(*aggs)
    long = one.select("__rows", _stack([(c, f"__m{i}") for i, c in enumerate(cols)], "column_name, n_missing"))
    return long.select(
        "column_name",
        F.col("n_missing").cast("long"),
        F.when(F.col("__rows") > 0, F.lit(100.0) * F.col("n_missing") / F.col("__rows")).alias("pct_missing"),
    )


def top_missing(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` columns with most missing values, ties by name; ``rank`` 1..k."""
    prof = missing_profile(df)
    # One row per column of the table: a small, bounded frame.
    w = Window.orderBy(F.desc("n_missing"), F.asc("column_name"))
    ranked = prof.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "column_name", "n_missing", "pct_missing")


def duplicate_groups(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """Groups of rows equal on every column but ``ignore``, with their sizes (>= 2).

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    cols = [c for c in df.columns if c not in set(ignore)]
    return df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("n_alike")).where(
        F.col("n_alike") > 1
    )


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Every row whose copy group (all columns but ``key``) has two or more rows.

    The group sizes come from a partially aggregated ``groupBy``, then attach to
    the rows by a null-safe equi-join; a huge copy group never has to sit in one
    window partition.
    """
    cols = [c for c in df.columns if c != key]
    groups = duplicate_groups(df, [key]).alias("g")
    rows = df.alias("r")
    cond = None
    for c in cols:
        e = F.col(f"r.`{c}`").eqNullSafe(F.col(f"g.`{c}`"))
        cond = e if cond is None else cond & e
    return rows.join(groups, cond, "inner").select(F.col(f"r.`{key}`").alias(key), F.col("g.n_alike"))


def duplicate_count(df: DataFrame, key: str) -> DataFrame:
    """Rows that belong to a copy group of two or more (a pair counts 2); 0 if none."""
    return duplicate_groups(df, [key]).agg(
        F.coalesce(F.sum("n_alike"), F.lit(0)).cast("long").alias("n_duplicate_rows")
    )


def value_counts(df: DataFrame, col: str, base: str = "non_null") -> DataFrame:
    """Rows per non-null value with percent of all rows (``base='all'``) or of non-null rows."""
    c = F.col(col)
    totals = df.agg(F.count(F.lit(1)).alias("__all"), F.count(c).alias("__nonnull"))
    counts = df.where(c.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    t = totals.first()
    denom = t["__all"] if base == "all" else t["__nonnull"]
    return counts.select(col, "n", (F.lit(100.0) * F.col("n") / F.lit(denom)).alias("pct"))


def segment_target_rates(df: DataFrame, segments: Mapping[str, Column], label: str) -> DataFrame:
    """Size and label mix of named row segments in one scan.

    Returns ``segment, <label>, segment_rows, n, share, pct`` for every label
    value present in a segment; a null predicate never admits a row.
    """
    names = list(segments)
    per_label = df.groupBy(label).agg(
        *[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"__s{i}") for i, pred in enumerate(segments.values())]
    )
    long = per_label.select(F.col(label), _stack([(n, f"__s{i}") for i, n in enumerate(names)], "segment, n"))
    long = long.where(F.col("n") > 0)
    # At most (segments x labels) rows: the window runs over a tiny table.
    seg_rows = F.sum("n").over(Window.partitionBy("segment"))
    return long.select(
        "segment", label, seg_rows.cast("long").alias("segment_rows"), F.col("n").cast("long")
    ).select(
        "segment", label, "segment_rows", "n",
        (F.col("n") / F.col("segment_rows")).alias("share"),
        (F.lit(100.0) * F.col("n") / F.col("segment_rows")).alias("pct"),
    )


def category_target_breakdown(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Label-0 and label-1 rows per value of each column, as percent of the column's non-null rows."""
    long = df.select(F.col(label), _stack([(c, c) for c in cols], "column_name, category")).where(
        F.col("category").isNotNull()
    )
    counts = long.groupBy("column_name", "category").agg(
        F.count_if(F.col(label) == 0).alias("n_repaid"),
        F.count_if(F.col(label) == 1).alias("n_defaulted"),
        F.count(F.lit(1)).alias("__rows"),
    )
    base = F.sum("__rows").over(Window.partitionBy("column_name"))
    return counts.select(
        "column_name", "category", "n_repaid", "n_defaulted", base.alias("__base")
    ).select(
        "column_name", "category", "n_repaid", "n_defaulted",
        (F.lit(100.0) * F.col("n_repaid") / F.col("__base")).alias("repaid_pct"),
        (F.lit(100.0) * F.col("n_defaulted") / F.col("__base")).alias("defaulted_pct"),
    )


def histogram(df: DataFrame, x: Column, bins: int, keep: Column | None = None) -> DataFrame:
    """Exactly ``bins`` equal-width bins on [min, max] of the finite values of ``x``.

    Bin b spans [lo + b*w, lo + (b+1)*w) with the last bin closed; empty bins are
    returned with n = 0.  A constant column gives one bin; no finite value gives
    no rows.  Returns ``bin, lower, upper, n``.
    """
    spark = df.sparkSession
    rows = df.where(keep) if keep is not None else df
    xs = rows.select(x.cast("double").alias("x"))
    v = F.col("x")
    finite = xs.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    stats = finite.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    schema = "bin int, lower double, upper double, n bigint"
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        return spark.createDataFrame([(0, lo, lo, int(stats["n"]))], schema)
    width = hi - lo
    b = F.least(F.floor((v - F.lit(lo)) * F.lit(bins) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = finite.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.col("bin"),
        (F.lit(lo) + F.col("bin") * F.lit(width) / F.lit(bins)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width) / F.lit(bins)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def category_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stored values that fold (trim Unicode white space, lower-case) to one value.

    For each table and string column, one row per folded value reached by two or
    more distinct stored values: ``table, column, folded, n_variants, n_rows,
    variants`` (variants sorted by code point).  Values are first counted per
    distinct stored value, so the collected lists only hold distinct variants.
    """
    parts = []
    for tname, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        long = df.select(_stack([(c, c) for c in text_cols], "column, value")).where(F.col("value").isNotNull())
        counted = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("__n"))
        parts.append(counted.select(F.lit(tname).alias("table"), "column", "value", "__n"))
    if not parts:
        raise ValueError("no string columns to compare")
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    folded = allv.withColumn("folded", fold_text(F.col("value")))
    grouped = folded.groupBy("table", "column", "folded").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("__n").cast("long").alias("n_rows"),
        F.sort_array(F.collect_list("value")).alias("variants"),
    )
    return grouped.where(F.col("n_variants") >= 2)


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each named rule (a null verdict breaks nothing), one scan."""
    names = list(rules)
    one = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.coalesce(r, F.lit(False))).alias(f"__r{i}") for i, r in enumerate(rules.values())],
    )
    long = one.select("__rows", _stack([(n, f"__r{i}") for i, n in enumerate(names)], "rule, n_rows"))
    return long.select(
        "rule",
        F.col("n_rows").cast("long"),
        F.when(F.col("__rows") > 0, F.lit(100.0) * F.col("n_rows") / F.col("__rows")).alias("pct"),
    )


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name, n_rows, n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )
