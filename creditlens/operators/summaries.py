"""Per-key summaries of a one-to-many child table.

All summaries group by the key with partial aggregation, so a key holding a
large share of the child rows is collapsed map-side before the shuffle.  The
feature job fuses every summary into **one** ``groupBy().agg()``; the single
functions below are the same expressions used alone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.arithmetic import ratio_or_zero
from creditlens.operators.profiling import _stack

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Largest vocabulary turned into wide share columns; beyond it the job stops
# with an error rather than building an unbounded schema.
MAX_VOCABULARY = 10_000


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in ex]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in ex]


def keyed(child: DataFrame, key: str) -> DataFrame:
    """Child rows with a key: rows with a null key belong to no group."""
    return child.where(F.col(key).isNotNull())


def mean_exprs(cols: Sequence[str], prefix: str) -> list[Column]:
    """Mean of the raw (not zero-filled) values, null when all are null."""
    return [F.avg(F.col(c)).alias(f"{prefix}{c}") for c in cols]


def sum_or_zero(col: str) -> Column:
    """Sum with missing amounts read as 0, so an all-null group sums to 0."""
    return F.sum(F.coalesce(F.col(col).cast("double"), F.lit(0.0)))


def numeric_means(child: DataFrame, key: str, exclude: Sequence[str], prefix: str) -> DataFrame:
    cols = numeric_columns(child, [key, *exclude])
    return keyed(child, key).groupBy(key).agg(*mean_exprs(cols, prefix))


def category_vocabulary(child: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    """One row per (column, non-null value) over the whole child table, with its row count."""
    long = child.select(_stack([(c, c) for c in cols], "column_name, category")).where(
        F.col("category").isNotNull()
    )
    counts = long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n_rows"))
    name = F.concat(F.lit(prefix), F.col("column_name"), F.lit("_"), F.col("category"))
    return counts.select("column_name", "category", name.alias("feature_name"), "n_rows")


def category_shares_long(child: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Long form: ``key, column_name, category, share`` for values present in a group.

    The denominator is every row of the group, null values included.
    """
    rows = keyed(child, key)
    long = rows.select(key, _stack([(c, c) for c in cols], "column_name, category"))
    counts = long.where(F.col("category").isNotNull()).groupBy(key, "column_name", "category").agg(
        F.count(F.lit(1)).alias("__n")
    )
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__size"))
    return counts.join(sizes, key, "inner").select(
        key, "column_name", "category", (F.col("__n") / F.col("__size")).alias("share")
    )


def safe_column_names(names: Sequence[str]) -> list[str]:
    """Column labels safe for MLlib and case-insensitive resolution.

    Characters outside ``[A-Za-z0-9_]`` become ``_``; labels that collide
    without regard to case get ``__2``, ``__3``, ... in input order.
    """
    seen: dict[str, int] = {}
    out = []
    for n in names:
        base = re.sub(r"[^A-Za-z0-9_]", "_", n)
        label = base
        k = 1
        while label.lower() in seen:
            k += 1
            label = f"{base}__{k}"
        seen[label.lower()] = 1
        out.append(label)
    return out


def collect_vocabulary(vocabulary: DataFrame) -> list[tuple[str, str, str, str]]:
    """Bring the (small) vocabulary to the driver as (column, category, feature, label)."""
    n = vocabulary.count()
    if n > MAX_VOCABULARY:
        raise ValueError(f"category vocabulary has {n} values, more than {MAX_VOCABULARY}")
    rows = vocabulary.select("column_name", "category", "feature_name").orderBy(
        "column_name", "category"
    ).collect()
    labels = safe_column_names([r["feature_name"] for r in rows])
    return [(r["column_name"], r["category"], r["feature_name"], lab) for r, lab in zip(rows, labels)]


def loan_count_exprs(id_col: str, type_col: str) -> list[Column]:
    return [
        F.count(F.col(id_col)).alias("BUREAU_LOAN_COUNT"),
        F.count_distinct(F.col(type_col)).alias("BUREAU_LOAN_TYPES"),
    ]


def total_exprs() -> list[Column]:
    return [
        sum_or_zero("AMT_CREDIT_SUM").alias("TOTAL_CREDIT_SUM"),
        sum_or_zero("AMT_CREDIT_SUM_DEBT").alias("TOTAL_CREDIT_SUM_DEBT"),
        sum_or_zero("AMT_CREDIT_SUM_OVERDUE").alias("TOTAL_CUSTOMER_OVERDUE"),
    ]


def debt_credit_ratio(total_debt: Column, total_credit: Column) -> Column:
    """Debt over credit as float32: 0/0 is 0, x/0 is infinite."""
    return ratio_or_zero(total_debt, total_credit).cast("float")


def overdue_debt_ratio(total_overdue: Column, total_debt: Column) -> Column:
    """Overdue over debt as float32: 0/0 is 0, x/0 is infinite."""
    return ratio_or_zero(total_overdue, total_debt).cast("float")
