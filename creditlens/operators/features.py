"""Applicant-level cleaning and derived features (one projection, no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import ratio

# Day count that the source uses for "not employed / unknown".
EMPLOYMENT_SENTINEL = 365243


def sentinel_flag(col: Column, value: int) -> Column:
    """True where the column holds the sentinel; never null."""
    return col.eqNullSafe(F.lit(value))


def sentinel_to_null(col: Column, value: int) -> Column:
    """The column with the sentinel read as missing."""
    return F.when(col == F.lit(value), F.lit(None)).otherwise(col)


def greater_or_false(a: Column, b: Column) -> Column:
    """``a > b``, false when either side is missing."""
    return F.coalesce(a > b, F.lit(False))


def days_to_years(days: Column) -> Column:
    """Negative day offsets to positive years, unrounded."""
    return days / F.lit(-365)


def application_features(app: DataFrame) -> DataFrame:
    """Add the sentinel flag, clean DAYS_EMPLOYED, and the income/credit features.

    DAYS_EMPLOYED_ERROR is computed from the raw value and DAYS_EMPLOYED is then
    nulled on sentinel rows, so DAYS_EMPLOYED_PERCENT is missing there.  Ratios
    follow :func:`creditlens.functions.arithmetic.ratio` (x/0 is infinite).
    """
    raw_days = F.col("DAYS_EMPLOYED")
    cleaned = app.withColumns(
        {
            "DAYS_EMPLOYED_ERROR": sentinel_flag(raw_days, EMPLOYMENT_SENTINEL),
            "DAYS_EMPLOYED": sentinel_to_null(raw_days, EMPLOYMENT_SENTINEL),
        }
    )
    return cleaned.withColumns(
        {
            "INCOME_GT_CREDIT_FLAG": greater_or_false(F.col("AMT_INCOME_TOTAL"), F.col("AMT_CREDIT")),
            "CREDIT_INCOME_PERCENT": ratio(F.col("AMT_CREDIT"), F.col("AMT_INCOME_TOTAL")),
            "ANNUITY_INCOME_PERCENT": ratio(F.col("AMT_ANNUITY"), F.col("AMT_INCOME_TOTAL")),
            "CREDIT_TERM": ratio(F.col("AMT_CREDIT"), F.col("AMT_ANNUITY")),
            "DAYS_EMPLOYED_PERCENT": ratio(F.col("DAYS_EMPLOYED"), F.col("DAYS_BIRTH")),
        }
    )


APPLICATION_FEATURE_COLUMNS = [
    "DAYS_EMPLOYED_ERROR",
    "DAYS_EMPLOYED",
    "INCOME_GT_CREDIT_FLAG",
    "CREDIT_INCOME_PERCENT",
    "ANNUITY_INCOME_PERCENT",
    "CREDIT_TERM",
    "DAYS_EMPLOYED_PERCENT",
]
