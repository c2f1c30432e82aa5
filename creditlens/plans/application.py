"""Profiling and feature jobs over the application table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import profiling as prof
from creditlens.operators.features import (
    APPLICATION_FEATURE_COLUMNS,
    EMPLOYMENT_SENTINEL,
    application_features as derive_features,
    days_to_years,
    sentinel_flag,
    sentinel_to_null,
)
from creditlens.operators.information import information_values
from creditlens.sources.tables import APPLICATION_COLUMNS, APPLICATION_TEXT_COLUMNS, load_application, load_bureau

BREAKDOWN_COLUMNS = [
    "NAME_TYPE_SUITE",
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE",
]


def employment_sentinel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag DAYS_EMPLOYED = 365243 and read it as missing."""
    days = F.col("DAYS_EMPLOYED")
    return load_application(spark, data_dir).select(
        "SK_ID_CURR",
        sentinel_flag(days, EMPLOYMENT_SENTINEL).alias("DAYS_EMPLOYED_ERROR"),
        sentinel_to_null(days, EMPLOYMENT_SENTINEL).alias("DAYS_EMPLOYED"),
    )


EMPLOYMENT_SENTINEL_FLAGS_SQL = """
SELECT SK_ID_CURR, coalesce(DAYS_EMPLOYED = 365243, false) AS DAYS_EMPLOYED_ERROR,
       CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED
FROM application
"""


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applicant-level model features: flag, cleaned tenure, income flag, four ratios."""
    return derive_features(load_application(spark, data_dir)).select(
        "SK_ID_CURR", *APPLICATION_FEATURE_COLUMNS
    )


def _ratio_sql(n: str, d: str) -> str:
    return (
        f"CASE WHEN {n} IS NULL OR {d} IS NULL THEN NULL WHEN {d} = 0 THEN "
        f"(CASE WHEN {n} > 0 THEN CAST('inf' AS DOUBLE) WHEN {n} < 0 THEN CAST('-inf' AS DOUBLE) END) "
        f"ELSE CAST({n} AS DOUBLE) / {d} END"
    )


APPLICATION_FEATURES_SQL = f"""
WITH a AS (SELECT *, CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DE FROM application)
SELECT SK_ID_CURR, coalesce(DAYS_EMPLOYED = 365243, false) AS DAYS_EMPLOYED_ERROR, DE AS DAYS_EMPLOYED,
  coalesce(AMT_INCOME_TOTAL > AMT_CREDIT, false) AS INCOME_GT_CREDIT_FLAG,
  {_ratio_sql('AMT_CREDIT', 'AMT_INCOME_TOTAL')} AS CREDIT_INCOME_PERCENT,
  {_ratio_sql('AMT_ANNUITY', 'AMT_INCOME_TOTAL')} AS ANNUITY_INCOME_PERCENT,
  {_ratio_sql('AMT_CREDIT', 'AMT_ANNUITY')} AS CREDIT_TERM,
  {_ratio_sql('DE', 'DAYS_BIRTH')} AS DAYS_EMPLOYED_PERCENT
FROM a
"""


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the application and bureau tables."""
    return prof.table_shape(load_application(spark, data_dir), "application").unionByName(
        prof.table_shape(load_bureau(spark, data_dir), "bureau")
    )


TABLE_SHAPES_SQL = """
SELECT 'application' AS table_name, count(*) AS n_rows, CAST(46 AS INTEGER) AS n_columns FROM application
UNION ALL SELECT 'bureau', count(*), CAST(17 AS INTEGER) FROM bureau
"""


def application_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n applications with the smallest ids, all columns, in id order."""
    return load_application(spark, data_dir).orderBy("SK_ID_CURR").limit(n)


APPLICATION_PREVIEW_SQL = "SELECT * FROM application ORDER BY SK_ID_CURR LIMIT 5"


def application_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty application columns with most missing values (null, or NaN in doubles)."""
    return prof.top_missing(load_application(spark, data_dir), 20)


def _missing_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_double in columns:
        cond = f"{name} IS NULL" + (f" OR isnan({name})" if is_double else "")
        parts.append(f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {cond}) AS n_missing, "
                     f"100.0 * count(*) FILTER (WHERE {cond}) / count(*) AS pct_missing FROM {table}")
    return "\nUNION ALL ".join(parts)


def _columns_sql(schema_cols) -> list[tuple[str, bool]]:
    from pyspark.sql import types as T

    return [(n, isinstance(t, T.DoubleType)) for n, t in schema_cols]


def _app_missing_sql() -> str:
    from creditlens.sources.tables import APPLICATION_COLUMNS

    inner = _missing_sql("application", _columns_sql(APPLICATION_COLUMNS))
    return f"""
WITH m AS ({inner})
SELECT CAST(row_number() OVER (ORDER BY n_missing DESC, column_name) AS INTEGER) AS rank,
       column_name, CAST(n_missing AS BIGINT) AS n_missing, pct_missing
FROM m QUALIFY rank <= 20
"""


APPLICATION_MISSING_PROFILE_SQL = _app_missing_sql()


def duplicate_application_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application equal to another on all columns but the id, with its group size."""
    return prof.duplicate_rows(load_application(spark, data_dir), "SK_ID_CURR")


def _dup_sql() -> str:
    from creditlens.sources.tables import APPLICATION_COLUMNS

    cols = ", ".join(n for n, _ in APPLICATION_COLUMNS if n != "SK_ID_CURR")
    return f"""
SELECT SK_ID_CURR, count(*) OVER (PARTITION BY {cols}) AS n_alike FROM application QUALIFY n_alike > 1
"""


DUPLICATE_APPLICATION_ROWS_SQL = _dup_sql()


def duplicate_application_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of applications that repeat another one on all columns but the id."""
    return prof.duplicate_count(load_application(spark, data_dir), "SK_ID_CURR")


DUPLICATE_APPLICATION_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS n_duplicate_rows FROM ("
    + _dup_sql().strip()
    + ")"
)


def target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance: rows and percent of all rows per TARGET value."""
    return prof.value_counts(load_application(spark, data_dir), "TARGET", base="all")


TARGET_COUNTS_SQL = """
SELECT TARGET, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM application) AS pct
FROM application WHERE TARGET IS NOT NULL GROUP BY TARGET
"""


def contract_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percent of non-null rows per contract type."""
    return prof.value_counts(load_application(spark, data_dir), "NAME_CONTRACT_TYPE", base="non_null")


CONTRACT_TYPE_SHARES_SQL = """
SELECT NAME_CONTRACT_TYPE, count(*) AS n,
  100.0 * count(*) / (SELECT count(NAME_CONTRACT_TYPE) FROM application) AS pct
FROM application WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE
"""


def type_suite_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all applications per accompanying-person value; nulls stay in the base."""
    return prof.value_counts(load_application(spark, data_dir), "NAME_TYPE_SUITE", base="all")


TYPE_SUITE_SHARES_SQL = """
SELECT NAME_TYPE_SUITE, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM application) AS pct
FROM application WHERE NAME_TYPE_SUITE IS NOT NULL GROUP BY NAME_TYPE_SUITE
"""


def segment_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix of very high incomes, sentinel rows and short current employment."""
    app = load_application(spark, data_dir)
    days = F.col("DAYS_EMPLOYED")
    segments = {
        "income_over_1m": F.col("AMT_INCOME_TOTAL") > 1000000,
        "employment_sentinel": days == EMPLOYMENT_SENTINEL,
        "short_tenure": sentinel_to_null(days, EMPLOYMENT_SENTINEL) > -730,
    }
    return prof.segment_target_rates(app, segments, "TARGET")


SEGMENT_TARGET_RATES_SQL = """
WITH s AS (
  SELECT 'income_over_1m' AS segment, TARGET FROM application WHERE AMT_INCOME_TOTAL > 1000000
  UNION ALL SELECT 'employment_sentinel', TARGET FROM application WHERE DAYS_EMPLOYED = 365243
  UNION ALL SELECT 'short_tenure', TARGET FROM application WHERE DAYS_EMPLOYED <> 365243 AND DAYS_EMPLOYED > -730),
c AS (SELECT segment, TARGET, count(*) AS n FROM s GROUP BY ALL)
SELECT segment, TARGET, CAST(sum(n) OVER (PARTITION BY segment) AS BIGINT) AS segment_rows, CAST(n AS BIGINT) AS n,
  n / sum(n) OVER (PARTITION BY segment) AS share, 100.0 * n / sum(n) OVER (PARTITION BY segment) AS pct FROM c
"""


def category_target_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaid / defaulted rows per value of five categories, percent of each column's non-null rows."""
    return prof.category_target_breakdown(load_application(spark, data_dir), BREAKDOWN_COLUMNS, "TARGET")


CATEGORY_TARGET_BREAKDOWN_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS category,
  count(*) FILTER (WHERE TARGET = 0) AS n_repaid, count(*) FILTER (WHERE TARGET = 1) AS n_defaulted,
  100.0 * count(*) FILTER (WHERE TARGET = 0) / (SELECT count({c}) FROM application) AS repaid_pct,
  100.0 * count(*) FILTER (WHERE TARGET = 1) / (SELECT count({c}) FROM application) AS defaulted_pct
FROM application WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in BREAKDOWN_COLUMNS
)


# ------------------------------------------------------------- histograms

def _hist(spark, data_dir, x, bins, keep=None) -> DataFrame:
    return prof.histogram(load_application(spark, data_dir), x, bins, keep)


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly income below two million in 100 equal-width bins."""
    inc = F.col("AMT_INCOME_TOTAL")
    return _hist(spark, data_dir, inc, 100, inc < 2000000)


def log_income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of positive yearly income in 100 equal-width bins."""
    inc = F.col("AMT_INCOME_TOTAL")
    return _hist(spark, data_dir, F.log(inc), 100, inc > 0)


def credit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested credit amount in 100 equal-width bins."""
    return _hist(spark, data_dir, F.col("AMT_CREDIT"), 100)


def log_credit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of positive credit amounts in 100 equal-width bins."""
    cr = F.col("AMT_CREDIT")
    return _hist(spark, data_dir, F.log(cr), 100, cr > 0)


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant age in years (DAYS_BIRTH / -365) in 50 equal-width bins."""
    return _hist(spark, data_dir, days_to_years(F.col("DAYS_BIRTH")), 50)


def raw_employment_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw DAYS_EMPLOYED, sentinel included, in 50 bins: the sentinel shows as an outlier."""
    return _hist(spark, data_dir, F.col("DAYS_EMPLOYED"), 50)


def employment_years_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years employed without the sentinel rows, in 50 equal-width bins."""
    days = F.col("DAYS_EMPLOYED")
    return _hist(spark, data_dir, days_to_years(days), 50, days != EMPLOYMENT_SENTINEL)


def _hist_sql(x: str, bins: int, keep: str = "true") -> str:
    return f"""
WITH k AS (SELECT CAST({x} AS DOUBLE) AS x FROM application WHERE {keep}),
f AS (SELECT x FROM k WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM f),
b AS (SELECT CAST(least(floor((x - lo) * {bins} / (hi - lo)), {bins - 1}) AS INTEGER) AS bin
      FROM f, s WHERE s.hi > s.lo),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / {bins} AS lower,
       lo + (g.bin + 1) * (hi - lo) / {bins} AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM s CROSS JOIN range({bins}) g(bin) LEFT JOIN c ON c.bin = g.bin WHERE s.hi > s.lo
UNION ALL SELECT 0, lo, lo, CAST(n AS BIGINT) FROM s WHERE s.hi = s.lo
"""


INCOME_HISTOGRAM_SQL = _hist_sql("AMT_INCOME_TOTAL", 100, "AMT_INCOME_TOTAL < 2000000")
LOG_INCOME_HISTOGRAM_SQL = _hist_sql("ln(AMT_INCOME_TOTAL)", 100, "AMT_INCOME_TOTAL > 0")
CREDIT_HISTOGRAM_SQL = _hist_sql("AMT_CREDIT", 100)
LOG_CREDIT_HISTOGRAM_SQL = _hist_sql("ln(AMT_CREDIT)", 100, "AMT_CREDIT > 0")
AGE_HISTOGRAM_SQL = _hist_sql("DAYS_BIRTH / -365", 50)
RAW_EMPLOYMENT_DAYS_HISTOGRAM_SQL = _hist_sql("DAYS_EMPLOYED", 50)
EMPLOYMENT_YEARS_HISTOGRAM_SQL = _hist_sql("DAYS_EMPLOYED / -365", 50, "DAYS_EMPLOYED <> 365243")


# -------------------------------------------------------- quantiles, rules

INCOME_PERCENTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def approx_income_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate income percentiles from one sketch pass (rank error about n / accuracy)."""
    app = load_application(spark, data_dir)
    q = app.agg(F.percentile_approx("AMT_INCOME_TOTAL", INCOME_PERCENTILES, accuracy).alias("q"))
    ps = F.array(*[F.lit(p) for p in INCOME_PERCENTILES])
    return q.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("value"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").alias("value")
    )


def application_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each value rule the features rely on (null breaks no rule)."""
    app = load_application(spark, data_dir)
    days = F.col("DAYS_EMPLOYED")

    def bad_ext(c):
        v = F.col(c)
        return F.isnan(v) | (v < 0) | (v > 1)

    rules = {
        "target_not_binary": ~F.col("TARGET").isin(0, 1),
        "employment_sentinel": days == EMPLOYMENT_SENTINEL,
        "employed_positive": (days > 0) & (days != EMPLOYMENT_SENTINEL),
        "birth_not_negative": F.col("DAYS_BIRTH") >= 0,
        "ext_source_invalid": F.coalesce(bad_ext("EXT_SOURCE_1"), F.lit(False))
        | F.coalesce(bad_ext("EXT_SOURCE_2"), F.lit(False))
        | F.coalesce(bad_ext("EXT_SOURCE_3"), F.lit(False)),
        "income_not_positive": F.col("AMT_INCOME_TOTAL") <= 0,
        "annuity_zero": F.col("AMT_ANNUITY") == 0,
    }
    return prof.rule_violations(app, rules)


APPLICATION_RULE_CHECK_SQL = """
WITH c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE TARGET NOT IN (0, 1)) AS r1,
  count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS r2,
  count(*) FILTER (WHERE DAYS_EMPLOYED > 0 AND DAYS_EMPLOYED <> 365243) AS r3,
  count(*) FILTER (WHERE DAYS_BIRTH >= 0) AS r4,
  count(*) FILTER (WHERE isnan(EXT_SOURCE_1) OR EXT_SOURCE_1 < 0 OR EXT_SOURCE_1 > 1
                      OR isnan(EXT_SOURCE_2) OR EXT_SOURCE_2 < 0 OR EXT_SOURCE_2 > 1
                      OR isnan(EXT_SOURCE_3) OR EXT_SOURCE_3 < 0 OR EXT_SOURCE_3 > 1) AS r5,
  count(*) FILTER (WHERE AMT_INCOME_TOTAL <= 0) AS r6,
  count(*) FILTER (WHERE AMT_ANNUITY = 0) AS r7 FROM application)
SELECT rule, CAST(v AS BIGINT) AS n_rows, 100.0 * v / n AS pct FROM c,
  (VALUES ('target_not_binary', 1), ('employment_sentinel', 2), ('employed_positive', 3),
          ('birth_not_negative', 4), ('ext_source_invalid', 5), ('income_not_positive', 6),
          ('annuity_zero', 7)) r(rule, i),
  LATERAL (SELECT CASE i WHEN 1 THEN r1 WHEN 2 THEN r2 WHEN 3 THEN r3 WHEN 4 THEN r4
                         WHEN 5 THEN r5 WHEN 6 THEN r6 ELSE r7 END AS v)
"""


def category_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values that differ only in case or surrounding white space, per column."""
    return prof.category_variants(
        {"application": load_application(spark, data_dir), "bureau": load_bureau(spark, data_dir)}
    )


def _variant_sql() -> str:
    from creditlens.sources.tables import APPLICATION_TEXT_COLUMNS, BUREAU_TEXT_COLUMNS

    ws = r"[\t-\r\x{85}\pZ]"
    parts = [f"SELECT 'application' AS tbl, '{c}' AS col, {c} AS v FROM application" for c in APPLICATION_TEXT_COLUMNS]
    parts += [f"SELECT 'bureau', '{c}', {c} FROM bureau" for c in BUREAU_TEXT_COLUMNS]
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH u AS ({union}),
c AS (SELECT tbl, col, v, count(*) AS n FROM u WHERE v IS NOT NULL GROUP BY ALL),
f AS (SELECT *, lower(regexp_replace(v, '^{ws}+|{ws}+$', '', 'g')) AS folded FROM c)
SELECT tbl AS "table", col AS "column", folded, count(*) AS n_variants, CAST(sum(n) AS BIGINT) AS n_rows,
  list_sort(list(v)) AS variants
FROM f GROUP BY ALL HAVING count(*) >= 2
"""


CATEGORY_VARIANT_REPORT_SQL = _variant_sql()


# ---------------------------------------------------------------- information value

def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application columns ranked by how well each alone separates repaid from defaulted loans."""
    application = load_application(spark, data_dir)
    text = [c for c in APPLICATION_TEXT_COLUMNS if c in application.columns]
    numeric = [c for c in application.columns if c not in (*text, "SK_ID_CURR", "TARGET")]
    return information_values(application, "TARGET", numeric, text, {"DAYS_EMPLOYED": EMPLOYMENT_SENTINEL})


def _information_value_sql() -> str:
    columns = []
    for name, kind in APPLICATION_COLUMNS:
        if name in ("SK_ID_CURR", "TARGET"):
            continue
        if name in APPLICATION_TEXT_COLUMNS:
            columns.append(f"SELECT '{name}' AS c, TARGET AS y, {name} AS bin FROM application")
            continue
        value = f"nullif({name}, {EMPLOYMENT_SENTINEL})" if name == "DAYS_EMPLOYED" else name
        columns.append(
            f"SELECT '{name}', y, CASE WHEN v IS NOT NULL THEN CAST(10 * (rank() OVER (PARTITION BY v IS NULL ORDER BY v) - 1)"
            f" // count(v) OVER () AS VARCHAR) END FROM (SELECT TARGET AS y, CASE WHEN NOT isnan({value}::DOUBLE)"
            f" THEN {value}::DOUBLE END AS v FROM application)"
        )
    return "WITH l AS (" + " UNION ALL ".join(columns) + """),
b AS (SELECT c, bin, count(*) AS n, (count(*) FILTER (WHERE y = 0) + 0.5) / (SELECT count(*) FROM application WHERE TARGET = 0) AS g,
        (count(*) FILTER (WHERE y = 1) + 0.5) / (SELECT count(*) FROM application WHERE TARGET = 1) AS d FROM l GROUP BY c, bin),
v AS (SELECT c AS column_name, CAST(coalesce(sum(n) FILTER (WHERE bin IS NULL), 0) AS BIGINT) AS n_missing, count(*) AS n_bins,
        sum((g - d) * ln(g / d)) AS information_value FROM b GROUP BY c)
SELECT *, CAST(row_number() OVER (ORDER BY information_value DESC, column_name) AS INTEGER) AS rank FROM v
"""


FEATURE_INFORMATION_VALUE_SQL = _information_value_sql()
