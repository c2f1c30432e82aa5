"""Jobs over the past-loan (bureau) table: per-applicant summaries, category
vocabulary and shares, integrity checks and the clean load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators import profiling as prof
from creditlens.operators import summaries as summ
from creditlens.operators.intervals import peak_overlap
from creditlens.sources import store
from creditlens.sources.tables import BUREAU_TEXT_COLUMNS, load_application, load_bureau

KEY = "SK_ID_CURR"
LOAN_ID = "SK_ID_BUREAU"
PREFIX = "BUREAU_"


def bureau_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: mean of every numeric past-loan column but the ids (raw values)."""
    return summ.numeric_means(load_bureau(spark, data_dir), KEY, [LOAN_ID], PREFIX)


def _means_sql() -> str:
    from creditlens.sources.tables import BUREAU_COLUMNS
    from pyspark.sql import types as T

    cols = [n for n, t in BUREAU_COLUMNS if not isinstance(t, T.StringType) and n not in (KEY, LOAN_ID)]
    body = ", ".join(f"avg({c}) AS BUREAU_{c}" for c in cols)
    return f"SELECT SK_ID_CURR, {body} FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR"


BUREAU_NUMERIC_MEANS_SQL = _means_sql()


def bureau_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of each bureau text column with their feature names and row counts."""
    return summ.category_vocabulary(load_bureau(spark, data_dir), BUREAU_TEXT_COLUMNS, PREFIX)


BUREAU_CATEGORY_VOCABULARY_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS category, 'BUREAU_{c}_' || {c} AS feature_name, count(*) AS n_rows "
    f"FROM bureau WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in BUREAU_TEXT_COLUMNS
)


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, text column and present value: share of the applicant's past loans."""
    return summ.category_shares_long(load_bureau(spark, data_dir), KEY, BUREAU_TEXT_COLUMNS)


BUREAU_CATEGORY_SHARES_SQL = """
WITH k AS (SELECT * FROM bureau WHERE SK_ID_CURR IS NOT NULL),
sz AS (SELECT SK_ID_CURR, count(*) AS size FROM k GROUP BY SK_ID_CURR),
u AS (""" + "\nUNION ALL ".join(
    f"SELECT SK_ID_CURR, '{c}' AS column_name, {c} AS category FROM k" for c in BUREAU_TEXT_COLUMNS
) + """)
SELECT u.SK_ID_CURR, column_name, category, count(*) / max(size) AS share
FROM u JOIN sz USING (SK_ID_CURR) WHERE category IS NOT NULL GROUP BY ALL
"""


def bureau_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: past-loan rows with a loan id and distinct loan types."""
    b = summ.keyed(load_bureau(spark, data_dir), KEY)
    return b.groupBy(KEY).agg(*summ.loan_count_exprs(LOAN_ID, "CREDIT_TYPE"))


BUREAU_LOAN_COUNTS_SQL = """
SELECT SK_ID_CURR, count(SK_ID_BUREAU) AS BUREAU_LOAN_COUNT, count(DISTINCT CREDIT_TYPE) AS BUREAU_LOAN_TYPES
FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def bureau_credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: total credit, debt and overdue amount, missing amounts as 0."""
    b = summ.keyed(load_bureau(spark, data_dir), KEY)
    return b.groupBy(KEY).agg(*summ.total_exprs())


BUREAU_CREDIT_TOTALS_SQL = """
SELECT SK_ID_CURR, sum(coalesce(AMT_CREDIT_SUM, 0)) AS TOTAL_CREDIT_SUM,
  sum(coalesce(AMT_CREDIT_SUM_DEBT, 0)) AS TOTAL_CREDIT_SUM_DEBT,
  sum(coalesce(AMT_CREDIT_SUM_OVERDUE, 0)) AS TOTAL_CUSTOMER_OVERDUE
FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def _ratio_sql(n: str, d: str) -> str:
    return (
        f"CAST(CASE WHEN {d} = 0 THEN (CASE WHEN {n} > 0 THEN CAST('inf' AS DOUBLE) "
        f"WHEN {n} < 0 THEN CAST('-inf' AS DOUBLE) ELSE 0.0 END) ELSE {n} / {d} END AS FLOAT)"
    )


def debt_credit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: total debt over total credit (float32; 0/0 is 0, x/0 infinite)."""
    t = bureau_credit_totals(spark, data_dir)
    return t.select(KEY, summ.debt_credit_ratio(F.col("TOTAL_CREDIT_SUM_DEBT"), F.col("TOTAL_CREDIT_SUM")).alias("DEBT_CREDIT_RATIO"))


DEBT_CREDIT_RATIO_SQL = f"""
WITH t AS ({BUREAU_CREDIT_TOTALS_SQL})
SELECT SK_ID_CURR, {_ratio_sql('TOTAL_CREDIT_SUM_DEBT', 'TOTAL_CREDIT_SUM')} AS DEBT_CREDIT_RATIO FROM t
"""


def overdue_debt_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: total overdue over total debt (float32; 0/0 is 0, x/0 infinite)."""
    t = bureau_credit_totals(spark, data_dir)
    return t.select(KEY, summ.overdue_debt_ratio(F.col("TOTAL_CUSTOMER_OVERDUE"), F.col("TOTAL_CREDIT_SUM_DEBT")).alias("OVERDUE_DEBT_RATIO"))


OVERDUE_DEBT_RATIO_SQL = f"""
WITH t AS ({BUREAU_CREDIT_TOTALS_SQL})
SELECT SK_ID_CURR, {_ratio_sql('TOTAL_CUSTOMER_OVERDUE', 'TOTAL_CREDIT_SUM_DEBT')} AS OVERDUE_DEBT_RATIO FROM t
"""


def summary_aggregate(bureau: DataFrame) -> DataFrame:
    """Counts and the two ratios per applicant in one aggregate."""
    agg = summ.keyed(bureau, KEY).groupBy(KEY).agg(
        *summ.loan_count_exprs(LOAN_ID, "CREDIT_TYPE"), *summ.total_exprs()
    )
    return agg.select(
        KEY, "BUREAU_LOAN_COUNT", "BUREAU_LOAN_TYPES",
        summ.debt_credit_ratio(F.col("TOTAL_CREDIT_SUM_DEBT"), F.col("TOTAL_CREDIT_SUM")).alias("DEBT_CREDIT_RATIO"),
        summ.overdue_debt_ratio(F.col("TOTAL_CUSTOMER_OVERDUE"), F.col("TOTAL_CREDIT_SUM_DEBT")).alias("OVERDUE_DEBT_RATIO"),
    )


def attach_summary(application: DataFrame, summary: DataFrame) -> DataFrame:
    """Every application with its summary; applications without past loans get zeros."""
    joined = application.select(KEY).join(summary, KEY, "left")
    return joined.select(
        KEY,
        F.coalesce(F.col("BUREAU_LOAN_COUNT"), F.lit(0)).cast("long").alias("BUREAU_LOAN_COUNT"),
        F.coalesce(F.col("BUREAU_LOAN_TYPES"), F.lit(0)).cast("long").alias("BUREAU_LOAN_TYPES"),
        F.coalesce(F.col("DEBT_CREDIT_RATIO"), F.lit(0.0).cast("float")).alias("DEBT_CREDIT_RATIO"),
        F.coalesce(F.col("OVERDUE_DEBT_RATIO"), F.lit(0.0).cast("float")).alias("OVERDUE_DEBT_RATIO"),
    )


def bureau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every application: loans, loan types and the two ratios, 0 when it has none.

    The bureau table is aggregated first and joined once, so orphan and null-key
    rows drop out in the join and a hot applicant id is one row by then.
    """
    return attach_summary(load_application(spark, data_dir), summary_aggregate(load_bureau(spark, data_dir)))


BUREAU_SUMMARY_SQL = f"""
WITH t AS (SELECT SK_ID_CURR, count(SK_ID_BUREAU) AS c, count(DISTINCT CREDIT_TYPE) AS ty,
  sum(coalesce(AMT_CREDIT_SUM, 0)) AS cr, sum(coalesce(AMT_CREDIT_SUM_DEBT, 0)) AS de,
  sum(coalesce(AMT_CREDIT_SUM_OVERDUE, 0)) AS ov FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, CAST(coalesce(c, 0) AS BIGINT) AS BUREAU_LOAN_COUNT, CAST(coalesce(ty, 0) AS BIGINT) AS BUREAU_LOAN_TYPES,
  coalesce({_ratio_sql('de', 'cr')}, CAST(0 AS FLOAT)) AS DEBT_CREDIT_RATIO,
  coalesce({_ratio_sql('ov', 'de')}, CAST(0 AS FLOAT)) AS OVERDUE_DEBT_RATIO
FROM application a LEFT JOIN t USING (SK_ID_CURR)
"""


# ----------------------------------------------------------- integrity

def bureau_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in doubles) per bureau column."""
    return prof.missing_profile(load_bureau(spark, data_dir))


def _bureau_missing_sql() -> str:
    from creditlens.plans.application import _columns_sql, _missing_sql
    from creditlens.sources.tables import BUREAU_COLUMNS

    return _missing_sql("bureau", _columns_sql(BUREAU_COLUMNS))


BUREAU_MISSING_PROFILE_SQL = _bureau_missing_sql()


def bureau_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null keys, orphan rows and keys, repeated loan rows, key count and the hottest key."""
    b = load_bureau(spark, data_dir)
    app_ids = load_application(spark, data_dir).select(KEY).withColumn("__known", F.lit(True))
    per_key = b.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).join(app_ids, KEY, "left")
    has_key = F.col(KEY).isNotNull()
    orphan = has_key & F.col("__known").isNull()
    keys = per_key.agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(~has_key, F.col("n"))), F.lit(0)).cast("long").alias("n_null_key"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("n_orphan_rows"),
        F.count_if(orphan).alias("n_orphan_keys"),
        F.count_if(has_key).alias("n_keys"),
        F.coalesce(F.max(F.when(has_key, F.col("n"))), F.lit(0)).cast("long").alias("top_key_rows"),
    ).first()
    loans = b.select(LOAN_ID).distinct().count()
    row = (
        keys["n_rows"] or 0, keys["n_null_key"], keys["n_orphan_rows"], keys["n_orphan_keys"],
        (keys["n_rows"] or 0) - loans, keys["n_keys"], keys["top_key_rows"],
    )
    schema = ("n_rows bigint, n_null_key bigint, n_orphan_rows bigint, n_orphan_keys bigint, "
              "n_repeated_rows bigint, n_keys bigint, top_key_rows bigint")
    return spark.createDataFrame([tuple(int(v) for v in row)], schema)


BUREAU_INTEGRITY_REPORT_SQL = """
WITH k AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY SK_ID_CURR),
o AS (SELECT * FROM k WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application))
SELECT (SELECT count(*) FROM bureau) AS n_rows,
  (SELECT count(*) FROM bureau WHERE SK_ID_CURR IS NULL) AS n_null_key,
  CAST((SELECT coalesce(sum(n), 0) FROM o) AS BIGINT) AS n_orphan_rows,
  (SELECT count(*) FROM o) AS n_orphan_keys,
  (SELECT count(*) - count(DISTINCT SK_ID_BUREAU) FROM bureau) AS n_repeated_rows,
  (SELECT count(DISTINCT SK_ID_CURR) FROM bureau) AS n_keys,
  (SELECT max(n) FROM k WHERE SK_ID_CURR IS NOT NULL) AS top_key_rows
"""


def top_bureau_applicants(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k applicant ids with the most past-loan rows, their share of all rows, and
    whether the id is a known application: exposes key skew before grouping."""
    b = load_bureau(spark, data_dir)
    total = b.count()
    counts = b.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_loans"))
    # At most k rows; their ids are then looked up by a filter that reaches the scan.
    top = counts.orderBy(F.desc("n_loans"), F.asc(KEY)).limit(k).collect()
    among_top = F.col(KEY).isin([r[KEY] for r in top])
    known = {r[KEY] for r in load_application(spark, data_dir).where(among_top).select(KEY).distinct().collect()}
    rows = [(rank, r[KEY], r["n_loans"], r["n_loans"] / total, r[KEY] in known) for rank, r in enumerate(top, 1)]
    key_type = b.schema[KEY].dataType.simpleString()
    return spark.createDataFrame(
        rows, f"rank int, {KEY} {key_type}, n_loans bigint, share double, in_application boolean"
    )


TOP_BUREAU_APPLICANTS_SQL = """
WITH c AS (SELECT SK_ID_CURR, count(*) AS n_loans FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
r AS (SELECT *, row_number() OVER (ORDER BY n_loans DESC, SK_ID_CURR) AS rank FROM c QUALIFY rank <= 20)
SELECT CAST(rank AS INTEGER) AS rank, SK_ID_CURR, n_loans, n_loans / (SELECT count(*) FROM bureau) AS share,
  SK_ID_CURR IN (SELECT SK_ID_CURR FROM application) AS in_application FROM r
"""


def approx_distinct_bureau_applicants(spark: SparkSession, data_dir: str, rsd: float = 0.004) -> DataFrame:
    """Approximate distinct applicant ids per loan status and in total (HyperLogLog++).

    ``rsd`` 0.004 keeps a 2% error bound at about five standard errors.
    """
    b = load_bureau(spark, data_dir)
    return b.rollup("CREDIT_ACTIVE").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(KEY, rsd).alias("n_applicants"),
    )


# ---------------------------------------------------------- clean load

def clean_bureau(bureau: DataFrame, application: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split past loans into accepted rows (known application, one per loan id) and
    rejected rows with a reason ('no_applicant' for a null id, 'orphan' otherwise)."""
    loans = bureau.dropDuplicates([LOAN_ID])
    app_ids = application.select(KEY).withColumn("__known", F.lit(True))
    tagged = loans.join(app_ids, KEY, "left")
    reason = F.when(F.col(KEY).isNull(), F.lit("no_applicant")).when(F.col("__known").isNull(), F.lit("orphan"))
    tagged = tagged.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).select(*bureau.columns)
    rejected = tagged.where(F.col("reason").isNotNull()).select(*bureau.columns, "reason")
    return accepted, rejected


def bureau_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean past-loan table and its quarantine; return the clean table."""
    accepted, rejected = clean_bureau(load_bureau(spark, data_dir), load_application(spark, data_dir))
    root = store.table_root(spark, "bureau_clean_load")
    clean_path = store.write_snapshot(accepted, f"{root}/clean")
    store.write_snapshot(rejected, f"{root}/quarantine")
    return spark.read.parquet(clean_path)


BUREAU_CLEAN_LOAD_SQL = """
SELECT DISTINCT b.* FROM bureau b WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM application)
"""


# ---------------------------------------------------------- open loans over time

def loan_history(bureau: DataFrame, application: DataFrame) -> DataFrame:
    """Most loans and most credit open at once, and loans open now, per application."""
    day = F.col("DAYS_ENDDATE_FACT")
    amount = F.col("AMT_CREDIT_SUM")
    loans = bureau.where(F.col(KEY).isNotNull()).dropDuplicates([LOAN_ID]).select(
        KEY, F.col("DAYS_CREDIT").alias("start"),
        F.when(day.isNull() | F.isnan(day), F.lit(0)).otherwise(F.floor(day)).alias("end"),
        F.when(amount.isNull() | F.isnan(amount), F.lit(0.0)).otherwise(amount).alias("amount"),
    )
    peaks = peak_overlap(loans, KEY)

    def or_zero(name):
        return F.coalesce(name, F.lit(0))

    return application.select(KEY).join(peaks, KEY, "left").select(
        KEY, or_zero("peak_open").alias("peak_open_loans"), "peak_day",
        or_zero("peak_amount").alias("peak_open_credit"), or_zero("open_now").alias("open_now"),
    )


def open_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: the most past loans and credit open on one day, and the loans open
    on the application day.  A loan without an actual end is still open."""
    return loan_history(load_bureau(spark, data_dir), load_application(spark, data_dir))


OPEN_LOAN_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT ON (SK_ID_BUREAU) SK_ID_CURR, DAYS_CREDIT AS s,
             CASE WHEN DAYS_ENDDATE_FACT IS NULL OR isnan(DAYS_ENDDATE_FACT) THEN 0 ELSE DAYS_ENDDATE_FACT END AS e,
             CASE WHEN AMT_CREDIT_SUM IS NULL OR isnan(AMT_CREDIT_SUM) THEN 0 ELSE AMT_CREDIT_SUM END AS c
           FROM bureau WHERE SK_ID_CURR IS NOT NULL),
l AS (SELECT SK_ID_CURR, s, e, sum(c) AS c, count(*) AS k FROM b WHERE s <= e GROUP BY ALL),
d AS (SELECT x.SK_ID_CURR, x.s AS day, sum(y.k) AS n, sum(y.c) AS c
      FROM (SELECT DISTINCT SK_ID_CURR, s FROM l) x
      JOIN l y ON x.SK_ID_CURR = y.SK_ID_CURR AND x.s BETWEEN y.s AND y.e GROUP BY ALL),
p AS (SELECT SK_ID_CURR, max(n) AS n, arg_min(day, (-n, day)) AS day, max(c) AS c FROM d GROUP BY ALL),
o AS (SELECT SK_ID_CURR, sum(k) AS k FROM l WHERE 0 BETWEEN s AND e GROUP BY ALL)
SELECT SK_ID_CURR, CAST(coalesce(p.n, 0) AS BIGINT) AS peak_open_loans, CAST(p.day AS BIGINT) AS peak_day,
  coalesce(p.c, 0.0) AS peak_open_credit, CAST(coalesce(o.k, 0) AS BIGINT) AS open_now
FROM application LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN o USING (SK_ID_CURR)
"""
