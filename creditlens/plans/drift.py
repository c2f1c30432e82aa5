"""Feature drift between the train, validation and test parts of the split, and
between delivered application files and the application table.

Run before training: a feature whose validation or test distribution differs
from its training distribution points at a broken split or at a feature that
leaks how rows were assigned.  With a sound random split every index is near 0.

Run before a merge: a delivered column whose values differ from the same
column of the application table points at a broken or shifted feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators.drift import approx_population_stability, category_population_stability
from creditlens.plans.delivery import parsed_application_lines
from creditlens.plans.features import KEY, LABEL, build_feature_table, with_split
from creditlens.plans.splits import split_assignment
from creditlens.sources import store
from creditlens.sources.tables import APPLICATION_COLUMNS, load_application, load_application_lines, load_bureau

# Name of the reference group when delivered files are compared with the table.
APPLICATION_GROUP = "application"

# Delivered files are named applications_YYYY-MM-DD_bNNN.csv; the date is the delivery.
DELIVERY_DATE_PATTERN = r"_(\d{4}-\d{2}-\d{2})_"


def feature_drift(rows: DataFrame, rows_root: str, n_bins: int = 10) -> DataFrame:
    """Stability index of every feature of ``rows`` in valid and test against train.

    ``rows`` are the feature table with a split; the key and the label are not
    features.  Bin edges are approximate training deciles (rank error at most
    1/10,000 of the training rows), so the job costs one aggregate for the
    edges and one map-side-combined count of (feature, split, bin); no
    distinct feature value is ever shuffled.  The feature rows with their
    split are written once as a snapshot below ``rows_root`` and read by both
    passes, so the feature table is built once.
    """
    features = [c for c in rows.columns if c not in (KEY, LABEL, "split")]
    stored = rows.sparkSession.read.parquet(store.write_snapshot(rows, rows_root))
    drift = approx_population_stability(stored, features, "split", base="train", n_bins=n_bins)
    return drift.select(
        F.col("column").alias("feature"), "split", F.col("n_base").alias("n_train"),
        "n_rows", "n_bins_compared", "psi", "drift",
    )


def feature_drift_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature of the model-ready table: population stability of its validation
    and test values against its training values, over ten training-decile bins."""
    application = load_application(spark, data_dir)
    table, _ = build_feature_table(application, load_bureau(spark, data_dir))
    rows_root = store.table_root(spark, "feature_drift", store.source_key(data_dir), "feature_rows")
    return feature_drift(with_split(table, application, split_assignment(application)), rows_root)


def numeric_application_columns() -> list[str]:
    """Application columns with numeric values, without the key and the label."""
    return [n for n, t in APPLICATION_COLUMNS if not isinstance(t, T.StringType) and n not in (KEY, LABEL)]


def text_application_columns() -> list[str]:
    """Application columns with text (category) values, without the key and the label."""
    return [n for n, t in APPLICATION_COLUMNS if isinstance(t, T.StringType) and n not in (KEY, LABEL)]


def delivered_and_base_rows(application: DataFrame, lines: DataFrame, columns: list[str], rows_root: str) -> DataFrame:
    """Application rows (group ``application``) and good delivered rows (group: the
    delivery date) with ``columns``, in one ``delivery_date`` column.

    Every good line counts, superseded or not: the question is what each
    delivery sent.  A file name without a date keeps its whole name as the
    group.  The delivered lines are parsed once and their typed values written
    as a snapshot below ``rows_root``, so a pass that needs only the
    application rows reads none of the delivered ones (a pushed-down filter on
    the group column) and no pass parses a line twice.
    """
    date = F.regexp_extract(F.col("FILE_NAME"), DELIVERY_DATE_PATTERN, 1)
    group = F.when(date == "", F.col("FILE_NAME")).otherwise(date).alias("delivery_date")
    good = parsed_application_lines(lines).where(F.col("reason").isNull())
    path = store.write_snapshot(good.select(group, *columns), rows_root)
    delivered = application.sparkSession.read.parquet(path)
    base = application.select(F.lit(APPLICATION_GROUP).alias("delivery_date"), *columns)
    return base.unionByName(delivered)


def _delivery_result(drift: DataFrame) -> DataFrame:
    return drift.select(
        "column", "delivery_date", F.col("n_base").alias("n_application"),
        "n_rows", "n_bins_compared", "n_unmatched", "psi", "drift",
    )


def delivery_drift(application: DataFrame, lines: DataFrame, rows_root: str, n_bins: int = 10) -> DataFrame:
    """Stability index of every numeric application column in each delivery date's
    good CSV rows against the application table.

    Edges are approximate deciles of the application table (one aggregate over
    the application rows only); then only (column, date, bin) counts are
    shuffled.
    """
    columns = numeric_application_columns()
    rows = delivered_and_base_rows(application, lines, columns, rows_root)
    return _delivery_result(
        approx_population_stability(rows, columns, "delivery_date", base=APPLICATION_GROUP, n_bins=n_bins)
    )


def category_delivery_drift(application: DataFrame, lines: DataFrame, rows_root: str) -> DataFrame:
    """Stability index of every text application column in each delivery date's good
    CSV rows against the application table, one bin per category value."""
    columns = text_application_columns()
    rows = delivered_and_base_rows(application, lines, columns, rows_root)
    return _delivery_result(category_population_stability(rows, columns, "delivery_date", base=APPLICATION_GROUP))


def delivery_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric application column and delivery date: population stability of the
    delivered rows against the application table, over ten table-decile bins."""
    rows_root = store.table_root(spark, "delivery_drift", store.source_key(data_dir), "delivered_rows")
    return delivery_drift(load_application(spark, data_dir), load_application_lines(spark, data_dir), rows_root)


def delivery_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text application column and delivery date: population stability of the
    delivered category shares against the application table's."""
    rows_root = store.table_root(spark, "delivery_drift", store.source_key(data_dir), "delivered_text_rows")
    return category_delivery_drift(
        load_application(spark, data_dir), load_application_lines(spark, data_dir), rows_root
    )
