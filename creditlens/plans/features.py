"""The model-ready feature table: one row per application.

Application features, every past-loan summary and the category shares are
computed with **one** aggregate over the past-loan table and attached with
**one** left join; application text columns are dropped and missing values
become 0 (false for flags).  Infinite ratios are kept here and clamped only
when the training matrix is packed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators import summaries as summ
from creditlens.operators.features import application_features
from creditlens.sources.tables import BUREAU_TEXT_COLUMNS, load_application, load_bureau

KEY = "SK_ID_CURR"
LABEL = "TARGET"
LOAN_ID = "SK_ID_BUREAU"
PREFIX = "BUREAU_"
# Rows that one task groups or joins by applicant; it holds wide rows in memory meanwhile.
ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class FeatureSpec:
    """Vocabulary and feature order fixed when the table is first built.

    ``vocabulary`` holds (column, category, feature_name, column_label);
    ``features`` holds (feature_name, column_label) in matrix order.  Storing
    the spec with a model makes scoring use the same columns in the same order,
    and unseen categories simply have no column.
    """

    vocabulary: tuple[tuple[str, str, str, str], ...]
    features: tuple[tuple[str, str], ...]

    def to_rows(self) -> list[tuple[str, int, str, str, str | None, str | None]]:
        vocab = {label: (c, v) for c, v, _f, label in self.vocabulary}
        return [
            (name, i, label, "share" if label in vocab else "plain", *(vocab.get(label) or (None, None)))
            for i, (name, label) in enumerate(self.features)
        ]

    @staticmethod
    def from_rows(rows) -> "FeatureSpec":
        rows = sorted(rows, key=lambda r: r[1])
        vocab = tuple((r[4], r[5], r[0], r[2]) for r in rows if r[3] == "share")
        return FeatureSpec(vocabulary=vocab, features=tuple((r[0], r[2]) for r in rows))


SPEC_SCHEMA = "feature string, position int, column_label string, kind string, source_column string, category string"


def learn_vocabulary(bureau: DataFrame) -> list[tuple[str, str, str, str]]:
    """Category values of the bureau text columns over the whole table (small metadata)."""
    vocab = summ.category_vocabulary(bureau, BUREAU_TEXT_COLUMNS, PREFIX)
    return summ.collect_vocabulary(vocab)


def dealt_by_applicant(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` in as many tasks, by applicant, as keep the memory of each one bounded.

    What is grouped by or joined to them on the applicant uses the same tasks.  Tables that
    fill no more tasks than a shuffle has anyway stay as they are.
    """
    tasks = math.ceil(n_rows / ROWS_PER_TASK)
    if tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows
    return rows.repartition(tasks, KEY)


def with_split(table: DataFrame, application: DataFrame, assignment: DataFrame) -> DataFrame:
    """The feature table of ``application`` with each row's split."""
    return table.join(dealt_by_applicant(assignment.select(KEY, "split"), application.count()), KEY, "inner")


def bureau_feature_aggregate(bureau: DataFrame, vocabulary, loan_types: Sequence[str]) -> DataFrame:
    """Every past-loan feature per applicant from a single grouped aggregate.

    ``loan_types`` are all values of CREDIT_TYPE.  Each is counted by itself, so the number
    of different ones needs no distinct aggregate, which would hold a wide row per
    applicant and type.
    """
    numeric = summ.numeric_columns(bureau, [KEY, LOAN_ID])
    count_of = {(column, value): f"__n{i}" for i, (column, value, _name, _label) in enumerate(vocabulary)}
    for value in loan_types:
        count_of.setdefault(("CREDIT_TYPE", value), f"__n{len(count_of)}")
    counts = dealt_by_applicant(summ.keyed(bureau, KEY), bureau.count()).groupBy(KEY).agg(
        *summ.mean_exprs(numeric, PREFIX),
        *[F.count(F.when(F.col(column) == F.lit(value), 1)).alias(n) for (column, value), n in count_of.items()],
        F.count(F.lit(1)).alias("__rows"),
        F.count(LOAN_ID).alias("BUREAU_LOAN_COUNT"),
        *summ.total_exprs(),
    )
    held = [(F.col(count_of["CREDIT_TYPE", value]) > 0).cast("long") for value in loan_types]
    agg = counts.select(
        KEY, *[f"{PREFIX}{c}" for c in numeric],
        *[(F.col(count_of[column, value]) / F.col("__rows")).alias(label) for column, value, _name, label in vocabulary],
        "BUREAU_LOAN_COUNT", sum(held, F.lit(0).cast("long")).alias("BUREAU_LOAN_TYPES"),
        "TOTAL_CREDIT_SUM", "TOTAL_CREDIT_SUM_DEBT", "TOTAL_CUSTOMER_OVERDUE",
    )
    ratios = {
        "DEBT_CREDIT_RATIO": summ.debt_credit_ratio(F.col("TOTAL_CREDIT_SUM_DEBT"), F.col("TOTAL_CREDIT_SUM")),
        "OVERDUE_DEBT_RATIO": summ.overdue_debt_ratio(F.col("TOTAL_CUSTOMER_OVERDUE"), F.col("TOTAL_CREDIT_SUM_DEBT")),
    }
    return agg.withColumns(ratios).drop("TOTAL_CREDIT_SUM", "TOTAL_CREDIT_SUM_DEBT", "TOTAL_CUSTOMER_OVERDUE")


def build_feature_table(application: DataFrame, bureau: DataFrame, spec: FeatureSpec | None = None) -> tuple[DataFrame, FeatureSpec]:
    """Feature table and its spec; pass a stored spec to rebuild the same columns."""
    present = learn_vocabulary(bureau)
    vocabulary = list(spec.vocabulary) if spec else present
    app = application_features(application)
    text = [f.name for f in app.schema.fields if isinstance(f.dataType, T.StringType)]
    app = app.drop(*text)
    summary = bureau_feature_aggregate(bureau, vocabulary, [value for column, value, *_ in present if column == "CREDIT_TYPE"])
    table = app.join(summary, KEY, "left")
    bool_cols = [f.name for f in table.schema.fields if isinstance(f.dataType, T.BooleanType)]
    num_cols = [f.name for f in table.schema.fields if f.name not in bool_cols]
    table = table.fillna(0, subset=num_cols).fillna(False, subset=bool_cols)
    if spec is None:
        labels = {label: name for _c, _v, name, label in vocabulary}
        feats = tuple((labels.get(c, c), c) for c in table.columns if c not in (KEY, LABEL))
        spec = FeatureSpec(vocabulary=tuple(vocabulary), features=feats)
    return table.select(KEY, LABEL, *[label for _n, label in spec.features]), spec


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model-ready row per application: applicant features, past-loan summaries and
    category shares, application text columns dropped, missing values zeroed."""
    table, _ = build_feature_table(load_application(spark, data_dir), load_bureau(spark, data_dir))
    return table
