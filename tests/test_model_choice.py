"""Feature values, the whole training run, retraining, other learners and scoring of landing files."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from creditlens.plans import features as feature_plans
from creditlens.plans.features import build_feature_table, bureau_feature_aggregate
from creditlens.sources.tables import APPLICATION_SCHEMA, BUREAU_SCHEMA, load_application, load_bureau

needs_lines = pytest.mark.skipif(
    not os.path.exists(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "application_lines.parquet")), reason="no delivered lines"
)


def test_feature_table_values(spark):
    """Two applications made up for the test; the first has two past loans."""
    def row(schema, values):
        return tuple(values.get(name) for name in schema.names)

    first = {
        "SK_ID_CURR": 1, "TARGET": 0, "NAME_CONTRACT_TYPE": "Cash loans", "AMT_INCOME_TOTAL": 200.0, "AMT_CREDIT": 100.0,
        "AMT_ANNUITY": 10.0, "DAYS_BIRTH": -10000, "DAYS_EMPLOYED": -1000, "EXT_SOURCE_2": 0.5, "CNT_CHILDREN": 2,
    }
    second = {**first, "SK_ID_CURR": 2, "TARGET": 1, "DAYS_EMPLOYED": 365243, "AMT_CREDIT": 400.0, "EXT_SOURCE_2": None}
    application = spark.createDataFrame([row(APPLICATION_SCHEMA, r) for r in (first, second)], APPLICATION_SCHEMA)
    loan = {"SK_ID_CURR": 1, "SK_ID_BUREAU": 7, "CREDIT_ACTIVE": "Active", "CREDIT_TYPE": "Car", "DAYS_CREDIT": -10,
            "AMT_CREDIT_SUM": 30.0, "AMT_CREDIT_SUM_DEBT": 10.0, "AMT_CREDIT_SUM_OVERDUE": 2.5}
    other = {**loan, "SK_ID_BUREAU": 8, "CREDIT_ACTIVE": "Closed", "DAYS_CREDIT": -30, "AMT_CREDIT_SUM": 10.0, "AMT_CREDIT_SUM_DEBT": None}
    bureau = spark.createDataFrame([row(BUREAU_SCHEMA, r) for r in (loan, other)], BUREAU_SCHEMA)
    table, spec = build_feature_table(application, bureau)
    label_of = dict(spec.features)
    one, two = ({name: r[label] for name, label in label_of.items()} for r in table.orderBy("SK_ID_CURR").collect())
    assert "NAME_CONTRACT_TYPE" not in one
    wanted = {
        "CNT_CHILDREN": (2, 2), "EXT_SOURCE_2": (0.5, 0), "DAYS_EMPLOYED": (-1000, 0), "DAYS_EMPLOYED_ERROR": (False, True),
        "CREDIT_INCOME_PERCENT": (0.5, 2.0), "ANNUITY_INCOME_PERCENT": (0.05, 0.05),
        "BUREAU_LOAN_COUNT": (2, 0), "BUREAU_LOAN_TYPES": (1, 0), "BUREAU_DAYS_CREDIT": (-20.0, 0), "BUREAU_AMT_CREDIT_SUM": (20.0, 0),
        "BUREAU_CREDIT_ACTIVE_Active": (0.5, 0), "BUREAU_CREDIT_ACTIVE_Closed": (0.5, 0),
        "DEBT_CREDIT_RATIO": (0.25, 0), "OVERDUE_DEBT_RATIO": (0.5, 0),
    }
    assert {name: (one[name], two[name]) for name in wanted} == wanted


def test_past_loans_are_grouped_once(spark):
    """Loans made up for the test; one has a type that the vocabulary lacks."""
    loans = [(1, 7, "Car", "Active"), (1, 8, "Boat", "Active"), (1, 9, None, "Closed"), (2, 10, "Car", None)]
    given = spark.createDataFrame(loans, "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_TYPE string, CREDIT_ACTIVE string")
    bureau = given.select(*[
        F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in BUREAU_SCHEMA
    ])
    known = [("CREDIT_TYPE", "Car", "Car", "car"), ("CREDIT_ACTIVE", "Active", "Active", "active")]
    table = bureau_feature_aggregate(bureau, known, ["Boat", "Car"])
    found = {r["SK_ID_CURR"]: (r["BUREAU_LOAN_COUNT"], r["BUREAU_LOAN_TYPES"], r["car"], r["active"]) for r in table.collect()}
    assert found == {1: (3, 2, 1 / 3, 2 / 3), 2: (1, 1, 1.0, 0.0)}
    # A distinct aggregate would shuffle a wide row per applicant and loan type first.
    plan = table._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate(") == 2


def test_large_tables_are_grouped_and_joined_in_tasks_of_bounded_size(spark, data_dir, monkeypatch):
    application, bureau = load_application(spark, data_dir), load_bureau(spark, data_dir)

    def feature_rows():
        table, _ = build_feature_table(application, bureau)
        split = application.select("SK_ID_CURR", F.lit("train").alias("split"))
        return feature_plans.with_split(table, application, split)

    usual = {r["SK_ID_CURR"]: r for r in feature_rows().collect()}
    monkeypatch.setattr(feature_plans, "ROWS_PER_TASK", 20)
    many = feature_rows()
    plan = many._jdf.queryExecution().executedPlan().toString()
    for rows in (application, bureau):
        assert f", {math.ceil(rows.count() / 20)}), REPARTITION_BY_NUM" in plan
    found = {r["SK_ID_CURR"]: r for r in many.collect()}
    assert found.keys() == usual.keys()
    for key, row in found.items():
        assert list(row)[:-1] == pytest.approx(list(usual[key])[:-1]) and row["split"] == "train"


def _auc(rows) -> float:
    pairs = [(p, n) for y, p in rows if y for z, n in rows if not z]
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in pairs) / len(pairs)
