"""CSV line parsing and the current-score merge on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from creditlens.plans.current_scores import latest_scores, merge_scores

COLUMNS = [("ID", T.LongType()), ("NAME", T.StringType()), ("AMT", T.DoubleType())]


def _t(h):
    return dt.datetime(2026, 1, 1, h)


SCHEMA = "SK_ID_CURR bigint, RUN_ID string, SPLIT string, SCORE double, SCORED_AT timestamp"


def test_merge_is_order_independent_and_idempotent(spark):
    # Made-up score rows: a late row with an older time, a null score, a tie on time.
    rows = [
        (1, "r1", "test", 0.2, _t(1)),
        (1, "r2", "test", 0.7, _t(3)),
        (1, "r3", "test", None, _t(9)),
        (2, "r1", "valid", 0.4, _t(5)),
        (2, "r2", "valid", 0.6, _t(5)),
        (3, "r1", "train", None, _t(2)),
    ]
    early, late = spark.createDataFrame(rows[3:], SCHEMA), spark.createDataFrame(rows[:3], SCHEMA)
    once = merge_scores(merge_scores(None, early), late)
    again = merge_scores(once, late)
    reverse = merge_scores(merge_scores(None, late), early)
    want = {(1, "r2", 0.7), (2, "r2", 0.6)}
    for table in (once, again, reverse):
        assert {(r[0], r[1], r[3]) for r in table.collect()} == want
    assert latest_scores(spark.createDataFrame(rows, SCHEMA)).count() == 2
