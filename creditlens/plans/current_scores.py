"""The current default score of every application.

The current-score table holds, per application, the non-null score with the
greatest SCORED_AT (ties: greatest RUN_ID).  Merging is a ``max_by`` over the
union of the table and the new rows, so it is associative, commutative and
idempotent: rows may load in any order or twice, and a late row with an older
SCORED_AT never replaces a newer score.  ``max_by`` is a partial aggregate, so
an application scored by many runs is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources import store
from creditlens.sources.tables import load_model_scores

KEY = "SK_ID_CURR"
COLUMNS = ["SK_ID_CURR", "RUN_ID", "SPLIT", "SCORE", "SCORED_AT"]


def latest_scores(rows: DataFrame) -> DataFrame:
    """One row per application: its non-null score of greatest (SCORED_AT, RUN_ID)."""
    present = rows.where(F.col("SCORE").isNotNull() & F.col(KEY).isNotNull())
    order = F.struct(F.col("SCORED_AT"), F.col("RUN_ID"))
    values = F.struct(*[F.col(c) for c in COLUMNS])
    return present.groupBy(KEY).agg(F.max_by(values, order).alias("__row")).select("__row.*")


def merge_scores(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The current-score table after merging ``rows`` into ``current``."""
    new = rows.select(*COLUMNS)
    return latest_scores(new if current is None else current.select(*COLUMNS).unionByName(new))


def latest_score_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the score table into the current-score table and return the result.

    The merged table is written as a new snapshot; merging rows already merged
    gives the same table, so reruns leave it unchanged.
    """
    root = store.table_root(spark, "current_scores", store.source_key(data_dir))
    merged = merge_scores(store.read_latest(spark, root), load_model_scores(spark, data_dir))
    path = store.write_snapshot(merged, root)
    return spark.read.parquet(path)


LATEST_SCORE_PER_APPLICATION_SQL = """
SELECT SK_ID_CURR, RUN_ID, SPLIT, SCORE, SCORED_AT FROM (
  SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY SCORED_AT DESC, RUN_ID DESC) AS rn
  FROM model_scores WHERE SCORE IS NOT NULL
) WHERE rn = 1
"""
