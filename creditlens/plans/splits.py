"""Train / validation / test splits and class weights of the application table.

Both splits are exact and reproducible: rows are ranked by a seeded hash of
the application id, so the assignment depends only on the seed and the ids,
never on how the table is partitioned or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import sampling
from creditlens.sources.tables import load_application

KEY = "SK_ID_CURR"
LABEL = "TARGET"
SEED = 42


def split_assignment(application: DataFrame, seed: int = SEED) -> DataFrame:
    """SK_ID_CURR, TARGET and split ('train' 70%, 'valid' 15%, 'test' 15%), stratified by TARGET."""
    rows = application.select(KEY, LABEL)
    return sampling.stratified_split(rows, KEY, LABEL, seed=seed).select(KEY, LABEL, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible stratified 70/15/15 split of the applications (seed 42)."""
    return split_assignment(load_application(spark, data_dir))


def inner_split(assignment: DataFrame, seed: int = SEED) -> DataFrame:
    """The train rows of ``assignment`` with inner_split 'holdout' (15%) or 'fit', label-blind."""
    train = assignment.where(F.col("split") == "train").select(KEY, LABEL)
    return sampling.holdout_split(train, KEY, seed=seed)


def selector_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unstratified 85/15 split of the training rows, used only to rank features."""
    return inner_split(split_assignment(load_application(spark, data_dir))).select(KEY, "inner_split")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per TARGET value: its row count and the weight N / (k * n) that balances the classes."""
    app = load_application(spark, data_dir).select(LABEL)
    return sampling.balanced_weights(app, LABEL).select(
        F.col(LABEL).cast("int").alias(LABEL), "n", "weight"
    )


def fixed_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight per application: 1.0 when repaid, 11.0 when not."""
    app = load_application(spark, data_dir)
    return app.select(KEY, LABEL, sampling.fixed_weights(F.col(LABEL)).alias("weight"))


BALANCED_CLASS_WEIGHTS_SQL = """
SELECT TARGET, COUNT(*) AS n,
       (SELECT COUNT(*) FROM application)::DOUBLE
       / ((SELECT COUNT(DISTINCT TARGET) FROM application) * COUNT(*)) AS weight
FROM application GROUP BY TARGET
"""

FIXED_CLASS_WEIGHTS_SQL = """
SELECT SK_ID_CURR, TARGET, CASE WHEN TARGET = 0 THEN 1.0 ELSE 11.0 END::DOUBLE AS weight
FROM application
"""
