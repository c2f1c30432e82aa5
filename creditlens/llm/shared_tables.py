"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from creditlens.sources.store import table_root

# Rows that go to a Python worker at a time; each task holds a batch on both sides.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder below the shared root that no other run uses."""
    return table_root(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once and return it as read back.

    Later steps then start from the written table: they repeat no work, and the
    loss of an executor costs no more than its running tasks. Texts can be long,
    so Arrow batches are small while the table is written.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    usual = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(min(BATCH_ROWS, int(usual)) if int(usual) > 0 else BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)
