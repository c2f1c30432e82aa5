"""Loading the credit tables and their declared schemas.

Tables are Parquet folders or files named after the table under one data
directory.  Reads go through ``spark.read.parquet`` so that filters and column
selections made later reach the scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 46 application columns in delivery order, with their Spark types.
APPLICATION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("SK_ID_CURR", T.LongType()),
    ("TARGET", T.IntegerType()),
    ("NAME_CONTRACT_TYPE", T.StringType()),
    ("CODE_GENDER", T.StringType()),
    ("FLAG_OWN_CAR", T.StringType()),
    ("FLAG_OWN_REALTY", T.StringType()),
    ("CNT_CHILDREN", T.LongType()),
    ("AMT_INCOME_TOTAL", T.DoubleType()),
    ("AMT_CREDIT", T.DoubleType()),
    ("AMT_ANNUITY", T.DoubleType()),
    ("AMT_GOODS_PRICE", T.DoubleType()),
    ("NAME_TYPE_SUITE", T.StringType()),
    ("NAME_INCOME_TYPE", T.StringType()),
    ("NAME_EDUCATION_TYPE", T.StringType()),
    ("NAME_FAMILY_STATUS", T.StringType()),
    ("NAME_HOUSING_TYPE", T.StringType()),
    ("REGION_POPULATION_RELATIVE", T.DoubleType()),
    ("DAYS_BIRTH", T.LongType()),
    ("DAYS_EMPLOYED", T.LongType()),
    ("DAYS_REGISTRATION", T.DoubleType()),
    ("DAYS_ID_PUBLISH", T.LongType()),
    ("OWN_CAR_AGE", T.DoubleType()),
    ("FLAG_MOBIL", T.LongType()),
    ("FLAG_EMP_PHONE", T.LongType()),
    ("FLAG_WORK_PHONE", T.LongType()),
    ("FLAG_PHONE", T.LongType()),
    ("FLAG_EMAIL", T.LongType()),
    ("OCCUPATION_TYPE", T.StringType()),
    ("CNT_FAM_MEMBERS", T.DoubleType()),
    ("REGION_RATING_CLIENT", T.LongType()),
    ("WEEKDAY_APPR_PROCESS_START", T.StringType()),
    ("HOUR_APPR_PROCESS_START", T.LongType()),
    ("ORGANIZATION_TYPE", T.StringType()),
    ("EXT_SOURCE_1", T.DoubleType()),
    ("EXT_SOURCE_2", T.DoubleType()),
    ("EXT_SOURCE_3", T.DoubleType()),
    ("APARTMENTS_AVG", T.DoubleType()),
    ("FONDKAPREMONT_MODE", T.StringType()),
    ("HOUSETYPE_MODE", T.StringType()),
    ("TOTALAREA_MODE", T.DoubleType()),
    ("WALLSMATERIAL_MODE", T.StringType()),
    ("EMERGENCYSTATE_MODE", T.StringType()),
    ("OBS_30_CNT_SOCIAL_CIRCLE", T.DoubleType()),
    ("DEF_30_CNT_SOCIAL_CIRCLE", T.DoubleType()),
    ("DAYS_LAST_PHONE_CHANGE", T.DoubleType()),
    ("AMT_REQ_CREDIT_BUREAU_YEAR", T.DoubleType()),
]

APPLICATION_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in APPLICATION_COLUMNS]
)

# The 17 past-loan columns reported by the credit bureau.
BUREAU_COLUMNS: list[tuple[str, T.DataType]] = [
    ("SK_ID_CURR", T.LongType()),
    ("SK_ID_BUREAU", T.LongType()),
    ("CREDIT_ACTIVE", T.StringType()),
    ("CREDIT_CURRENCY", T.StringType()),
    ("DAYS_CREDIT", T.LongType()),
    ("CREDIT_DAY_OVERDUE", T.LongType()),
    ("DAYS_CREDIT_ENDDATE", T.DoubleType()),
    ("DAYS_ENDDATE_FACT", T.DoubleType()),
    ("AMT_CREDIT_MAX_OVERDUE", T.DoubleType()),
    ("CNT_CREDIT_PROLONG", T.LongType()),
    ("AMT_CREDIT_SUM", T.DoubleType()),
    ("AMT_CREDIT_SUM_DEBT", T.DoubleType()),
    ("AMT_CREDIT_SUM_LIMIT", T.DoubleType()),
    ("AMT_CREDIT_SUM_OVERDUE", T.DoubleType()),
    ("CREDIT_TYPE", T.StringType()),
    ("DAYS_CREDIT_UPDATE", T.LongType()),
    ("AMT_ANNUITY", T.DoubleType()),
]

BUREAU_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in BUREAU_COLUMNS]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("SK_ID_CURR", T.LongType(), True),
        T.StructField("RUN_ID", T.StringType(), True),
        T.StructField("SPLIT", T.StringType(), True),
        T.StructField("SCORE", T.DoubleType(), True),
        T.StructField("SCORED_AT", T.TimestampType(), True),
        T.StructField("LOADED_AT", T.TimestampType(), True),
    ]
)

APPLICATION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("FILE_NAME", T.StringType(), True),
        T.StructField("LINE_NO", T.LongType(), True),
        T.StructField("LINE", T.StringType(), True),
    ]
)

# Parent categoricals that are profiled but never fed to the model.
APPLICATION_TEXT_COLUMNS = [n for n, t in APPLICATION_COLUMNS if isinstance(t, T.StringType)]
BUREAU_TEXT_COLUMNS = [n for n, t in BUREAU_COLUMNS if isinstance(t, T.StringType)]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``application``, ``bureau``, ...) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_application(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "application")


def load_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bureau")


def load_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_scores")


def load_application_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "application_lines")
