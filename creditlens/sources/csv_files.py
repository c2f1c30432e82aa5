"""Typed tables from CSV files with a header, read by Spark's splittable CSV reader.

Every field is read as text first, then the missing-value tokens of
:mod:`creditlens.sources.csv_lines` become null and each column gets a type:
the one in ``schema`` when given, else ``bigint`` if every non-null token is a
64-bit integer, ``double`` if every one is a decimal number, otherwise
``string`` (a column with no non-null token is ``double``).  Inference is one
aggregate over the files; no row reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.sources.csv_lines import (
    DECIMAL_PATTERN,
    FIELDS,
    INTEGER_PATTERN,
    TYPE,
    null_token,
    read_token,
    split_fields,
    strip_carriage_return,
)

HEADER = "header"
# Different column orders that one load accepts: each is a scan of its own files.
MOST_HEADERS = 100


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Header-named text columns; quoted fields may hold commas and doubled quotes."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def infer_types(text: DataFrame) -> dict[str, T.DataType]:
    """Column types from all tokens, in one aggregate (two flags per column)."""
    aggs = []
    for i, c in enumerate(text.columns):
        tok = null_token(F.col(f"`{c}`"))
        aggs.append(F.bool_and(F.when(tok.isNotNull(), tok.rlike(INTEGER_PATTERN) & tok.try_cast("bigint").isNotNull())).alias(f"i{i}"))
        aggs.append(F.bool_and(F.when(tok.isNotNull(), tok.rlike(DECIMAL_PATTERN))).alias(f"d{i}"))
    flags = text.agg(*aggs).first()
    out: dict[str, T.DataType] = {}
    for i, c in enumerate(text.columns):
        is_int, is_dec = flags[f"i{i}"], flags[f"d{i}"]
        out[c] = T.DoubleType() if is_int is None else T.LongType() if is_int else T.DoubleType() if is_dec else T.StringType()
    return out


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Typed table from the CSV files at ``path``; tokens that do not read as their type are null."""
    text = read_csv_text(spark, path)
    types = {f.name: f.dataType for f in schema.fields} if schema else infer_types(text)
    cols = [c for c in text.columns if c in types]
    return text.select(*[read_token(null_token(F.col(f"`{c}`")), types[c]).cast(types[c]).alias(c) for c in cols])


def file_headers(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """Each different header of the CSV files at ``path``, with the files that have it."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value",
    )
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("line"))
    found = first.groupBy(split_fields(strip_carriage_return(F.col("line"))).alias("names")).agg(
        F.collect_list("file").alias("files")
    ).limit(MOST_HEADERS + 1).collect()
    if len(found) > MOST_HEADERS:
        raise ValueError(f"{path}: more than {MOST_HEADERS} different headers")
    return [(row["names"], row["files"]) for row in found]


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed records of the CSV files at ``path``, and why a record is not usable.

    Returns ``file``, ``reason`` (null for good records), ``record`` (the fields of a
    bad one, as JSON) and the columns of ``schema``, found by header name.  Quoted fields
    may hold commas, doubled quotes and line breaks.  ``reason`` is ``header`` if the
    file's header names a column twice or lacks one, ``fields`` if the record has
    another number of fields than the header, ``type`` if a value does not read as its
    column's type.  Blank lines are no records.  Each file is read by one task, a record at a time.
    """
    parts = []
    for names, files in file_headers(spark, path):
        fields = [f"_{i}" for i in range(len(names))]
        text = spark.read.schema(", ".join(f"{f} string" for f in [*fields, "_bad"])).options(
            header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord="_bad",
        ).csv(files).select("*", F.col("_metadata.file_path").alias("_file"))
        known = len(set(names)) == len(names) and set(schema.names) <= set(names)
        # Tokens, values, reason and result follow one another, so that each is worked out once a record.
        tokens = text.select("*", *[
            (null_token(F.col(fields[names.index(c.name)])) if known else F.lit(None).cast("string")).alias(f"token_{i}")
            for i, c in enumerate(schema)
        ])
        values = tokens.select("*", *[read_token(F.col(f"token_{i}"), c.dataType).alias(f"value_{i}") for i, c in enumerate(schema)])
        unread = reduce(
            lambda a, b: a | b, [F.col(f"token_{i}").isNotNull() & F.col(f"value_{i}").isNull() for i in range(len(schema))]
        )
        reason = F.when(F.lit(not known), HEADER).when(F.col("_bad").isNotNull(), FIELDS).when(unread, TYPE)
        parts.append(values.select("*", reason.alias("reason")).select(
            F.col("_file").alias("file"), "reason",
            F.when(F.col("reason").isNotNull(), F.coalesce("_bad", F.to_json(F.array(*fields)))).alias("record"),
            *[F.when(F.col("reason").isNull(), F.col(f"value_{i}")).cast(c.dataType).alias(c.name) for i, c in enumerate(schema)],
        ))
    empty = spark.createDataFrame([], T.StructType([*(T.StructField(c, T.StringType()) for c in ("file", "reason", "record")), *schema]))
    return reduce(DataFrame.unionByName, parts, empty)
