"""Exact duplicates by sorting contents, so that equal texts become neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.shared_tables import keep
from creditlens.sources.tables import load_table

# Characters of the content that the sampled splitters hold.
HEAD_CHARS = 32
_RUNS = "doc_id {id_type}, n_chars long, text_sha256 string, repeated boolean, run long"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each content with the one before it and number the runs of equals."""
    run = TaskContext.get().partitionId() << 33
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        content, ids = batch["content"], batch["doc_id"]
        before = pa.concat_arrays([last[0] if last else pa.nulls(1, content.type), content[:-1]])
        id_before = pa.concat_arrays([last[1] if last else pa.nulls(1, ids.type), ids[:-1]])
        equal = pc.fill_null(pc.equal(content, before), False)
        same_id = pc.or_(
            pc.fill_null(pc.equal(ids, id_before), False),
            pc.and_(pc.is_null(ids), pc.is_null(id_before)),
        )
        runs = pc.add(pc.cumulative_sum(pc.cast(pc.invert(equal), pa.int64())), run)
        run, last = runs[-1].as_py(), (content[-1:], ids[-1:])
        yield pa.RecordBatch.from_arrays(
            [ids, batch["n_chars"], batch["text_sha256"], pc.and_(equal, same_id), runs],
            ["doc_id", "n_chars", "text_sha256", "repeated", "run"],
        )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For every row of `documents` (doc_id, text), the row that stays of its equals.

    Texts are equal when they are the same without ASCII white space. Of equals
    the row with the longest original text stays, then the one with the
    smallest doc_id. Returns doc_id, keep_id, group_size, kept, text_sha256 and
    n_chars, one row per input row.

    Splitters sampled from (first characters, digest, doc_id) deal the rows to
    ranges; each task sorts its range, spilling to disk, and compares neighbours
    in full. The doc_id in the splitters spreads a large group of copies over
    several ranges; its runs, one per range, are then joined by digest.

    A null text is empty, and all empty texts are equal. Of repeated rows (same
    doc_id, equal text) one stays. A null doc_id loses against any other. Other
    columns are not read. An empty table gives an empty result.
    """
    content = documents.select(
        "doc_id",
        normalised(F.col("text")).alias("content"),
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
    ).withColumn("text_sha256", F.sha2(F.col("content"), 256))
    head = F.substring("content", 1, HEAD_CHARS)
    ordered = content.repartitionByRange(head, "text_sha256", "doc_id").sortWithinPartitions(
        head, "text_sha256", "content", "doc_id", F.desc("n_chars")
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    runs = keep(ordered.mapInArrow(_number_runs, _RUNS.format(id_type=id_type)), "content-runs")

    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    by_run = runs.groupBy("text_sha256", "run").agg(best.alias("best"), F.count("*").alias("size"))
    groups = by_run.groupBy("text_sha256").agg(
        F.min("best")["doc_id"].alias("keep_id"), F.sum("size").alias("group_size")
    )
    run_groups = by_run.select("text_sha256", "run").join(groups, "text_sha256").drop("text_sha256")
    return runs.join(run_groups, "run").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & ~F.col("repeated")).alias("kept"),
        "text_sha256",
        "n_chars",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of those equal to it."""
    return exact_duplicates(load_table(spark, data_dir, "documents"))


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of `documents` that `exact_duplicates` keeps, with all their columns."""
    kept = exact_duplicates(documents).where("kept").select(
        F.col("doc_id").alias("__kept_id"), F.col("text_sha256").alias("__kept_digest")
    )
    digest = F.sha2(normalised(documents["text"]), 256)
    found = documents.withColumn("__digest", digest).join(
        kept,
        F.col("__digest").eqNullSafe(F.col("__kept_digest")) & documents["doc_id"].eqNullSafe(F.col("__kept_id")),
    )
    return found.dropDuplicates(["__kept_digest"]).select(*[documents[c] for c in documents.columns])


# The same result, worked out by grouping.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
), ranked AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256, n_chars FROM ranked
"""
