"""Mixing sources to target weights with hash thresholds instead of a sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.shared_tables import keep
from creditlens.sources.tables import load_table

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
# The hash of a document has 63 bits; each histogram refines by 12 of them.
HASH_BITS = 63
STEP_BITS = 12
STEPS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[int], total_share: float, most_repeats: int
) -> DataFrame:
    """Target size of every source in `sizes` (source, source_size).

    Sources in code-point order, null last, take the weights in turn. A source
    stops at `most_repeats` times its size and the others share the rest by
    weight. Sorted by size per weight, the sources that stop come first, so one
    running total finds the level at which the others end. The table has one row
    per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    shares = (
        sizes.withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", turn.cast("double"))
        .withColumn("most", F.col("source_size").cast("double") * most_repeats)
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(total_share))
        .withColumn(
            "level",
            (F.col("wanted") - F.sum("most").over(by_limit) + F.col("most"))
            / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)),
        )
        .withColumn("stops", F.col("most") <= F.col("level") * F.col("weight"))
    )
    level = F.max(F.when(~F.col("stops"), F.col("level"))).over(everything)
    return shares.withColumn("shared", level).select(
        "source",
        "source_size",
        F.when(F.col("stops"), F.col("most"))
        .otherwise(F.least(F.col("most"), F.col("shared") * F.col("weight")))
        .alias("target"),
    )


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the hash below which a document is taken once more.

    `copies` whole copies of the source fit its target. For the rest a histogram
    of sizes by hash finds the bucket in which the budget runs out, and only that
    bucket is counted again, by finer buckets. Documents with a hash from `cut`
    to `until`, usually one, share the words still `left` in proportion to their
    size, `in_cell` in all. Sources without words have no threshold.
    """
    copies = F.floor(F.col("target") / F.col("source_size"))
    state = targets.where("source_size > 0").select(
        F.col("source").alias("of"),
        copies.cast("long").alias("copies"),
        (F.floor("target") - copies * F.col("source_size")).cast("long").alias("left"),
        F.lit(0).cast("long").alias("cut"),
        F.lit(1 << HASH_BITS - 1).cast("long").alias("until"),
    )
    of_source = F.col("source").eqNullSafe(F.col("of"))
    for step in range(STEPS):
        width = 1 << (HASH_BITS - STEP_BITS * (step + 1))
        inside = sized
        if step:
            in_bucket = (F.col("hash") >= F.col("cut")) & (F.col("hash") < F.col("until"))
            inside = sized.join(state.select("of", "cut", "until"), of_source & in_bucket)
        bucket = F.shiftrightunsigned("hash", HASH_BITS - STEP_BITS * (step + 1))
        histogram = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("in_cell"))
        running = F.sum("in_cell").over(Window.partitionBy("source").orderBy("bucket"))
        ends = histogram.withColumn("running", running)
        first = F.min(F.struct("bucket", "running", "in_cell")).alias("end")
        state = keep(
            ends.join(state.select("of", "copies", "left"), of_source & (F.col("running") > F.col("left")))
            .groupBy("of", "copies", "left")
            .agg(first)
            .select(
                "of",
                "copies",
                (F.col("left") - F.col("end.running") + F.col("end.in_cell")).alias("left"),
                (F.col("end.bucket") * width).alias("cut"),
                (F.col("end.bucket") * width + (width - 1)).alias("until"),
                F.col("end.in_cell").alias("in_cell"),
            ),
            "mix-thresholds",
        )
    return state


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: int = MOST_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """How many words of every document a mix by source weight takes.

    `documents` has doc_id, text and source. The mix is `total_share` times all
    words, shared by `source_targets`. Returns doc_id, size, source_size, target
    and taken, one row per input row. `taken` is the size times the number of
    copies; where a source's budget runs out within a document, that document
    gives its first words only, so the sum over a source is its target to within
    a few words. The same input always gives the same mix.

    A null or blank text has size 0 and is never taken. A null source is a source
    of its own. Rows that repeat a doc_id share one hash and are taken alike.
    Other columns are not read. An empty table gives an empty result.
    """
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    sized = keep(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), hashed.alias("hash")),
        "mix-sizes",
    )
    sizes = keep(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    targets = keep(source_targets(sizes, weights, total_share, most_repeats), "mix-targets")
    limits = hash_thresholds(sized, targets)
    limits = keep(
        targets.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("of", F.col("source")).drop("source"),
        "mix-limits",
    )
    extra = (
        F.when(F.col("hash") < F.col("cut"), F.col("size"))
        .when(F.col("hash") <= F.col("until"), F.floor(F.col("size") * F.col("left") / F.col("in_cell")))
        .otherwise(0)
    )
    taken = F.coalesce(F.col("size") * F.col("copies") + extra, F.lit(0)).cast("long")
    return sized.join(limits, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken")
    )


def mixed_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return mix_sources(load_table(spark, data_dir, "documents"))


def repeat_by_mix(documents: DataFrame, **options) -> DataFrame:
    """The rows of `documents` as often as `mix_sources` takes them, always whole.

    A document that the mix takes in part stays once if that part is half of it
    or more. Rows that repeat a doc_id count as one document.
    """
    mixed = mix_sources(documents, **options).where("taken > 0")
    copies = mixed.groupBy(F.col("doc_id").alias("__mixed_id")).agg(
        F.round(F.first("taken") / F.first("size")).cast("int").alias("__copies")
    )
    copy = F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")
    return (
        documents.join(copies.where("__copies > 0"), documents["doc_id"].eqNullSafe(F.col("__mixed_id")))
        .select(*[documents[c] for c in documents.columns], copy)
        .drop("__copy")
    )
