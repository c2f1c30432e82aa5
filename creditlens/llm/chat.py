"""Dialogues rendered from every participant's point of view, with training masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.sources.tables import load_table

# Roles that instruct the participants and take no part themselves.
INSTRUCTION_ROLES = ("system",)
# Turns that one rendered row covers; longer dialogues continue in further rows.
PART_TURNS = 512
# Turns of one number are counted in so many groups, so no task gets all of them.
GROUPS = 1024
NO_ROLE = "unknown"

HEAD, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>"


def _shown_name(role: Column, speaker: Column) -> Column:
    """How a turn is headed when `speaker` is the assistant."""
    return (
        F.when(role == speaker, "assistant")
        .when(role.isin(*INSTRUCTION_ROLES), role)
        .otherwise(F.concat(F.lit("user name="), role))
    )


def _pieces(turns: DataFrame, most: int) -> DataFrame:
    """The turns of each conv_id and part in order, in pieces of at most `most`.

    Copies of a turn are counted, not gathered. A turn's place in its part is the
    number of turns in earlier groups and, within its own group, before it.
    """
    group = F.struct(
        "conv_id", "part", "said.turn", F.pmod(F.xxhash64("said.role", "said.text"), F.lit(GROUPS)).alias("spread")
    )
    counted = turns.groupBy(group.alias("group"), "said").agg(F.count("*").alias("times"))
    earlier_groups = Window.partitionBy("conv_id", "part").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        turns.groupBy(group.alias("group"))
        .agg(F.count("*").alias("size"))
        .select("group", "size", "group.conv_id", "group.part")
        .select("group", F.coalesce(F.sum("size").over(earlier_groups), F.lit(0)).alias("start"))
    )
    up_to_here = Window.partitionBy("group").orderBy("said").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.col("up_to_here")
    placed = (
        counted.withColumn("up_to_here", F.sum("times").over(up_to_here))
        .join(starts, "group")
        .select("group.conv_id", "group.part", "said", (end - F.col("times")).alias("first"), end.alias("end"))
        .withColumn("piece", F.explode(F.expr(f"sequence(first div {most}, (end - 1) div {most})")))
    )
    times = F.least("end", (F.col("piece") + 1) * most) - F.greatest("first", F.col("piece") * most)
    gathered = placed.groupBy("conv_id", "part", "piece").agg(
        F.sort_array(F.collect_list(F.struct("said", times.cast("int").alias("times")))).alias("counted")
    )
    said = F.flatten(F.transform("counted", lambda turn: F.array_repeat(turn["said"], turn["times"])))
    return gathered.select("conv_id", "part", "piece", said.alias("said"))


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render every dialogue once for each participant, with that speaker as assistant.

    `conversations` has conv_id, turn, role and text. The speaker's own turns
    are headed `assistant`, those of the others `user name=<role>`, and
    instructions `system`. Returns conv_id, speaker, part, piece, n_turns, dialogue
    and trained: the spans (start, length; characters from 0) of what the speaker
    says, closing mark included, which are the only ones to train on.

    A dialogue is cut into parts of `part_turns` turn numbers, so a very long one
    is spread over many rows. A part with more turns than that, since numbers repeat
    or are missing, is cut into pieces of at most `part_turns` turns, numbered from
    0. Turns are ordered by number and, within a piece, by role and text; turns
    without a number have part -1. A
    null text is empty, a null role is the participant `unknown`, and a null
    conv_id is a dialogue of its own. Repeated rows are repeated turns. A
    dialogue of instructions only has no participant and gives no row. Other
    columns are not read.
    """
    turns = conversations.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long").alias("part"),
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            F.coalesce("role", F.lit(NO_ROLE)).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("said"),
    )
    speakers = (
        turns.where(~F.col("said.role").isin(*INSTRUCTION_ROLES))
        .select(F.col("conv_id").alias("of"), F.col("said.role").alias("speaker"))
        .distinct()
    )
    parts = _pieces(turns, part_turns)

    said, speaker = F.col("said"), F.col("speaker")
    messages = F.transform(
        said,
        lambda turn: F.concat(
            F.lit(HEAD), _shown_name(turn["role"], speaker), F.lit(MIDDLE), turn["text"], F.lit(END + "\n")
        ),
    )
    ends = F.transform(
        F.col("messages"),
        lambda _, at: F.aggregate(
            F.slice(F.col("messages"), 1, at + 1), F.lit(0), lambda total, message: total + F.length(message)
        ),
    )
    own_spans = F.transform(
        F.filter(F.arrays_zip(said.alias("turn"), F.col("ends").alias("end")), lambda x: x["turn"]["role"] == speaker),
        lambda x: F.struct(
            (x["end"] - F.length(x["turn"]["text"]) - len(END) - 1).alias("start"),
            (F.length(x["turn"]["text"]) + len(END)).alias("length"),
        ),
    )
    return (
        parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
        .withColumn("messages", messages)
        .withColumn("ends", ends)
        .select(
            "conv_id",
            "speaker",
            "part",
            "piece",
            F.size("said").alias("n_turns"),
            F.array_join("messages", "").alias("dialogue"),
            own_spans.alias("trained"),
        )
    )


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its participants."""
    return rotate_perspectives(load_table(spark, data_dir, "conversations"))
