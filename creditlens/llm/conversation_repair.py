"""Repair of dialogues with lost, damaged and repeated turns, at the least cost.

A dialogue and its edits form a lattice: a node is a place between two turns and
what the repaired dialogue ends with so far; an arc is an edit with a whole-number
cost. An auction finds the cheapest path. Every node has a price, never more than
an arc's cost and the price behind it. The path grows along an arc that costs just
the difference of its prices (a tight one); where there is none, the price of its last node
rises and the path shrinks by one step. Only tight arcs lie on cheapest paths, so
taking the first of them in ASCII order gives the first of all cheapest edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.shared_tables import keep
from creditlens.llm.words import slices

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
NO_VALUE = " "

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What a repaired dialogue ends with: nothing, instructions, the user, the assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Whose turn an edit can add after each of them.
ANSWER = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
STATE_OF_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_PAIRS = {"su", "ua", "au"}
# Turns still missing at the end of a dialogue.
ENDINGS = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

# Turns that one auction covers.
BLOCK_TURNS = 32
# Characters by which turns of one number and role are ordered before their codes decide.
OPENING = 16
MUST_GO = "-"
OUTPUT_ROWS = 1000


def _arcs(turn: str, place: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at a turn in ASCII order: letter, cost and the node that each leads to.

    `turn` is a role's initial, in upper case if its text is cut off, or MUST_GO.
    """
    answer = ANSWER[state]
    yield "D", DELETE_COST, place + 1, state
    yield "I", INSERT_COST, place, answer
    if turn != MUST_GO:
        penalty = TRUNCATED_COST if turn.isupper() else 0
        role = STATE_OF_INITIAL.get(turn.lower())
        if role == answer or (role, state) == (SYSTEM, EMPTY):
            yield "K", penalty, place + 1, role
        yield "R", REROLE_COST + penalty, place + 1, answer


@lru_cache(maxsize=1 << 16)
def _auction(turns: str, ends: tuple[int, ...]) -> tuple[tuple[int, str, int], ...]:
    """For each state before `turns`: the least cost of all that follows, the edits here, the state after them.

    `ends` has the price of each state behind the last turn.
    """
    prices = [[0] * len(ends) for _ in turns] + [list(ends)]
    found = []
    for start in range(len(ends)):
        path, edits = [(0, start)], []
        while path[-1][0] < len(turns):
            place, state = path[-1]
            arcs = [(cost + prices[i][s], edit, (i, s)) for edit, cost, i, s in _arcs(turns[place], place, state)]
            least = min(total for total, _, _ in arcs)
            if prices[place][state] < least:
                prices[place][state] = least
                if edits:
                    path.pop()
                    edits.pop()
            else:
                _, edit, node = next(arc for arc in arcs if arc[0] == least)
                path.append(node)
                edits.append(edit)
        found.append((prices[0][start], "".join(edits), path[-1][1]))
    return tuple(found)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the first in ASCII order.

    Blocks of turns are solved from the last to the first, each with the prices
    that the one behind it found, so the work grows with the number of turns.
    """
    ends = tuple(INSERT_COST * len(ENDINGS[state]) for state in range(len(ENDINGS)))
    cost, solved = 0, []
    for first in reversed(range(0, len(turns), BLOCK_TURNS)):
        least = min(ends)
        cost += least
        solved.append(_auction(turns[first : first + BLOCK_TURNS], tuple(end - least for end in ends)))
        ends = tuple(price for price, _, _ in solved[-1])
    state, edits = EMPTY, []
    for block in reversed(solved):
        _, letters, state = block[state]
        edits.append(letters)
    return cost + ends[EMPTY], "".join(edits) + ENDINGS[state]


def _rows(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in slices(batches):
        yield from zip(*(batch[column].to_pylist() for column in columns), strict=True)


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, OUTPUT_ROWS)):
        columns = [pa.array(values, kind) for values, kind in zip(zip(*some, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names)


def _order() -> list[Column]:
    """Order of turns within a dialogue, the same in each pass over it."""
    return [F.col("turn"), F.col("role"), F.col("opening"), F.col("code")]


def _coded(turns: DataFrame) -> DataFrame:
    """Turns with what identifies and orders their texts without carrying them."""
    text = F.coalesce("text", F.lit(NO_VALUE))
    return turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(NO_VALUE)).alias("role"), text.alias("text"),
        F.substring(text, 1, OPENING).alias("opening"), F.unhex(F.md5(text)).alias("code"),
    )


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _plan(turns: Iterator[tuple]) -> tuple:
    """Fault counts and edits of one dialogue, from its distinct turns in order."""
    kinds, numbers, lowest, highest = [], 0, None, None
    counts = dict.fromkeys(COUNTS, 0)
    before = None
    for _, turn, initial, blank, truncated, is_first, times in turns:
        if turn is not None and turn != highest:
            lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
        counts["illegal"] += times - 1 + (before is not None and before + initial not in LEGAL_PAIRS)
        before = initial
        if blank:
            counts["blank"] += times
        elif is_first:
            counts["duplicate"] += times - 1
            counts["truncated"] += truncated
            known = initial if initial in STATE_OF_INITIAL else "x"
            kinds.append(known.upper() if truncated else known)
            times -= 1
        else:
            counts["duplicate"] += times
        kinds.append(MUST_GO * times)
    if numbers:
        counts["gaps"] = highest - lowest + 1 - numbers
    counts["cost"], edits = cheapest_edits("".join(kinds))
    return (*counts.values(), edits)


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of each dialogue, and the cheapest edits that repair it.

    `conversations` has conv_id, turn, role and text. Turns are taken by number,
    those without one first, then by role and text. A turn's first fault counts:
    blank, duplicate (same role and text as an earlier one) or truncated (not ended
    by one of `.!?`). A repaired dialogue is empty, or an optional system turn and
    then pairs of user and assistant; blank and duplicate turns must go.

    Returns conv_id, gaps (turn numbers missing between the least and the
    greatest), blank, duplicate, truncated, illegal (neighbours whose roles don't
    follow each other), cost and audit: a letter for each edit in order, K for keep,
    R for another role, D for delete, I for an inserted turn. Null roles and texts
    are one space, which is blank; a null conv_id is a dialogue of its own; other
    columns are not read; an empty table gives no rows.

    Equal turns are counted before they are shuffled, texts stay where they are,
    and a task keeps one letter per turn of a dialogue: no more than its audit has.
    """
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    counted = (
        _coded(conversations)
        .select("conv_id", *_order(), (trimmed == "").alias("blank"),
                (~F.right(trimmed, F.lit(1)).isin(*SENTENCE_ENDS)).alias("truncated"))
        .groupBy("conv_id", *_order(), "blank", "truncated")
        .agg(F.count("*").alias("times"))
    )
    earliest = counted.groupBy("conv_id", "role", "code").agg(F.min(F.struct("turn")).alias("earliest"))
    e, c = earliest.alias("e"), counted.alias("c")
    same = F.lit(True)
    for column in ("conv_id", "role", "code"):
        same &= F.col(f"e.{column}").eqNullSafe(F.col(f"c.{column}"))
    marked = (
        c.join(e, same)
        .select("c.*", F.substring("c.role", 1, 1).alias("initial"),
                F.struct("c.turn").eqNullSafe(F.col("earliest")).alias("is_first"))
        .repartition("conv_id").sortWithinPartitions("conv_id", *_order())
    )
    columns = ["conv_id", "turn", "initial", "blank", "truncated", "is_first", "times"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = ((conv_id, *_plan(turns)) for conv_id, turns in groupby(_rows(batches, columns), itemgetter(0)))
        return _in_batches(plans, ["conv_id", *COUNTS, "audit"], [pa.int64()] * (1 + len(COUNTS)) + [pa.string()])

    longs = ", ".join(f"{name} long" for name in ("conv_id", *COUNTS))
    return marked.select(F.col("conv_id").cast("long"), *columns[1:]).mapInArrow(plan, f"{longs}, audit string")


def _repaired(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired turns of one dialogue; its audit comes first."""
    conv_id, audit, *_ = next(turns)
    state, place = EMPTY, 0
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(turns)[2:]
        if edit == "D":
            continue
        if edit == "K":
            state = STATE_OF_INITIAL[role[0]]
        else:
            state = ANSWER[state]
            role = ROLES[state]
        yield conv_id, place, edit, role, text
        place += 1


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired dialogues: conv_id, place (from 0), edit, role and text.

    `plans` is the result of `plan_repairs` for the same rows. The turns of a
    dialogue follow each other within one partition. Texts are shuffled once and
    pass through a task one at a time, however long their dialogue is. A dialogue
    whose turns are all deleted has no rows.
    """
    turns = _coded(conversations).withColumn("conv_id", F.col("conv_id").cast("long"))
    audits = plans.select("conv_id", "audit")
    together = (
        audits.unionByName(turns, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
        .select("conv_id", "audit", "role", "text")
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches, ["conv_id", "audit", "role", "text"])
        repaired = chain.from_iterable(_repaired(turns) for _, turns in groupby(rows, itemgetter(0)))
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return _in_batches(repaired, ["conv_id", "place", "edit", "role", "text"], types)

    return together.mapInArrow(repair, "conv_id long, place long, edit string, role string, text string")


def _digest(turns: Iterator[tuple]) -> str:
    digest, separator = hashlib.sha256(), ""
    for _, role, text in turns:
        digest.update(f"{separator}{role}:{text}".encode())
        separator = "\n"
    return digest.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """`plan_repairs` with repaired_sha256: SHA-256 of the repaired `role:text` lines, in hex."""
    plans = keep(plan_repairs(conversations), "repair-plans")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches, ["conv_id", "role", "text"])
        digests = ((conv_id, _digest(turns)) for conv_id, turns in groupby(rows, itemgetter(0)))
        return _in_batches(digests, ["of", "digest"], [pa.int64(), pa.string()])

    digests = repaired_turns(conversations, plans).mapInArrow(digest, "of long, digest string")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        *plans.columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
