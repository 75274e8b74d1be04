"""Repair of conversations whose turns were lost, doubled, cut off or given the wrong role.

A sound conversation is empty, or an optional system message followed by pairs of a user's and an
assistant's turn. The cheapest edits that make it so come from dynamic programming over four states.
Going backward, the costs from each state to the end are kept only at every √n-th turn; going forward,
they are computed again one block at a time while the edits are chosen.

A conversation may hold any share of all rows. Texts are sorted and joined over all tasks; only one
character for each turn meets in the task that finds the conversation's edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidelake.llm.tables import stored

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3

INITIALS = "sua-"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state that the next user's or assistant's turn leads to.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs after the last turn: of the turns still to be inserted.
END = (0, 2 * INSERT, INSERT, 0)
IN_ORDER = {"su", "ua", "au"}

PART = 1 << 16
BLANKS = " \t\n\v\f\r"
EDITS = """conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    script array<struct<edit: string, position: long, role: string>>"""


class Repair(NamedTuple):
    """What was wrong and changed in each conversation, and its turns after that."""

    audits: DataFrame
    turns: DataFrame


@cache
def choices(turn: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """Edits of a turn in a state, in the order of their letters: letter, cost and state after it."""
    initial, fault = divmod(ord(turn) - 65, 4)
    found = [("D", DELETE, state)]
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF if fault == TRUNCATED else 0
        if INITIALS[initial] == "s" and state == START:
            found.append(("K", extra, SYSTEM))
        if INITIALS[initial] == ROLES[NEXT[state]][0]:
            found.append(("K", extra, NEXT[state]))
        found.append(("R", REROLE + extra, NEXT[state]))
    return tuple(found)


def costs_before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state to the end before a turn, from those after it."""
    costs = [min(cost + after[then] for _, cost, then in choices(turn, state)) for state in STATES]
    user, assistant = costs[USER], costs[ASSISTANT]
    costs[USER], costs[ASSISTANT] = min(user, assistant + INSERT), min(assistant, user + INSERT)
    return tuple(min(costs[state], costs[NEXT[state]] + INSERT) for state in STATES)


def cheapest_edits(turns: str) -> Iterator[tuple[str, int, int]]:
    """The ASCII-least of the cheapest edits: letter, turn it stands at, and the state it leads to."""
    block = isqrt(len(turns)) + 1
    starts = range(0, len(turns), block)
    costs, checkpoints = END, []
    for start in reversed(starts):
        checkpoints.append(costs)
        for turn in reversed(turns[start:start + block]):
            costs = costs_before(turn, costs)
    state = START
    for start in starts:
        vectors = [checkpoints.pop()]
        for turn in reversed(turns[start:start + block]):
            vectors.append(costs_before(turn, vectors[-1]))
        for i, turn in enumerate(turns[start:start + block], start):
            now, after = vectors.pop(), vectors[-1]
            letter = "I"
            while letter == "I":
                edits = sorted([*choices(turn, state), ("I", INSERT, NEXT[state])])
                letter, state = next((letter, then) for letter, cost, then in edits
                                     if now[state] == cost + (now if letter == "I" else after)[then])
                yield letter, i, state
    while END[state]:
        state = NEXT[state]
        yield "I", len(turns), state


def repaired(conv_id: int, runs: list[dict]) -> dict:
    """Faults, cost and edits of a conversation from the runs of its turns."""
    turns = "".join(run["codes"] for run in runs)
    positions = [run["start"] + i for run in runs for i in range(len(run["codes"]))]
    faults = [(ord(t) - 65) % 4 for t in turns]
    initials = "".join(INITIALS[(ord(t) - 65) // 4] for t in turns)
    audit, script, cost = [], [], 0
    for letter, i, state in cheapest_edits(turns):
        audit.append(letter)
        if letter == "I":  # no row has a negative position
            cost += INSERT
            script.append({"edit": letter, "position": -1 - len(script), "role": ROLES[state]})
            continue
        cost += DELETE if letter == "D" else (REROLE if letter == "R" else 0) + (CUT_OFF if faults[i] == TRUNCATED else 0)
        if letter != "D":
            script.append({"edit": letter, "position": positions[i], "role": ROLES[state] if letter == "R" else None})
    return {"conv_id": conv_id, "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
            "truncated": faults.count(TRUNCATED), "cost": cost, "audit": "".join(audit), "script": script,
            "illegal": sum(initials[i:i + 2] not in IN_ORDER for i in range(len(initials) - 1))}


def in_order(turns: DataFrame) -> DataFrame:
    """The turns with a position that grows in the order of each conversation."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.withColumns({"content": F.md5(F.concat_ws(":", F.length("role"), "role", "text")),
                             "row": F.monotonically_increasing_id()})
    # Long texts are no good sort keys; the row's number lets equal rows go to several tasks.
    ordered = rows.orderBy("conv_id", F.asc_nulls_first("turn"), "role", F.left("text", F.lit(64)), "content", "row")
    return stored(ordered.drop("row").withColumn("position", F.monotonically_increasing_id()), "turns")


def coded_runs(ordered: DataFrame) -> DataFrame:
    """Each conversation's turns as characters for role and fault, in runs of successive positions."""
    first = ordered.groupBy("conv_id", "content").agg(F.min("position").alias("position"))
    initial = F.position(F.left("role", F.lit(1)), F.lit(INITIALS[:3])) - 1
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    faults = (F.when(last == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
              .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    code = F.char(65 + 4 * F.when((F.col("role") == "") | (initial < 0), 3).otherwise(initial) + faults)
    marked = ordered.join(first.select("position", F.lit(True).alias("first")), "position", "left")
    run = F.array_sort(F.collect_list(F.struct("position", code.alias("code"))))
    runs = marked.groupBy("conv_id", F.expr(f"position div {PART}").alias("part")).agg(
        F.min("position").alias("start"), F.array_join(run["code"], "").alias("codes"))
    return runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "codes"))).alias("runs"))


def repair(turns: DataFrame) -> Repair:
    """Find the faults of each conversation in ``turns`` (conv_id, turn, role, text) and repair it.

    A conversation's rows are taken by turn, nulls first, then by role and text. A turn is blank, a
    duplicate of an earlier one by role and text, or truncated: its last visible character ends no
    sentence. Deleting a turn costs 4, and blank turns and duplicates must go; another role costs 3,
    an inserted empty turn 3, and a truncated turn that stays 3. Null roles and texts count as empty.

    ``audits`` has gaps (turn numbers missing between the first and last), the counts of faults,
    illegal (neighbours in the wrong order of roles), cost and audit, the initials of keep, rerole,
    delete and insert in order. ``turns`` has place, role and text of every turn that remains.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([repaired(**row) for row in batch.to_pylist()], schema)

    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()),
                        ("script", pa.list_(pa.struct([("edit", pa.string()), ("position", pa.int64()), ("role", pa.string())])))])
    ordered = in_order(turns)
    edits = stored(coded_runs(ordered).mapInArrow(edit, EDITS), "edits")
    gaps = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    audits = gaps.join(edits.drop("script"), gaps.conv_id.eqNullSafe(edits.conv_id)).drop(edits.conv_id)
    kept = edits.select("conv_id", F.posexplode("script").alias("place", "edit"))
    kept = kept.select("conv_id", "place", "edit.edit", "edit.position", F.col("edit.role").alias("new_role"))
    texts = ordered.select("position", "role", "text")
    return Repair(audits, kept.join(texts, "position", "left").select(
        "conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
