"""Repair damaged conversations with the fewest changes.

A sound conversation is empty, or has an optional system turn first and then user
and assistant turns in alternation, starting with the user and ending with the
assistant. Blank and repeated turns have to go. Each turn is kept, given another
role or deleted, and empty turns can be inserted anywhere; ``Costs`` says what each
change costs. Of the cheapest repairs the one whose changes, written as initials in
order (D, I, K, R), come first in ASCII order is taken.

The repair is found by depth-first branch and bound. Bounds for the turns that are
left come from an easier problem, in which a conversation may end after any turn.
Its cost plus the two turns that can be missing at the end is a first limit, so the
search is done in time proportional to the number of turns.

The search sees a turn's role initial and faults only, one letter each. Texts stay
in Spark's tables and are joined to the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstats.llm.store import stored


class Costs(NamedTuple):
    """What a change costs. Keeping a truncated turn, with its role or another, costs ``truncated`` more."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


# What the last turn so far was. A conversation may end at START or after ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The role that has to come next; only a conversation's first turn can be the system's instead.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
BLANK, DUPLICATE, TRUNCATED, SOUND = "BDT."


def _steps(turn: str | None, last: int, costs: Costs) -> Iterator[tuple[str, int, int, int]]:
    """Changes that can come next, in ASCII order: initial, turns read, last turn then, cost."""
    if turn is not None:
        yield "D", 1, last, costs.delete
    yield "I", 0, NEXT[last], costs.insert
    if turn is not None and turn[1] not in (BLANK, DUPLICATE):
        more, role = costs.truncated * (turn[1] == TRUNCATED), INITIALS.get(turn[0])
        if role == NEXT[last] or (role == SYSTEM and last == START):
            yield "K", 1, role, more
        yield "R", 1, NEXT[last], costs.rerole + more


def _bounds(turns: list[str], costs: Costs) -> list[list[int]]:
    """The least cost of the turns from each one on, after each last turn, if the end may follow any turn."""
    bounds = [[0] * 4]
    for turn in reversed(turns):
        after = bounds[-1]
        read = [min(cost + after[then] for _, n, then, cost in _steps(turn, last, costs) if n) for last in range(4)]
        for _ in range(2):  # two turns inserted in a row lead back to the same role
            read = [min(read[last], costs.insert + read[NEXT[last]]) for last in range(4)]
        bounds.append(read)
    return bounds[::-1]


def cheapest_repair(turns: list[str], costs: Costs = Costs()) -> tuple[int, str]:
    """The least cost, and the initials of the changes. Each turn is its role's initial and its fault."""
    bounds = _bounds(turns, costs)
    limit, best = bounds[0][START] + 2 * costs.insert + 1, ""
    cheapest = [[limit] * 4 for _ in range(len(turns) + 1)]
    audit: list[str] = []
    # Each entry: how many changes came before it, the change, turns read, last turn, cost so far.
    stack = [(0, "", 0, START, 0)]
    while stack:
        depth, change, read, last, cost = stack.pop()
        if cost + bounds[read][last] >= limit or cost >= cheapest[read][last]:
            continue  # an earlier one was as cheap, and comes first in ASCII order
        cheapest[read][last] = cost
        del audit[max(0, depth - 1) :]
        audit.append(change)
        if read == len(turns) and last in (START, ASSISTANT):
            limit, best = cost, "".join(audit)
        steps = list(_steps(turns[read] if read < len(turns) else None, last, costs))
        stack += [(depth + 1, c, read + n, then, cost + more) for c, n, then, more in reversed(steps)]
    return limit, best


def _repaired_roles(turns: list[str], audit: str) -> Iterator[tuple[int | None, str | None]]:
    """For each turn of the result, which turn it was (from 1) and its new role, if that changed."""
    read, last = 0, START
    for change in audit:
        read += change != "I"
        if change == "D":
            continue
        last = INITIALS[turns[read - 1][0]] if change == "K" else NEXT[last]
        role = None if change == "K" else "user" if last == USER else "assistant"
        yield (None if change == "I" else read), role


def _without_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The rows by turn, NULL first: conv_id, turn, role, text, at (from 1), and state, the role's initial and the fault.

    A turn's first fault counts: blank, duplicate (role and text as in an earlier
    row), truncated (no ``.``, ``!`` or ``?`` at its end). NULL roles and texts are
    one space. Rows of one turn follow by role and text.
    """
    spaced = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = conversations.select("conv_id", "turn", spaced("role"), spaced("text"))
    digest = F.sha2(F.col("text"), 256)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = _without_space(F.col("text"))
    fault = (
        F.when(said == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.substring(said, -1, 1).isin(*".!?"), TRUNCATED).otherwise(SOUND)
    )
    initial = F.when(F.substring("role", 1, 1).isin(*INITIALS), F.substring("role", 1, 1)).otherwise("-")
    return (
        rows.select("*", F.row_number().over(order).alias("at"), digest.alias("digest"))
        .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("at")))
        .select("conv_id", "turn", "role", "text", "at", F.concat(initial, fault).alias("state"))
    )


def _repair(costs: Costs):
    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, states in zip(batch["conv_id"], batch["states"]):
                turns = [states[i : i + 2] for i in range(0, len(states), 2)]
                cost, audit = cheapest_repair(turns, costs)
                result = [{"at": at, "new_role": role} for at, role in _repaired_roles(turns, audit)]
                rows.append((conv_id, cost, audit, result))
            yield pd.DataFrame(rows, columns=["conv_id", "cost", "audit", "result"])

    return repair


def repairs(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The cheapest repair of each conversation of ``numbered_turns``: conv_id,
    cost, audit, and result, with ``at`` and ``new_role`` of each remaining turn.
    An inserted turn has no ``at``."""
    id_type = dict(turns.dtypes)["conv_id"]
    states = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "state"))).alias("turns"))
    # Ids as text, because pandas turns whole numbers next to a NULL into inexact floats.
    found = states.select(F.col("conv_id").cast("string"), F.concat_ws("", "turns.state").alias("states")).mapInPandas(
        _repair(costs), "conv_id string, cost long, audit string, result array<struct<at:int,new_role:string>>"
    )
    return found.withColumn("conv_id", F.col("conv_id").cast(id_type))


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 1), role, text. Inserted turns have an empty text."""
    kept = found.select("conv_id", F.posexplode("result").alias("turn", "new")).select("conv_id", F.col("turn") + 1, "new.*")
    kept = kept.toDF("to_conv", "to_turn", "from_at", "new_role")
    joined = kept.join(turns, F.col("to_conv").eqNullSafe(F.col("conv_id")) & (F.col("from_at") == F.col("at")), "left")
    return joined.select(
        F.col("to_conv").alias("conv_id"), F.col("to_turn").alias("turn"),
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


def repair_report(conversations: DataFrame, ids: DataFrame | None = None, costs: Costs = Costs()) -> DataFrame:
    """What was wrong with each conversation, and its cheapest repair.

    Per conv_id: gaps (missing turn numbers between the first and the last), how
    many turns were blank, duplicate or truncated, illegal (neighbours whose roles
    may not follow each other), cost and audit of the repair, and
    repaired_sha256, the digest of the repaired ``role:text`` lines. ``ids`` can name
    conversations that must be in the result even if no row is left of them: they
    have zeros and the digest of the empty string. Rows with a NULL conv_id are one
    conversation; no rows and no ids give no rows. For its digest, a conversation's
    repaired text is put together in one row.
    """
    turns = stored(numbered_turns(conversations), "turns")
    found = stored(repairs(turns, costs), "repairs")
    before = F.lag(F.substring("state", 1, 1)).over(Window.partitionBy("conv_id").orderBy("at"))
    pair = F.concat("before", F.substring("state", 1, 1))
    faulty = lambda fault, name: F.count_if(F.substring("state", 2, 1) == fault).alias(name)
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = turns.drop("text").withColumn("before", before).groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        faulty(BLANK, "blank"), faulty(DUPLICATE, "duplicate"), faulty(TRUNCATED, "truncated"),
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"),
    )
    line = F.struct("turn", F.concat("role", F.lit(":"), "text").alias("line"))
    texts = repaired_turns(turns, found).groupBy("conv_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    digests = texts.select("conv_id", F.sha2(F.concat_ws("\n", "lines.line"), 256).alias("repaired_sha256"))
    every = found.select("conv_id") if ids is None else ids.select("conv_id").union(found.select("conv_id")).distinct()
    result = every.withColumnRenamed("conv_id", "id")
    for part in (faults, found.drop("result"), digests):
        result = result.join(part, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return result.select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
