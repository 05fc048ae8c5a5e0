"""Reply trees as formatted training conversations.

Messages point at the message they answer. Self-joins that double the distance
each time list all root-to-leaf paths in about log(depth) rounds. Branches are
ranked by their mean message score, and each chosen path becomes one
conversation: a text with marked turns and the spans the training loss covers.

Turns are marked with ``<|im_start|>`` and ``<|im_end|>``. The same strings
inside a message get a backslash after ``<`` (one more if they have some), which
reading takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstats.llm.store import stored

START, END = "<|im_start|>", "<|im_end|>"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def _escaped_role(role: Column) -> Column:
    return F.replace(F.replace(_escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for turn in formatted.split(END + "\n")[:-1]:
        role, _, text = turn.removeprefix(START).partition("\n")
        turns.append((unescaped(role.replace("%0A", "\n").replace("%25", "%")), unescaped(text)))
    return turns


def _join_in_tree(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Rows with the same ``key`` in the same tree; NULL is a tree_id like any other."""
    other = right.withColumnsRenamed({"tree_id": "other_tree", key: "other_key"})
    same = F.col("tree_id").eqNullSafe(F.col("other_tree")) & (F.col(key) == F.col("other_key"))
    return left.join(other, same, how).drop("other_tree", "other_key")


def reply_paths(messages: DataFrame) -> DataFrame:
    """tree_id, leaf, node_id, distance (to the leaf) for each message on each path.

    A message whose parent is NULL or missing is a root. Messages that answer
    each other in a circle have no root and are on no path. Messages with a NULL
    tree_id are one tree.
    """
    links = messages.select("tree_id", "node_id", "parent_id")
    known = links.select("tree_id", F.col("node_id").alias("up"))
    jumps = stored(_join_in_tree(links.withColumnRenamed("parent_id", "up"), known, "up"), "answers")
    leaves = _join_in_tree(links, jumps.select("tree_id", F.col("up").alias("node_id")).distinct(), "node_id", "left_anti")
    paths = stored(leaves.select("tree_id", F.col("node_id").alias("leaf"), "node_id", F.lit(0).alias("distance")), "paths")
    step, messages_left = 1, messages.count()
    while step <= messages_left and not jumps.isEmpty():
        further = _join_in_tree(paths, jumps, "node_id").select(
            "tree_id", "leaf", F.col("up").alias("node_id"), (F.col("distance") + step).alias("distance")
        )
        paths = stored(paths.unionAll(further), "paths")
        next_jump = jumps.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("top"))
        jumps = stored(_join_in_tree(jumps, next_jump, "up").select("tree_id", F.col("top").alias("up"), "node_id"), "answers")
        step *= 2
    circling = _join_in_tree(paths, jumps.select("tree_id", "node_id"), "node_id").select("tree_id", "leaf").distinct()
    return _join_in_tree(paths, circling, "leaf", "left_anti")


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of each tree as formatted conversations.

    ``messages`` has tree_id, node_id (unique in its tree), parent_id, role, text
    and score; further columns are not read. Returns tree_id, branch (rank from
    1), formatted, and loss_spans: start and length, in code points, of each
    assistant text. A NULL role or text is empty, and a NULL score counts as 0.
    Equal branches rank by their leaf's node_id. No message gives no row.
    """
    turn = F.concat(F.lit(START), _escaped_role(F.col("role")), F.lit("\n"))
    body = _escaped(F.col("text"))
    turns = _join_in_tree(
        reply_paths(messages),
        messages.select(
            "tree_id",
            "node_id",
            F.coalesce("score", F.lit(0)).cast("double").alias("score"),
            (F.col("role") == "assistant").alias("learned"),
            F.char_length(turn).alias("text_start"),
            F.char_length(body).alias("text_length"),
            F.concat(turn, body, F.lit(END + "\n")).alias("turn"),
        ),
        "node_id",
    )
    ranked = (
        turns.groupBy("tree_id", "leaf")
        .agg(F.avg("score").alias("branch_score"))
        .withColumn("branch", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.col("branch_score").desc(), "leaf")))
        .where(F.col("branch") <= branches)
    )
    earlier = Window.partitionBy("tree_id", "leaf").orderBy(F.col("distance").desc()).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("turn")).over(earlier), F.lit(0)) + F.col("text_start")
    return (
        _join_in_tree(turns, ranked, "leaf")
        .withColumn("span", F.when(F.col("learned"), F.struct(start.alias("start"), F.col("text_length").cast("long").alias("length"))))
        .groupBy("tree_id", "branch")
        .agg(
            F.array_sort(F.collect_list(F.struct(-F.col("distance"), "turn"))).alias("turns"),
            F.array_sort(F.collect_list("span")).alias("loss_spans"),
        )
        .select("tree_id", "branch", F.concat_ws("", "turns.turn").alias("formatted"), "loss_spans")
    )


def messages_of_conversations(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees.

    Rows are taken by turn, NULL first; each answers the row before it. Rows of
    one turn follow by role and text, and repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("node_id"), "role", "text"
    ).select("tree_id", "node_id", (F.col("node_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, formatted, starts, lengths in zip(*(batch[c] for c in ("conv_id", "formatted", "starts", "lengths"))):
            turns = read_turns(formatted)
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            learned = "".join(unescaped(formatted[s : s + n]) for s, n in zip(starts, lengths))
            sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
            rows.append((conv_id, len(turns), sha(said), len(learned), sha(learned), len(formatted)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return what was read.

    Per conversation: the number of turns, a digest of all roles and texts, and
    the length and digest of the text under the loss spans. Rows with a NULL
    conv_id are one conversation.
    """
    messages = stored(messages_of_conversations(conversations), "messages")
    id_type = dict(messages.dtypes)["tree_id"]
    # As text, because pandas turns whole numbers next to a NULL into inexact floats.
    formatted = format_reply_trees(messages).select(
        F.col("tree_id").cast("string").alias("conv_id"), "formatted", F.col("loss_spans.start").alias("starts"), F.col("loss_spans.length").alias("lengths")
    )
    return formatted.mapInPandas(
        _digest,
        "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    ).withColumn("conv_id", F.col("conv_id").cast(id_type))
