"""Reply trees as chat conversations: find the branches, rank them, format the best.

A message names the message it answers. Branches (root to leaf) are found by self-joins
that double the distance they cover each time, so a thread of n messages takes log2(n)
joins instead of n. The leaves are ranked by the mean score of their branch, and each chosen
branch becomes one conversation.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Inside
a text, ``<|`` gets a backslash between its two characters (and a backslash more if there
are some already), so no text can hold a control string and every text can be read back
exactly. Roles are URL-encoded. All of it is DataFrame functions.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def as_thread(turns: DataFrame) -> DataFrame:
    """Rows of linear conversations (conv_id, turn, role, text) as messages of reply trees.

    Each row answers the one before it. Rows that share a turn follow each other by role and
    text, so repeated rows stay in. Returns tree_id, message_id, parent_id, role, text, score.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("at"))
    parent = F.when(F.col("at") > 1, F.col("at") - 1)
    return place.select(F.col("conv_id").alias("tree_id"), F.col("at").alias("message_id"), parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def _same(left: DataFrame, right: DataFrame, a: str, b: str) -> Column:
    return left["tree_id"].eqNullSafe(right["to_tree"]) & (left[a] == right[b])


def branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best branches of each tree as rows (tree_id, branch, place, role, text).

    ``branch`` counts from 1 by falling mean score, then by the leaf's id; ``place`` counts
    the branch's messages from 1 at the root. A message whose parent is missing is a root.
    Messages that answer each other in a circle have no root and belong to no branch.
    ``message_id`` must be unique in its tree; a NULL tree_id is a tree like any other.
    """
    checkpoint_root(messages.sparkSession)
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    ids = nodes.select(F.col("tree_id").alias("to_tree"), F.col("message_id").alias("to_id"))
    hop = nodes.join(ids, _same(nodes, ids, "parent_id", "to_id"), "left").select(
        "tree_id", "message_id", F.col("to_id").alias("up"), F.col("score").alias("total"), F.lit(1).alias("place")
    ).checkpoint()
    longest = hop.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 1
    hops = [hop]
    for _ in range(ceil(log2(longest))):
        above = hop.select(F.col("tree_id").alias("to_tree"), F.col("message_id").alias("to_id"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("place").alias("steps"))
        total, place = (F.col(a) + F.coalesce(F.col(b), F.lit(0)) for a, b in (("total", "more"), ("place", "steps")))
        under = hop.where("up is not null")  # the others have reached their root
        further = under.join(above, _same(under, above, "up", "to_id"), "left").select("tree_id", "message_id", F.col("next").alias("up"), total.alias("total"), place.alias("place"))
        hop = further.unionByName(hop.where("up is null")).checkpoint()
        hops.append(hop)

    answered = nodes.select(F.col("tree_id").alias("to_tree"), F.col("parent_id").alias("to_id")).where("to_id is not null").distinct()
    leaves = hop.where("up is null").join(answered, _same(hop, answered, "message_id", "to_id"), "left_anti")
    best = Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("place")).desc(), "message_id")
    members = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= keep).select("tree_id", "branch", "message_id")
    for hop in reversed(hops[:-1]):  # from the leaf: 2**k steps up from all that is known so far
        above = hop.select(F.col("tree_id").alias("to_tree"), F.col("message_id").alias("to_id"), "up")
        both = F.explode(F.array_compact(F.array("message_id", "up"))).alias("message_id")
        members = members.join(above, _same(members, above, "message_id", "to_id")).select("tree_id", "branch", both)
    places = hops[-1].select(F.col("tree_id").alias("to_tree"), F.col("message_id").alias("to_id"), "place")
    text = messages.select(F.col("tree_id").alias("to_tree"), F.col("message_id").alias("to_id"), "role", "text")
    placed = members.join(places, _same(members, places, "message_id", "to_id")).select("tree_id", "branch", "message_id", "place")
    return placed.join(text, _same(placed, text, "message_id", "to_id")).select("tree_id", "branch", "place", "role", "text")


def format_branches(rows: DataFrame) -> DataFrame:
    """One row for each branch: tree_id, branch, and ``pieces``, which joined are the conversation.

    A piece is (text, loss); ``loss`` marks what a model is trained to say: the text of the
    assistant's turns, without role lines and control strings. NULL roles and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    turn = F.array(
        piece(F.concat(F.lit(START), F.url_encode(role), F.lit("\n")), F.lit(False)),
        piece(escape(text), role == TRAINED_ROLE),
        piece(F.lit(END + "\n"), F.lit(False)),
    )
    turns = rows.select("tree_id", "branch", F.struct("place", turn.alias("pieces")).alias("turn"))
    grouped = turns.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return grouped.select("tree_id", "branch", F.flatten("turns.pieces").alias("pieces"))


def formatted(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def loss_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    trained = F.filter(pieces, lambda p: p["loss"])
    return F.array_join(F.transform(trained, lambda p: unescape(p["text"])), "")


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    blocks = F.filter(F.split(conversation, r"<\|im_start\|>"), lambda b: b != "")
    body = lambda block: F.substring_index(F.substr(block, F.instr(block, "\n") + 1), END, 1)
    return F.transform(blocks, lambda b: F.struct(F.url_decode(F.substring_index(b, "\n", 1)).alias("role"), unescape(body(b)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and describe each by what is read back from the output.

    conv_id, n_turns, SHA-256 of all turns (role and text, each closed by a line break), length
    and SHA-256 of the text under the loss mask, and length of the formatted conversation.
    """
    whole = format_branches(branches(as_thread(turns))).select(F.col("tree_id").alias("conv_id"), "pieces", formatted(F.col("pieces")).alias("formatted"))
    read = whole.select("conv_id", loss_text(F.col("pieces")).alias("loss"), "formatted", read_turns(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
