"""Conversations from reply trees, with DataFrame functions only.

Every message names the one that it answers.  Repeated self-joins double the
distance over which each message knows its ancestors, so a tree of any depth d
takes log2(d) joins.  Leaves are ranked by the score of their branch, and each
chosen branch is formatted as one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haplospark.session import stage

# Marks of the chat template.
TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What follows "<" or "[" in strings that chat models read as control marks, in this template and in others.
_CONTROL = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\]"


def escape(text: Column) -> Column:
    r"""Put one more backslash inside each control string: ``</s>`` becomes ``<\/s>``."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def _match(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join on the tree, which may be null, and on column ``on``; the right side's keys go."""
    named = right.withColumnRenamed("tree_id", "other_tree").withColumnRenamed(on, "other_key")
    same = F.expr(f"tree_id <=> other_tree AND {on} = other_key")
    return left.join(named, same, how).drop("other_tree", "other_key")


def branches(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, node_id, height, score) for each message on the way from a root to a leaf.

    ``messages`` has tree_id, node_id (unique in its tree), parent_id and score.
    A message whose parent is missing is a root.  Messages that answer each
    other in a circle have no root and are left out.
    """
    key = ["tree_id", "node_id"]
    nodes = stage(messages.select(*key, "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")))
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))

    # Jumps of one message; each further table joins a jump with the one that starts where it ends.
    # Messages whose next jump would leave the tree drop out, so only long branches are joined often.
    parents = _match(nodes, known, "parent_id", "left")
    every_message = stage(parents.select(*key, F.when(F.col("known"), F.col("parent_id")).alias("up"), F.lit(1).alias("steps")))
    jumps, lengths, reach = every_message.where("up IS NOT NULL"), [], nodes.count()
    while not jumps.isEmpty() and 1 << len(lengths) < 2 * reach:
        lengths.append(jumps)
        ends = jumps.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"))
        jumps = stage(_match(jumps, ends, "up").select(*key, F.col("next").alias("up"), (2 * F.col("steps")).alias("steps")))
    # Leaves answer a root and are not answered; with each jump length, all that is reached so far jumps on.
    answered = every_message.select("tree_id", F.col("up").alias("node_id"))
    circling = jumps.select(*key)
    inner = answered.unionByName(circling).where("node_id IS NOT NULL").distinct()
    reached = _match(every_message, inner, "node_id", "left_anti").select(
        "tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).alias("height"))
    for length in lengths:
        further = _match(reached, length, "node_id").select("tree_id", "leaf_id", F.col("up").alias("node_id"),
                                                           (F.col("height") + F.col("steps")).alias("height"))
        reached = stage(reached.unionByName(further))
    return _match(reached, nodes.drop("parent_id"), "node_id")


def format_conversations(messages: DataFrame, per_tree: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row per chosen branch: tree_id, leaf_id, branch_rank, n_turns, branch_score, formatted, loss_spans.

    ``messages`` has tree_id, node_id, parent_id, role, text and score.  A
    branch's score is the mean over its messages; the ``per_tree`` best branches
    of a tree are formatted, longer ones and then smaller leaf ids first among
    equals.  ``loss_spans`` holds start (from 0) and length, in characters, of
    each text of ``trained_role`` in ``formatted``.  Control strings inside
    roles and texts are escaped, see ``escape``; null ones are empty.
    """
    paths = branches(messages)
    chosen = (paths.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("branch_score"), F.count("*").alias("n_turns"))
              .withColumn("branch_rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(
                  F.desc("branch_score"), F.desc("n_turns"), "leaf_id")))
              .where(F.col("branch_rank") <= per_tree))
    contents = messages.select("tree_id", "node_id",
                               *(escape(F.coalesce(x, F.lit(""))).alias(x) for x in ("role", "text")))
    turns = _match(_match(paths.drop("score"), chosen, "leaf_id"), contents, "node_id")
    start = F.concat(F.lit(TURN_START), "role", F.lit(ROLE_END))
    turn = F.struct((-F.col("height")).alias("order"), F.concat(start, "text", F.lit(TURN_END)).alias("turn"),
                    F.length(start).alias("before"), F.length("text").alias("length"),
                    (F.col("role") == trained_role).alias("trained"))
    whole = (turns.groupBy("tree_id", "leaf_id", "branch_rank", "n_turns", "branch_score")
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    spans = F.expr("""
        aggregate(turns,
                  named_struct('at', 0, 'spans', cast(array() AS array<struct<start: int, length: int>>)),
                  (done, t) -> named_struct(
                      'at', done.at + length(t.turn),
                      'spans', if(t.trained, concat(done.spans, array(named_struct(
                          'start', done.at + t.before, 'length', t.length))), done.spans))).spans""")
    return whole.select("tree_id", "leaf_id", "branch_rank", "n_turns", "branch_score",
                        F.concat_ws("", "turns.turn").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, as array<struct<role, text>>."""
    turns = F.filter(F.split(formatted, F.lit(r"\Q" + TURN_START + r"\E")), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, ROLE_END, 1)).alias("role"),
        unescape(F.regexp_replace(F.regexp_replace(t, r"(?s)^.*?<\|im_sep\|>", ""), r"<\|im_end\|>$", "")).alias("text")))


def read_trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def linear_trees(conversations: DataFrame) -> DataFrame:
    """Messages for plain conversations (conv_id, turn, role, text): each row answers the one before it.

    Rows with the same turn follow each other by role and text; all scores are equal.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.cast("long").alias("node_id"),
        F.when(place > 1, (place - 1).cast("long")).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation and return what its formatted text reads back as."""
    found = format_conversations(linear_trees(conversations))
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text,
                                                                                      F.lit("\n"))), "")
    trained = read_trained_text(F.col("formatted"), F.col("loss_spans"))
    return found.select(F.col("tree_id").alias("conv_id"), F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
                        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                        F.length(trained).cast("long").alias("loss_chars"),
                        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
