"""Conversations from reply trees.

Messages point to the message they answer.  Self-joins that double the
distance each time give every message its depth, its path's total score and
its ancestors 1, 2, 4, ... steps up, so a thread of a thousand messages takes
ten joins.  The best-scored branches of each tree are then formatted, with
the spans that a model should learn from.

A formatted turn is ``<|start|>role<|message|>text<|end|>`` and a line break.
In roles and texts a backslash goes between ``<`` and ``|``, one more than
there was, so that control strings never occur in them and all can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.stages import write_stage
from shelfwise.session import scratch_dir

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def thread_turns(turns: DataFrame) -> DataFrame:
    """Plain conversations ``(conv_id, turn, role, text)`` as trees in which each turn answers the one before.

    Turns are ordered by ``turn``, then role and text; repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.withColumn("message_id", F.row_number().over(order).cast("bigint"))
            .select(F.col("conv_id").alias("tree_id"), "message_id",
                    F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def climb(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``node``, ``depth`` and ``total`` (score) of each message, and for each power of two the ancestor that far up.

    Messages in a circle of replies reach no root and are left out.
    """
    spark, path = messages.sparkSession, scratch_dir(messages.sparkSession, "replies")
    nodes = messages.select(F.col("node").alias("up"))
    found = messages.join(nodes, F.col("parent") == F.col("up"), "left").select(
        "node", "up", F.lit(1).cast("bigint").alias("depth"), F.coalesce("score", F.lit(0.0)).alias("total"))
    schema = T.StructType([*found.schema, T.StructField("step", T.IntegerType())])
    count, jumps = messages.count(), []
    while True:
        step = len(jumps)
        found.write.parquet(f"{path}/step={step}")
        written = spark.read.schema(schema).parquet(path)
        climbing = written.where(f"step = {step} and up is not null").drop("step")
        if 2 ** step > count or climbing.isEmpty():
            return written.where("up is null").select("node", "depth", "total"), jumps
        jumps.append(climbing.select("node", "up"))
        # Messages at their root are only looked up from then on, so one long thread costs the others nothing.
        above = written.where(f"step = {step} or up is null").select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("plus"))
        found = climbing.join(above, "up").select(
            "node", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("plus")).alias("total"))


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each reply tree, each as one conversation.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``.
    Paths are ranked by mean score, then length, then the leaf's id; the
    first ``branches`` of a tree are formatted.  Returns ``tree_id``,
    ``branch`` (the rank, from 1), ``n_turns``, ``formatted`` and
    ``learned``: the spans (start from 0 and length, in characters of
    ``formatted``) of the assistant's texts.

    A null or unknown parent makes a message a root.  Of messages that share
    an id in a tree, the smallest by parent, role and text counts.  Null roles
    and texts are empty, null scores 0, and rows without a tree id form one
    tree.  An empty table gives no rows.  Other columns are ignored.
    """
    node = F.struct(F.col("tree_id"), F.col("message_id"))
    rest = F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                    "score")
    unique = messages.groupBy(node.alias("node")).agg(F.min(rest).alias("rest"))
    parent = F.when(F.col("rest.parent_id").isNotNull(), F.struct(F.col("node.tree_id").alias("tree_id"),
                                                                  F.col("rest.parent_id").alias("message_id")))
    stored = write_stage(unique.select("node", parent.alias("parent"), "rest.role", "rest.text", "rest.score"), "messages")
    reached, jumps = climb(stored.select("node", "parent", "score"))
    leaves = reached.join(stored.select(F.col("parent").alias("node")), "node", "left_anti")
    order = Window.partitionBy("node.tree_id").orderBy((F.col("total") / F.col("depth")).desc(), F.desc("depth"), "node")
    chosen = leaves.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)

    path = chosen.select(F.col("node.tree_id").alias("tree_id"), "branch", "node")
    for jump in reversed(jumps):
        both = F.array_compact(F.array("node", "up"))
        path = path.join(jump, "node", "left").select("tree_id", "branch", F.explode(both).alias("node"))

    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    turns = (path.join(reached.select("node", "depth"), "node").join(stored, "node")
             .select("tree_id", "branch", "depth", "role", head.alias("head"), escape(F.col("text")).alias("body")))
    size = F.length("head") + F.length("body") + len(END)
    before = F.sum(size).over(Window.partitionBy("tree_id", "branch").orderBy("depth")) - size
    turn = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("written"), "role",
                    F.struct((before + F.length("head")).alias("start"), F.length("body").alias("length")).alias("span"))
    spoken = F.filter("turns", lambda t: t["role"] == LEARNED_ROLE)
    return (turns.select("tree_id", "branch", turn.alias("turn")).groupBy("tree_id", "branch")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("tree_id", "branch", F.size("turns").cast("bigint").alias("n_turns"),
                    F.array_join(F.col("turns.written"), "").alias("formatted"), spoken["span"].alias("learned")))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation."""
    written = F.split(formatted, r"<\|end\|>\n")
    parts = F.transform(F.slice(written, F.lit(1), F.size(written) - 1), lambda t: F.split(t, r"<\|message\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(F.substring(p[0], len(START) + 1, 2**31 - 1)).alias("role"),
                                                 unescape(p[1]).alias("text")))


def read_learned(formatted: Column, learned: Column) -> Column:
    """The texts under the spans that a model learns from."""
    return F.transform(learned, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and describe what the formatted text gives back.

    Per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line
    break, text, line break per turn), ``loss_chars`` and ``loss_sha256`` (of
    the assistant's texts, joined) and ``formatted_chars``.
    """
    written = format_branches(thread_turns(turns))
    told = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = written.select("tree_id", "formatted", told.alias("told"), F.size(read_turns(F.col("formatted"))).alias("n"),
                          F.array_join(read_learned(F.col("formatted"), F.col("learned")), "").alias("loss"))
    return read.select(F.col("tree_id").alias("conv_id"), F.col("n").cast("bigint").alias("n_turns"),
                       F.sha2("told", 256).alias("turns_sha256"), F.length("loss").cast("bigint").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))
