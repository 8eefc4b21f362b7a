"""Chat formatting of reply trees.

Messages refer to the message they answer. Iterative self-joins follow these references:
each round doubles how far up a message sees, so long threads take few rounds. Every
message without replies ends a branch; branches are ranked by the scores of their
messages, and each chosen branch is written as one conversation. Built-in Spark functions
do all of the work.

A turn is written as ``<|start|>role<|message|>text<|end|>``. Inside roles and texts every
``<|`` gets a backslash between its characters (one more if some stand there already), so
no text can forge a mark and ``unescape`` gives back exactly what was put in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.session import shared_dir

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _ancestors(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Jump tables, the k-th leading 2**k messages up, and each message's sum of scores up to
    its root. Messages on or below a circle of references have no root and are left out."""
    known = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("there"))
    links = messages.select("tree_id", "message_id", "parent_id", "score").join(known, ["tree_id", "parent_id"], "left")
    step = links.select("tree_id", "message_id", F.expr("if(there, parent_id, null)").alias("up"), "score").checkpoint()
    jumps: list[DataFrame] = []
    done = step.where("up is null").drop("up")
    deepest = None
    while (climbing := step.where("up is not null")).limit(1).count():
        if deepest is None:
            deepest = step.groupBy("tree_id").count().agg(F.max("count")).first()[0]
        if 2 ** len(jumps) > deepest:
            break
        jumps.append(climbing)
        upper = done.withColumn("up", F.lit(None).cast(step.schema["up"].dataType)).unionByName(climbing)
        upper = upper.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("further"), F.col("score").alias("more"))
        step = (climbing.join(upper, ["tree_id", "up"])
                .select("tree_id", "message_id", F.col("further").alias("up"), (F.col("score") + F.col("more")).alias("score"))
                .checkpoint())
        done = done.unionByName(step.where("up is null").drop("up"))
    return jumps, done


def ranked_branches(messages: DataFrame, branches: int) -> tuple[DataFrame, list[DataFrame]]:
    """The ``branches`` best root-to-leaf paths of each tree, by the sum of their messages' scores."""
    jumps, totals = _ancestors(messages)
    answered = messages.select("tree_id", F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    leaves = totals.join(answered, ["tree_id", "message_id"], "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id")
    return (leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
            .select("tree_id", "branch", "message_id")), jumps


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation per chosen branch.

    ``messages`` has tree_id, message_id, parent_id, role, text and score; further columns
    are ignored. Returned are tree_id, branch (1 is best), n_turns, conversation and
    learned: the places (start from 0, length) of the assistant's texts, on which a model
    is trained.

    Branches rank by the sum of their scores, ties by the last message's id. A parent that
    is not in the tree counts as none. Null roles and texts are empty, null scores 0. Of
    rows that repeat a message_id the smallest stays. Rows without tree_id or message_id
    belong to no tree.
    """
    shared_dir(messages.sparkSession)
    rows = messages.select(
        "tree_id", "message_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    rows = (rows.where("tree_id is not null and message_id is not null").groupBy("tree_id", "message_id")
            .agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("m")).select("tree_id", "message_id", "m.*")
            .checkpoint())
    leaves, jumps = ranked_branches(rows, branches)
    path = leaves.withColumn("above", F.lit(0))
    for k in range(len(jumps) - 1, -1, -1):  # each message so far, and the one 2**k above it
        higher = F.struct(F.col("up").alias("message_id"), (F.col("above") + 2 ** k).alias("above"))
        both = F.array(F.struct("message_id", "above"), higher)
        path = (path.join(jumps[k].drop("score"), ["tree_id", "message_id"], "left")
                .select("tree_id", "branch", F.explode(both).alias("m")).select("tree_id", "branch", "m.*")
                .where("message_id is not null"))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    turns = (path.join(rows.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
             .select("tree_id", "branch", "above", (F.col("role") == LEARNED_ROLE).alias("is_learned"),
                     F.length(head).alias("head"), F.concat(head, escape(F.col("text")), F.lit(END)).alias("turn")))
    so_far = Window.partitionBy("tree_id", "branch").orderBy(F.desc("above"))
    turns = turns.withColumn("end", F.sum(F.length("turn")).over(so_far))
    start = F.col("end") - F.length("turn") + F.col("head")
    place = F.struct(start.alias("start"), (F.col("end") - len(END) - start).alias("length"))
    return (turns.groupBy("tree_id", "branch")
            .agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("end", "turn"))).alias("turns"),
                 F.sort_array(F.collect_list(F.when(F.col("is_learned"), place))).alias("learned"))
            .select("tree_id", "branch", "n_turns", F.array_join("turns.turn", "").alias("conversation"), "learned"))


def read_turns(conversation: Column) -> Column:
    """The (role, text) pairs that a formatted conversation was made of."""
    turns = F.split(conversation, r"<\|end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(START) + 1)), MESSAGE, 1)).alias("role"),
        unescape(F.substr(t, F.locate(MESSAGE, t) + len(MESSAGE))).alias("text")))


def read_learned(conversation: Column, learned: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(learned, lambda p: unescape(F.substr(conversation, (p["start"] + 1).cast("int"), p["length"].cast("int"))))


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Reply trees of conversations given as rows of conv_id, turn, role and text.

    Each turn answers the one before; rows that share a turn follow each other by role and
    text, so no row is lost. Rows without conv_id are dropped.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return (conversations.where("conv_id is not null").withColumn("message_id", place)
            .select(F.col("conv_id").alias("tree_id"), "message_id",
                    F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role", "text",
                    F.lit(1.0).alias("score")))
