"""Chat formatting: reply trees to conversations, one training text per chosen path.

Messages name the message they answer.  Self-joins that double their reach on every round
enumerate the way from each leaf up to its root in about log2(depth) joins; the leaves of a
tree are ranked by the scores along their paths, and each chosen path becomes one text with
marked turns and the character spans that training should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segwise.session import stored

START, BODY, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """The text with a backslash before each backslash and before each | that follows <.

    No marker can then occur inside a text, and ``unescaped`` restores it exactly.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(\\|(?<=<)\|)", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def threads(turns: DataFrame) -> DataFrame:
    """Linear conversations ``conv_id, turn, role, text`` as reply trees with one branch each.

    Every message answers the one before it; messages of the same turn follow each other by
    role and text, null turns come first.  The result has ``tree, node, parent, role, text, score``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    rows = turns.select(F.col("conv_id").alias("tree"), node.alias("node"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def reply_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """``tree, branch, leaf, node, depth`` for every message on the ``best`` paths of each tree.

    A path's score is the sum of its messages' scores (null: 0); equal scores go to the longer
    path, then to the smaller leaf.  ``branch`` is the path's rank and ``depth`` starts at 1.  A
    message whose parent does not exist starts a tree of its own under the same key; messages
    that answer each other in a circle are an error.
    """
    spark = messages.sparkSession
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    real = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("real"))
    # Each message's jump: the ancestor ``steps`` above it, and the score and messages in between.
    jumps = nodes.join(real, ["tree", "parent"], "left").select(
        "tree", "node", F.expr("if(real, parent, null)").alias("up"), "score", F.lit(1).cast("long").alias("steps")
    )
    # Messages whose jump has passed their root are finished and only looked up from then on.
    jumps = stored(spark, jumps, "reply-jumps")
    levels, finished = [], jumps.where("up is null")
    while not (waiting := jumps.where("up is not null")).isEmpty():
        if len(levels) > 62:
            raise ValueError("messages answer each other in a circle")
        levels.append(waiting)
        above = finished.union(waiting).select(
            "tree",
            F.col("node").alias("up"),
            F.col("up").alias("next"),
            F.col("score").alias("more"),
            F.col("steps").alias("further"),
        )
        jumps = waiting.join(above, ["tree", "up"]).select(
            "tree",
            "node",
            F.col("next").alias("up"),
            (F.col("score") + F.col("more")).alias("score"),
            (F.col("steps") + F.col("further")).alias("steps"),
        )
        jumps = stored(spark, jumps, "reply-jumps")
        finished = finished.union(jumps.where("up is null"))
    leaves = finished.join(nodes.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("steps"), "node"))
    paths = leaves.withColumn("branch", rank).where(F.col("branch") <= best)
    paths = paths.select("tree", "branch", F.col("node").alias("leaf"), "node", F.col("steps").alias("depth"))
    # From the longest jumps to the shortest, add what lies that far above the messages found so far.
    # Each step is written, as its plan would otherwise hold that of the step before twice.
    paths = stored(spark, paths, "reply-paths")
    for level in reversed(levels):
        jump = level.select("tree", "node", "up", "steps")
        higher = paths.join(jump, ["tree", "node"]).select("tree", "branch", "leaf", F.col("up").alias("node"), (F.col("depth") - F.col("steps")).alias("depth"))
        paths = stored(spark, paths.union(higher), "reply-paths")
    return paths


def format_conversations(messages: DataFrame, best: int = 1, learn_from: str = "assistant") -> DataFrame:
    """``tree, branch, formatted, learned`` for the chosen paths of ``messages``.

    ``formatted`` holds all turns from root to leaf; ``learned`` lists the spans (start and
    length in code points) of the texts whose role is ``learn_from``.  Null roles and texts
    count as empty.  Every tree with a leaf yields its best path; no messages, no rows.  Messages
    whose ``tree`` is null form one tree together.
    """
    # Joins never match nulls, but they do match structs that hold one.
    messages = messages.withColumn("tree", F.struct("tree"))
    paths = reply_paths(messages, best)
    said = messages.select("tree", "node", F.col("role").alias("who"), escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"))
    head = F.concat(F.lit(START), F.col("role"), F.lit(BODY))
    piece = paths.join(said, ["tree", "node"]).select("tree", "branch", "depth", "who", "text", head.alias("head"))
    size = F.char_length("head") + F.char_length("text") + len(END) + 1
    path = Window.partitionBy("tree", "branch").orderBy("depth")
    before = F.sum(size).over(path) - size
    piece = piece.withColumn("start", before + F.char_length("head")).withColumn("length", F.char_length("text"))
    turns = F.sort_array(F.collect_list(F.struct("depth", "who", "start", "length", F.concat("head", "text", F.lit(END + "\n")).alias("piece"))))
    whole = piece.groupBy("tree", "branch").agg(turns.alias("turns"))
    learned = F.filter("turns", lambda t: t["who"] == learn_from)
    return whole.select(
        "tree.tree",
        "branch",
        F.array_join("turns.piece", "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("learned"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned text, parsed from the formatted texts alone.

    Adds ``turns`` (role and text of each) and ``learned_text`` (all text under the spans).
    """
    turn = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"
    part = lambda k: F.regexp_extract_all("formatted", F.lit(turn), F.lit(k))
    turns = F.zip_with(part(1), part(2), lambda r, t: F.struct(unescaped(r).alias("role"), unescaped(t).alias("text")))
    under = F.transform("learned", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.withColumn("turns", turns).withColumn("learned_text", F.array_join(under, ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and return, read back from the result, what identifies each.

    ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed per turn), ``loss_chars,
    loss_sha256`` (all learned text) and ``formatted_chars``.
    """
    back = read_back(format_conversations(threads(turns)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
