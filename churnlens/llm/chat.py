"""Conversations from reply trees, as training text with a loss mask.

A tree is a set of messages that name the message they reply to.  Pointers to ancestors 1, 2,
4, ... steps up are built by joining the messages with themselves, so long threads take few
rounds.  They give the score of every branch from root to leaf; the best branch of each tree
becomes one conversation.

The template writes ``[INST]role``, a line feed, the text and ``[/INST]`` for each message of others, and the
text and ``</s>`` for each answer of the assistant.  Control strings inside texts get a backslash
after their first character, and backslashes are doubled, so the texts can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.storage import checkpointed

CONTROL = r"\\|(?<=\[)(?=/?INST\])|(?<=<)(?=/?s>)"
TURN = r"(?s)\[INST\].*?\[/INST\]|.*?</s>"
ROLE = r"(?s)^\[INST\]((?:[^\\\n]|\\.)*+)\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def best_branches(messages: DataFrame) -> DataFrame:
    """Messages on the best branch of every tree, with their ``depth`` from the root.

    ``messages`` has ``tree``, ``node`` (unique over all trees), ``parent`` (NULL at a root) and ``score``.  A branch
    ranks by its mean score, then by its length, then by its smallest leaf.  A parent that does
    not exist makes a root; messages that reply to each other in a circle are on no branch.
    """
    nodes = checkpointed(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")))
    real = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    steps = nodes.join(real, "parent", "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.col("score").alias("sum"), F.lit(1).alias("length")
    )
    parents = nodes.select(F.col("parent").alias("node")).where("node is not null").distinct()
    levels, total, reach = [checkpointed(steps)], nodes.count(), 1
    while reach < total and levels[-1].where("up is not null").limit(1).count():
        below = levels[-1]
        above = below.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("sum").alias("s"), F.col("length").alias("l"))
        joined = below.join(above, "up", "left").select(
            "tree",
            "node",
            F.col("next").alias("up"),
            (F.col("sum") + F.coalesce("s", F.lit(0.0))).alias("sum"),
            (F.col("length") + F.coalesce("l", F.lit(0))).alias("length"),
        )
        levels.append(checkpointed(joined))
        reach *= 2
    leaves = levels[-1].where("up is null").join(parents, "node", "left_anti")
    rank = F.struct((-F.col("sum") / F.col("length")).alias("mean"), (-F.col("length")).alias("length"), "node")
    best = leaves.groupBy("tree").agg(F.min(rank).alias("best"))
    chosen = best.select(F.col("best.node").alias("node"))
    for level in reversed(levels[:-1]):
        higher = level.join(chosen, "node", "left_semi").where("up is not null").select(F.col("up").alias("node"))
        chosen = checkpointed(chosen.unionByName(higher))
    return levels[-1].join(chosen, "node", "left_semi").select("tree", "node", F.col("length").alias("depth"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text``.  Returns ``conv_id``, the ``formatted`` text and ``loss``,
    the (start, length) of each assistant text in it, in code points.  A NULL role or text is
    written as an empty one.  All turns of one conversation meet in one row, as its text does.
    """
    role, text = escaped(F.coalesce("role", F.lit(""))), escaped(F.coalesce("text", F.lit("")))
    answer = F.coalesce(F.col("role") == "assistant", F.lit(False))
    asked = F.concat(F.lit("[INST]"), F.regexp_replace(role, r"\n", "\\\\\n"), F.lit("\n"), text, F.lit("[/INST]"))
    pieces = turns.select(
        "conv_id",
        "position",
        F.when(answer, F.concat(text, F.lit("</s>"))).otherwise(asked).alias("piece"),
        F.when(answer, F.length(text)).alias("answer"),
    )
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).cast("int")
    placed = pieces.withColumn("start", start)
    ordered = F.array_sort(F.collect_list(F.struct("position", "piece", "start", "answer")))
    return (
        placed.groupBy("conv_id")
        .agg(ordered.alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.col("turns.piece"), "").alias("formatted"),
            F.transform(
                F.filter("turns", lambda t: t["answer"].isNotNull()),
                lambda t: F.struct(t["start"].alias("start"), t["answer"].alias("length")),
            ).alias("loss"),
        )
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and loss texts read back from formatted conversations: arrays ``turns`` (role, text) and ``answers``."""
    asked = "[INST]"

    def turn(raw: Column) -> Column:
        role = F.regexp_extract(raw, ROLE, 1)
        text = F.substring(raw, F.length(role) + len(asked) + 2, F.length(raw) - F.length(role) - len("[INST]\n[/INST]"))
        answer = F.substring(raw, F.lit(1), F.length(raw) - len("</s>"))
        return F.when(
            raw.startswith(asked), F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))
        ).otherwise(F.struct(F.lit("assistant").alias("role"), unescaped(answer).alias("text")))

    found = F.regexp_extract_all("formatted", F.lit(TURN), F.lit(0))
    masked = F.transform("loss", lambda m: unescaped(F.substring(F.col("formatted"), m["start"] + 1, m["length"])))
    return formatted.select("*", F.transform(found, turn).alias("turns"), masked.alias("answers"))


def branch_of_turns(rows: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns, read as reply trees in which each turn answers the one before.

    Rows are ordered by ``turn``; equal turns follow each other by role and text, and NULL comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = checkpointed(
        rows.select("conv_id", "role", "text", F.row_number().over(order).alias("position")).withColumn(
            "tree", F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
        )
    )
    node = F.concat_ws(":", "tree", F.lpad(F.col("position").cast("string"), 10, "0"))
    parent = F.concat_ws(":", "tree", F.lpad((F.col("position") - 1).cast("string"), 10, "0"))
    messages = numbered.select(
        "tree", node.alias("node"), F.when(F.col("position") > 1, parent).alias("parent"), F.lit(1.0).alias("score")
    )
    kept = best_branches(messages).select("node")
    return numbered.withColumn("node", node).join(kept, "node", "left_semi").select("conv_id", "position", "role", "text")


def summarise(read: DataFrame) -> DataFrame:
    """Turn counts, lengths and digests of conversations that were read back."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    answers = F.array_join("answers", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(answers).cast("long").alias("loss_chars"),
        F.sha2(answers, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
