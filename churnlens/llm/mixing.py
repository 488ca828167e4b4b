"""Mix sources to target weights over a tree such as domain, language, source.

The token budget runs down the tree.  Each node gives its children their weighted shares; a
child that cannot use its share leaves the rest to its siblings, and only what a whole
subtree cannot use goes to the siblings of its parent.  Each leaf then reads its documents in
seeded random order, epoch after epoch, until its budget is spent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import sendable
from churnlens.storage import checkpointed

#: Documents that are ordered together when a leaf's last epoch is cut.
ROWS_PER_SLICE = 20_000


def weight_of(level: str, weights: Mapping[str, float]) -> Column:
    """Weight of a node by its value; nodes without a stated weight count one."""
    weight = F.lit(1.0)
    for value, stated in weights.items():
        weight = F.when(F.col(level) == value, float(stated)).otherwise(weight)
    return weight


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: int, max_epochs: int
) -> DataFrame:
    """Token budget of every leaf.  ``leaves`` has the level columns and ``tokens``.

    Siblings are filled in order of capacity per weight: those that cannot use their share of what
    is left get all they can hold, the rest share in proportion to their weights.
    """
    level_type = "array<string>"
    left_out = reduce(or_, (weight_of(level, weights.get(level, {})) <= 0 for level in levels))
    frame = leaves.where(~left_out).withColumn("capacity", F.col("tokens") * max_epochs)
    budgets = None
    for depth, level in enumerate(levels):
        above, here = list(levels[:depth]), list(levels[: depth + 1])
        nodes = frame.groupBy(*here).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", weight_of(level, weights.get(level, {}))).where("weight > 0 and capacity > 0")
        if budgets is None:
            nodes = nodes.withColumn("parent", F.lit(float(total)))
        else:
            same = [nodes[c].eqNullSafe(budgets[c]) for c in above]
            nodes = nodes.join(budgets, same).select(*(nodes[c] for c in here), "capacity", "weight", F.col("budget").alias("parent"))
        siblings = Window.partitionBy(F.array(*(F.col(c).cast("string") for c in above)).cast(level_type))
        order = siblings.orderBy(F.col("capacity") / F.col("weight"), F.col(level).cast("string"))
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("before", before).withColumn("after", after)
        share = F.greatest(F.col("parent") - F.col("before"), F.lit(0.0)) / F.col("after")
        # The first sibling that can hold its share sets the level for all that follow.
        held = F.when(F.col("capacity") >= F.col("weight") * share, share)
        nodes = nodes.withColumn("share", F.max(held).over(siblings))
        budget = F.least(F.col("capacity").cast("double"), F.col("weight") * F.coalesce("share", F.lit(float("inf"))))
        budgets = checkpointed(nodes.select(*here, budget.alias("budget")))
    return budgets


def mix(
    docs: DataFrame,
    levels: Mapping[str, str],
    weights: Mapping[str, Mapping[str, float]],
    total_tokens: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Choose documents so that each leaf of the tree gets its token budget.

    ``levels`` names the levels from the top, each with the SQL expression of its value, and ``weights`` gives the
    weights of their values; a weight of zero leaves a node out.  ``total_tokens`` defaults to the tokens
    (words) of all documents.  Returns the columns of ``docs`` with ``epochs``, the number of times the document is
    read.  A leaf reads whole documents, the last one being the one that reaches its budget.
    NULL levels form nodes of their own; NULL and empty texts have no tokens and are left out.
    """
    names = [f"__level{i}" for i in range(len(levels))]
    tokens = F.size(F.array_remove(F.split(F.coalesce(text_column, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")
    order = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    values = [F.expr(value).alias(n) for n, value in zip(names, levels.values(), strict=True)]
    rows = docs.select(*values, tokens.alias("tokens"), order.alias("order"))
    rows = checkpointed(rows.where("tokens > 0"))
    leaves = checkpointed(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")))
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    by_name = {n: weights.get(level, {}) for n, level in zip(names, levels, strict=True)}
    budgets = leaf_budgets(leaves, names, by_name, total_tokens, max_epochs)
    same = [leaves[n].eqNullSafe(budgets[n]) for n in names]
    plan = leaves.join(budgets, same).select(
        F.xxhash64(*(F.struct(leaves[n].isNull(), leaves[n]) for n in names)).alias("leaf"),
        F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("whole"),
        (F.col("budget") % F.col("tokens")).alias("rest"),
        (1 + F.floor(F.col("documents") / ROWS_PER_SLICE)).alias("slices"),
    )
    plan = sendable(plan)

    # The order of the cut epoch is split into slices.  Their token sums say in which slice the
    # budget ends, and only that slice is put in order.
    leaf = F.xxhash64(*(F.struct(F.col(n).isNull(), F.col(n)) for n in names))
    placed = rows.select(leaf.alias("leaf"), "tokens", "order").join(plan, "leaf")
    position = (F.shiftright("order", 32) + F.lit(2**31)) / F.lit(2.0**32)
    placed = placed.withColumn("slice", F.floor(position * F.col("slices")))
    sums = placed.groupBy("leaf", "slice").agg(F.sum("tokens").alias("sum"))
    earlier = Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sendable(sums.select("leaf", "slice", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"), "sum"))
    edges = starts.join(plan.select("leaf", "rest"), "leaf").where("start < rest and start + sum > rest")
    inside = Window.partitionBy("leaf", "slice").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        placed.join(sendable(edges.select("leaf", "slice", "start")), ["leaf", "slice"])
        .withColumn("before", F.col("start") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
        .where("before < rest")
        .groupBy("leaf")
        .agg(F.max("order").alias("last"))
    )
    # Slices follow the order, so one comparison covers the slices before the cut as well.
    full = plan.join(ends, "leaf", "left").join(
        starts.join(plan.select("leaf", "rest"), "leaf").where("start + sum <= rest").groupBy("leaf").agg(F.max("slice").alias("full")),
        "leaf",
        "left",
    )
    chosen = sendable(full.select(*(F.col(c).alias(f"__{c}") for c in ("leaf", "whole", "slices", "last", "full"))))
    marked = docs.select("*", *values, order.alias("__order")).withColumn("__in", leaf)
    position = (F.shiftright("__order", 32) + F.lit(2**31)) / F.lit(2.0**32)
    partial = F.coalesce(F.col("__order") <= F.col("__last"), F.lit(False)) | F.coalesce(
        F.floor(position * F.col("__slices")) <= F.col("__full"), F.lit(False)
    )
    epochs = F.col("__whole") + partial.cast("int")
    wordy = F.coalesce(F.col(text_column).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    out = marked.where(wordy).join(chosen, F.col("__in") == F.col("__leaf")).withColumn("__epochs", epochs)
    kept = [c for c in docs.columns if c != "epochs"]
    return out.where("__epochs > 0").select(*kept, F.col("__epochs").alias("epochs"))
