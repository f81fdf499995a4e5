"""Mix sources to target weights under one token budget.

Weights are set along a tree, such as domain, language and source.  A node's budget is shared among
its children by weight.  A child that holds less than its share gives all it has, as often as
allowed, and its siblings take over the rest.  Only what a whole branch can't supply goes to
the branches beside it.  Each leaf then fills its budget with whole epochs of its documents and with the
beginning of one more, in an order that a seed fixes.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kervan.llm.common import join_small
from kervan.session import cut_lineage

STEPS = 4096  # parts of an epoch's order; only the part in which the budget ends is sorted


TOKENS = r"\p{L}[\p{L}\p{M}]*|\p{N}{1,3}|[^\s\p{L}\p{N}]"


def count_tokens(text: Column | str) -> Column:
    """Tokens of the whole ``text``: words, groups of up to three digits, and single other signs.  Null or
    empty text counts as one, for the end of the document."""
    text = F.col(text) if isinstance(text, str) else text
    return (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(TOKENS)) + 1).cast("bigint")


def _path(levels: list[str]) -> Column:
    """The path of a row's node as JSON text, which is never null."""
    return F.to_json(F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in levels])) if levels else F.lit("{}")


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: float, epochs: int) -> DataFrame:
    """Add ``target`` tokens to ``leaves``: one row for each path of ``levels`` with its ``tokens``.

    ``weights`` maps paths, from the root down, to positive weights among siblings; others
    have 1.  No leaf gets more than ``epochs`` times its tokens.
    """
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    names = {json.dumps(dict(zip(levels, p)), ensure_ascii=False, separators=(",", ":")): float(w) for p, w in weights.items()}
    table = F.create_map(*[F.lit(x) for item in names.items() for x in item]) if names else F.lit(None).cast("map<string,double>")

    plan = leaves.withColumn("target", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        plan = plan.withColumn("node", _path(levels[:depth]))
        nodes = plan.groupBy("node").agg(F.first(_path(levels[: depth - 1])).alias("parent"), (F.sum("tokens") * float(epochs)).alias("holds"), F.first("target").alias("given"))
        nodes = nodes.withColumn("weight", F.coalesce(table[F.col("node")], F.lit(1.0)))
        # Children that run out come first: each holds less than its share of what those before it leave.
        siblings = Window.partitionBy("parent")
        before = siblings.orderBy(F.col("holds") / F.col("weight"), "node").rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("given") - F.coalesce(F.sum("holds").over(before), F.lit(0.0))
        rivals = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        nodes = nodes.withColumn("level", left / F.greatest(rivals, F.col("weight")))
        short = F.col("holds") <= F.col("level") * F.col("weight")
        # All others share the rest at one level, that of the first of them.
        first = F.min(F.when(~short, F.struct(F.col("holds") / F.col("weight"), "node", "level"))).over(siblings)
        nodes = nodes.select("node", F.when(short, F.col("holds")).otherwise(first["level"] * F.col("weight")).alias("target"))
        plan = plan.drop("target").join(nodes, "node").drop("node")
    return plan


def _place(seed: int, epoch: Column) -> Column:
    """A row's place in the order of one epoch."""
    return F.xxhash64("__key", F.lit(seed), epoch.cast("bigint"))


def _step(place: Column) -> Column:
    return F.shiftrightunsigned(place, 52)


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[tuple[str, ...], float],
    tokens: Column,
    budget: float | None = None,
    epochs: int = 4,
    seed: int = 0,
    id_cols: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """The rows of ``docs`` that a mix to target weights takes, with ``copies``: how often each.

    ``levels`` names the tree's levels, from the root down, and gives each row's node; a null is a node
    of its own.  ``tokens`` is a row's size, ``budget`` the size of the mix (by default that of
    all rows).  A leaf's copies differ by one at most.  Its last epoch ends with the row
    that fills the budget.  Rows that are equal in all ``id_cols`` are taken together, so these should
    tell rows apart, such as the id with the text where ids are null or repeated.  A column named ``copies``
    is replaced.
    """
    names = [f"__level{i}" for i in range(len(levels))]
    docs = docs.drop("copies")
    placed = docs.withColumns(dict(zip(names, levels.values()))).withColumns({"__leaf": _path(names), "__key": F.xxhash64(*[F.col(f"`{c}`") for c in id_cols])})
    rows = cut_lineage(placed.select("__key", *names, "__leaf", tokens.cast("double").alias("tokens")))
    leaves = cut_lineage(rows.groupBy("__leaf", *names).agg(F.sum("tokens").alias("tokens")))
    size = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    plan = share_budget(leaves, names, weights, size if budget is None else budget, epochs)
    # The tolerance keeps rounding from starting another epoch for a part of a token.
    plan = plan.withColumn("full", F.floor(F.col("target") / F.col("tokens") + 1e-9)).withColumn("rest", F.col("target") - F.col("full") * F.col("tokens"))
    plan = cut_lineage(plan.select("__leaf", "full", "rest"))

    place = _place(seed, F.col("full") + 1)
    ordered = join_small(rows, plan.filter("rest > 1e-6"), ["__leaf"]).select("__leaf", "rest", place.alias("place"), "tokens")
    before = Window.partitionBy("__leaf").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = ordered.groupBy("__leaf", "rest", _step(F.col("place")).alias("step")).agg(F.sum("tokens").alias("tokens"))
    steps = steps.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0.0))).filter("before < rest")
    last = cut_lineage(steps.groupBy("__leaf").agg(F.max(F.struct("step", "before")).alias("last")).select("__leaf", "last.*"))
    # Only the step in which the budget ends is sorted.
    ending = join_small(ordered, last, ["__leaf"]).filter(_step(F.col("place")) == F.col("step"))
    ending = ending.groupBy("__leaf", "rest", "step", "before", "place").agg(F.sum("tokens").alias("tokens"))
    inner = Window.partitionBy("__leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ending = ending.withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(inner), F.lit(0.0))).filter("before < rest")
    ends = ending.groupBy("__leaf").agg(F.max("step").alias("__step"), F.max("place").alias("__place"))
    plan = cut_lineage(plan.join(ends, "__leaf", "left").select("__leaf", F.col("full").alias("__full"), "__step", "__place"))

    place = _place(seed, F.col("__full") + 1)
    again = (_step(place) < F.col("__step")) | ((_step(place) == F.col("__step")) & (place <= F.col("__place")))
    copies = (F.col("__full") + F.coalesce(again, F.lit(False)).cast("int")).cast("int")
    return join_small(placed, plan, ["__leaf"]).withColumn("copies", copies).filter("copies > 0").select(*[F.col(f"`{c}`") for c in docs.columns], "copies")
