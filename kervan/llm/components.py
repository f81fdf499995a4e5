"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kervan.session import cut_lineage


def _attach_to_least(edges: DataFrame) -> DataFrame:
    """Connect each node's neighbours in ``edges`` (node, other) to the least of them and
    itself.  The least is found with partial sums, and the join lets Spark split a hub."""
    least = edges.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return edges.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with edges ``links`` (two columns of one comparable type).

    Returns (node, root) for every linked node, ``root`` being the component's least node.
    Each round connects the larger neighbours of every node to its least neighbour, then
    the smaller ones.  Rounds grow with the logarithm of a component's diameter, and the
    number of edges never grows.  Links with a null end are ignored.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"), (F.col(a) == F.col(b)).alias("loop"))
    edges = cut_lineage(pairs.filter(~F.col("loop")).select("node", "other").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _attach_to_least(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _attach_to_least(large)
        hung = small.filter("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = cut_lineage(hung.union(small.select("node", F.col("least").alias("other"))).distinct())
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("root")).union(roots.select("node", F.col("node").alias("root")))
