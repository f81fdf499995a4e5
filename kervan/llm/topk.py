"""Exact nearest neighbours by inner product, with an index of distances to pivots.

A further coordinate gives all vectors one length, which turns the largest inner product into the
least distance.  Each vector belongs to its nearest pivot, and the index is sorted by pivot and
distance, so every block of it is a thin ring (annulus) around a pivot.  By the triangle inequality a
ring can't hold anything nearer to a query than the gap between the ring and the query's own distance
to the pivot.  A query visits rings in the order of that gap and stops where the gap
exceeds the distance of its k-th best vector so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kervan.llm.common import join_small
from kervan.session import cut_lineage

SAMPLE = 2048  # vectors that pivots are chosen from and that give each query its first bound
PIVOTS = 32
QUERY_BLOCK = 4096  # queries that meet a ring at once

_PAIRS = "key bigint, query_id bigint, vec_id bigint, score double"


def usable(vector: Column | str) -> Column:
    """True for a vector with at least one component and only finite ones."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of vectors, shorter ones padded with zeros."""
    out = np.zeros((len(column), width))
    ends = np.cumsum(np.r_[0, column.value_lengths().to_numpy(zero_copy_only=False)]).astype(int)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == out.size:
        return flat.reshape(out.shape).astype(np.float64)
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        out[i, : b - a] = flat[a:b]
    return out


def _lifted(vectors: np.ndarray, reach: float) -> np.ndarray:
    """``vectors`` with a coordinate that gives each the length ``reach``."""
    return np.c_[vectors, np.sqrt(np.maximum(reach**2 - (vectors**2).sum(axis=1), 0))]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of ``points``, each the farthest from those before it."""
    chosen, gap = [0], _distances(points, points[:1])[:, 0]
    while len(chosen) < min(n, len(points)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the places of the ``k`` highest scores of other ids, ties to the smaller id,
    and their scores; -inf where there are fewer.  ``ids`` ascend."""
    scores = np.where(ids == own[:, None], -np.inf, scores)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return best, np.take_along_axis(scores, best, axis=1)


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have an id (bigint) and a vector (array of numbers) as their first two columns.  Returns
    (query_id, rank from 1, vec_id, score), ties to the smaller id; all vectors where there are fewer
    than ``k``.  A vector with the query's own id is not compared.  Null ids and vectors that aren't
    ``usable`` take no part; shorter vectors count as padded with zeros.  Repeated ids are
    vectors and queries of their own.  Scores are doubles: exact for integers below 2**53.
    """
    spark = vectors.sparkSession
    named = lambda df: df.select(F.col(df.columns[0]).cast("bigint").alias("id"), F.col(df.columns[1]).cast("array<double>").alias("vector")).filter(F.col("id").isNotNull() & usable("vector"))
    vectors, queries = named(vectors), named(queries)
    facts = vectors.agg(F.max(F.size("vector")), F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()
    if facts[0] is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width, reach = max(facts[0], queries.agg(F.max(F.size("vector"))).first()[0] or 0), facts[1]

    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().sort_by("id")
    sample_ids, sample_vectors = sample["id"].to_numpy(), _matrix(sample["vector"].combine_chunks(), width)
    pivots = _spread_out(_lifted(sample_vectors, reach), PIVOTS)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            gaps = _distances(_lifted(_matrix(b.column(1), width), reach), pivots)
            yield pa.record_batch([*b.columns, pa.array(gaps.argmin(axis=1).astype(np.int32)), pa.array(gaps.min(axis=1))], ["id", "vector", "pivot", "gap"])

    index = vectors.mapInArrow(indexed, "id bigint, vector array<double>, pivot int, gap double")
    index = cut_lineage(index.repartitionByRange("pivot", "gap", "id").withColumn("ring", F.spark_partition_id()))
    # One row for each partition and each pivot that begins within one.
    rings = index.groupBy("ring", "pivot").agg(F.min("gap").alias("low"), F.max("gap").alias("high")).collect()
    ring, around, low, high = (np.array(c) for c in zip(*rings))
    ring_ids, ring_of = np.unique(ring, return_inverse=True)

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's rings with the least distance that each may hold, nearest first."""
        first = TaskContext.get().partitionId() << 32
        for b in batches:
            keys = np.arange(first, first + b.num_rows)  # repeated ids are queries of their own
            first += b.num_rows
            ids, points = b.column(0).to_numpy(), _matrix(b.column(1), width)
            scores = _best(points @ sample_vectors.T, sample_ids, ids, k)[1]
            bound = scores[:, -1] if scores.shape[1] == k else np.full(len(ids), -np.inf)
            to_pivot = _distances(np.c_[points, np.zeros(len(points))], pivots)[:, around]
            gaps = np.maximum(np.maximum(low - to_pivot, to_pivot - high), 0)
            least = np.full((len(ids), len(ring_ids)), np.inf)
            for part, ring in enumerate(ring_of):
                least[:, ring] = np.minimum(least[:, ring], gaps[:, part])
            order = np.argsort(least, axis=1, kind="stable")
            columns = [pa.array(keys), b.column(0), b.column(1), pa.array(bound), pa.array(list(ring_ids[order].astype(np.int32))), pa.array(list(np.take_along_axis(least, order, axis=1)))]
            yield pa.record_batch(columns, ["key", "id", "vector", "bound", "rings", "gaps"])

    plans = queries.mapInArrow(planned, "key bigint, id bigint, vector array<double>, bound double, rings array<int>, gaps array<double>")
    blocks = F.pmod(F.xxhash64("key"), F.lit(max(1, -(-queries.count() // QUERY_BLOCK)))).cast("int")
    plans = cut_lineage(plans.withColumn("block", blocks))

    def visit(asked: DataFrame) -> DataFrame:
        """Best vectors of each (query, ring) in ``asked``."""
        wanted = asked.select(F.col("ring").alias("ring_met"), F.col("block").alias("block_met")).distinct()
        met = join_small(index.withColumnRenamed("ring", "ring_met"), wanted, ["ring_met"]).select("id", "vector", "ring_met", "block_met")
        return met.groupBy("ring_met", "block_met").cogroup(asked.groupBy("ring", "block")).applyInArrow(compared, _PAIRS)

    def compared(ring: pa.Table, asked: pa.Table) -> pa.Table:
        ring = ring.sort_by("id")
        ids, own = ring["id"].to_numpy(), asked["id"].to_numpy()
        vectors, points = _matrix(ring["vector"].combine_chunks(), width), _matrix(asked["vector"].combine_chunks(), width)
        found = []
        for at in range(0, len(own), 256):
            best, scores = _best(points[at : at + 256] @ vectors.T, ids, own[at : at + 256], k)
            row, place = np.nonzero(scores >= asked["bound"].to_numpy()[at : at + 256, None])
            real = scores[row, place] > -np.inf
            found.append((asked["key"].to_numpy()[at + row][real], own[at + row][real], ids[best[row, place]][real], scores[row, place][real]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["key", "query_id", "vec_id", "score"])

    return _expand(plans, visit, reach, k)


def _expand(plans: DataFrame, visit, reach: float, k: int) -> DataFrame:
    """Visit each query's nearest ring, and then all that its k-th best score leaves open."""
    size = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    by_score = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    ask = lambda df, places: df.select("key", "id", "vector", "bound", "block", F.explode(places).alias("ring"))

    near = cut_lineage(visit(ask(plans, F.slice("rings", 1, 1))))
    kth = near.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") == k).select("key", F.col("score").alias("kth"))
    known = plans.join(kth, "key", "left").withColumn("bound", F.greatest("bound", "kth"))
    # Inner product s is distance sqrt(|q|^2 + reach^2 - 2 s); the margin covers rounding.
    radius = F.sqrt(F.greatest(size + reach**2 - 2 * F.col("bound"), F.lit(0.0))) + 1e-6 * (1 + reach)
    open_rings = F.filter(F.arrays_zip("rings", "gaps"), lambda r: r["gaps"] <= F.col("radius"))
    rest = known.withColumn("radius", radius).withColumn("places", F.transform(open_rings, lambda r: r["rings"]))
    rest = visit(ask(rest, F.array_except("places", F.slice("rings", 1, 1))))
    ranked = near.union(rest).withColumn("rank", F.row_number().over(by_score))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
