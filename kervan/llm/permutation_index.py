"""Approximate nearest neighbours by inner product, with an index of pivot permutations.

A vector is represented by its nearest pivots in order.  Vectors that are close to each other see the pivots in similar
orders, so the footrule distance between two such lists, the sum of the differences in place, ranks candidates without
their vectors.  The index is cut into blocks of vectors, each with an inverted file for every pivot: the vectors
that have it among their nearest, and how near.  A query adds up what the files of its own nearest pivots say, and only
the vectors with the least footrule distance are compared exactly.

Blocks are dealt out evenly, so copies of one vector or a dense region never gather in one task, and queries are sent to
the blocks, which stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kervan.llm.topk import usable
from kervan.session import cut_lineage

SAMPLE = 4096  # vectors that pivots are chosen from
PIVOTS = 256
LISTED = 64  # nearest pivots of each vector that count
BLOCK = 8192  # vectors in a block of the index
QUERIES = 512  # queries that meet a block at once
RERANKED = 8  # one in so many vectors of a block is compared exactly
LEAST_RERANKED = 256


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)


def _nearest(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> np.ndarray:
    """Places of each vector's nearest pivots, in order.  One more coordinate gives all vectors the length
    ``reach``, so that the largest inner product is the least distance."""
    height = np.sqrt(np.maximum(reach**2 - (vectors**2).sum(axis=1), 0))
    return np.argsort(-(np.c_[vectors, height] @ pivots.T), axis=1, kind="stable")[:, :LISTED]


def _invert(order: np.ndarray, pivots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inverted files of all pivots, one after another: where each begins, its vectors, and how near they have it."""
    flat = order.ravel()
    by_pivot = np.argsort(flat, kind="stable")
    rows, places = np.divmod(by_pivot, order.shape[1])
    return np.searchsorted(flat[by_pivot], np.arange(pivots + 1)), rows, order.shape[1] - places


def _footrule(order: np.ndarray, starts: np.ndarray, rows: np.ndarray, near: np.ndarray, size: int) -> np.ndarray:
    """How close ``size`` vectors are to a query with the nearest pivots ``order``.

    The footrule distance of two lists is a constant less twice the sum, over the pivots in both, of the
    list's length minus the later place; this returns the sum.
    """
    close = np.zeros(size, np.int16)
    for place, pivot in enumerate(order):
        file = slice(starts[pivot], starts[pivot + 1])
        close[rows[file]] += np.minimum(near[file], len(order) - place).astype(np.int16)
    return close


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """About the ``k`` vectors with the highest inner product for every query.

    Both tables have an id (bigint) and a vector (array of numbers) as their first two columns.  Returns (query_id, rank
    from 1, vec_id, score), ties to the smaller id, all vectors where there are fewer than ``k``.  The score is exact.
    A vector with the query's own id is not compared.  Null ids, zero vectors and vectors with a null or non-finite component take
    no part; shorter vectors count as padded with zeros.  Repeated ids are vectors and queries of their own.
    """
    spark = vectors.sparkSession
    result = "query_id bigint, rank int, vec_id bigint, score double"

    def named(df: DataFrame) -> DataFrame:
        df = df.select(F.col(df.columns[0]).cast("bigint").alias("id"), F.col(df.columns[1]).cast("array<double>").alias("vector"))
        return df.filter(F.col("id").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0))

    vectors, queries = named(vectors), named(queries)
    square: Column = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    facts = vectors.agg(F.max(F.size("vector")), F.sqrt(F.max(square)), F.count("*")).first()
    asked = queries.agg(F.max(F.size("vector")), F.count("*")).first()
    if not facts[2] or not asked[1]:
        return spark.createDataFrame([], result)
    width, reach = max(facts[0], asked[0]), facts[1]
    padded = lambda df: df.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width))

    sample = padded(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE)).toArrow()["vector"].combine_chunks()
    pivots = np.unique(_vectors(sample, width), axis=0)
    pivots = np.random.default_rng(0).permutation(pivots)[:PIVOTS]
    pivots = np.c_[pivots, np.sqrt(np.maximum(reach**2 - (pivots**2).sum(axis=1), 0))]

    def packed(lift: float):
        """Turn each partition into one row with the ids, vectors and nearest pivots of all its vectors."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [(b.column(0).to_numpy(), _vectors(b.column(1), width)) for b in batches if b.num_rows]
            if parts:
                ids, rows = (np.concatenate(c) for c in zip(*parts))
                by_id = np.argsort(ids, kind="stable")
                ids, rows = ids[by_id], rows[by_id]
                # A query has no further coordinate: only its direction counts.
                order = _nearest(rows, pivots, lift).astype(np.int32)
                columns = [[TaskContext.get().partitionId()], *([a.tobytes()] for a in (ids, rows, order))]
                yield pa.record_batch([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["block", "ids", "vectors", "near"])

        return run

    blocks = "block int, ids binary, vectors binary, near binary"
    index = cut_lineage(padded(vectors).repartition(-(-facts[2] // BLOCK)).mapInArrow(packed(reach), blocks))
    groups = cut_lineage(padded(queries).repartition(-(-asked[1] // QUERIES)).mapInArrow(packed(0.0), blocks))
    last = index.agg(F.max("block")).first()[0]

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, files = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                block, group, *data = (c[row].as_py() for c in batch.columns)
                ids, own = (np.frombuffer(d, np.int64) for d in (data[0], data[3]))
                rows, points = (np.frombuffer(d).reshape(-1, width) for d in (data[1], data[4]))
                order, wanted = (np.frombuffer(d, np.int32).reshape(n, -1) for d, n in ((data[2], len(ids)), (data[5], len(own))))
                if block != known:  # the next queries mostly meet the same block
                    known, files = block, _invert(order, len(pivots))
                found = []
                for i, point in enumerate(points):
                    close = _footrule(wanted[i], *files, len(ids))
                    best = np.argsort(-close, kind="stable")[: max(LEAST_RERANKED, len(ids) // RERANKED)]
                    best = np.sort(best[ids[best] != own[i]])
                    scores = rows[best] @ point
                    top = np.argsort(-scores, kind="stable")[:k]
                    found.append((np.full(len(top), group << 32 | i), np.full(len(top), own[i]), ids[best[top]], scores[top]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["query", "query_id", "vec_id", "score"])

    sent = groups.select(F.col("block").cast("bigint").alias("group"), *[F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "near")], F.explode(F.sequence(F.lit(0), F.lit(last))).alias("block"))
    met = index.join(sent, "block").select("block", "group", "ids", "vectors", "near", "query_ids", "query_vectors", "query_near")
    pairs = met.mapInArrow(matched, "query bigint, query_id bigint, vec_id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
