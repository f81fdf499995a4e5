"""What a chain of quality filters removes, in every order of the filters.

The texts become a sparse matrix of documents and words, whose row sums and row lengths decide the filters on words.  Its
rows are compressed: ``starts`` says where each document's cells begin, ``columns`` and ``counts`` hold all cells of a shard.
Words get codes from one dictionary of the whole collection.  A shard numbers its own words first, so the dictionary
sees each word once for every shard, however often it is used, and the cells are never moved.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kervan.llm.common import join_small, split_words
from kervan.session import cut_lineage, new_work_dir

FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, copies


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One shard for each batch of (doc, text)."""

    def whole(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))

    for i, batch in enumerate(batches):
        places: dict[bytes, int] = defaultdict(count().__next__)
        sizes, sums, columns, counts = [0], [], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
        for text in batch.column(1).to_pylist():
            found: Counter = Counter()
            for words in split_words(text):
                found.update(words)
            columns.append(np.fromiter(map(places.__getitem__, found), np.int32, len(found)))
            counts.append(np.fromiter(found.values(), np.int32, len(found)))
            sizes.append(len(found))
            sums.append(int(counts[-1].sum(dtype=np.int64)))
        words = pa.array(list(places), pa.binary()).cast(pa.string())
        shard = pa.array([TaskContext.get().partitionId() << 16 | i], pa.int64())
        cells = [batch.column(0), np.cumsum(sizes, dtype=np.int32), pa.array(sums, pa.int64()), np.concatenate(columns), np.concatenate(counts), words]
        yield pa.record_batch([shard, *map(whole, cells)], ["shard", "docs", "starts", "sums", "columns", "counts", "words"])


def document_term_matrix(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents' word counts as a sparse matrix in shards, and its dictionary.  Both are stored.

    Returns (shard, docs, starts, sums, columns, counts) and (shard, column, word, code).  ``docs`` lists the shard's documents
    with all their columns but ``text``; document i has the cells from ``starts[i]`` to ``starts[i + 1]`` and ``sums[i]``
    words.  A cell's column is numbered within its shard; the dictionary gives its word and that word's code, which is the
    same in all shards.  Words stand between ASCII white space; null texts have none.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "term-matrix")
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc")
    rows = docs.select(rest, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    fields = f"shard bigint, docs array<{rows.schema['doc'].dataType.simpleString()}>, starts array<int>, sums array<bigint>"
    rows.mapInArrow(_shards, f"{fields}, columns array<int>, counts array<int>, words array<string>").write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")

    # A word's code is its first place in any shard.  One text can't hold 2**27 different words.
    words = shards.select("shard", F.posexplode("words").alias("column", "word"))
    code = F.min(F.shiftleft("shard", 27) + F.col("column")).over(Window.partitionBy("word"))
    words.withColumn("code", code).write.parquet(f"{folder}/dictionary")
    return shards.drop("words"), spark.read.parquet(f"{folder}/dictionary")


def row_totals(matrix: DataFrame) -> DataFrame:
    """Each document of ``matrix`` with ``n_words``, the sum of its row, and ``n_distinct``, its number of cells."""
    size = lambda i: F.get("starts", i + 1) - F.get("starts", i)
    rows = F.transform("docs", lambda doc, i: F.struct(doc.alias("doc"), F.get("sums", i).alias("n_words"), size(i).alias("n_distinct")))
    return matrix.select(F.explode(rows).alias("row")).select("row.doc.*", "row.n_words", "row.n_distinct")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``failed`` for each of ``docs``: the letters of the filters that its text fails.

    A: under 200 words.  B: fewer than half as many distinct words as words.  C: over 2 % capitals A-Z.  D: one of # $ % & * |.
    E: the text of a document with a smaller id, whether that one is removed or not; a null id is smaller than none.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    facts = docs.select(
        "doc_id", "source", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"), (100 * capitals > 2 * F.length(text)).alias("C"), text.rlike("[#$%&*|]").alias("D")
    )
    rows = cut_lineage(row_totals(document_term_matrix(facts)[0]))
    copied = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = join_small(rows, copied, ["digest"], "left")
    fails = [F.col("n_words") < 200, 100 * F.col("n_distinct") < 50 * F.col("n_words"), F.col("C"), F.col("D"), F.col("doc_id") > F.col("first")]
    return rows.select("doc_id", "source", F.concat(*[F.when(f, name).otherwise("") for name, f in zip(FILTERS, fails)]).alias("failed"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each place of every order, by source.

    ``docs`` has doc_id, text and source (null: empty), ``labels`` doc_id, quality and toxic; other columns are ignored.
    Returns (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).  A document counts
    as good or toxic if any label with its id says so.  Repeated rows count each time; an empty table gives no rows.
    """
    marked = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = join_small(failed_filters(docs), marked.filter("good or toxic"), ["doc_id"], "left")
    flag = lambda name: F.coalesce(name, F.lit(False)).cast("bigint")
    # From here on there are at most 32 rows for each source.
    kinds = cut_lineage(rows.groupBy(F.coalesce("source", F.lit("")).alias("part"), "failed").agg(F.count("*").alias("n"), F.sum(flag("good")).alias("good"), F.sum(flag("toxic")).alias("toxic")))
    return _replay(kinds)


def _replay(kinds: DataFrame) -> DataFrame:
    """Run every order of the filters over documents counted by ``part`` and ``failed``."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = kinds.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter = F.substr("filter_order", F.col("step"), F.lit(1))
    # Whether one of the first filters of the order takes the document: its letters are then missing from ``failed``.
    left = lambda steps: F.call_function("translate", F.col("failed"), F.substr("filter_order", F.lit(1), steps), F.lit(""))
    gone = lambda steps: left(steps) != F.col("failed")
    fails, before, after = F.contains("failed", letter), gone(F.col("step") - 1), gone(F.col("step"))
    # Of all orders, an equal part has each of the document's failing filters first.
    orders_first = F.when(fails, F.lit(factorial(len(FILTERS))) / F.length("failed")).otherwise(0)
    where = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("bigint")
    return steps.groupBy("part", "filter_order", "step").agg(
        where(~after).alias("kept"),
        where(fails & ~before).alias("removed"),
        where(fails & before).alias("redundant"),
        where(F.col("failed") == letter).alias("unique_fails"),
        where(fails & ~before, "good").alias("good_lost"),
        where(fails & ~before, "toxic").alias("toxic_lost"),
        F.sum(F.col("n") * orders_first).cast("bigint").alias("shapley"),
    )
