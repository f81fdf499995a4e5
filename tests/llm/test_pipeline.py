"""The corpus pipeline on clashing columns, and its stages on an empty table."""

import corpus_pipeline
import pyarrow as pa
from pyspark.sql import functions as F

ADDED = ["n_words", "kept", "copies", "epoch", "row", "tokens", "step"]


def test_further_columns_keep_their_values(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({c: F.concat(F.lit(c), "doc_id") for c in ADDED})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        rows = docs.select("doc_id", *ADDED).collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in ADDED), name
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert ids.columns == ["doc_id", "lang", "source", "ids"] and ids.count() == docs.count()


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.count() == 0


def test_long_texts_reach_python_in_small_batches(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(1)
    corpus_pipeline.mask_secrets(spark, docs, sf0001)

    @F.arrow_udf("long")
    def batch_size(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    long = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    assert long.select(batch_size("text").alias("n")).agg(F.max("n")).first()[0] < 8 << 20
