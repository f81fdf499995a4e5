"""Prepare a corpus for training: from raw documents to token ids in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run`` writes each result as
Parquet below ``spark.checkpoint.dir`` and reads it again for the next stage, so a lost
executor costs one stage's tasks and never an earlier stage.

``docs`` needs the columns doc_id, text, lang, source and n_chars.  Further columns keep their values up to the last
stage, whatever their names.  Documents without text are rejected as too short, null languages and
sources are mixed as ones of their own, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kervan.llm import merge_dropout, queries, quality, secret_scan, simhash
from kervan.llm.common import batch_by_bytes
from kervan.session import new_work_dir, read_table


def _whole_row() -> Column:
    """All columns as one, so that none gets mixed up with those that an operator adds."""
    return F.struct("*").alias("row")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.rate_quality(docs.select("text", "lang", _whole_row())).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    batch_by_bytes(spark)
    return simhash.keep_one_each(docs, shingle=3, distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    batch_by_bytes(spark)
    clean = docs.withColumn("text", secret_scan.mask_secrets("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the shares that the target weights ask for; one row for each epoch that has it.

    The added column ``epoch`` tells these rows apart; it gets a longer name if ``docs`` has one of this name.
    """
    mixed = queries.mixed(docs.select("doc_id", "text", "lang", "source", _whole_row()))
    epoch = "epoch"
    while epoch in docs.columns:
        epoch += "_"
    return mixed.select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias(epoch))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, segmented with merge dropout anew in each epoch."""
    batch_by_bytes(spark)
    model = merge_dropout.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]))  # differs between epochs
    return docs.select("doc_id", "lang", "source", merge_dropout.encode(spark, model, "text", row, queries.DROPOUT).alias("ids"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns (doc_id, lang, source, ids)."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
