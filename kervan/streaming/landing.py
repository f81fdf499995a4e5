"""Land a bursty topic in storage, in batches that close after so many records or when their time is up.

The batches don't depend on how the stream is read.  Each partition's records are cut into intervals of their
arrival time, and each interval into batches of a fixed size, in offset order.  A micro-batch that brings more records of an
interval seen before lands that interval again as a whole, and its older copy no longer counts.  A topic read in
order does this only at the edges of micro-batches.

Below the job's root, ``data/<id>`` holds what one micro-batch landed, and ``reopened/<id>`` the intervals that it landed
again.  ``commits/N``, created once both are complete, names the folders of micro-batch N.  Only one run can create it, so
neither a restart nor a second run at the same time lands a record twice.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kervan.functions import scalars as S
from kervan.operators.scan import number_rows_by
from kervan.session import spread
from kervan.sources import fs
from kervan.sources.topics import RECORD_COLUMNS, RECORD_ID, RECORD_SCHEMA

INTERVAL = ["topic", "partition", "interval_start"]
_REOPENED = "topic string, partition int, interval_start timestamp, landed_in int"
_LANDED = T.StructType([*RECORD_SCHEMA]).add("interval_start", "timestamp").add("batch_no", "long").add("landed_in", "integer")


@dataclass(frozen=True)
class Policy:
    """A batch closes after ``records`` records or when its interval of ``seconds`` ends, whichever comes first."""

    records: int = 100
    seconds: int = 120


def _commits(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder name of each committed micro-batch."""
    names = [n for n in fs.list_names(spark, f"{root}/commits") if n.isdigit()]
    return {int(n): json.loads(fs.read_marker(spark, f"{root}/commits/{n}"))["folder"] for n in names}


def landed(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Every landed record once, with its ``interval_start`` and ``batch_no`` (0, 1, ... within the interval)."""
    folders = {n: folder for n, folder in _commits(spark, root).items() if before is None or n < before}
    if not folders:
        return spark.createDataFrame([], _LANDED).drop("landed_in")
    read = lambda kind, schema: spark.read.schema(schema).parquet(*[f"{root}/{kind}/{folder}" for folder in folders.values()])
    replaced = read("reopened", _REOPENED).groupBy(INTERVAL).agg(F.max("landed_in").alias("newest"))
    current = read("data", _LANDED).join(replaced, INTERVAL, "left").filter("newest is null or landed_in = newest")
    return current.select(*RECORD_COLUMNS, "interval_start", "batch_no")


def land_batch(batch: DataFrame, number: int, root: str, policy: Policy = Policy()) -> None:
    """Land micro-batch ``number``; a repeated call changes nothing."""
    spark = batch.sparkSession
    marker = f"{root}/commits/{number}"
    if fs.exists(spark, marker):
        return
    records = spread(batch).select(*RECORD_COLUMNS, S.tumble_start(F.col("timestamp"), policy.seconds).alias("interval_start")).persist()
    seen = landed(spark, root, before=number).drop("batch_no")
    first, last = records.agg(F.min("interval_start"), F.max("interval_start")).first()
    again = seen.filter(F.col("interval_start").between(F.lit(first), F.lit(last))).join(records.select(INTERVAL).distinct(), INTERVAL, "left_semi")
    folder = f"{number}-{uuid.uuid4().hex}"
    again.select(*INTERVAL).distinct().withColumn("landed_in", F.lit(number)).write.parquet(f"{root}/reopened/{folder}")

    whole = records.unionByName(again.select(records.columns)).dropDuplicates(RECORD_ID)
    placed = number_rows_by(whole, keys=INTERVAL, order=["offset"], name="place")
    batch_no = F.floor(F.col("place") / policy.records).cast("bigint")
    placed.select(*records.columns, batch_no.alias("batch_no"), F.lit(number).alias("landed_in")).write.parquet(f"{root}/data/{folder}")
    records.unpersist()
    fs.create_marker(spark, marker, json.dumps({"folder": folder}))


def run_landing(stream: DataFrame, root: str, policy: Policy = Policy(), every: str | None = None) -> None:
    """Land all that ``stream`` has and return; with ``every`` (such as '2 minutes'), go on until stopped."""
    writer = stream.writeStream.foreachBatch(lambda batch, number: land_batch(batch, number, root, policy))
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start().awaitTermination()


def batches(spark: SparkSession, root: str, policy: Policy = Policy()) -> DataFrame:
    """One row for each landed batch: its size, its offsets and what closed it."""
    size = F.count("*").alias("records")
    found = landed(spark, root).groupBy(*INTERVAL, "batch_no").agg(size, F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    return found.withColumn("closed_by", F.when(F.col("records") >= policy.records, "count").otherwise("time"))
