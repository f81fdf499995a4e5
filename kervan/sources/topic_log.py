"""A stored topic: an append-only log of broker records in files, for use without a broker.

Records are dealt out to the partitions in turn, so the number of records in the log gives every next partition and
offset: offsets have no gaps, and no partition has to be counted.  Each append adds one segment:

* ``_staged/<id>``      the segment's files while they are written;
* ``_commits/<n>``      created once all files are there; it names the segment and the records up to its end.  Only one
  writer can create commit n, and another one that also tried appends its records after it;
* ``segment=<n>``       the same files under the name that readers look for.

A writer that stops before its commit leaves the topic as it was.  If it stops right after, the next append or
``settle`` gives the segment its name.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kervan.sources import fs
from kervan.sources.topics import RECORD_COLUMNS

PARTITIONS = 4


def settle(spark: SparkSession, log: str) -> dict | None:
    """Show readers the newest committed segment, if its writer stopped before, and return its commit."""
    commits = [n for n in fs.list_names(spark, f"{log}/_commits") if n.isdigit()]
    if not commits:
        return None
    newest = json.loads(fs.read_marker(spark, f"{log}/_commits/{commits[-1]}"))
    staged = f"{log}/_staged/{newest['staged']}"
    if fs.exists(spark, staged):
        fs.rename(spark, staged, f"{log}/segment={commits[-1]}")
    return newest | {"number": int(commits[-1])}


def append_records(records: DataFrame, log: str, topic: str, number: str, partitions: int = PARTITIONS) -> None:
    """Append ``records`` (``key`` and ``value`` texts) to the topic stored at ``log``, all or none.

    ``number`` is a column that counts them 0, 1, 2, ... in their order.  All get the time of the append as their
    ``timestamp``, which never goes back.  ``partitions`` counts when the log is new.
    """
    spark = records.sparkSession
    while True:
        last = settle(spark, log) or {"number": -1, "records": 0, "partitions": partitions, "time": 0.0}
        place = F.col(number) + last["records"]
        time = max(datetime.now(timezone.utc).timestamp(), last["time"])
        rows = records.select(
            F.lit(topic).alias("topic"),
            (place % last["partitions"]).cast("int").alias("partition"),
            F.floor(place / last["partitions"]).cast("bigint").alias("offset"),
            F.lit(datetime.fromtimestamp(time, timezone.utc)).alias("timestamp"),
            F.col("key").cast("string").alias("key"),
            "value",
        ).select(RECORD_COLUMNS)
        staged = uuid.uuid4().hex
        rows.write.parquet(f"{log}/_staged/{staged}")
        added = spark.read.schema(rows.schema).parquet(f"{log}/_staged/{staged}").count()
        commit = {"staged": staged, "records": last["records"] + added, "partitions": last["partitions"], "time": time}
        if fs.create_marker(spark, f"{log}/_commits/{last['number'] + 1:012d}", json.dumps(commit)):
            settle(spark, log)
            return
