"""Keep a replica current all the time, and publish every hour which rows changed.

Each micro-batch is folded per key and hour of arrival and added to a log.  Once the stream has passed a full hour, the
hours since the last publication are published together: the key's states at the end of each hour are merged from
its stored state and the log, and every hour in which the row ended differently gives one published row.  The order of the
log (``lsn``) decides between changes, even where an older one arrives hours later.

Below the job's root:

* ``log/<id>``, ``quarantine/<id>``     one micro-batch's changes and unusable records; ``commits/N`` names the folder;
* ``state/<id>``, ``changes/<id>``      one publication's new states and published rows; ``publications/N`` names them.

Markers are created only if they are absent.  So each micro-batch and each publication counts once and completely,
whatever stops or overlaps.

The state is hashed into buckets, and a publication writes only those that it changes.  When they hold too many rows on average,
their number doubles: two new buckets share an old one's files until either is written anew.  Spark splits a large bucket
among several tasks, which write a file each, so no task has to sort a whole one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kervan.operators import changes as C
from kervan.session import spread
from kervan.sources import fs

BUCKET_ROWS = 1_000_000
HOUR = 3_600_000_000  # microseconds, as all times in markers


def _markers(spark: SparkSession, folder: str) -> dict[int, dict]:
    return {int(n): json.loads(fs.read_marker(spark, f"{folder}/{n}")) for n in fs.list_names(spark, folder) if n.isdigit()}


def _last_publication(spark: SparkSession, root: str) -> tuple[int, dict]:
    numbers = [int(n) for n in fs.list_names(spark, f"{root}/publications") if n.isdigit()]
    if not numbers:
        return -1, {"until": None, "batch": -1, "rows": 0, "buckets": []}
    return max(numbers), json.loads(fs.read_marker(spark, f"{root}/publications/{max(numbers)}"))


def _summary_schema(spec: C.ImageSpec, *more: str) -> str:
    values = ", ".join(f"{c}: {spec.spark_schema[c].dataType.simpleString()}" for c in spec.values)
    fields = [f"{spec.key} {spec.spark_schema[spec.key].dataType.simpleString()}", *more, f"last struct<seq: bigint, {values}>", "anchor struct<seq: bigint, op: string>"]
    return ", ".join(fields)


def log_batch(batch: DataFrame, number: int, root: str, topic: str, spec: C.ImageSpec) -> None:
    """Fold micro-batch ``number`` into the log; a repeated call changes nothing."""
    spark = batch.sparkSession
    if fs.exists(spark, f"{root}/commits/{number}"):
        return
    folder = f"{number}-{uuid.uuid4().hex}"
    records = spread(batch.filter((F.col("topic") == topic) & F.col("value").isNotNull()))
    opened = C.open_envelopes(records, spec).select("topic", "partition", "offset", "timestamp", "reason", *C.change_columns(spec)).persist()
    opened.filter("reason is not null").select("topic", "partition", "offset", "reason").distinct().write.parquet(f"{root}/quarantine/{folder}")
    due = (F.floor(F.unix_micros("timestamp") / HOUR) + 1) * HOUR
    usable = opened.filter("reason is null").withColumn("due", due.cast("bigint"))
    C.partial_fold(usable, spec, by=("due",)).drop("n_changes").write.parquet(f"{root}/log/{folder}")
    newest = opened.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    opened.unpersist()
    fs.create_marker(spark, f"{root}/commits/{number}", json.dumps({"folder": folder, "newest": newest}))


def _bucket(spec: C.ImageSpec, buckets: int) -> Column:
    return F.pmod(F.xxhash64(spec.key), F.lit(buckets)).cast("int")


def _states(spark: SparkSession, root: str, spec: C.ImageSpec, buckets: list, wanted: list[int] | None = None) -> DataFrame:
    """Stored states of the ``wanted`` buckets, or of all."""
    schema, bucket = _summary_schema(spec, "in_base boolean"), _bucket(spec, len(buckets)) if buckets else F.lit(0)
    rows = spark.createDataFrame([], schema).withColumn("bucket", bucket)
    held = [b for b in (range(len(buckets)) if wanted is None else wanted) if buckets[b]]
    for width in sorted({buckets[b][1] for b in held}):
        # Files from before a split also have rows of buckets that were written anew since.
        current = [b for b in held if buckets[b][1] == width]
        files = sorted({f"{root}/state/{buckets[b][0]}/bucket={b % width}" for b in current})
        found = spark.read.schema(schema).parquet(*files).withColumn("bucket", bucket)
        rows = rows.unionByName(found if width == len(buckets) else found.filter(F.col("bucket").isin(current)))
    return rows


def _present() -> Column:
    return F.when(F.col("anchor").isNull(), F.col("in_base")).otherwise(F.col("anchor.op").isin("c", "r"))


def publish(spark: SparkSession, root: str, base: DataFrame, until: int, spec: C.ImageSpec = C.LISTING_IMAGE) -> None:
    """Publish all full hours up to ``until`` that aren't published yet.

    ``base`` is the table before the first change.  A change that arrives for an hour already published counts
    in the next one.
    """
    number, last = _last_publication(spark, root)
    if last["until"] is not None and until <= last["until"]:
        return
    after = last["until"] if last["until"] is not None else -(2**62)
    commits = {n: c for n, c in _markers(spark, f"{root}/commits").items() if c["newest"] is not None and (n > last["batch"] or c["newest"] >= after)}
    schema = _summary_schema(spec, "due bigint")
    log = spark.createDataFrame([], schema).withColumn("fresh", F.lit(True))
    for fresh in (True, False):  # of batches seen by the last publication, only later hours are left
        folders = [f"{root}/log/{c['folder']}" for n, c in commits.items() if (n > last["batch"]) == fresh]
        if folders:
            log = log.unionByName(spark.read.schema(schema).parquet(*folders).withColumn("fresh", F.lit(fresh)))
    log = log.filter((F.col("due") <= until) & (F.col("fresh") | (F.col("due") > after)))
    if number >= 0:
        log = log.withColumn("due", F.greatest("due", F.lit(after + HOUR)))
    log = log.groupBy(spec.key, "due").agg(F.max("last").alias("last"), F.max("anchor").alias("anchor"))

    buckets = last["buckets"]
    if number < 0:
        values = F.struct(F.lit(-(2**63)).cast("bigint").alias("seq"), *spec.values)
        no_anchor = F.lit(None).cast("struct<seq: bigint, op: string>")
        before = base.select(spec.key, values.alias("last"), no_anchor.alias("anchor"), F.lit(True).alias("in_base"))
        last["rows"], buckets = before.count(), [None]
    while last["rows"] > BUCKET_ROWS * len(buckets):
        buckets = buckets * 2
    log = log.withColumn("bucket", _bucket(spec, len(buckets)))
    if number < 0:
        touched = list(range(len(buckets)))
        before = before.withColumn("bucket", _bucket(spec, len(buckets)))
    else:
        touched = [r[0] for r in log.select("bucket").distinct().collect()]  # at most the number of buckets
        before = _states(spark, root, spec, buckets, touched)

    # A key has at most one row for each hour here, however often it changed.
    points = before.withColumn("due", F.lit(None).cast("bigint")).unionByName(log, allowMissingColumns=True)
    by_hour = Window.partitionBy("bucket", spec.key).orderBy("due")
    so_far = {c: F.max(c).over(by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for c in ("last", "anchor", "in_base")}
    merged = points.withColumns(so_far).na.fill(False, ["in_base"])
    row = F.when(_present(), F.struct(*[F.col(f"last.{c}").alias(c) for c in spec.values]))
    states = merged.withColumn("row", row).withColumns({"old": F.lag("row").over(by_hour), "first": F.row_number().over(by_hour) == 1, "newest": F.lead("bucket").over(by_hour).isNull()}).persist()

    folder = uuid.uuid4().hex
    action = F.when(F.col("old").isNull(), "insert").when(F.col("row").isNull(), "delete").otherwise("update")
    differing = states.filter(F.col("due").isNotNull() & ~F.col("row").eqNullSafe(F.col("old")))
    differing.select(F.timestamp_micros("due").alias("published_at"), spec.key, action.alias("action"), "row.*").write.parquet(f"{root}/changes/{folder}")
    kept = states.filter("newest").select(spec.key, "last", "anchor", "in_base", "bucket")
    kept.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{root}/state/{folder}")
    added = states.filter("first and due is not null").count()
    states.unpersist()

    written = set(fs.list_names(spark, f"{root}/state/{folder}"))
    buckets = list(buckets)
    for b in touched:
        buckets[b] = [folder, len(buckets)] if f"bucket={b}" in written else None
    marker = {"until": until, "batch": max(commits, default=last["batch"]), "rows": last["rows"] + added, "buckets": buckets, "folder": folder}
    fs.create_marker(spark, f"{root}/publications/{number + 1}", json.dumps(marker))


def run_feed(stream: DataFrame, root: str, base: DataFrame, topic: str = C.LISTINGS_TOPIC, spec: C.ImageSpec = C.LISTING_IMAGE, every: str | None = None) -> None:
    """Follow ``stream`` and publish each hour once a record of a later hour has come.

    With ``every`` (such as '1 minute') this runs until it is stopped.  Without, it takes what the stream has and returns.
    """

    def process(batch: DataFrame, number: int) -> None:
        log_batch(batch, number, root, topic, spec)
        newest = json.loads(fs.read_marker(batch.sparkSession, f"{root}/commits/{number}"))["newest"]
        if newest is not None:
            publish(batch.sparkSession, root, base, newest // HOUR * HOUR, spec)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start().awaitTermination()


def close_feed(spark: SparkSession, root: str, base: DataFrame, spec: C.ImageSpec = C.LISTING_IMAGE) -> None:
    """The input has ended: publish the hour that its last record belongs to."""
    newest = [c["newest"] for c in _markers(spark, f"{root}/commits").values() if c["newest"] is not None]
    publish(spark, root, base, (max(newest, default=-1) // HOUR + 1) * HOUR, spec)


def published_changes(spark: SparkSession, root: str, spec: C.ImageSpec = C.LISTING_IMAGE) -> DataFrame:
    """(published_at, key, action, new values) of every row that a publication changed."""
    values = ", ".join(f"{c} {spec.spark_schema[c].dataType.simpleString()}" for c in spec.values)
    schema = f"published_at timestamp, {spec.key} {spec.spark_schema[spec.key].dataType.simpleString()}, action string, {values}"
    folders = [f"{root}/changes/{p['folder']}" for p in _markers(spark, f"{root}/publications").values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replica(spark: SparkSession, root: str, spec: C.ImageSpec = C.LISTING_IMAGE) -> DataFrame:
    """The table as last published."""
    states = _states(spark, root, spec, _last_publication(spark, root)[1]["buckets"])
    return states.filter(_present()).select(spec.key, *[F.col(f"last.{c}").alias(c) for c in spec.values])
