"""Streaming replication: keep a keyed replica current from a change topic.

The stream is read with the broker record schema and every micro-batch runs in
``foreachBatch``:

1. decode the batch's records of the topic and split off the unusable ones, which
   go to the quarantine with their reason;
2. fold the batch's changes into one mergeable summary per key (newest change,
   newest non-update) and write it as the batch's folder of the change log;
3. record a commit marker for the batch id.

The marker is written after the data, and a batch whose marker exists is skipped,
so a batch replayed after a crash (Spark re-runs the last batch whose progress was
not recorded) is applied exactly once; a half-written folder without a marker is
overwritten by the replay.  Because summaries merge by "max by log position",
the replica does not depend on how records were split into batches or on arrival
order, and redelivered records change nothing.

``publish_replica`` brings the replica table up to date: the first time from the
starting replica and the whole log, later by merging only newly committed batches
into a hash-bucketed per-key state and writing new versions of the buckets they touch.  The log
grows by one small folder per batch; ``compact_log`` merges it into one summary per
key, which full reads start from.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kervan.operators import changes as C
from kervan.session import spread
from kervan.sources import fs


@dataclass(frozen=True)
class ReplicaPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"

    @property
    def replica(self) -> str:
        return f"{self.root}/replica"


class InjectedStop(RuntimeError):
    """Raised on purpose to stop a stream at a chosen point (recovery drills)."""


def _committed(spark: SparkSession, paths: ReplicaPaths) -> list[int]:
    return sorted(int(n) for n in fs.list_names(spark, paths.commits) if n.isdigit())



def apply_batch(
    batch: DataFrame,
    batch_id: int,
    paths: ReplicaPaths,
    topic: str,
    spec: C.ImageSpec,
    stop_at: tuple[int, str] | None = None,
) -> None:
    """Process one micro-batch idempotently (see the module description)."""
    spark = batch.sparkSession
    marker = f"{paths.commits}/{batch_id}"
    if fs.exists(spark, marker):
        return
    batch = spread(batch)
    opened = C.open_envelopes(batch.filter((F.col("topic") == topic) & F.col("value").isNotNull()), spec)
    opened.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason").distinct().write.mode(
        "overwrite"
    ).parquet(f"{paths.quarantine}/batch={batch_id}")
    # Redeliveries need no dedup: the summary is a max by lsn.
    usable = opened.filter(F.col("reason").isNull()).select(*C.change_columns(spec))
    C.partial_fold(usable, spec).write.mode("overwrite").parquet(f"{paths.log}/batch={batch_id}")
    if stop_at == (batch_id, "before_commit"):
        raise InjectedStop(f"stopped after writing batch {batch_id}, before its commit marker")
    fs.write_marker(spark, marker, str(batch_id))
    if stop_at == (batch_id, "after_commit"):
        raise InjectedStop(f"stopped after committing batch {batch_id}, before the stream recorded it")


def run_replication(
    stream: DataFrame,
    paths: ReplicaPaths,
    topic: str = C.LISTINGS_TOPIC,
    spec: C.ImageSpec = C.LISTING_IMAGE,
    stop_at: tuple[int, str] | None = None,
    base: DataFrame | None = None,
    publish_every: int | None = None,
) -> None:
    """Consume everything available on ``stream`` (``availableNow``) and return.

    With ``base`` and ``publish_every`` = N, the replica table is published
    (incrementally) after every N-th committed batch, so readers see it current while
    the stream runs.  ``stop_at`` = (batch id, 'before_commit' | 'after_commit')
    stops the run on purpose at that point; running again with the same paths
    resumes from the checkpoint.
    """

    def process(df: DataFrame, batch_id: int) -> None:
        apply_batch(df, batch_id, paths, topic, spec, stop_at)
        if base is not None and publish_every and batch_id % publish_every == 0:
            publish_replica(df.sparkSession, base, paths, spec)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _compacted(spark: SparkSession, paths: ReplicaPaths) -> int | None:
    """Newest batch id folded into a compacted log folder, if any."""
    upto = [int(n.split("=")[1]) for n in fs.list_names(spark, paths.log) if n.startswith("compacted=")]
    upto = [u for u in upto if fs.exists(spark, f"{paths.commits}/compacted-{u}")]
    return max(upto) if upto else None


def committed_log(
    spark: SparkSession, paths: ReplicaPaths, spec: C.ImageSpec = C.LISTING_IMAGE
) -> DataFrame | None:
    """Summaries of every committed batch: the newest compacted folder plus the
    batches committed after it."""
    upto = _compacted(spark, paths)
    batches = [b for b in _committed(spark, paths) if upto is None or b > upto]
    dirs = ([f"{paths.log}/compacted={upto}"] if upto is not None else []) + [f"{paths.log}/batch={b}" for b in batches]
    if not dirs:
        return None
    return spark.read.schema(_log_schema(spec)).parquet(*dirs)


def compact_log(spark: SparkSession, paths: ReplicaPaths, spec: C.ImageSpec = C.LISTING_IMAGE) -> None:
    """Merge the committed log into one folder so later reads touch one summary per
    key instead of one per batch.  Merging summaries is exact (max by lsn), and the
    compacted folder only counts once its own marker exists."""
    batches = _committed(spark, paths)
    log = committed_log(spark, paths, spec)
    if log is None or not batches:
        return
    upto = batches[-1]
    if _compacted(spark, paths) == upto:
        return
    C.merge_partials(log, spec).write.mode("overwrite").parquet(f"{paths.log}/compacted={upto}")
    fs.write_marker(spark, f"{paths.commits}/compacted-{upto}", str(upto))


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _state_rows(base: DataFrame, summary: DataFrame, spec: C.ImageSpec, buckets: int) -> DataFrame:
    """Per key: whether the base had it, its base row, and the merged change summary."""
    k = spec.key
    b = base.select(k, F.struct(*[F.col(c) for c in spec.values]).alias("base"), F.lit(True).alias("in_base"))
    j = b.join(summary.select(k, "last", "anchor"), k, "full_outer")
    return j.select(
        k,
        _bucket(k, buckets).alias("bucket"),
        F.coalesce(F.col("in_base"), F.lit(False)).alias("in_base"),
        "base",
        "last",
        "anchor",
    )


def _derive(state: DataFrame, spec: C.ImageSpec) -> DataFrame:
    """Replica rows from state rows: the fold's rule applied to each key."""
    op = F.col("anchor.op")
    no_change = F.col("last").isNull()
    present = (no_change & F.col("in_base")) | op.isin("c", "r") | (op.isNull() & ~no_change & F.col("in_base"))
    return state.filter(present).select(
        spec.key,
        "bucket",
        *[F.when(no_change, F.col(f"base.{c}")).otherwise(F.col(f"last.{c}")).alias(c) for c in spec.values],
    )


def _schemas(spec: C.ImageSpec) -> tuple[T.StructType, T.StructType]:
    """Declared schemas of the bucketed state and replica tables (an empty table has
    no data files to infer them from)."""
    key = T.StructField(spec.key, spec.spark_schema[spec.key].dataType)
    bucket = T.StructField("bucket", T.IntegerType())
    image = [f for f in spec.spark_schema.fields if f.name != spec.key]
    state = T.StructType(
        [
            key,
            bucket,
            T.StructField("in_base", T.BooleanType()),
            T.StructField("base", T.StructType(image)),
            T.StructField("last", T.StructType([T.StructField("seq", T.LongType()), *image])),
            T.StructField("anchor", T.StructType([T.StructField("seq", T.LongType()), T.StructField("op", T.StringType())])),
        ]
    )
    return state, T.StructType([key, bucket, *image])


def _log_schema(spec: C.ImageSpec) -> T.StructType:
    """Declared schema of a change-log folder (a batch without changes writes none)."""
    state, _ = _schemas(spec)
    return T.StructType(
        [state[spec.key], state["last"], state["anchor"], T.StructField("n_changes", T.LongType())]
    )


@dataclass(frozen=True)
class Published:
    """What a publish marker holds: the newest batch in the tables, and for each bucket the
    version (a batch id) whose folder has its rows."""

    upto: int
    versions: list[int]


def _published(spark: SparkSession, paths: ReplicaPaths) -> Published | None:
    done = [int(n.split("-")[1]) for n in fs.list_names(spark, paths.commits) if n.startswith("published-")]
    if not done:
        return None
    upto = max(done)
    return Published(upto, json.loads(fs.read_marker(spark, f"{paths.commits}/published-{upto}")))


def _write_buckets(df: DataFrame, path: str, version: int, buckets: int) -> None:
    """Write one file per bucket folder below a new version: rows are clustered by bucket first,
    so no task writes a small file into every folder."""
    df.repartition(buckets, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/version={version}")


def _read_buckets(spark: SparkSession, path: str, schema: T.StructType, versions: dict[int, int]) -> DataFrame:
    """Rows of the given buckets, each from its version; a bucket without rows has no folder."""
    folders = [
        f"{path}/version={version}/{name}"
        for version in sorted(set(versions.values()))
        for name in fs.list_names(spark, f"{path}/version={version}")
        if name.startswith("bucket=") and versions.get(int(name.split("=")[1])) == version
    ]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def publish_replica(
    spark: SparkSession,
    base: DataFrame,
    paths: ReplicaPaths,
    spec: C.ImageSpec = C.LISTING_IMAGE,
    buckets: int | None = None,
    stop_at: str | None = None,
) -> DataFrame:
    """Bring the replica table up to the newest committed batch and return it.

    The replica and a per-key state table (base row + merged change summary) are
    stored hash-bucketed by key.  The first publish builds both from the base and
    the whole log; later ones merge only the batches committed since the previous
    publish and write only the buckets those batches touch, so the cost follows the
    changes, not the table.  They go to folders of a new version, and the marker,
    written last, points each bucket to its version: a publish that stops earlier
    changes nothing that readers or the next publish see.  Folders of versions that no
    bucket points to any more stay until the store's own retention removes them.  The
    bucket count is fixed by the first publish (default: the session's shuffle width).

    ``stop_at`` = 'state' | 'replica' stops on purpose after writing that table.
    """
    _, replica_schema = _schemas(spec)
    batches = _committed(spark, paths)
    if not batches:
        return base.select(*spec.columns)
    last = _published(spark, paths)
    if last is None or batches[-1] > last.upto:
        last = _publish(spark, base, paths, spec, batches, last, buckets, stop_at)
    return _read_buckets(spark, paths.replica, replica_schema, dict(enumerate(last.versions))).select(*spec.columns)


def _publish(
    spark: SparkSession,
    base: DataFrame,
    paths: ReplicaPaths,
    spec: C.ImageSpec,
    batches: list[int],
    last: Published | None,
    buckets: int | None,
    stop_at: str | None,
) -> Published:
    upto, state_path = batches[-1], f"{paths.root}/state"
    state_schema, _ = _schemas(spec)
    if last is None:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        touched = list(range(buckets))
        versions = [upto] * buckets
        state = _state_rows(base.select(*spec.columns), C.merge_partials(committed_log(spark, paths, spec), spec), spec, buckets)
    else:
        buckets = len(last.versions)
        fresh = [f"{paths.log}/batch={b}" for b in batches if b > last.upto]
        delta = C.merge_partials(spark.read.schema(_log_schema(spec)).parquet(*fresh), spec).withColumn("bucket", _bucket(spec.key, buckets))
        # At most ``buckets`` values: the folders this publish writes.
        touched = [r[0] for r in delta.select("bucket").distinct().collect()]
        versions = [upto if b in set(touched) else v for b, v in enumerate(last.versions)]
        state = _merge_state(_read_buckets(spark, state_path, state_schema, {b: last.versions[b] for b in touched}), delta, spec)
    if touched:
        _write_buckets(state, state_path, upto, len(touched))
        if stop_at == "state":
            raise InjectedStop(f"stopped after writing the state of batch {upto}")
        written = _read_buckets(spark, state_path, state_schema, dict.fromkeys(touched, upto))
        _write_buckets(_derive(written, spec), paths.replica, upto, len(touched))
        if stop_at == "replica":
            raise InjectedStop(f"stopped after writing the replica of batch {upto}, before its marker")
    fs.write_marker(spark, f"{paths.commits}/published-{upto}", json.dumps(versions))
    return Published(upto, versions)


def _merge_state(old: DataFrame, delta: DataFrame, spec: C.ImageSpec) -> DataFrame:
    """State rows after merging newer change summaries into them."""
    k = spec.key
    return old.alias("o").join(delta.alias("d"), [k, "bucket"], "full_outer").select(
        k,
        "bucket",
        F.coalesce(F.col("o.in_base"), F.lit(False)).alias("in_base"),
        F.col("o.base").alias("base"),
        F.greatest(F.col("o.last"), F.col("d.last")).alias("last"),
        F.greatest(F.col("o.anchor"), F.col("d.anchor")).alias("anchor"),
    )


def quarantined(spark: SparkSession, paths: ReplicaPaths) -> DataFrame:
    """Every quarantined record once, over all committed batches."""
    batches = _committed(spark, paths)
    if not batches:
        return spark.createDataFrame([], "topic string, partition int, offset bigint, reason string")
    return spark.read.parquet(*[f"{paths.quarantine}/batch={b}" for b in batches]).distinct()
