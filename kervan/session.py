"""Session helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and accept JSON objects that repeat a field name.

    Hour and minute truncation, timestamp text and CSV output all follow the session
    zone; every job states its times in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their streaming checkpoints, staged tables and outputs below it, so an
    executor loss never strands state on one machine's disk.  Only a local-mode
    session without the setting gets a fresh folder of its own (all its tasks run
    in this one process); a cluster session without it is refused.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a shared folder (HDFS, object store) "
                "for checkpoints and staged tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kervan-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/kervan/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the reloaded frame."""
    checkpoint_root(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a small batch input out to all cores, round robin, so that per-record
    work such as JSON parsing uses them all.  Other inputs pass through.

    Spark cuts files that are small for the number of cores into about one split for each core.  But
    the split in which a Parquet row group lies gets all its rows, and the others none: a
    file with one row group would be read and parsed by a single task.  So only inputs with
    clearly more splits than cores, which are cut by size, are taken as balanced.
    """
    if df.isStreaming:
        return df
    cores, splits = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if splits >= 2 * cores:
        return df
    return df.repartition(cores if splits < cores else 4 * splits)
