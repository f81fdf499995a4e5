"""Broker topics: batch and streaming reads of topic records, routing and segments.

A topic record has the broker's schema ``topic, partition, offset, timestamp, key,
value``.  In production the stream comes from Kafka (``topic_stream`` with
``bootstrap_servers``); offline, a topic is a folder of Parquet files with the same
columns, read with the file stream source.  Either way the jobs downstream see the
same DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kervan.sources import fs

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of stored topic records (a Parquet file or folder)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def topic_stream(
    spark: SparkSession,
    path: str | None = None,
    topics: list[str] | None = None,
    bootstrap_servers: str | None = None,
    start: str = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to topic records as a stream, from the earliest record.

    With ``bootstrap_servers`` this is Kafka's source (values and keys cast to
    text).  Otherwise ``path`` is a stored topic: a folder of Parquet segments, or a
    single Parquet file, read by the file stream source under the declared record
    schema.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics or []))
            .option("startingOffsets", start)
            .option("failOnDataLoss", "true")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        raw = reader.load()
        return raw.select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
        )
    if path is None:
        raise ValueError("give a stored topic path or Kafka bootstrap servers")
    reader = spark.readStream.schema(RECORD_SCHEMA)
    folder = path.rstrip("/")
    if fs.is_folder(spark, folder):
        reader = reader.option("recursiveFileLookup", "true")
    else:  # the file source takes folders only
        folder, _, name = folder.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder)
    if topics:
        df = df.filter(F.col("topic").isin(*topics))
    return df


def route_topics(records: DataFrame, prefix: str, include: list[str]) -> DataFrame:
    """Keep records whose topic is ``prefix.db.table`` with ``db.table`` on the include
    list (exact, case-sensitive) and name the target ``db`` and ``table_name``."""
    wanted = [f"{prefix}.{entry}" for entry in include]
    parts = F.split(F.col("topic"), r"\.")
    return records.filter(F.col("topic").isin(*wanted)).withColumns(
        {"db": parts.getItem(1), "table_name": parts.getItem(2)}
    )


def write_segments(records: DataFrame, path: str, segment: Column | None = None) -> list[str]:
    """Store topic records as arrival-ordered segment folders (the offline topic form).

    Each segment holds a contiguous stretch of arrival order (by default one arrival
    day) in one arrival-sorted file.  One job writes all segments at once, and then their
    files are dated one second apart, so a file stream taking one file per trigger (oldest
    first) sees the records segment by segment in arrival order.  The store must keep such
    dates, as HDFS and local disks do.  The number of segments is the number of distinct
    labels, which the caller bounds by choosing the label (a day, an hour).  Returns the
    labels in order.
    """
    seg = segment if segment is not None else F.date_format("timestamp", "yyyyMMdd")
    labelled = records.withColumn("segment", seg)
    labels = [r[0] for r in labelled.select("segment").distinct().orderBy("segment").collect()]
    if labels:
        dealt = labelled.repartitionByRange(len(labels), "segment").sortWithinPartitions("segment", *ARRIVAL_ORDER)
        dealt.write.mode("errorifexists").partitionBy("segment").parquet(path)
        fs.date_in_order(records.sparkSession, [f"{path.rstrip('/')}/segment={label}" for label in labels])
    return labels
