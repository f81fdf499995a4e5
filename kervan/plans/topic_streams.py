"""Jobs that read the change topic as a stream or archive it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kervan.plans import tables
from kervan.session import new_work_dir
from kervan.sources import files
from kervan.sources.topics import RECORD_COLUMNS, RECORD_SCHEMA, topic_stream
from kervan.streaming import counters, landing


def _topic_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/listing_changes.parquet"


def read_change_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe from the earliest record and land every record, undecoded, through
    Spark's exactly-once file sink; returns what the sink committed."""
    tables.listing_changes(spark, tables_dir)
    work = new_work_dir(spark, "read_change_topic")
    query = (
        topic_stream(spark, _topic_path(tables_dir))
        .writeStream.format("parquet")
        .option("path", f"{work}/records")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{work}/records").select(*RECORD_COLUMNS)


def change_counts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listing changes per commit minute and op, from a checkpointed stream."""
    tables.listing_changes(spark, tables_dir)
    work = new_work_dir(spark, "change_counts_per_minute")
    counters.collect_changes(topic_stream(spark, _topic_path(tables_dir)), work)
    return counters.change_counts(spark, work)


def archive_change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store raw change records as Parquet partitioned by topic and arrival date, and
    read the stored data back."""
    work = new_work_dir(spark, "archive_change_records")
    rec = tables.listing_changes(spark, tables_dir).withColumn("arrival_date", F.to_date("timestamp"))
    files.write_partitioned(rec, f"{work}/archive", ["topic", "arrival_date"], ["timestamp", "partition", "offset"])
    schema = f"{RECORD_SCHEMA.simpleString()[7:-1].replace(':', ' ')}, arrival_date date"
    return spark.read.schema(schema).parquet(f"{work}/archive").select(*RECORD_COLUMNS, "arrival_date")


def land_changes_in_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the change topic in batches of 100 records or two minutes, and describe each batch."""
    tables.listing_changes(spark, tables_dir)
    root = new_work_dir(spark, "land_changes_in_batches")
    landing.run_landing(topic_stream(spark, _topic_path(tables_dir)), root)
    return landing.batches(spark, root)
