"""Running counters over the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kervan.operators import changes as C
from kervan.sources import fs


def collect_changes(stream: DataFrame, root: str) -> None:
    """Run to the end of the available input and keep each batch's distinct changes
    (lsn, minute, op) in a folder of its own, which a replay of the batch overwrites."""

    def save(batch: DataFrame, batch_id: int) -> None:
        usable = C.usable_records(batch).select("lsn", F.date_trunc("minute", "commit_time").alias("minute"), "op")
        usable.distinct().write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")

    query = stream.writeStream.foreachBatch(save).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changes per commit minute and op so far.

    Copies are removed here, over all batches, so a change counts once however late or
    often it arrives, and in whatever order.
    """
    if not fs.exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], "minute timestamp, op string, changes bigint")
    changes = spark.read.schema("lsn bigint, minute timestamp, op string").parquet(f"{root}/changes")
    return changes.select("lsn", "minute", "op").distinct().groupBy("minute", "op").agg(F.count(F.lit(1)).alias("changes"))
