"""Work is shared by all tasks, however the input's files are laid out."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import envelope, listing, records
from kervan.plans import pricing
from kervan.session import spread
from kervan.sources.topics import topic_table, write_segments
from kervan.streaming import landing


@pytest.fixture()
def one_row_group(spark, scratch):
    """A topic in one file with one row group, which Spark cuts into more splits than there are cores."""
    path, cores = f"{scratch}/topic", spark.sparkContext.defaultParallelism
    changes = records(spark, [envelope("r", listing(i), lsn=i) for i in range(2000)])
    changes.coalesce(1).write.parquet(path)
    size = sum(f.stat().st_size for f in os.scandir(path) if f.name.endswith(".parquet"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size // cores))
    yield topic_table(spark, path)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def largest_share(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_one_row_group_is_dealt_out_to_all_cores(one_row_group):
    assert one_row_group.rdd.getNumPartitions() >= one_row_group.sparkSession.sparkContext.defaultParallelism
    assert largest_share(spread(one_row_group)) < 0.5


def test_landing_keeps_no_row_group_in_one_task(one_row_group, scratch, monkeypatch):
    persist, shares = type(one_row_group).persist, []

    def measured(df, *level):
        shares.append(largest_share(df))
        return persist(df, *level)

    monkeypatch.setattr(type(one_row_group), "persist", measured)
    landing.land_batch(one_row_group, 0, f"{scratch}/landed")
    assert shares and max(shares) < 0.5


def test_segments_are_dated_in_order_of_arrival(spark, scratch):
    changes = records(spark, [str(i) for i in range(300)]).repartition(8)
    labels = write_segments(changes, f"{scratch}/segments", F.date_format("timestamp", "yyyyMMddHHmm"))
    files = [f for label in labels for f in os.scandir(f"{scratch}/segments/segment={label}") if f.name.endswith(".parquet")]
    assert len(files) == len(labels) == 5
    dates = [f.stat().st_mtime for f in files]
    assert dates == sorted(set(dates))
    offsets = [r.offset for f in files for r in topic_table(spark, f.path).collect()]
    assert offsets == list(range(300))


def test_the_price_index_sorts_each_partition_apart(spark, sf0001):
    plan = pricing.product_price_index(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
