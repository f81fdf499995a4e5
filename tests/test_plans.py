"""Plan shapes: no Python evaluation, no nested-loop joins, no shuffle where none is
needed, and filters / column pruning reaching the Parquet scan."""

import pytest

from helpers import envelope, listing, records
from kervan.operators.changes import LISTING_IMAGE
from kervan.plans import replication


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_pruning_reach_the_scan(spark, sf0001):
    plan = plan_text(replication.reject_bad_change_messages(spark, sf0001))
    assert "EqualTo(topic,mkt.shop.listings)" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in plan


def joins(df):
    return [line for line in plan_text(df).splitlines() if "HashJoin" in line or "SortMergeJoin" in line]


@pytest.fixture()
def small_tables(spark, scratch):
    changes = records(spark, [envelope("r", listing(1), lsn=1), envelope("u", listing(1, price=11), listing(1), lsn=2)])
    changes.write.parquet(f"{scratch}/listing_changes.parquet")
    snapshot = spark.createDataFrame([], LISTING_IMAGE.spark_schema)
    snapshot.write.parquet(f"{scratch}/listing_snapshot.parquet")
    return scratch


def test_the_history_does_not_broadcast_the_images_of_all_changes(spark, small_tables):
    by_lsn = [line for line in joins(replication.listing_history_scd2(spark, small_tables)) if "[lsn#" in line]
    assert len(by_lsn) == 1 and "SortMergeJoin" in by_lsn[0]


def test_updates_are_not_broadcast_to_the_listings(spark, small_tables):
    found = joins(replication.update_listings(spark, small_tables))
    assert len(found) == 1 and "SortMergeJoin" in found[0]
