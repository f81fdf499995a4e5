"""Streaming jobs and sinks against their batch forms, on the smallest tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kervan.plans import (
    export_streams,
    pricing,
    replication,
    topic_streams,
)


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("job", ["window_export", "resume_window_export", "bursty_window_export"])
def test_export_csv_equals_batch(spark, sf0001, job):
    got = rows(getattr(export_streams, job)(spark, sf0001))
    assert got == rows(pricing.window_export_batch(spark, sf0001))
    assert max(got.values()) == 1  # every row exactly once


def test_export_reads_and_parses_a_batch_once(spark, scratch):
    from helpers import records
    from kervan.sources.topics import RECORD_SCHEMA
    from kervan.streaming import window_export as WE

    # Offers made up for the test, and one record that doesn't decode.
    offers = [f'{{"id": {i}, "price": 5, "kdv": 0.2, "timestamp_column": "2026-03-02 00:{i:02d}:00"}}' for i in range(20)]
    read = spark.sparkContext.accumulator(0)

    def counted(record):
        read.add(1)
        return record

    batch = spark.createDataFrame(records(spark, [*offers, "{"]).rdd.map(counted), RECORD_SCHEMA)
    paths = WE.ExportPaths(scratch)
    WE.export_batch(batch, 0, paths)
    WE.flush(spark, paths)
    assert read.value == 21
    assert sorted(r.id for r in WE.committed_csv(spark, paths).collect()) == list(range(20))
    assert spark.read.parquet(paths.sub("quarantine/batch=0")).count() == 1


def test_window_counts_match_export(spark, sf0001):
    counts = {r.window_start: (r.records, r.offers) for r in export_streams.feed_rows_per_window_stream(spark, sf0001).collect()}
    export = pricing.window_export_batch(spark, sf0001).groupBy("window_start").count().collect()
    assert {r.window_start: r["count"] for r in export} == {k: v[1] for k, v in counts.items()}
    assert all(rec >= off for rec, off in counts.values())


def test_change_counts_add_up(spark, sf0001):
    got = topic_streams.change_counts_per_minute(spark, sf0001).agg(F.sum("changes")).first()[0]
    assert got == replication.decoded_changes(spark, sf0001).count()


def test_topic_copy_and_archive_keep_every_record(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/listing_changes.parquet")
    assert rows(topic_streams.read_change_topic(spark, sf0001)) == rows(raw)
    archived = topic_streams.archive_change_records(spark, sf0001)
    assert rows(archived.drop("arrival_date")) == rows(raw)
    assert archived.filter(F.col("arrival_date") != F.to_date("timestamp")).count() == 0


def test_stream_counts_the_same_late_rows_as_batch(spark, sf0001):
    dropped = export_streams.late_records_dropped(spark, sf0001).select("topic", "partition", "offset")
    batch = pricing.late_price_rows(spark, sf0001).select("topic", "partition", "offset")
    assert rows(dropped) == rows(batch)


def test_incremental_publish_with_late_changes(spark, scratch):
    from datetime import datetime

    from helpers import envelope, listing, records
    from kervan.streaming import replicate as RS

    base = spark.createDataFrame(
        [(1, "t", "d", 5, "s", datetime(2025, 1, 1))],
        "id bigint, title string, description string, price int, seller string, created_at timestamp_ntz",
    )
    paths = RS.ReplicaPaths(scratch)
    # Batch 0: delete of 1 (lsn 3) and an update of absent id 2 (lsn 5).
    RS.apply_batch(records(spark, [envelope("d", before=listing(1), lsn=3), envelope("u", after=listing(2, 50), lsn=5)]),
                   0, paths, "mkt.shop.listings", RS.C.LISTING_IMAGE)
    first = {r.id: r.price for r in RS.publish_replica(spark, base, paths, buckets=4).collect()}
    assert first == {}
    # Batch 1 arrives late with older changes: an insert of 2 (lsn 4) and of 1 (lsn 2).
    RS.apply_batch(records(spark, [envelope("c", after=listing(2, 40), lsn=4), envelope("c", after=listing(1, 9), lsn=2)]),
                   1, paths, "mkt.shop.listings", RS.C.LISTING_IMAGE)
    second = {r.id: r.price for r in RS.publish_replica(spark, base, paths, buckets=4).collect()}
    # In log order: 1 is c(2) then d(3) -> absent; 2 is c(4) then u(5) -> 50.
    assert second == {2: 50}
    # Publishing again changes nothing.
    assert {r.id: r.price for r in RS.publish_replica(spark, base, paths, buckets=4).collect()} == {2: 50}
