"""Nothing may be lost or changed by how a table is stored, by arrival order or by text itself."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import bag, envelope, listing, records
from kervan.functions import json as J
from kervan.operators import changes
from kervan.operators.scan import Running, running
from kervan.plans import pricing, replication, topic_streams
from kervan.session import use_utc
from kervan.sources import fs
from kervan.sources.files import read_csv, write_csv
from kervan.sources.offers import parse_offer_lines
from kervan.streaming import counters, replicate

TABLES = ["listing_changes", "listing_snapshot", "price_feed"]


@pytest.fixture(scope="module")
def as_folders(spark, sf0001, tmp_path_factory):
    """The tables as Spark writes them: folders of part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(5).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(
    "job",
    [topic_streams.read_change_topic, topic_streams.change_counts_per_minute],
)
def test_streams_read_files_and_folders_alike(spark, sf0001, as_folders, job):
    one = job(spark, sf0001).collect()
    assert len(one) > 0 and bag(job(spark, as_folders).collect()) == bag(one)


def test_changes_count_in_any_order(spark, scratch):
    """Days apart, newest first, and delivered twice in different batches (made up for the test)."""
    day = 86_400_000
    for n, lsn in enumerate([5, 3, 5, 1]):
        message = envelope("c", listing(lsn), lsn=lsn, ts_ms=1772409600000 + lsn * day)
        records(spark, [message]).coalesce(1).write.mode("append").parquet(f"{scratch}/topic/part={n}")
    from kervan.sources.topics import topic_stream

    use_utc(spark)
    counters.collect_changes(topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1), f"{scratch}/work")
    assert sorted(r.changes for r in counters.change_counts(spark, f"{scratch}/work").collect()) == [1, 1, 1]


def test_only_whole_json_texts_are_valid(spark):
    use_utc(spark)
    good = ['{"id": 1}', ' {"id": 1} \n', '{"id": 1, "id": 2}', "[1]", "3"]
    bad = ['{"id": 1} xyz', '{"id": 1}{"id": 2}', '{"id": 1}, {"id": 2}', '{"id": 1}] {}', '{"id": 1', "", "{}}", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(J.parse("t").isNotNull()).collect()] == [True] * len(good) + [False] * len(bad)
    lines = spark.createDataFrame(list(enumerate(good[:3] + bad[:3])), "line_no bigint, line string")
    assert [r.bad for r in parse_offer_lines(lines).orderBy("line_no").collect()] == [False] * 3 + [True] * 3


def test_line_breaks_do_not_pass_as_digits_or_times(spark):
    values = ['{"id": 1, "price": "12\\n"}', '{"id": 1, "timestamp_column": "2026-03-02 10:00:00\\n"}', '{"id": 1, "price": "12"}']
    use_utc(spark)
    opened = pricing.open_feed(records(spark, values)).orderBy("offset").collect()
    assert [r.reason for r in opened] == ["bad_value", "bad_value", None]


def test_csv_tells_empty_text_from_null(spark, scratch):
    rows = [("", 1), (None, 2), (" ", 3), ('a "b", c\nd', 4)]
    write_csv(spark.createDataFrame(rows, "t string, n int"), f"{scratch}/csv")
    assert bag(read_csv(spark, [f"{scratch}/csv"], "t string, n int").collect()) == bag(rows)


def test_markers_appear_whole_and_can_be_replaced(spark, scratch):
    for text in ("first", "second"):
        fs.write_marker(spark, f"{scratch}/commits/7", text)
        assert fs.read_marker(spark, f"{scratch}/commits/7") == text
    assert [n for n in os.listdir(f"{scratch}/commits") if not n.startswith(".")] == ["7"]


def test_later_rows_are_scanned_in_reverse(spark):
    """No frame may end at the last row: Spark computes such frames anew for every row."""
    df = spark.range(50).select((F.col("id") % 3).alias("k"), "id")
    out = running(df, ["k"], ["id"], [Running("next", "min", F.col("id"), backward=True)], ranges=4)
    assert "unboundedfollowing" not in out._jdf.queryExecution().toString().lower()
    assert all(r.next == (r.id + 3 if r.id + 3 < 50 else None) for r in out.collect())


def test_literal_replica_is_a_written_table(spark, sf0001):
    assert "FileScan parquet" in replication.replicate_listings_literal(spark, sf0001)._jdf.queryExecution().toString()


@pytest.mark.parametrize("stop_at", ["state", "replica"])
def test_a_stopped_publish_loses_nothing(spark, scratch, stop_at):
    """Stopped between its writes, a publish leaves the old table whole and can be repeated."""
    use_utc(spark)
    paths = replicate.ReplicaPaths(scratch)
    base = spark.createDataFrame([(i, "t", None, i, "s", None) for i in range(1, 9)], "id bigint, title string, description string, price int, seller string, created_at timestamp_ntz")
    batches = [[envelope("u", listing(1, price=50), lsn=1), "{broken"], [envelope("d", None, before=listing(2), lsn=2), envelope("u", listing(3, price=70), lsn=3)]]
    prices = lambda: {r.id: r.price for r in replicate.publish_replica(spark, base, paths, buckets=3).collect()}
    expected = {i: i for i in range(1, 9)} | {1: 50}
    for n, batch in enumerate(batches):
        replicate.apply_batch(records(spark, batch), n, paths, changes.LISTINGS_TOPIC, changes.LISTING_IMAGE)
        with pytest.raises(replicate.InjectedStop):
            replicate.publish_replica(spark, base, paths, buckets=3, stop_at=stop_at)
        if n:
            del expected[2]
            expected[3] = 70
        assert prices() == expected == prices()
    replicate.apply_batch(records(spark, batches[0]), 0, paths, changes.LISTINGS_TOPIC, changes.LISTING_IMAGE)
    assert [r.reason for r in replicate.quarantined(spark, paths).collect()] == ["invalid_json"]
