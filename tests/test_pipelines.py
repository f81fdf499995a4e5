"""Topic log, landing in batches, late backfill, chain breaks, price drops and rebuilt documents."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import model
from helpers import bag, envelope, listing, records
from kervan.operators import changes
from kervan.operators.asof import join_as_of
from kervan.plans import export_streams, offers, pricing, replication, topic_streams
from kervan.session import use_utc
from kervan.sources import fs, topic_log
from kervan.sources.topics import RECORD_SCHEMA, topic_stream, topic_table
from kervan.streaming import landing
from kervan.streaming import window_export as WE


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_one_writer_creates_a_marker(spark, scratch):
    assert fs.create_marker(spark, f"{scratch}/m", "first")
    assert not fs.create_marker(spark, f"{scratch}/m", "second")
    assert fs.read_marker(spark, f"{scratch}/m") == "first" and fs.list_names(spark, scratch) == ["m"]


def numbered(spark, n, text="v"):
    return spark.range(n).select("id", F.lit(None).cast("string").alias("key"), F.concat(F.lit(text), "id").alias("value")).repartition(3)


def test_topic_log_has_no_gaps(spark, scratch, monkeypatch):
    topic_log.append_records(numbered(spark, 10), scratch, "t", "id", partitions=3)
    # A writer stops right after its commit: the next one shows its segment to readers.
    with monkeypatch.context() as stopped:
        stopped.setattr(topic_log, "settle", lambda *_: {"number": 0, "records": 10, "partitions": 3, "time": 0.0})
        topic_log.append_records(numbered(spark, 5, "w"), scratch, "t", "id")
    assert topic_table(spark, f"{scratch}/segment=000000000000").count() == 10 and not fs.exists(spark, f"{scratch}/segment=000000000001")
    topic_log.append_records(numbered(spark, 0), scratch, "t", "id")
    # A writer that never committed leaves nothing that readers see.
    numbered(spark, 4).write.parquet(f"{scratch}/_staged/lost")
    query = topic_stream(spark, scratch).writeStream.format("memory").queryName("log").trigger(availableNow=True).start()
    query.awaitTermination()
    rows = spark.table("log").collect()
    assert {(r.partition, r.offset): r.value for r in rows} == {(i % 3, i // 3): f"v{i}" if i < 10 else f"w{i - 10}" for i in range(15)}
    assert len(rows) == 15 and len({r.timestamp for r in rows}) == 2


def test_two_writers_append_one_after_another(spark, scratch, monkeypatch):
    create, tried = fs.create_marker, []

    def beaten(spark, path, text):
        if not tried:  # another writer is faster
            tried.append(path)
            topic_log.append_records(numbered(spark, 3, "other"), scratch, "t", "id", partitions=2)
        return create(spark, path, text)

    monkeypatch.setattr(fs, "create_marker", beaten)
    topic_log.append_records(numbered(spark, 4, "own"), scratch, "t", "id", partitions=2)
    rows = topic_table(spark, f"{scratch}/segment=*").orderBy("offset", "partition").collect()
    assert [r.value for r in rows] == ["other0", "other1", "other2", "own0", "own1", "own2", "own3"]
    assert [(r.offset, r.partition) for r in rows] == [(i // 2, i % 2) for i in range(7)]


def test_offers_reach_the_export(spark, folder):
    valid = [r for r in offers.scan_offer_lines(spark, folder).orderBy("line_no").collect() if not r.bad]
    got = sorted(export_streams.produce_and_export_offers(spark, folder).collect(), key=lambda r: r.id)
    assert [(r.id, r.product, r.description, r.price, r.kdv) for r in got] == [(i, r.product, r.description, r.price, r.kdv) for i, r in enumerate(valid)]
    assert all(r.price_with_kdv == (None if None in (r.price, r.kdv) else r.price * (1 + r.kdv)) for r in got)


def test_ingest_stamps(spark, folder):
    got = sorted(offers.stamp_offers(spark, folder).collect())
    assert [r.seq for r in got] == list(range(len(got))) and len({r.ingest_time for r in got}) == 1
    assert [r.line_no for r in got] == [r.line_no for r in offers.scan_offer_lines(spark, folder).filter("not bad").orderBy("line_no").collect()]


def test_texts_like_the_null_sign_stay(spark, scratch):
    from kervan.sources.files import read_csv, write_csv

    texts = [None, "", "\\N", "\\\\N", "N", "\\", 'a "b", c\n d ', " \\N"]
    write_csv(spark.createDataFrame(list(enumerate(texts)), "i int, t string"), f"{scratch}/csv")
    assert [r.t for r in read_csv(spark, [f"{scratch}/csv"], "i int, t string").orderBy("i").collect()] == texts


def plain_batches(rows, size, seconds):
    groups = defaultdict(set)
    for topic, partition, offset, time, *_ in rows:
        groups[topic, partition, int(time.timestamp()) // seconds * seconds].add(offset)
    out = set()
    for (topic, partition, start), offsets in groups.items():
        ordered = sorted(offsets)
        for n, at in enumerate(range(0, len(ordered), size)):
            part = ordered[at : at + size]
            out.add((topic, partition, start, n, len(part), part[0], part[-1], "count" if len(part) == size else "time"))
    return out


def described(df):
    return {(r.topic, r.partition, int(r.interval_start.replace(tzinfo=timezone.utc).timestamp()), r.batch_no, r.records, r.first_offset, r.last_offset, r.closed_by) for r in df.collect()}


def test_landing_of_the_change_topic(spark, folder):
    rows = [tuple(r.values()) for r in model.load(folder, "listing_changes")]
    assert described(topic_streams.land_changes_in_batches(spark, folder)) == plain_batches(rows, 100, 120)


def test_batches_do_not_depend_on_reading(spark, scratch, monkeypatch):
    """Records in a mixed order over several files, some twice, with a stop before each commit (made up for the test)."""
    use_utc(spark)
    rng, start = random.Random(1), datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [("t", i % 2, i // 2, start + timedelta(seconds=rng.choice([0, 1, 130]) + i // 90 * 60), None, f"v{i}") for i in range(400)]
    mixed = rng.sample(rows + rows[:50], 450)
    for n in range(3):
        spark.createDataFrame(mixed[n * 150 : n * 150 + 150], RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/part={n}")
    create, stops = fs.create_marker, []

    def stopped(spark, path, text):
        if path not in stops:
            stops.append(path)
            raise RuntimeError("stopped before the commit")
        return create(spark, path, text)

    monkeypatch.setattr(fs, "create_marker", stopped)
    policy, root = landing.Policy(records=7, seconds=60), f"{scratch}/landed"
    for attempt in range(4):
        stream = topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        if attempt < 3:
            with pytest.raises(Exception, match="stopped before the commit"):
                landing.run_landing(stream, root, policy)
        else:
            landing.run_landing(stream, root, policy)
    assert described(landing.batches(spark, root, policy)) == plain_batches(rows, 7, 60)
    assert Counter(r.value for r in landing.landed(spark, root).collect()) == Counter(r[5] for r in rows)


def test_backfill_completes_the_export(spark, folder):
    paths = export_streams._run(spark, folder, "backfill-test")
    before = bag(WE.committed_csv(spark, paths).collect())
    added = bag(WE.backfill_late(spark, paths).collect())
    assert added and not before & added
    assert before + added == bag(pricing.window_distinct_prices(spark, folder).collect()) == bag(WE.committed_csv(spark, paths).collect())
    assert WE.backfill_late(spark, paths).collect() == []


def test_window_revisions(spark, folder):
    feed = model.decode_feed(folder)
    late, kept = model.late_rows(feed), defaultdict(set)
    row = lambda r: (r["id"], r["product"], r["description"], r["price"], r["kdv"])
    for k, r in feed.items():
        if r["event_time"] and k not in late:
            kept[model.window_start(r["event_time"])].add(row(r))
    want = {}
    for allowance in (60, 300, 900):
        admitted = defaultdict(list)
        for k, watermark in late.items():
            start = model.window_start(feed[k]["event_time"])
            if watermark < start + timedelta(seconds=120 + allowance):
                admitted[start].append(row(feed[k]))
        for start, rows in admitted.items():
            want[allowance, start] = (len(rows), len(kept[start]), len(set(rows) - kept[start]))
    got = export_streams.window_revisions(spark, folder).collect()
    assert {(r.allowance_seconds, r.window_start.replace(tzinfo=timezone.utc)): (r.late_records, r.exported_rows, r.new_rows) for r in got} == want
    assert len(got) == len(want)


def plain_breaks(folder):
    raw, state, out = {}, {}, set()
    for r in model.load(folder, "listing_changes"):
        if r["topic"] == model.LISTINGS and r["value"] is not None:
            reason, change = model.classify(r["value"])
            if not reason:
                raw[change["lsn"]] = (change, json.loads(r["value"])["payload"].get("before"))
    snapshot = model.snapshot(folder)
    text = lambda v: v if isinstance(v, str) else None
    for lsn, (change, before) in sorted(raw.items()):
        previous, held = state.get(change["id"], (None, snapshot.get(change["id"])))
        if isinstance(before, dict) and before:
            image = (text(before.get("title")), text(before.get("description")), model.coerce_price(before.get("price")), text(before.get("seller")), model.parse_iso(before.get("created_at")))
        else:
            image = None
        if change["op"] != "r" and image != held:
            status = "no_row" if held is None else "unexpected_row" if image is None else "changed"
            diff = tuple(f for f, a, b in zip(model.FIELDS, image, held) if a != b) if status == "changed" else ()
            out.add((lsn, change["id"], change["op"], previous, status, diff))
        state[change["id"]] = (lsn, None if change["op"] == "d" else tuple(change[f] for f in model.FIELDS))
    return out


def test_chain_breaks_match_serial_check(spark, folder):
    got = replication.change_chain_breaks(spark, folder).collect()
    assert {(*r[:5], tuple(r.diff_columns)) for r in got} == plain_breaks(folder) and len(got) == len(plain_breaks(folder))


def test_removed_changes_of_a_hot_listing_are_found(spark):
    """300 changes of one listing, some of them removed (made up for the test)."""
    use_utc(spark)
    rows = [listing(1, price=p) for p in range(301)]
    log = [envelope("c", rows[0], lsn=0)] + [envelope("u", rows[i], rows[i - 1], lsn=i) for i in range(1, 301)]
    lost = {50, 51, 200}
    kept = records(spark, [m for i, m in enumerate(log) if i not in lost])
    empty = spark.createDataFrame([], changes.LISTING_IMAGE.spark_schema)
    found = {(r.lsn, r.previous_lsn, r.status, tuple(r.diff_columns)) for r in changes.chain_breaks(kept, empty).collect()}
    assert found == {(52, 49, "changed", ("price",)), (201, 199, "changed", ("price",))}


def test_as_of_join_with_a_hot_key(spark):
    rng = random.Random(2)
    at = lambda s: datetime(2026, 1, 1) + timedelta(seconds=s)
    versions, events = [], []
    for key in range(6):
        times = sorted(rng.sample(range(10_000), 1500 if key == 0 else 5))
        versions += [(key, n, None if n == 0 and key % 2 else at(t)) for n, t in enumerate(times)]
        events += [(i, key, at(rng.randrange(-10, 10_010))) for i in range(key * 1000, key * 1000 + (600 if key == 0 else 20))]
    events += [(9001, None, at(5)), (9002, 1, None), (9003, 77, at(5))]
    got = join_as_of(
        spark.createDataFrame(events, "event int, key int, at timestamp"), spark.createDataFrame(versions, "key int, version int, since timestamp"), "key", "at", "since", "version"
    )
    want = {}
    for event, key, time in events:
        if key is not None and time is not None:
            mine = [(n, since) for k, n, since in versions if k == key]
            want[event] = (max((n for n, since in mine if since is None or since <= time), default=None), max((n for n, _ in mine), default=None))
    assert {r.event: (r.valid and r.valid.version, r.newest and r.newest.version) for r in got.collect()} == want
