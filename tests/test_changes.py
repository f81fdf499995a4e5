"""Change decoding, quarantine reasons, fold and apply on small hand-built inputs."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import envelope, listing, records
from kervan.operators import changes as C
from kervan.plans.replication import build_replica

SNAP_SCHEMA = "id bigint, title string, description string, price int, seller string, created_at timestamp_ntz"
T0 = datetime(2025, 2, 16, 7, 29, 49)


def snapshot(spark, prices):
    return spark.createDataFrame([(k, "t", "d", p, "s", T0) for k, p in prices.items()], SNAP_SCHEMA)


# Each key: replica price before (None = absent), events in log order, expected
# price after (None = absent) in the default and in the literal mode.
MERGE_CASES = {
    1: (None, [("c", 10)], 10, 10),
    2: (5, [("c", 10)], 10, 10),
    3: (5, [("u", 20)], 20, 20),
    4: (None, [("u", 20)], None, None),
    5: (None, [("c", 10), ("u", 20)], 20, 20),
    6: (5, [("d", None)], None, 5),
    7: (5, [("d", None), ("u", 20)], None, 20),
    8: (5, [("d", None), ("c", 30)], 30, 30),
    9: (None, [("r", 10), ("u", 20)], 20, None),
    10: (None, [("c", 10), ("d", None)], None, 10),
    11: (5, [], 5, 5),
}


def merge_case_records(spark):
    values, lsn = [], 0
    for key, (_, events, _, _) in MERGE_CASES.items():
        for op, price in events:
            lsn += 1
            if op == "d":
                values.append(envelope("d", before=listing(key, 5), lsn=lsn))
            else:
                values.append(envelope(op, after=listing(key, price), lsn=lsn))
    return records(spark, values)


def test_merge_cases_default_and_literal(spark):
    rec = merge_case_records(spark)
    snap = snapshot(spark, {k: v[0] for k, v in MERGE_CASES.items() if v[0] is not None})
    changes = C.decode_changes(rec)
    default = {r.id: r.price for r in build_replica(snap, changes).collect()}
    literal = {r.id: r.price for r in build_replica(snap, changes.filter(F.col("op").isin("c", "u"))).collect()}
    for key, (_, _, want_default, want_literal) in MERGE_CASES.items():
        assert default.get(key) == want_default, key
        assert literal.get(key) == want_literal, key


def test_update_to_null_overwrites(spark):
    rec = records(spark, [envelope("u", after=listing(1, 7, description=None), lsn=9)])
    snap = snapshot(spark, {1: 5})
    row = build_replica(snap, C.decode_changes(rec)).collect()[0]
    assert row.description is None and row.price == 7


def test_reject_reasons(spark):
    good = listing(1)
    # Values made up for the test, one per quarantine reason.
    cases = [
        ("{oops", "invalid_json"),
        ("", "invalid_json"),
        ("[1]", "invalid_json"),
        ('"text"', "invalid_json"),
        ("{}", "no_payload"),
        ('{"payload": null}', "no_payload"),
        ('{"payload": {}}', "no_payload"),
        (envelope("c", after=None), "no_image"),
        (envelope("u", after={}), "no_image"),
        (envelope("d", before=None), "no_image"),
        (envelope("t", after=good), "unknown_op"),
        (envelope("c", after=listing(1, created_at=None)), "bad_value"),
        (envelope("c", after=listing(1, created_at="2026-03-02T09:00:32.250Z")), "bad_value"),
        (envelope("c", after=listing(1, price=None)), "bad_value"),
        (envelope("c", after=listing(1, price=3_000_000_000)), "bad_value"),
        (envelope("c", after=listing(1, price="abc")), "bad_value"),
        (envelope("c", after={**good, "id": "x"}), "bad_value"),
        ('{"payload": {"op": "c", "after": {"id": 1, "price": 1, "created_at": "2025-02-16T07:29:49Z"}}}', "bad_value"),
        (envelope("c", after=good), None),
        (envelope("c", after=listing(2, price="12")), None),
        (envelope("c", after=listing(3, price=12.9)), None),
        (envelope("d", before=good), None),
    ]
    rec = records(spark, [v for v, _ in cases])
    got = {r.offset: r.reason for r in C.reject_changes(rec).collect()}
    for i, (_, reason) in enumerate(cases):
        assert got.get(i) == reason, (i, cases[i])


def test_tombstones_are_skipped(spark):
    rec = records(spark, [None, envelope("c", after=listing(1))])
    assert C.reject_changes(rec).count() == 0
    assert C.decode_changes(rec).count() == 1


def test_price_coercion(spark):
    values = [envelope("c", after=listing(i, price=p), lsn=i) for i, p in enumerate(["12", 12.9, " -7.5 ", 2147483647, ".5"], 1)]
    got = {r.id: r.price for r in C.decode_changes(records(spark, values)).collect()}
    assert got == {1: 12, 2: 12, 3: -7, 4: 2147483647, 5: 0}


def test_redelivery_collapses_to_one_change(spark):
    v = envelope("c", after=listing(1), lsn=5)
    assert C.decode_changes(records(spark, [v, v, v])).count() == 1


def serial_replay(start, events, literal=False):
    """Apply events one at a time, as the original per-message consumer would."""
    table = dict(start)
    for op, key, image in events:
        if literal:
            if op == "c":
                table[key] = image
            elif op == "u" and key in table:
                table[key] = image
            continue
        if op in ("c", "r"):
            table[key] = image
        elif op == "u" and key in table:
            table[key] = image
        elif op == "d":
            table.pop(key, None)
    return table


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fold_equals_serial_replay(spark, seed):
    rnd = random.Random(seed)
    keys = list(range(1, 40))
    start = {k: rnd.randint(1, 9) for k in keys if rnd.random() < 0.5}
    events, values = [], []
    for lsn in range(1, 400):
        key = 1 if rnd.random() < 0.3 else rnd.choice(keys)  # key 1 is a hot key
        op = rnd.choice("cuudr")
        price = rnd.randint(10, 99)
        events.append((op, key, price))
        if op == "d":
            values.append(envelope("d", before=listing(key, 1), lsn=lsn))
        else:
            values.append(envelope(op, after=listing(key, price), lsn=lsn))
    shuffled = values[:]
    rnd.shuffle(shuffled)  # arrival order differs from log order
    rec = records(spark, shuffled + shuffled[:50])  # with redeliveries
    snap = snapshot(spark, start)
    changes = C.decode_changes(rec)
    got = {r.id: r.price for r in build_replica(snap, changes).collect()}
    assert got == serial_replay(start, events)
    lit = {r.id: r.price for r in build_replica(snap, changes.filter(F.col("op").isin("c", "u"))).collect()}
    assert lit == serial_replay(start, [e for e in events if e[0] in "cu"], literal=True)


def test_capture_then_apply_reproduces_new(spark):
    old = snapshot(spark, {1: 5, 2: 6, 3: 7, 4: None})
    new = spark.createDataFrame(
        [(2, "t", "d", 60, "s", T0), (3, "t", "d", 7, "s", T0), (4, "t", "d", None, "s", T0), (5, "x", None, 1, "y", T0)],
        SNAP_SCHEMA,
    )
    ev = C.capture_changes(old, new)
    assert sorted((r.id, r.op) for r in ev.collect()) == [(1, "d"), (2, "u"), (5, "c")]
    rebuilt = C.apply_events(old, ev)
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, new.collect()))
