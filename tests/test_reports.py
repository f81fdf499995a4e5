"""Reports and single-purpose jobs against the plain-Python model, on sf0.01 and odd."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import model
from kervan.plans import  offers, pricing, replication

FIELDS = model.FIELDS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def decoded(folder):
    return model.decode(folder)


def utc(ts):
    if ts is None:
        return None
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def by_id(changes):
    out = defaultdict(list)
    for ch in sorted(changes.values(), key=lambda c: c["lsn"]):
        out[ch["id"]].append(ch)
    return out


def image(ch):
    return tuple(ch[f] for f in FIELDS)


def test_change_actions(spark, folder, decoded):
    _, changes, _ = decoded
    names = {"c": "upsert", "r": "upsert", "u": "update", "d": "delete"}
    got = {r.lsn: (r.id, r.op, r.action) for r in replication.change_actions(spark, folder).collect()}
    assert got == {lsn: (c["id"], c["op"], names[c["op"]]) for lsn, c in changes.items()}


def test_net_changes(spark, folder, decoded):
    _, changes, _ = decoded
    want = {}
    for k, chs in by_id(changes).items():
        anchors = [c["op"] for c in chs if c["op"] != "u"]
        action = "update" if not anchors else ("delete" if anchors[-1] == "d" else "upsert")
        img = (None,) * 5 if action == "delete" else image(chs[-1])
        want[k] = (action, chs[-1]["lsn"], len(chs), img)
    got = {r.id: (r.action, r.last_lsn, r.n_changes, tuple(r[f] for f in FIELDS))
           for r in replication.net_changes_per_listing(spark, folder).collect()}
    assert got == want


def test_upsert_update_delete(spark, folder, decoded):
    _, changes, _ = decoded
    snap = model.snapshot(folder)
    last = {}
    for op_set, job in [(("c", "r"), replication.upsert_listings), (("u",), replication.update_listings)]:
        last = {}
        for ch in sorted(changes.values(), key=lambda c: c["lsn"]):
            if ch["op"] in op_set:
                last[ch["id"]] = image(ch)
        want = dict(snap)
        for k, img in last.items():
            if op_set == ("c", "r") or k in snap:
                want[k] = img
        got = {r.id: tuple(r[f] for f in FIELDS) for r in job(spark, folder).collect()}
        assert got == want
    deleted = {c["id"] for c in changes.values() if c["op"] == "d"}
    got = {r.id for r in replication.delete_listings(spark, folder).collect()}
    assert got == set(snap) - deleted


def test_replica_as_of(spark, folder, decoded):
    _, changes, _ = decoded
    cut = datetime(2026, 3, 5, 12, tzinfo=timezone.utc).timestamp() * 1000
    early = {k: c for k, c in changes.items() if c["ts_ms"] is not None and c["ts_ms"] <= cut}
    want = model.replay(model.snapshot(folder), early)
    got = {r.id: tuple(r[f] for f in FIELDS) for r in replication.replica_as_of_time(spark, folder).collect()}
    assert got == want


def rank_bounds(values, q):
    """Allowed band for an approximate quantile: order statistics at (q -/+ 0.01) * n."""
    s = sorted(values)
    n = len(s)
    lo = min(max(int((q - 0.01) * n), 1), n)
    hi = min(max(int((q + 0.01) * n + 0.999999), 1), n)
    return s[lo - 1], s[hi - 1]


def raw_afters(folder):
    for r in model.load(folder, "listing_changes"):
        if r["topic"] != model.LISTINGS or r["value"] is None:
            continue
        try:
            doc = json.loads(r["value"])
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("payload"), dict) and isinstance(doc["payload"].get("after"), dict):
            yield doc["payload"]["after"]


def test_reconciliation_and_summary(spark, folder, decoded):
    _, changes, _ = decoded
    snap = model.snapshot(folder)
    rep = model.replay(snap, changes)
    src = {r["id"]: tuple(r[f] for f in FIELDS) for r in model.load(folder, "listing_source")}
    want = {}
    for k in set(rep) | set(src):
        if k not in rep:
            want[k] = ("missing", [])
        elif k not in src:
            want[k] = ("extra", [])
        elif rep[k] != src[k]:
            want[k] = ("changed", [f for f, a, b in zip(FIELDS, rep[k], src[k]) if a != b])
    got = {r.id: (r.status, r.diff_columns) for r in replication.replica_reconciliation(spark, folder).collect()}
    assert got == want
    touched = {c["id"] for c in changes.values()}
    outcome = Counter()
    for k in set(snap) | set(rep) | touched:
        if k not in snap and k in rep:
            outcome["inserted"] += 1
        elif k in snap and k not in rep:
            outcome["deleted"] += 1
        elif k in snap and k in rep:
            outcome["updated" if snap[k] != rep[k] else "unchanged"] += 1
        else:
            outcome["ignored"] += 1
    got = {r.outcome: r.ids for r in replication.applied_change_summary(spark, folder).collect()}
    assert got == {o: outcome.get(o, 0) for o in ["inserted", "updated", "deleted", "unchanged", "ignored"]}


def test_sellers(spark, folder, decoded):
    _, changes, _ = decoded
    rep = model.replay(model.snapshot(folder), changes)
    per = defaultdict(list)
    for img in rep.values():
        per[img[3]].append(img[2])
    want = {s: (len(p), min([x for x in p if x is not None], default=None), max([x for x in p if x is not None], default=None))
            for s, p in per.items()}
    got = {r.seller: (r.listings, r.min_price, r.max_price) for r in replication.listings_per_seller(spark, folder).collect()}
    assert got == want
    spell = defaultdict(Counter)
    for r in model.load(folder, "listing_snapshot"):
        if r["seller"] is not None:
            spell[r["seller"].strip().lower()][r["seller"]] += 1
    want_v = {n: (sorted(c), sum(c.values())) for n, c in spell.items() if len(c) >= 2}
    got_v = {r.normal: (r.variants, r.listings) for r in replication.seller_name_variants(spark, folder).collect()}
    assert got_v == want_v


def test_favorites(spark, folder, decoded):
    _, changes, _ = decoded
    rep = model.replay(model.snapshot(folder), changes)
    fav = {}
    for r in sorted(model.load(folder, "listing_changes"), key=lambda r: r["offset"]):
        if r["topic"] != "mkt.shop.favorites" or r["value"] is None:
            continue
        try:
            p = json.loads(r["value"]).get("payload")
        except (ValueError, AttributeError):
            continue
        if not isinstance(p, dict) or p.get("op") not in ("c", "u", "d", "r"):
            continue
        img = p.get("before") if p["op"] == "d" else p.get("after")
        lsn = (p.get("source") or {}).get("lsn")
        if not isinstance(img, dict) or not model.is_int(img.get("id")) or not model.is_int(lsn):
            continue
        fav[lsn] = (p["op"], img["id"], img.get("listing_id"))
    table = {}
    for lsn in sorted(fav):
        op, k, listing = fav[lsn]
        if op in ("c", "r") or (op == "u" and k in table):
            table[k] = listing
        elif op == "d":
            table.pop(k, None)
    got_rep = {r.id: r.listing_id for r in replication.favorites_replica(spark, folder).collect()}
    assert got_rep == table
    counts = Counter(table.values())
    got = {r.id: r.favorites for r in replication.favorites_per_listing(spark, folder).collect()}
    assert got == {k: counts.get(k, 0) for k in rep}
    orphans = {r.id: r.listing_id for r in replication.favorites_orphans(spark, folder).collect()}
    assert orphans == {k: v for k, v in table.items() if v not in rep}


def test_feed_reports(spark, folder):
    feed = model.decode_feed(folder)
    timed = {k: v for k, v in feed.items() if v["event_time"]}
    got = {(r.topic, r.partition, r.offset): (utc(r.window_start), utc(r.window_end))
           for r in pricing.assign_windows(spark, folder).collect()}
    assert got == {k: (model.window_start(v["event_time"]), model.window_start(v["event_time"]) + timedelta(minutes=2))
                   for k, v in timed.items()}
    got_t = {(r.topic, r.partition, r.offset): r.event_text for r in pricing.format_event_times(spark, folder).collect()}
    assert got_t == {k: v["event_time"].strftime("%Y-%m-%d %H:%M:%S") for k, v in timed.items()}
    recs = [r for r in model.load(folder, "price_feed") if r["value"] is not None]
    by_value = defaultdict(list)
    for r in recs:
        by_value[r["value"]].append(r)
    want_d = {}
    for v, rs in by_value.items():
        copies = len({(r["topic"], r["partition"], r["offset"]) for r in rs})
        if copies >= 2:
            want_d[v] = (copies, len(rs), min(r["timestamp"] for r in rs), max(r["timestamp"] for r in rs))
    got_d = {r.value: (r.copies, r.reads, utc(r.first_arrival), utc(r.last_arrival))
             for r in pricing.price_feed_duplicates(spark, folder).collect()}
    assert got_d == want_d


def test_export_aggregates(spark, folder):
    rows = pricing.window_export_batch(spark, folder).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.window_start, r.product)].append(r.price_with_kdv)
    got = {(r.window_start, r.product): r for r in pricing.window_product_totals(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        priced = [v for v in vals if v is not None]
        assert got[k].rows == len(vals) and got[k].priced_rows == len(priced)
        if priced:
            assert abs(got[k].gross_total - sum(priced)) <= 1e-6 * max(1.0, abs(sum(priced)))
        else:
            assert got[k].gross_total is None
    per_product = defaultdict(list)
    for r in rows:
        if r.price_with_kdv is not None:
            per_product[r.product].append(r.price_with_kdv)
    for r in pricing.approx_gross_price_quantiles(spark, folder).collect():
        vals = per_product[r.product]
        assert r.rows == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            lo, hi = rank_bounds(vals, q)
            assert lo <= v <= hi


def test_producer(spark, folder):
    scanned = {r.line_no: r for r in offers.scan_offer_lines(spark, folder).collect()}
    good = sorted(k for k, r in scanned.items() if not r.bad)
    got = sorted(offers.produce_price_feed(spark, folder).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in got] == good
    assert [r.id for r in got] == list(range(len(good)))
    for r in got:
        s = scanned[r.line_no]
        assert (r.product, r.description, r.price, r.kdv) == (s.product, s.description, s.price, s.kdv)
        datetime.strptime(r.sent_at, "%Y-%m-%d %H:%M:%S")
