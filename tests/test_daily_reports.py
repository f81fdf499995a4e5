"""Backlog, stock ledger, price index and loads by day, against plain Python on whole tables."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from statistics import median

import pytest

import model
from kervan.plans import  pricing, replication
from kervan.sources import loads

SELLER = model.FIELDS.index("seller")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def utc(ts):
    return None if ts is None else ts.astimezone(timezone.utc)


def commit_time(change):
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=change["ts_ms"])


def test_seller_inventory(spark, folder):
    _, changes, _ = model.decode(folder)
    stock, want = model.snapshot(folder), {}
    by_day = defaultdict(dict)
    for lsn, ch in changes.items():
        by_day[commit_time(ch).date()][lsn] = ch
    for day in sorted(by_day):
        after = model.replay(stock, by_day[day])
        gained, lost = Counter(), Counter()
        for key in stock.keys() | after.keys():
            old, new = [(t[key][SELLER],) if key in t else None for t in (stock, after)]
            if old != new:
                gained.update([new[0]] if new else [])
                lost.update([old[0]] if old else [])
        live = Counter(row[SELLER] for row in after.values())
        want |= {(day, s): (gained[s], lost[s], live[s]) for s in gained.keys() | lost.keys()}
        stock = after
    rows = replication.seller_inventory_by_day(spark, folder).collect()
    assert {(r.day, r.seller): (r.gained, r.lost, r.live) for r in rows} == want and len(rows) == len(want)


def test_price_index(spark, folder):
    prices = defaultdict(list)
    for r in pricing.window_export_batch(spark, folder).collect():
        if r.product is not None and r.price_with_kdv is not None:
            first = utc(r.window_start).replace(minute=0) + timedelta(hours=1)
            for h in range(24):
                prices[r.product.strip().upper(), first + timedelta(hours=h)].append(r.price_with_kdv)
    want = {k: (len(v), median(v)) for k, v in prices.items()}
    rows = pricing.product_price_index(spark, folder).collect()
    assert {(r.product, utc(r.index_time)): (r.offers, r.median_price) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        earlier = want.get((r.product, utc(r.index_time) - timedelta(days=1)), (0, 0))[1]
        assert r.day_ratio == (r.median_price / earlier if earlier else None)
