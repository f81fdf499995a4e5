"""Shared test helpers: build topic records and compare results as multisets."""

import json
from collections import Counter
from datetime import datetime, timezone

from kervan.sources.topics import RECORD_SCHEMA


def records(spark, values, topic="mkt.shop.listings", start=None):
    """Topic records with the given values, one per offset, one second apart."""
    start = start or datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = []
    for i, v in enumerate(values):
        ts = datetime.fromtimestamp(start.timestamp() + i, tz=timezone.utc)
        rows.append((topic, 0, i, ts, None, v))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def envelope(op, after=None, before=None, lsn=1, ts_ms=1772409600000, **extra):
    """A change envelope as JSON text (made up for the test)."""
    payload = {"before": before, "after": after, "op": op, "source": {"db": "shop", "table": "listings", "ts_ms": ts_ms, "lsn": lsn}}
    payload.update(extra)
    return json.dumps({"payload": payload})


def listing(id_, price=10, title="t", description="d", seller="s", created_at="2025-02-16T07:29:49Z"):
    return {"id": id_, "title": title, "description": description, "price": price, "seller": seller, "created_at": created_at}


def bag(rows):
    return Counter(tuple(r) for r in rows)
