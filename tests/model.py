"""A plain-Python model of the replication and export rules, record by record.

It is deliberately naive (json.loads per record, dictionaries, sorted lists) so it
can serve as an independent check of the Spark jobs on small tables.
"""

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

LISTINGS = "mkt.shop.listings"
ISO_Z = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
NUMERIC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$")
WIRE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$")
FIELDS = ["title", "description", "price", "seller", "created_at"]


def load(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def coerce_price(v):
    if is_int(v):
        n = v
    elif isinstance(v, float):
        n = int(v) if math.isfinite(v) else None
    elif isinstance(v, str) and NUMERIC.match(v):
        t = v.strip()
        sign = -1 if t.startswith("-") else 1
        whole = t.lstrip("+-").split(".")[0] or "0"
        n = sign * int(whole)
    else:
        return None
    return n if n is not None and -(2**31) <= n <= 2**31 - 1 else None


def parse_iso(v):
    if not isinstance(v, str) or not ISO_Z.match(v):
        return None
    try:
        return datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def classify(value):
    """(reason, change) for one listings record value."""
    try:
        doc = json.loads(value)
    except (ValueError, TypeError):
        return "invalid_json", None
    if not isinstance(doc, dict):
        return "invalid_json", None
    p = doc.get("payload")
    if p is None or p == {}:
        return "no_payload", None
    op = p.get("op") if isinstance(p, dict) else None
    if op not in ("c", "u", "d", "r"):
        return "unknown_op", None
    image = p.get("before") if op == "d" else p.get("after")
    if not isinstance(image, dict) or not image:
        return "no_image", None
    key = image.get("id")
    src = p.get("source") if isinstance(p.get("source"), dict) else {}
    lsn = src.get("lsn")
    if not is_int(key) or not is_int(lsn):
        return "bad_value", None
    change = {"lsn": lsn, "id": key, "op": op, "ts_ms": src.get("ts_ms")}
    if op != "d":
        after = image
        price = coerce_price(after.get("price"))
        created = parse_iso(after.get("created_at"))
        if price is None or created is None:
            return "bad_value", None
        change.update(title=after.get("title"), description=after.get("description"), price=price,
                      seller=after.get("seller"), created_at=created)
    else:
        change.update({f: None for f in FIELDS})
    return None, change


def decode(tables_dir):
    """(rejects {(topic, partition, offset): reason}, changes {lsn: change}, deliveries {lsn: set})."""
    rejects, changes, deliveries = {}, {}, defaultdict(set)
    for r in load(tables_dir, "listing_changes"):
        if r["topic"] != LISTINGS or r["value"] is None:
            continue
        reason, ch = classify(r["value"])
        rid = (r["topic"], r["partition"], r["offset"])
        if reason:
            rejects[rid] = reason
            continue
        changes[ch["lsn"]] = ch
        deliveries[ch["lsn"]].add((r["timestamp"], r["partition"], r["offset"]))
    return rejects, changes, deliveries


def snapshot(tables_dir):
    return {r["id"]: tuple(r[f] for f in FIELDS) for r in load(tables_dir, "listing_snapshot")}


def replay(start, changes, literal=False):
    table = dict(start)
    for ch in sorted(changes.values(), key=lambda c: c["lsn"]):
        op, key = ch["op"], ch["id"]
        image = tuple(ch[f] for f in FIELDS)
        if literal:
            if op == "c" or (op == "u" and key in table):
                table[key] = image
            continue
        if op in ("c", "r") or (op == "u" and key in table):
            table[key] = image
        elif op == "d":
            table.pop(key, None)
    return table


def decode_feed(tables_dir):
    """{(topic, partition, offset): row} of decodable feed records."""
    out = {}
    for r in load(tables_dir, "price_feed"):
        rid = (r["topic"], r["partition"], r["offset"])
        try:
            doc = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            continue
        id_, price, kdv, ts = (doc.get(k) for k in ("id", "price", "kdv", "timestamp_column"))
        if id_ is not None and not is_int(id_):
            continue
        if price is not None and not (is_int(price) or (isinstance(price, str) and price.isdigit() and price.isascii())):
            continue
        if kdv is not None and not (isinstance(kdv, (int, float)) and not isinstance(kdv, bool)):
            continue
        event = None
        if ts is not None:
            if not isinstance(ts, str) or not WIRE.match(ts):
                continue
            event = datetime.fromisoformat(ts).replace(tzinfo=timezone.utc)
        out[rid] = {
            "arrival": r["timestamp"], "id": id_, "product": doc.get("product"), "description": doc.get("description"),
            "price": int(price) if price is not None else None, "kdv": float(kdv) if kdv is not None else None,
            "event_time": event, "partition": r["partition"], "offset": r["offset"],
        }
    return out


def window_start(ts):
    epoch = int(ts.timestamp() // 120 * 120)
    return datetime.fromtimestamp(epoch, tz=timezone.utc)


def late_rows(feed):
    """{record id: watermark} of rows dropped as late, scanning in arrival order."""
    rows = sorted(((v["arrival"], v["partition"], v["offset"], k) for k, v in feed.items() if v["event_time"]))
    seen, late = None, {}
    for _, _, _, k in rows:
        ev = feed[k]["event_time"]
        if seen is not None:
            wm = seen - timedelta(seconds=5)
            if wm >= window_start(ev) + timedelta(minutes=2):
                late[k] = wm
        seen = ev if seen is None else max(seen, ev)
    return late
