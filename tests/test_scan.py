"""The range-partitioned running aggregates against a sorted brute force."""

import random

import pytest
from pyspark.sql import functions as F

from kervan.operators.scan import Running, running


def brute(rows, backward=False, inclusive=False):
    """{(key, pos): running max / sum} computed by sorting per key."""
    out = {}
    by_key = {}
    for k, pos, v in rows:
        by_key.setdefault(k, []).append((pos, v))
    for k, items in by_key.items():
        items.sort(reverse=backward)
        best, total = None, 0
        for pos, v in items:
            if inclusive:
                best = v if best is None else max(best, v)
                total += v
            out[(k, pos)] = (best, total if (inclusive or total) else None)
            if not inclusive:
                best = v if best is None else max(best, v)
                total += v
    return out


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_running_matches_brute_force_with_hot_key(spark, ranges):
    rnd = random.Random(ranges)
    # Key 0 holds about a third of all rows and spans several ranges.
    rows = [(0 if rnd.random() < 0.34 else rnd.randint(1, 30), pos, rnd.randint(-50, 50)) for pos in range(3000)]
    df = spark.createDataFrame(rows, "k int, pos int, v int")
    out = running(
        df,
        keys=["k"],
        order=["pos"],
        aggregates=[
            Running("mx", "max", F.col("v")),
            Running("sm", "sum", F.col("v"), inclusive=True),
            Running("nxt", "min", F.col("pos"), backward=True),
        ],
        ranges=ranges,
    ).collect()
    fwd = brute(rows)
    incl = brute(rows, inclusive=True)
    by_key = {}
    for k, pos, _ in rows:
        by_key.setdefault(k, []).append(pos)
    for r in out:
        assert r.mx == fwd[(r.k, r.pos)][0]
        assert r.sm == incl[(r.k, r.pos)][1]
        later = [p for p in by_key[r.k] if p > r.pos]
        assert r.nxt == (min(later) if later else None)


def test_running_without_keys_is_a_global_prefix(spark):
    rows = [(i, (i * 7919) % 1000) for i in range(2000)]
    df = spark.createDataFrame(rows, "pos int, v int")
    out = {r.pos: r.seen for r in running(df, [], ["pos"], [Running("seen", "max", F.col("v"))], ranges=7).collect()}
    best = None
    for pos, v in rows:
        assert out[pos] == best
        best = v if best is None else max(best, v)
