"""Assign rows to shards on a consistent-hash ring with bounded loads.

Every shard has many points on a ring, and a row belongs to the next point clockwise from
its own place.  That alone leaves shards uneven.  So each has a fixed capacity, and the rows
that a full shard can't take go on clockwise to the next shard with room.  The capacities sum to the
number of rows, so the counts of any two shards differ by one at most, while a change of the data or of
the number of shards moves few rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kervan.operators.scan import number_rows
from kervan.session import cut_lineage

CELLS = 4096  # equal arcs of the ring; the points lie between them


def clockwise_shards(shards: int, points: int) -> list[list[int]]:
    """For each cell, all shards in the order in which their points follow clockwise."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.blake2b(f"{shard}:{point}".encode(), digest_size=8).digest()
            at.setdefault(int.from_bytes(digest, "big") % CELLS, shard)
    ring = sorted(at.items())
    orders = []
    for cell in range(CELLS):
        start = next((i for i, (place, _) in enumerate(ring) if place >= cell), 0)
        orders.append(list(dict.fromkeys([s for _, s in ring[start:] + ring[:start]] + list(range(shards)))))
    return orders


def _place_ranges(cells: DataFrame, shards: int, points: int, rows: int) -> DataFrame:
    """Ranges (cell, low, high, shard, slot) of row numbers, from each cell's range.

    In every round the rows without a place ask the next shard of their cell that has room.  It
    takes them in ring order until it is full, so there are no more rounds than shards.  The
    tables hold at most a few rows for each cell.
    """
    orders = F.split(F.lit(";".join(",".join(map(str, o)) for o in clockwise_shards(shards, points))), ";")
    by_shard = lambda numbers, shard: F.get(F.array(*[F.lit(numbers[s]).cast("bigint") for s in range(shards)]), shard)
    room = {s: rows // shards + (s < rows % shards) for s in range(shards)}
    taken = dict.fromkeys(room, 0)
    waiting = cells.select("cell", "low", "high", F.split(F.get(orders, F.col("cell")), ",").cast("array<int>").alias("order"))
    placed = waiting.select("cell", "low", "high", F.lit(0).alias("shard"), F.col("low").alias("slot")).limit(0)
    while any(room.values()):
        asked = waiting.withColumn("shard", F.get(F.filter("order", lambda s: by_shard(room, s) > 0), F.lit(0)))
        before = F.sum(F.col("high") - F.col("low")).over(Window.partitionBy("shard").orderBy("low").rowsBetween(Window.unboundedPreceding, -1))
        asked = asked.withColumn("before", F.coalesce(before, F.lit(0)))
        end = F.least("high", F.greatest("low", F.col("low") + by_shard(room, F.col("shard")) - F.col("before")))
        asked = cut_lineage(asked.withColumn("end", end).withColumn("slot", by_shard(taken, F.col("shard")) + F.col("before")).coalesce(1))
        now = asked.filter("end > low").select("cell", "low", F.col("end").alias("high"), "shard", "slot")
        placed = placed.union(now)
        for shard, n in now.groupBy("shard").agg(F.sum(F.col("high") - F.col("low"))).collect():
            room[shard] -= n
            taken[shard] += n
        waiting = asked.filter("end < high").select("cell", F.col("end").alias("low"), "high", "order")
    return placed


def assign_shards(rows: DataFrame, key: Column | str, shards: int = 8, points: int = 128) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to ``rows``,
    replacing columns of these names.

    ``key`` sets a row's place on the ring.  Rows with equal keys, null included, lie side
    by side and may be parted where a shard is full.  Select narrow columns first: the rows
    are sorted once along the ring.  The sort splits even a key that many rows share.
    """
    key = F.col(key) if isinstance(key, str) else key
    rows = rows.drop("shard", "slot")
    place = F.xxhash64(key)
    on_ring = rows.select("*", F.shiftrightunsigned(place, 52).cast("int").alias("__cell"), place.alias("__place"), F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).alias("__tie"))
    numbered = cut_lineage(number_rows(on_ring, ["__cell", "__place", "__tie"], name="__row"))
    cells = numbered.groupBy(F.col("__cell").alias("cell")).agg(F.min("__row").alias("low"), (F.max("__row") + 1).alias("high"))
    cells = cut_lineage(cells.coalesce(1))
    total = cells.agg(F.sum(F.col("high") - F.col("low"))).first()[0] or 0
    ranges = _place_ranges(cells, shards, points, total)
    # At most CELLS ranges, and one more for each time that a shard fills up.
    inside = (F.col("__cell") == F.col("cell")) & (F.col("__row") >= F.col("low")) & (F.col("__row") < F.col("high"))
    found = numbered.join(F.broadcast(ranges), inside)
    return found.select(*[numbered[f"`{c}`"] for c in rows.columns], ranges["shard"], (F.col("slot") + F.col("__row") - F.col("low")).alias("slot"))
