"""Running aggregates over an ordered table, without funnelling a key into one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to a single
task, and with no key at all it sends the whole table there.  Change logs have hot
keys (one listing can carry a large share of all changes) and the feed's watermark
is a running maximum over *all* rows in arrival order, so both cases matter.

``running`` computes prefix (and suffix) aggregates in two levels:

1. ``repartitionByRange`` over (keys, order) cuts the table into contiguous,
   size-balanced ranges; a hot key simply spans several ranges.
2. Inside each range a window partitioned by (keys, range) gives the local running
   value.
3. A per-(key, range) summary is scanned per key across ranges; only a key that
   continues from an earlier range needs a carried value, and there are at most
   ``ranges - 1`` of those, so that table is broadcast with a proven bound.

The range layout is checkpointed once: the local pass and the summary both read
it.  Recomputing ``repartitionByRange`` in each branch would sample boundaries
twice and could assign a row to different ranges in the two branches.

Supported aggregates are associative: ``max``, ``min`` and ``sum``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kervan.session import cut_lineage

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``how``: 'max', 'min' or 'sum'.  ``value``: column expression to aggregate.
    ``inclusive``: include the current row.  ``backward``: aggregate the rows that
    come *after* the current row instead of before it.
    """

    name: str
    how: str
    value: Column
    inclusive: bool = False
    backward: bool = False


def _combine(how: str, local: Column, carried: Column) -> Column:
    if how == "max":
        return F.greatest(local, carried)
    if how == "min":
        return F.least(local, carried)
    return F.when(local.isNull() & carried.isNull(), F.lit(None)).otherwise(
        F.coalesce(local, F.lit(0)) + F.coalesce(carried, F.lit(0))
    )


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggregates: list[Running],
    ranges: int | None = None,
    dense: bool = False,
) -> DataFrame:
    """Add one column per ``Running`` holding its running value per key in ``order``.

    ``order`` must be a total order within each key (ties make prefixes ambiguous).  All
    columns of ``df`` are written to the checkpoint once: select the needed ones first.

    Spark gives one task several shuffled partitions if they are small when compressed.  ``dense`` is for rows
    that compress so well that such a task would have far too many to sort: each partition then gets its own.
    """
    spark = df.sparkSession
    # The shuffle width is set for the data's volume; cores may still be joining the cluster.
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tmp = {a.name: (f"__v_{a.name}", f"__l_{a.name}", f"__c_{a.name}") for a in aggregates}

    staged = df.select("*", *[a.value.alias(tmp[a.name][0]) for a in aggregates])
    ranged = cut_lineage(
        staged.repartitionByRange(n, *[F.col(c) for c in keys + order]).withColumn(
            "__range", F.spark_partition_id()
        )
    )

    # Spark extends a frame that starts at the first row, but computes one that ends at the
    # last row anew for every row.  So later rows are taken as earlier ones in reverse order.
    def frame(by: list[str], within: list[str], a: Running) -> WindowSpec:
        ordered = Window.partitionBy(*by).orderBy(*[F.desc(c) if a.backward else F.asc(c) for c in within])
        return ordered.rowsBetween(Window.unboundedPreceding, 0 if a.inclusive and by[-1:] == ["__range"] else -1)

    local_cols = []
    for a in aggregates:
        local_cols.append(_AGG[a.how](tmp[a.name][0]).over(frame([*keys, "__range"], order, a)).alias(tmp[a.name][1]))
    sorted_apart = ranged.repartition(n, *keys, "__range") if dense else ranged
    local = sorted_apart.select("*", *local_cols)

    # One row per (key, range): the aggregate of that whole cell.
    cells = ranged.groupBy(*keys, "__range").agg(
        *[_AGG[a.how](tmp[a.name][0]).alias(tmp[a.name][0]) for a in aggregates]
    )
    carried_cols = []
    for a in aggregates:
        carried_cols.append(_AGG[a.how](tmp[a.name][0]).over(frame(keys, ["__range"], a)).alias(tmp[a.name][2]))
    carried = cells.select(*keys, "__range", *carried_cols).filter(
        F.greatest(*[F.col(tmp[a.name][2]).isNotNull() for a in aggregates])
        if len(aggregates) > 1
        else F.col(tmp[aggregates[0].name][2]).isNotNull()
    )
    # A carried value exists only where a key crosses a range boundary: at most
    # one key per boundary and direction, so at most 2 * (ranges - 1) rows.
    joined = local.join(F.broadcast(carried), on=[*keys, "__range"], how="left")
    out = joined.select(
        *df.columns,
        *[
            _combine(a.how, F.col(tmp[a.name][1]), F.col(tmp[a.name][2])).alias(a.name)
            for a in aggregates
        ],
    )
    return out


def number_rows(df: DataFrame, order: list[str], name: str = "seq", start: int = 0) -> DataFrame:
    """Add a gapless row number ``name`` (``start``, ``start`` + 1, ...) in ``order``
    across the whole table, however it is partitioned: a running count over the
    range-partitioned table, with no single-task window."""
    return number_rows_by(df, [], order, name, start)


def number_rows_by(df: DataFrame, keys: list[str], order: list[str], name: str = "seq", start: int = 0) -> DataFrame:
    """``number_rows`` within each combination of ``keys``; a hot one is split over several tasks."""
    counted = running(df, keys=keys, order=order, aggregates=[Running("__n", "sum", F.lit(1), inclusive=True)])
    return counted.withColumn(name, (F.col("__n") - 1 + F.lit(start)).cast("bigint")).drop("__n")
