"""Event-time windows: tumbling assignment, per-row watermarks, lateness, distinct rows.

The export keeps one row per distinct value set per two-minute window and drops a
row as late when some row earlier in arrival order already moved the watermark
(largest event time seen minus the allowed delay) to or past the row's window end.

That watermark is a running maximum over *all* rows in arrival order.  It is
computed with ``kervan.operators.scan.running`` (range-partitioned, no single-task
window), which also gives the exact watermark value for every late row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kervan.functions import scalars as S
from kervan.operators.scan import Running, running

WINDOW_SECONDS = 120
DELAY_SECONDS = 5


def assign_tumbling(df: DataFrame, ts: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``window_start`` / ``window_end``: the epoch-aligned, half-open window
    ``[start, start + seconds)`` holding ``ts``.  Rows with a null ``ts`` are dropped."""
    start = S.tumble_start(F.col(ts), seconds)
    return (
        df.filter(F.col(ts).isNotNull())
        .withColumn("window_start", start)
        .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS"))
    )


def with_watermark(
    df: DataFrame, ts: str, arrival_order: list[str], delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Add ``watermark``: the largest ``ts`` among rows strictly earlier in
    ``arrival_order``, minus the delay (null for the first row), and ``late``:
    whether the watermark had reached the row's ``window_end``."""
    scanned = running(df, keys=[], order=arrival_order, aggregates=[Running("__seen", "max", F.col(ts))])
    wm = F.col("__seen") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    return (
        scanned.withColumn("watermark", wm)
        .withColumn("late", F.coalesce(F.col("watermark") >= F.col("window_end"), F.lit(False)))
        .drop("__seen")
    )


def distinct_per_window(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct (window_start, columns): nulls equal, text exact.  This is
    a GROUP BY without aggregates, so it combines map-side before the shuffle."""
    return df.select("window_start", *columns).distinct()
