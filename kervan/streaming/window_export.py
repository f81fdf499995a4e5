"""Streaming windowed export: distinct priced rows per two-minute window, as CSV.

Spark's built-in watermark advances only between micro-batches, so rows that are
late with respect to earlier rows *of the same batch* would be kept.  The export
decides lateness per row instead: inside ``foreachBatch`` each row's watermark is
the largest event time of all earlier rows in arrival order (the running maximum
of the batch, computed with the range-partitioned scan, combined with the maximum
carried over from earlier batches), minus the 5 second delay.  A row is late, and
dropped, once that watermark reaches its window end.  Batches must arrive in
arrival order (a topic partitioned stream, or arrival-ordered segments).

State lives in plain folders below the job's root, one per batch id:

* ``pending/batch=N``  kept rows of windows that are still open;
* ``late/batch=N``     rows dropped as late (so they can be counted);
* ``quarantine/batch=N`` records that do not decode;
* ``out/batch=N``      CSV files of the windows that closed in batch N;
* ``counts/batch=N``   records and offers per closed window;
* ``commits/N``        written last, holding the running maximum event time and
  the live pending batches, so a batch reads one marker, not the whole history.

A batch with a marker is skipped on replay, and every folder is overwritten by a
replay, so files reach ``out`` exactly once.  When the input ends, ``flush`` emits
the windows that are still open (marker ``commits/final``).  ``backfill_late`` can
then add the rows of late records (markers ``commits/backfill-N``).
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kervan.operators import windows as W
from kervan.operators.scan import Running, running
from kervan.plans import pricing as P
from kervan.session import spread
from kervan.sources import fs
from kervan.sources.files import read_csv, write_csv
from kervan.sources.topics import RECORD_ID

CSV_COLUMNS = ["id", "product", "description", "price", "kdv", "price_with_kdv", "window_start"]
CSV_SCHEMA = (
    "id bigint, product string, description string, price bigint, kdv double, "
    "price_with_kdv double, window_start timestamp"
)
LATE_COLUMNS = [*RECORD_ID, "event_time", "window_start", "watermark"]


@dataclass(frozen=True)
class ExportPaths:
    root: str

    def sub(self, name: str) -> str:
        return f"{self.root}/{name}"


@dataclass(frozen=True)
class WritePolicy:
    """How the CSV stage writes: ``partitions`` widens (or narrows) the write stage,
    ``max_records_per_file`` caps file size."""

    partitions: int | None = None
    max_records_per_file: int | None = None


class InjectedStop(RuntimeError):
    """Raised on purpose to stop the export at a chosen point (recovery drills)."""


def _committed(spark: SparkSession, paths: ExportPaths) -> list[int]:
    return sorted(int(n) for n in fs.list_names(spark, paths.sub("commits")) if n.isdigit())


def _latest_state(spark: SparkSession, paths: ExportPaths, before: int | None = None) -> dict:
    """The newest commit marker before ``before``: the running maximum event time and
    the live pending batches (batch id -> largest window end among its kept rows)."""
    ids = [b for b in _committed(spark, paths) if before is None or b < before]
    if not ids:
        return {"max_event_us": None, "live": {}}
    state = json.loads(fs.read_marker(spark, paths.sub(f"commits/{ids[-1]}")) or "{}")
    state["live"] = {int(b): e for b, e in state.get("live", {}).items()}
    return state


def _read_batches(spark: SparkSession, paths: ExportPaths, kind: str, batches: list[int]) -> DataFrame | None:
    dirs = [paths.sub(f"{kind}/batch={b}") for b in batches if fs.exists(spark, paths.sub(f"{kind}/batch={b}"))]
    return spark.read.parquet(*dirs) if dirs else None


def _emit(rows: DataFrame, out_dir: str, counts_dir: str, policy: WritePolicy) -> None:
    """Write the distinct export rows of closing windows as CSV, and their counts."""
    offers = rows.select("window_start", *P.EXPORT_COLUMNS).distinct().cache()
    write_csv(offers.select(*CSV_COLUMNS), out_dir, policy.partitions, policy.max_records_per_file)
    records = rows.select("window_start", *RECORD_ID).distinct().groupBy("window_start").agg(
        F.count(F.lit(1)).alias("records")
    )
    per_window = offers.groupBy("window_start").agg(F.count(F.lit(1)).alias("offers"))
    records.join(per_window, "window_start", "left").write.mode("overwrite").parquet(counts_dir)
    offers.unpersist()


def export_batch(
    batch: DataFrame,
    batch_id: int,
    paths: ExportPaths,
    policy: WritePolicy = WritePolicy(),
    stop_at: tuple[int, str] | None = None,
) -> None:
    """Process one micro-batch idempotently (see the module description)."""
    spark = batch.sparkSession
    marker = paths.sub(f"commits/{batch_id}")
    if fs.exists(spark, marker):
        return
    state = _latest_state(spark, paths, before=batch_id)
    prev_max, live = state["max_event_us"], state["live"]

    # Parsing takes longest: both the quarantine and the scan read its result.
    opened = P.open_feed(spread(batch)).distinct().cache()
    opened.filter(F.col("reason").isNotNull()).select(*RECORD_ID, "reason").distinct().write.mode(
        "overwrite"
    ).parquet(paths.sub(f"quarantine/batch={batch_id}"))
    decoded = opened.filter(F.col("reason").isNull()).drop("reason")
    rows = P.windowed(decoded)

    scanned = running(rows, keys=[], order=P.ARRIVAL_ORDER, aggregates=[Running("__seen", "max", F.col("event_time"))])
    opened.unpersist()  # the scan has stored its rows
    seen = F.col("__seen")
    if prev_max is not None:
        carried = F.timestamp_micros(F.lit(prev_max))
        seen = F.when(seen.isNull(), carried).otherwise(F.greatest(seen, carried))
    wm = seen - F.expr(f"INTERVAL {W.DELAY_SECONDS} SECONDS")
    tagged = scanned.withColumn("watermark", wm).withColumn(
        "late", F.coalesce(F.col("watermark") >= F.col("window_end"), F.lit(False))
    ).cache()
    keep_cols = ["window_start", "window_end", *RECORD_ID, *P.EXPORT_COLUMNS]
    tagged.filter("late").select(*LATE_COLUMNS, *P.EXPORT_COLUMNS).write.mode(
        "overwrite"
    ).parquet(paths.sub(f"late/batch={batch_id}"))
    tagged.filter(~F.col("late")).select(*keep_cols).write.mode("overwrite").parquet(
        paths.sub(f"pending/batch={batch_id}")
    )
    stats = tagged.agg(
        F.max(F.unix_micros("event_time")).alias("max_event"),
        F.max(F.when(~F.col("late"), F.unix_micros("window_end"))).alias("max_end"),
    ).first()
    tagged.unpersist()

    maxima = [v for v in (prev_max, stats["max_event"]) if v is not None]
    new_max = max(maxima) if maxima else None
    delay = W.DELAY_SECONDS * 1_000_000
    prev_wm = prev_max - delay if prev_max is not None else None
    new_wm = new_max - delay if new_max is not None else None
    if stats["max_end"] is not None:
        live = {**live, batch_id: stats["max_end"]}
    if new_wm is not None and (prev_wm is None or new_wm > prev_wm):
        # Only live batches (kept rows in windows not closed before) can hold rows of
        # the windows closing now.
        pending = _read_batches(spark, paths, "pending", sorted(live))
        if pending is not None:
            closing = pending.filter(F.unix_micros("window_end") <= F.lit(new_wm))
            if prev_wm is not None:
                closing = closing.filter(F.unix_micros("window_end") > F.lit(prev_wm))
            _emit(closing, paths.sub(f"out/batch={batch_id}"), paths.sub(f"counts/batch={batch_id}"), policy)
        live = {b: e for b, e in live.items() if e > new_wm}
    if stop_at == (batch_id, "before_commit"):
        raise InjectedStop(f"stopped after writing batch {batch_id}, before its commit marker")
    fs.write_marker(spark, marker, json.dumps({"max_event_us": new_max, "live": live}))
    if stop_at == (batch_id, "after_commit"):
        raise InjectedStop(f"stopped after committing batch {batch_id}, before the stream recorded it")


def run_export(
    stream: DataFrame,
    paths: ExportPaths,
    policy: WritePolicy = WritePolicy(),
    stop_at: tuple[int, str] | None = None,
    processing_time: str | None = None,
) -> None:
    """Consume the available input (``availableNow``; or on a ``processing_time``
    trigger when given) and return when it is done."""
    writer = stream.writeStream.foreachBatch(lambda df, bid: export_batch(df, bid, paths, policy, stop_at)).option(
        "checkpointLocation", paths.sub("checkpoint")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if processing_time:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()


def flush(spark: SparkSession, paths: ExportPaths, policy: WritePolicy = WritePolicy()) -> None:
    """End of input: every window still open closes and is emitted once."""
    marker = paths.sub("commits/final")
    if fs.exists(spark, marker):
        return
    state = _latest_state(spark, paths)
    pending = _read_batches(spark, paths, "pending", sorted(state["live"]))
    if pending is not None:
        still_open = pending
        if state["max_event_us"] is not None:
            last_wm = state["max_event_us"] - W.DELAY_SECONDS * 1_000_000
            still_open = pending.filter(F.unix_micros("window_end") > F.lit(last_wm))
        _emit(still_open, paths.sub("out/batch=final"), paths.sub("counts/batch=final"), policy)
    fs.write_marker(spark, marker, "final")


def committed_csv(spark: SparkSession, paths: ExportPaths) -> DataFrame:
    """The rows held by committed CSV files, in the export's column order."""
    names = [f"batch={b}" for b in _committed(spark, paths)]
    if fs.exists(spark, paths.sub("commits/final")):
        names.append("batch=final")
    names += [fs.read_marker(spark, paths.sub(f"commits/{n}")) for n in _backfills(spark, paths)]
    return _csv_rows(spark, [paths.sub(f"out/{n}") for n in names if fs.exists(spark, paths.sub(f"out/{n}"))])


def _csv_rows(spark: SparkSession, folders: list[str]) -> DataFrame:
    csv = read_csv(spark, folders, CSV_SCHEMA) if folders else spark.createDataFrame([], CSV_SCHEMA)
    return csv.select("window_start", *P.EXPORT_COLUMNS)


def committed_counts(spark: SparkSession, paths: ExportPaths) -> DataFrame:
    names = [str(b) for b in _committed(spark, paths)] + ["final"]
    dirs = [paths.sub(f"counts/batch={n}") for n in names if fs.exists(spark, paths.sub(f"counts/batch={n}"))]
    return spark.read.parquet(*dirs).select(
        "window_start", "records", F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers")
    )


def _late_records(spark: SparkSession, paths: ExportPaths) -> DataFrame:
    """Every record dropped as late once, with the values it would have been exported with."""
    dirs = [paths.sub(f"late/batch={b}") for b in _committed(spark, paths)]
    return spark.read.parquet(*dirs).dropDuplicates(RECORD_ID)


def dropped_late(spark: SparkSession, paths: ExportPaths) -> DataFrame:
    return _late_records(spark, paths).select(LATE_COLUMNS)


def _backfills(spark: SparkSession, paths: ExportPaths) -> list[str]:
    return [n for n in fs.list_names(spark, paths.sub("commits")) if n.startswith("backfill-")]


def backfill_late(spark: SparkSession, paths: ExportPaths, policy: WritePolicy = WritePolicy()) -> DataFrame:
    """Add to the export what it lost because records arrived after their window had closed; return the added rows.

    A late row that the window already has, such as a resent copy, adds nothing.  The rows form one new folder of
    CSV files, which counts once its marker exists.  Of two backfills at the same time one gets the next marker, and
    the other compares again; so no row is added twice, and a repeated backfill adds none.
    """
    while True:
        done = _backfills(spark, paths)
        late = _late_records(spark, paths).select("window_start", *P.EXPORT_COLUMNS)
        folder = f"backfill={uuid.uuid4().hex}"
        write_csv(late.subtract(committed_csv(spark, paths)).select(*CSV_COLUMNS), paths.sub(f"out/{folder}"), policy.partitions, policy.max_records_per_file)
        added = _csv_rows(spark, [paths.sub(f"out/{folder}")])
        if added.isEmpty() or fs.create_marker(spark, paths.sub(f"commits/backfill-{len(done):06d}"), folder):
            return added


def late_revisions(spark: SparkSession, paths: ExportPaths, allowances: list[int]) -> DataFrame:
    """The windows that late records would still change if they stayed open longer, for each of ``allowances`` in seconds.

    Returns (allowance_seconds, window_start, late_records, exported_rows, new_rows).
    """
    late, exported = _late_records(spark, paths), committed_csv(spark, paths)
    allowance = F.explode(F.array(*[F.lit(a) for a in allowances])).alias("allowance_seconds")
    end = F.unix_micros("window_start") + 1_000_000 * (W.WINDOW_SECONDS + F.col("allowance_seconds"))

    def per_window(rows: DataFrame, name: str) -> DataFrame:
        admitted = rows.select("window_start", "watermark", allowance).filter(F.unix_micros("watermark") < end)
        return admitted.groupBy("allowance_seconds", "window_start").agg(F.count("*").alias(name))

    # A row that several late records repeat joins with the first of them.
    columns = ["window_start", *P.EXPORT_COLUMNS]
    known = exported.withColumn("exported", F.lit(True)).withColumn("watermark", F.lit(None).cast("timestamp"))
    rows = late.select(*columns, "watermark", F.lit(None).cast("boolean").alias("exported")).unionByName(known)
    new = rows.groupBy(columns).agg(F.min("watermark").alias("watermark"), F.max("exported").alias("exported")).filter("exported is null")
    counts = exported.groupBy("window_start").agg(F.count("*").alias("exported_rows"))
    found = per_window(late, "late_records").join(per_window(new, "new_rows"), ["allowance_seconds", "window_start"], "left").join(counts, "window_start", "left")
    return found.na.fill(0, ["exported_rows", "new_rows"]).select("allowance_seconds", "window_start", "late_records", "exported_rows", "new_rows")
