"""Streaming forms of the priced-offer export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kervan.plans import tables
from kervan.plans.offers import produce_price_feed_to
from kervan.session import new_work_dir
from kervan.sources.topics import topic_stream, write_segments
from kervan.streaming import window_export as WE


def _feed_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/price_feed.parquet"


def _run(spark: SparkSession, tables_dir: str, job: str, policy: WE.WritePolicy = WE.WritePolicy()) -> WE.ExportPaths:
    """Run the export over the stored feed to the end of its input."""
    tables.price_feed(spark, tables_dir)
    paths = WE.ExportPaths(new_work_dir(spark, job))
    WE.run_export(topic_stream(spark, _feed_path(tables_dir)), paths, policy)
    WE.flush(spark, paths, policy)
    return paths


def window_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into distinct priced rows per window, written as CSV; returns
    what the committed CSV files hold."""
    return WE.committed_csv(spark, _run(spark, tables_dir, "window_export"))


def late_records_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the streaming export dropped as late, as it recorded them."""
    return WE.dropped_late(spark, _run(spark, tables_dir, "late_records_dropped"))


def feed_rows_per_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records kept and offers emitted per window, reported as each window closes."""
    return WE.committed_counts(spark, _run(spark, tables_dir, "feed_rows_per_window"))


def resume_window_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery drill: stop the export mid-way twice (once after writing files but
    before committing, once after committing but before the stream recorded it),
    resume from the checkpoint, and return the committed CSV rows."""
    tables.price_feed(spark, tables_dir)
    work = new_work_dir(spark, "resume_window_export")
    write_segments(tables.price_feed(spark, tables_dir), f"{work}/topic")
    paths = WE.ExportPaths(f"{work}/export")
    for stop in [(1, "before_commit"), (3, "after_commit"), None]:
        stream = topic_stream(spark, f"{work}/topic", max_files_per_trigger=1)
        try:
            WE.run_export(stream, paths, stop_at=stop)
        except Exception as err:  # the stream wraps the injected stop
            if "stopped after" not in str(err):
                raise
    WE.flush(spark, paths)
    return WE.committed_csv(spark, paths)


def bursty_window_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export on bursty input: micro-batches fire every second (flush by time) and
    take at most four six-hour arrival segments each (flush by amount), the CSV
    stage is widened to 16 writers and files are capped at 500 rows."""
    tables.price_feed(spark, tables_dir)
    work = new_work_dir(spark, "bursty_window_export")
    write_segments(
        tables.price_feed(spark, tables_dir),
        f"{work}/topic",
        F.date_format(F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 21600) * 21600), "yyyyMMddHH"),
    )
    paths = WE.ExportPaths(f"{work}/export")
    policy = WE.WritePolicy(partitions=16, max_records_per_file=500)
    stream = topic_stream(spark, f"{work}/topic", max_files_per_trigger=4)
    WE.run_export(stream, paths, policy, processing_time="1 second")
    WE.flush(spark, paths, policy)
    return WE.committed_csv(spark, paths)


def produce_and_export_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer pipeline end to end: publish the offer file's valid lines to a topic, stream that topic
    through the export, and return what the CSV files hold."""
    work = new_work_dir(spark, "produce_and_export_offers")
    produce_price_feed_to(spark, tables.offer_lines(spark, tables_dir), f"{work}/topic", f"{work}/quarantine")
    paths = WE.ExportPaths(f"{work}/export")
    WE.run_export(topic_stream(spark, f"{work}/topic"), paths)
    WE.flush(spark, paths)
    return WE.committed_csv(spark, paths)


def backfill_late_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added to the finished export because their records arrived after the window had closed."""
    return WE.backfill_late(spark, _run(spark, tables_dir, "backfill_late_windows"))


def window_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that late records would still change, if the export waited 1, 5 or 15 minutes longer."""
    return WE.late_revisions(spark, _run(spark, tables_dir, "window_revisions"), [60, 300, 900])
