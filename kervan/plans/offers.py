"""Offer-file jobs: parse the producer's JSON-lines file, number the valid lines and
publish them as priced-offer records."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kervan.functions import scalars as S
from kervan.operators.scan import number_rows
from kervan.plans import tables
from kervan.session import new_work_dir
from kervan.sources import offers as O

OFFER_COLUMNS = ["id", "product", "description", "price", "kdv"]


def scan_offer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line parsed under the declared offer fields, with a ``bad`` flag."""
    parsed = O.parse_offer_lines(tables.offer_lines(spark, tables_dir))
    return parsed.select("line_no", *OFFER_COLUMNS, "bad")


def numbered_offers(lines: DataFrame) -> DataFrame:
    """Valid lines in ``line_no`` order with a gapless ``seq`` from 0 across the whole
    input, however it is partitioned (a range-partitioned running count)."""
    good = O.parse_offer_lines(lines).filter(~F.col("bad"))
    return number_rows(good.select("line_no"), order=["line_no"], name="seq")


def stamp_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless sequence number and one ingest time per run for every valid line."""
    n = numbered_offers(tables.offer_lines(spark, tables_dir))
    return n.select("line_no", "seq", F.current_timestamp().alias("ingest_time"))


def produce_price_feed_to(spark: SparkSession, lines: DataFrame, topic_dir: str, quarantine: str) -> DataFrame:
    """Replay offer lines as feed records: renumber, stamp the send time, publish.

    Each valid line becomes a UTF-8 JSON value without a key, appended to the stored
    topic at ``topic_dir``; unparseable lines go to ``quarantine``.  Returns the
    produced rows (``line_no``, new ``id``, fields and ``sent_at``).
    """
    parsed = O.parse_offer_lines(lines).persist()
    parsed.filter("bad").select("line_no", "line").write.mode("append").parquet(quarantine)
    numbered = number_rows(parsed.filter(~F.col("bad")).select("line_no", *OFFER_COLUMNS), order=["line_no"], name="seq")
    sent_at = S.format_wire_time(F.lit(datetime.now(timezone.utc)))
    produced = numbered.select("line_no", F.col("seq").alias("id"), *OFFER_COLUMNS[1:], sent_at.alias("sent_at"))
    O.publish_json(produced, topic_dir)
    parsed.unpersist()
    return produced


def produce_price_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer job over the stored offer file; returns the produced rows."""
    work = new_work_dir(spark, "produce_price_feed")
    return produce_price_feed_to(spark, tables.offer_lines(spark, tables_dir), f"{work}/topic", f"{work}/quarantine")
