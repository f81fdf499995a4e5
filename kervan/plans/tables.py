"""Readers for the marketplace tables kept as ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kervan.session import read_table, spread, use_utc
from kervan.sources.topics import topic_table


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-capture topic records (listings and favorites topics)."""
    use_utc(spark)
    return spread(topic_table(spark, f"{tables_dir.rstrip('/')}/listing_changes.parquet"))


def price_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced-offer topic records."""
    use_utc(spark)
    return spread(topic_table(spark, f"{tables_dir.rstrip('/')}/price_feed.parquet"))


def listing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replica as it stood before the change stream."""
    use_utc(spark)
    return read_table(spark, tables_dir, "listing_snapshot")


def listing_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source listings table at the end of the captured period."""
    use_utc(spark)
    return read_table(spark, tables_dir, "listing_source")


def listing_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "listing_documents")


def offer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "offer_lines")
