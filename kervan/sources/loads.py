"""A store of tables that grows by loads, each added whole or not at all.

* ``<table>/load=<id>/day=<day>``  the rows that one load adds to a table, by day;
* ``_loads/<n>``                   created once all tables of load n are written; it names the load.

Readers only look at loads with such a marker.  Of several writers that try to add load n, one succeeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kervan.sources import files, fs


def committed_loads(spark: SparkSession, store: str) -> list[str]:
    """Ids of the finished loads, in order."""
    numbers = [n for n in fs.list_names(spark, f"{store}/_loads") if n.isdigit()]
    return [fs.read_marker(spark, f"{store}/_loads/{n}") for n in numbers]


def read_loads(spark: SparkSession, store: str, table: str, schema: str, loads: list[str]) -> DataFrame:
    """The rows that ``loads`` added to ``table``, with their ``day``."""
    full = f"{schema}, load string, day date"
    if not loads:
        return spark.createDataFrame([], full).drop("load")
    base = f"{store}/{table}"
    return spark.read.schema(full).option("basePath", base).parquet(*[f"{base}/load={x}" for x in loads]).drop("load")


def write_load(df: DataFrame, store: str, table: str, load: str) -> None:
    """Write the rows of one load (with their ``day``) to ``table``; a busy day is split over several tasks."""
    files.write_partitioned(df, f"{store}/{table}/load={load}", ["day"], [c for c in df.columns if c != "day"])


def commit_load(spark: SparkSession, store: str, load: str, number: int) -> bool:
    """Make load ``number`` visible, unless another writer was first."""
    return fs.create_marker(spark, f"{store}/_loads/{number:012d}", load)
