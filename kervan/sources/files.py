"""File-backed tables: create-if-missing, per-run appends, partitioned columnar output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kervan.sources import fs


def ensure_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists
    (``CREATE TABLE IF NOT EXISTS``); an existing table is left alone."""
    if not fs.exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def append_run(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path`` and return exactly the rows
    this run added (files are tagged by a run id in their names).  A rerun appends
    the same rows again."""
    spark = df.sparkSession
    run_id = uuid.uuid4().hex
    staged = f"{path.rstrip('/')}/_staging_{run_id}"
    df.write.parquet(staged)
    fs.move_files(spark, staged, path, prefix=f"run-{run_id}-")
    schema = spark.read.parquet(path).schema
    return spark.read.schema(schema).option("pathGlobFilter", f"run-{run_id}-*").parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_by: list[str], order: list[str], fmt: str = "parquet"
) -> None:
    """Columnar output with one folder per partition value.

    Rows are range-partitioned on the partition columns plus ``order`` so each task
    writes a contiguous slice: few files per folder, and a large partition value (a
    busy day) is split across several tasks instead of landing in one.
    """
    (
        df.repartitionByRange(*[F.col(c) for c in partition_by + order])
        .sortWithinPartitions(*partition_by)
        .write.mode("errorifexists")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


# Comma-separated output: RFC 4180 quoting (a quote inside a field is doubled), text
# kept exactly (no trimming), times as 'yyyy-MM-dd HH:mm:ss', no header line.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "nullValue": "\\N",  # empty text is written as a pair of quotes
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


# A text of backslashes and an N would be read as null: it gets one more backslash in the file.
_NULL_LIKE, _ESCAPED = r"^(\\+N)$", r"^\\(\\+N)$"


def _replace_texts(df: DataFrame, pattern: str, by: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.regexp_replace(c, pattern, by) for c in texts})


def write_csv(
    df: DataFrame, path: str, partitions: int | None = None, max_records_per_file: int | None = None
) -> None:
    """Write ``df`` as comma-separated part files, one line per row, fields quoted
    where needed.  ``partitions`` sets the number of writers, ``max_records_per_file``
    caps file size.  Replaces whatever a previous attempt left at ``path``."""
    if partitions:
        df = df.repartition(partitions)
    writer = _replace_texts(df, _NULL_LIKE, r"\\$1").write.mode("overwrite").options(**CSV_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.csv(path)


def read_csv(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read CSV written by ``write_csv`` under a declared schema."""
    return _replace_texts(spark.read.schema(schema).options(**CSV_OPTIONS).csv(paths), _ESCAPED, "$1")
