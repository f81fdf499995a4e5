"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BROADCAST_ROWS = 100_000
BATCH_BYTES = 2 << 20


class Memo(dict):
    """Results of ``compute`` by argument.  Holds at most twice ``size``: when full, what was
    added or used since the last time stays and the rest is forgotten."""

    def __init__(self, compute: Callable, size: int):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def learn(self, values: dict) -> None:
        """Add results that were computed otherwise."""
        if len(self) + len(values) > self.size:
            self.older = dict(self)
            self.clear()
        self.update(values)


def batch_by_bytes(spark: SparkSession) -> None:
    """From now on hand rows to Python in batches of about ``BATCH_BYTES``.

    By default a batch has up to 10,000 rows and 64 MB.  A Python worker needs many times the size of a batch, and
    keeps that memory for later tasks.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def count_char(text: Column, char: str) -> Column:
    """How often the one-character string ``char`` occurs in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def map_text(
    df: DataFrame, fn: Callable[[list], pa.RecordBatch], schema: StructType | str, rows: int = 500
) -> DataFrame:
    """Apply ``fn`` to the rows of ``df`` (lists of its columns), ``rows`` at a time.

    Arrow batches hold up to 10,000 rows; taking them in slices keeps the Python copy
    of long texts small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield fn([c.to_pylist() for c in part.columns])

    return df.mapInArrow(run, schema)


def join_small(df: DataFrame, other: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``df`` with a table that is usually small: broadcast after counting that it has
    at most ``BROADCAST_ROWS`` rows, shuffled (with skewed keys split) beyond."""
    if other.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        other = F.broadcast(other)
    return df.join(other, on=on, how=how)


def split_words(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Words of ``text`` between ASCII white space, in lists from about ``size`` bytes each, so that a very
    long text never has all its words in memory.  No word is cut."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
