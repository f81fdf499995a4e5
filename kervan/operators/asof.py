"""As-of joins: which version of a keyed row was valid at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kervan.operators.scan import Running, running


def join_as_of(events: DataFrame, versions: DataFrame, key: str, at: str, since: str, number: str) -> DataFrame:
    """Add two versions of its key's row to each event: ``valid``, the newest at the time ``at``, and ``newest`` of all.

    ``versions`` has the key, the time ``since`` when each version became valid (null: from the beginning) and its
    ``number``, which grows with time.  Both columns hold a version as a struct, or null where there is none.  Events without a
    key or time are left out.

    Events and versions are put in one order and scanned, instead of joined by key, so a key that holds a large part
    of all rows is split by time over several tasks.
    """
    payload = [c for c in versions.columns if c not in (key, number)]
    version = F.struct(number, *payload)
    earliest = F.lit(-(2**63)).cast("bigint")
    both = events.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        key, F.unix_micros(at).alias("__time"), F.lit(1).alias("__kind"), F.struct(*events.columns).alias("__event")
    )
    known = versions.select(key, F.coalesce(F.unix_micros(since), earliest).alias("__time"), F.lit(0).alias("__kind"), version.alias("__version"))
    mixed = both.unionByName(known, allowMissingColumns=True)
    scans = [Running("valid", "max", F.col("__version")), Running("__later", "max", F.col("__version"), backward=True)]
    scanned = running(mixed, keys=[key], order=["__time", "__kind"], aggregates=scans).filter("__kind = 1")
    return scanned.select("__event.*", "valid", F.greatest("valid", "__later").alias("newest"))
