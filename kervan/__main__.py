"""Run one job from the command line.

    python -m kervan <module>.<job> <tables_dir> [--out PATH] [--format parquet|csv|json] [--show N]

``<module>.<job>`` names a function in ``kervan.plans`` (for example
``replication.replica_reconciliation`` or ``export_streams.window_export``).  The
result is written to ``--out`` (replacing what is there) or, without it, its first
rows are printed.  Spark settings come from ``spark-submit`` / the environment.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def resolve(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function for ``<module>.<job>`` inside ``kervan.plans``."""
    module_name, _, job = name.rpartition(".")
    if not module_name or job.startswith("_"):
        raise ValueError(f"expected <module>.<job>, got {name!r}")
    module = importlib.import_module(f"kervan.plans.{module_name}")
    fn = getattr(module, job, None)
    if not callable(fn):
        raise ValueError(f"no job {job!r} in kervan.plans.{module_name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kervan", description="Run one kervan job.")
    parser.add_argument("job", help="<module>.<job>, e.g. replication.replica_reconciliation")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"kervan {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
