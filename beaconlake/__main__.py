"""Run one job and store its result: ``python -m beaconlake JOB DATA_DIR OUTPUT [--master M]``.

JOB is the name of any ``<name>_job`` function in ``beaconlake.plans``
(for example ``search_facets`` or ``listing_activity``); DATA_DIR holds the
input tables as ``<table>.parquet``; OUTPUT receives the result as a new
Parquet snapshot run (see ``beaconlake.sources.snapshots``), which readers
then see in place of earlier runs.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

import beaconlake.plans as plans
from beaconlake.session import build_session
from beaconlake.sources.snapshots import write_snapshot


def find_job(name: str):
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"beaconlake.plans.{info.name}")
        job = getattr(module, f"{name}_job", None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="beaconlake", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    existing = SparkSession.getActiveSession()
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    write_snapshot(job(spark, args.data_dir), args.output)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
