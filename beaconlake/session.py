"""Spark session defaults and the shared scratch location for lineage cuts.

Jobs never assume a machine-local folder: intermediate tables and streaming
checkpoints live under ``spark.checkpoint.dir``, which on a cluster names a
shared file system. Only when that setting is absent (a laptop or a test)
does :func:`work_dir` fall back to a fresh temporary folder and record it in
the session so that later calls agree.
"""

from __future__ import annotations

import importlib.util
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "beaconlake", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job expects.

    UTC session time, adaptive execution with skew-join splitting, 256 MB
    scan splits and shuffle-partition targets, and no web UI. On a cluster
    pass ``master=None`` and a generous ``shuffle_partitions`` (adaptive
    execution coalesces small partitions at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set if missing.

    A cluster names this folder; only an unset session (local runs and
    tests) gets a new temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="beaconlake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


_SHIPPED_CONF = "beaconlake.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor (once per session).

    Jobs that run Python on executors (grouped-map state, pandas UDFs) pickle
    functions of this package by reference; ``addPyFile`` distributes a zip
    of the package with the application, as ``--py-files`` would.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    package_dir = os.path.dirname(importlib.util.find_spec("beaconlake").origin)
    archive = os.path.join(tempfile.mkdtemp(prefix="beaconlake-pkg-"), "beaconlake.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
