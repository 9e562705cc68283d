"""Append-only table snapshots: replace a table's content without deleting files.

Every write adds a new ``run=<id>`` partition and, once it is complete,
publishes the run with one row in the table's ``_runs`` folder: its id, its
schema and the keys (such as days) that it replaces. Readers look up the
published runs first, so a write that failed half-way is never read, an
empty write empties the table or its keys, and superseded runs are pruned by
literal partition filters. Removing old runs is left to the table's
retention policy; jobs never delete files at a path they were given.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RUN_COLUMN = "run"
RUNS_FOLDER = "_runs"


def new_run_id() -> str:
    """A run id that sorts after every earlier one (UTC time to the microsecond, then a random tag)."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = (), replaces: Sequence | None = None) -> str:
    """Append ``df`` as a new run of the table at ``path``; returns the run id.

    The run replaces the whole table or, with ``replaces``, only the rows
    whose first partition column has one of these values, even if it brings
    no rows for them. With an empty ``replaces`` its rows are added.
    """
    run = new_run_id()
    (df.withColumn(RUN_COLUMN, F.lit(run)).write.mode("append")
     .partitionBy(*partition_by, RUN_COLUMN).parquet(path))
    key = partition_by[0] if replaces else None
    published = [(run, df.schema.json(), key, None if replaces is None else [str(v) for v in replaces])]
    (df.sparkSession.createDataFrame(published, "run string, schema string, key string, replaces array<string>")
     .coalesce(1).write.mode("append").parquet(f"{path}/{RUNS_FOLDER}"))
    return run


def _published_runs(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{path}/{RUNS_FOLDER}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def has_runs(spark: SparkSession, path: str) -> bool:
    """Whether a snapshot table with a complete run stands at ``path``."""
    return _published_runs(spark, path) is not None


def is_published(spark: SparkSession, path: str, value: str) -> bool:
    """Whether a complete run of the table at ``path`` brought the rows of this key value."""
    runs = _published_runs(spark, path)
    return runs is not None and not runs.where(F.array_contains("replaces", value)).isEmpty()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a snapshot table (a plain Parquet table is returned as it is)."""
    published = _published_runs(spark, path)
    if published is None:
        return spark.read.parquet(path)
    runs = published.orderBy(F.col("run").desc()).collect()
    schema = StructType.fromJson(json.loads(runs[0]["schema"]))
    current, key, newer = F.lit(False), None, []
    for r in runs:
        # Keys that a newer run replaced are no longer taken from this one.
        valid = F.col(RUN_COLUMN) == r["run"]
        if newer:
            valid = valid & ~F.coalesce(F.col(key).cast("string").isin(newer), F.lit(False))
        current = current | valid
        if r["replaces"] is None:
            break
        key, newer = r["key"] or key, newer + r["replaces"]
    return spark.read.schema(StructType([*schema, StructField(RUN_COLUMN, StringType())])).parquet(path).where(current).drop(RUN_COLUMN)


def replaced_runs(spark: SparkSession, path: str) -> list[str]:
    """Runs that a newer run of the whole table replaced: their ``run=`` folders may be deleted once no reader is left."""
    published = _published_runs(spark, path)
    if published is None:
        return []
    latest = published.where("replaces is null").agg(F.max("run")).first()[0]
    return [r["run"] for r in published.where(F.col("run") < latest).orderBy("run").collect()]
