"""Streaming sources and sinks with restart-safe, exactly-once results.

- Row-by-row jobs append to a Parquet file sink; its commit log under the
  checkpoint makes every micro-batch land exactly once across restarts.
- Aggregating jobs run in update mode into :func:`run_upserts`: each
  micro-batch appends its changed rows tagged with the batch id. A replayed
  batch (after a crash between write and commit) recomputes the very same
  rows for the same id, so :func:`latest_rows` — the newest batch per key — is the exact current result at any time, and
  nothing is ever deleted. :func:`compact_updates` keeps reads from growing
  with the number of updates.

By default a run uses ``trigger(availableNow=True)``: it processes all files
present at start (in bounded micro-batches) and stops, so it can be
scheduled like a batch job. With ``interval`` (for example ``"1 minute"``)
the query keeps running on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from beaconlake.sources.snapshots import has_runs, read_snapshot, write_snapshot

BATCH_COLUMN = "_batch_id"
# Input of one micro-batch at most.
BATCH_BYTES = 64 << 30


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, fmt: str = "parquet",
                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """New files of ``source_dir`` as a stream, oldest first, with an explicit schema.

    A micro-batch takes files up to ``batch_bytes``, at least one.
    """
    return (spark.readStream.schema(schema).format(fmt).option("maxBytesPerTrigger", batch_bytes)
            .option("latestFirst", False).load(source_dir))


def _run(writer: DataStreamWriter, interval: str | None, output: str | None = None) -> StreamingQuery:
    """Start a query: drain the available input and stop, or, with ``interval``, keep running.

    A continuous query returns once the input present at start has been
    processed, so results read right after reflect it; later files keep
    being picked up every ``interval``.
    """
    if interval is None:
        query = writer.trigger(availableNow=True).start(output) if output else writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = (writer.trigger(processingTime=interval).start(output) if output
                 else writer.trigger(processingTime=interval).start())
        query.processAllAvailable()
    return query


def run_append(df: DataFrame, output: str, checkpoint: str, fmt: str = "parquet",
               interval: str | None = None) -> StreamingQuery:
    """Append a stream to a file sink (exactly once through the sink's commit log)."""
    writer = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    return _run(writer, interval, output)


def run_upserts(df: DataFrame, output: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Run an update-mode aggregation, appending each batch's changed rows tagged with its id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A folder per batch, so that readers skip the batches that compaction has covered.
        batch.write.mode("append").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, interval)


def _compacted(output: str) -> str:
    return f"{output.rstrip('/')}-compacted"


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key (parts may be NULL) its row from the newest batch, in one pass; replays collapse."""
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in rows.columns])


def _updates(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame | None]:
    """Updates since the last compaction, and the compacted rows if there are any."""
    updates = spark.read.parquet(output).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint"))
    if not has_runs(spark, _compacted(output)):
        return updates, None
    compacted = read_snapshot(spark, _compacted(output))
    covered = compacted.agg(F.max(BATCH_COLUMN)).first()[0]
    return updates.where(F.col(BATCH_COLUMN) > F.lit(-1 if covered is None else covered)), compacted


def latest_rows(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """Current result of an upsert sink: for each key, its row from the newest batch."""
    updates, compacted = _updates(spark, output)
    return _newest(updates if compacted is None else compacted.unionByName(updates), keys).drop(BATCH_COLUMN)


def compact_updates(spark: SparkSession, output: str, keys: Sequence[str]) -> None:
    """Store the current row of each key, so that later reads skip the updates it replaces.

    The newest batch is left for next time, since a running query may still be
    writing it. The rows go to a snapshot table beside ``output``; folders of
    batches that it covers are no longer read, and their owner may delete them.
    """
    updates, compacted = _updates(spark, output)
    newest = updates.agg(F.max(BATCH_COLUMN)).first()[0]
    done = updates.where(F.col(BATCH_COLUMN) < F.lit(newest))
    if newest is None or done.isEmpty():
        return
    write_snapshot(_newest(done if compacted is None else compacted.unionByName(done), keys), _compacted(output))
