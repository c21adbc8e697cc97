"""Restartable running counts from a stream, kept in a table of snapshots and updates.

Each micro-batch is counted like any other table, so large ones spill to disk, and
``foreachBatch`` writes what it adds to each key to a new folder
``<table>/since=<snapshot>/epoch=<batch id>/attempt=<time-ordered id>``; nothing is ever
overwritten or deleted. A batch replayed after a failure has the same id and the same rows,
and readers take only the latest attempt of each batch, so nothing is lost or counted twice.
The checkpoint folder records the source offsets, so a stopped query resumes where it stopped.
No counts are held in memory between batches, however many keys there are.

The current count of a key is the sum over all batches. After every ``SNAPSHOT_BATCHES``
batches the current table is written out as a snapshot, which the next updates lie beside.
Readers look only there, so reading costs no more after many batches. A snapshot counts once
it is listed; until then the older one and its updates stay in use.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import job_output_dir

SNAPSHOT_BATCHES = 50


def stream_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of a stream's table and checkpoint, always the same for one input, so that
    the next run goes on where the last one stopped."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return job_output_dir(spark, job, source)


def _attempt_id() -> str:
    return f"t{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_snapshot(spark: SparkSession, table_path: str) -> int:
    """The batch before which the latest listed snapshot was taken, or -1."""
    try:
        listed = spark.read.schema("epoch long").parquet(f"{table_path}/snapshots")
        return listed.agg(F.max("epoch")).first()[0]
    except AnalysisException:  # none is listed yet
        return -1


def take_snapshot(spark: SparkSession, table_path: str, epoch_id: int, keys: list[str], count_col: str) -> None:
    """Write the counts before ``epoch_id`` as the base of the updates from it on, then list it."""
    counts = current_counts(spark, table_path, keys, count_col, before=epoch_id)
    counts.write.parquet(f"{table_path}/since={epoch_id}/epoch={epoch_id - 1}/attempt={_attempt_id()}")
    (spark.createDataFrame([(epoch_id,)], "epoch long").coalesce(1)
     .write.mode("append").parquet(f"{table_path}/snapshots"))


def _writer(spark: SparkSession, table_path: str, keys: list[str], count_col: str, snapshot_batches: int):
    since = latest_snapshot(spark, table_path)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        nonlocal since
        # The batch itself is left out of the snapshot, since it is written again if it is replayed.
        if epoch_id > 0 and epoch_id - since >= snapshot_batches:
            take_snapshot(spark, table_path, epoch_id, keys, count_col)
            since = epoch_id
        counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
        counts.write.parquet(f"{table_path}/since={since}/epoch={epoch_id}/attempt={_attempt_id()}")
    return write_batch


def run_counts(stream: DataFrame, keys: list[str], count_col: str, table_path: str,
               checkpoint_path: str, query_name: str | None = None,
               processing_time: str | None = None, snapshot_batches: int = SNAPSHOT_BATCHES):
    """Start the counting query.

    By default it runs with an available-now trigger and is waited for: every row
    available at start is processed, then the query stops; rerun it later with the
    same folders to take in new input. With ``processing_time`` (such as
    '1 minute') it keeps running and the started query is returned.
    """
    writer = (stream.writeStream
              .foreachBatch(_writer(stream.sparkSession, table_path, keys, count_col, snapshot_batches))
              .option("checkpointLocation", checkpoint_path))
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def current_counts(spark: SparkSession, table_path: str, keys: list[str], count_col: str,
                   before: int | None = None) -> DataFrame:
    """The count of every key: the latest snapshot and all that was added since, or only by the
    batches ``before`` one. Of each epoch the latest attempt is read. One small row per epoch
    decides which; it is sent to all tasks, as a shuffle would bring each epoch into one."""
    updates = spark.read.parquet(f"{table_path}/since={latest_snapshot(spark, table_path)}")
    if before is not None:
        updates = updates.where(F.col("epoch") < before)
    attempts = updates.groupBy("epoch").agg(F.max("attempt").alias("attempt"))
    written = updates.join(F.broadcast(attempts), ["epoch", "attempt"], "left_semi")
    return written.groupBy(*keys).agg(F.sum(count_col).alias(count_col))
