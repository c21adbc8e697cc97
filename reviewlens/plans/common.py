"""Shared pieces of the table-level jobs: input loading and output folders."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import job_output_dir, shared_dir


def run_output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A new folder for one run of a job: ``<shared>/reviewlens/<job>/<input>/<run>``.

    Every run writes its own folder and reads back only that, so a rerun replaces
    what the job returns without adding to or deleting an earlier run's files. The
    ``<input>`` level (a hash of the table folder) groups the runs over one input and
    the run name starts with the time in nanoseconds, so the latest run sorts last.
    """
    input_id = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    stamp = f"{time.time_ns():020d}"
    return job_output_dir(spark, f"{job}/{input_id}", f"{stamp}-{uuid.uuid4().hex[:8]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and return the
    checkpointed frame: later branches read it instead of recomputing its joins and
    shuffles, and a lost executor is recovered from the files, not the lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back, so that Spark
    plans with its true size."""
    path = job_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_current(spark: SparkSession, job: str, tables_dir: str, path: str) -> None:
    """Record ``path`` as the finished output of the latest run of a job over one input."""
    record = spark.createDataFrame([(time.time_ns(), path)], "at long, path string")
    record.coalesce(1).write.mode("append").parquet(_record_path(spark, job, tables_dir))


def current_output(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The output folder that ``mark_current`` recorded last."""
    return spark.read.parquet(_record_path(spark, job, tables_dir)).orderBy("at", ascending=False).first().path


def _record_path(spark: SparkSession, job: str, tables_dir: str) -> str:
    source = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return job_output_dir(spark, f"{job}/{source}", "current")
