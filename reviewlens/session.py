"""Session helpers: a tuned session for local runs and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is read from the running
session; it is only set here when a caller asks for a default (tests, local runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are designed around: adaptive execution re-plans joins
# and aggregations at run time (broadcasts behind its size threshold, splits skewed
# join partitions, coalesces small shuffle partitions).
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "reviewlens") -> SparkSession:
    """Create (or reuse) a session with the adaptive settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir is not None:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder; set ``default`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(default)
    spark.conf.set("spark.checkpoint.dir", default)
    return checkpoint_dir(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    On a cluster it must be named by ``spark.checkpoint.dir``; the call fails
    loudly otherwise. A session with a local master (one machine, so a local
    folder is shared by every task) gets a fresh scratch folder when none is set.
    """
    value = checkpoint_dir(spark)
    if not value:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for the session")
        value = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="reviewlens-"))
    return value.rstrip("/")


def job_output_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's written tables under the shared folder.

    With ``run_id`` the folder name is the caller's; without it each call gets a
    fresh folder.
    """
    return f"{shared_dir(spark)}/reviewlens/{job}/{run_id or uuid.uuid4().hex}"
