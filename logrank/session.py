"""Session settings the jobs rely on, and the shared folder for their state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: UTC session time, adaptive execution for
# runtime re-planning and skew splitting, streaming state in RocksDB (off-heap
# and spilling to local disk, with changelog checkpoints, so window state can
# outgrow executor memory), checkpoint files removed once nothing refers to
# them, and no web UI. The jobs' results do not depend on the session time zone.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Where the private state folder of a local session is recorded. Spark does
# not let a running session change spark.checkpoint.dir itself.
LOCAL_STATE_KEY = "logrank.local.state.dir"

# Rows that a task has to sort at most, on average.
ROWS_PER_TASK = 1_000_000


def build_session(master: str | None = None, app_name: str = "logrank",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with :data:`JOB_SETTINGS`; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for a shuffle of ``rows`` rows: the session's number, or as many more as keep
    a task's share within :data:`ROWS_PER_TASK`, so that its memory doesn't grow with the table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output: ``spark.checkpoint.dir``.

    When the setting is absent on a local session, a new private folder is
    made and remembered for the session; on a cluster the setting is required,
    since a machine-local folder would not survive an executor loss.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get(LOCAL_STATE_KEY, None))
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        root = tempfile.mkdtemp(prefix="logrank-state-")
        spark.conf.set(LOCAL_STATE_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`state_root` for one run of ``job``."""
    return os.path.join(state_root(spark), job, uuid.uuid4().hex)
