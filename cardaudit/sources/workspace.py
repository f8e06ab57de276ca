"""Where jobs write: a folder under the cluster's shared checkpoint folder.

Jobs that write (ledgers, quarantine, loaded tables, stream checkpoints)
put each run in a new folder under ``spark.checkpoint.dir``, the shared
folder the cluster names.  Only a local-mode session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises on a cluster that names none: a machine-local folder would not
    be visible to executors and would not survive losing this machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cardaudit-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path for one run of a job; nothing exists there yet."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
