"""Where streaming jobs keep their progress and their result tables.

Progress (stream checkpoints) and the tables a stream maintains must live in a
folder that every executor and a restarted driver can reach. That folder is the
session's ``spark.checkpoint.dir``. Only a local session without one gets a fresh
private folder, so a single-machine run still works.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise NoSharedFolder("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="credlake-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a streaming job, under the shared root."""
    return f"{shared_root(spark)}/credlake-streams/{job}-{uuid.uuid4().hex}"
