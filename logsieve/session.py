"""Where jobs keep their working files.

Jobs that write intermediate tables, checkpoints or streaming state put
them under the shared folder the cluster names in ``spark.checkpoint.dir``,
so any executor (and a restarted driver) can read them back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/logsieve/{name}-{uuid.uuid4().hex[:12]}"
