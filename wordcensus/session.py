"""Where jobs keep state: the shared checkpoint folder of the cluster.

Streaming checkpoints, maintained tables and lineage cuts live under the folder named by
``spark.checkpoint.dir``. On a cluster that folder must be shared storage visible to every
executor, so it is read from the session and never invented there. Only a local-mode session
without the setting (a test or a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    Only a local-mode session with neither gets a fresh temporary folder, set as its checkpoint
    folder; on a cluster that is an error, since executors could not share a local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="wordcensus-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the state root, named for its purpose."""
    return f"{state_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later plans read it back as is.

    A reliable checkpoint computes its input once for the action and again to write the
    files, so the input is persisted (memory, spilling to disk) for the duration: the plan
    runs once. The persisted copy is released as soon as the checkpoint is written.
    """
    state_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
