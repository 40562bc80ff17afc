"""Where streaming jobs keep checkpoints and what they write.

A job's checkpoint, its query name and its target folder belong together:
a new checkpoint restarts batch ids at 0 and rereads the source, so it must
never be paired with a target that already holds batches of an old one.
:func:`run_folder` gives each run a fresh folder under the shared checkpoint
directory the cluster names in ``spark.checkpoint.dir``, holding both.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.

    Read from the session; only when a local-mode session (such as a test
    session) names none is a fresh local folder set as the checkpoint
    directory. A cluster session without the setting is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except PySparkException:
        # Sessions without a local SparkContext (Spark Connect) rely on the setting alone.
        sc = None
    if sc is not None:
        root = sc.getCheckpointDir() or root
    if not root:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        root = tempfile.mkdtemp(prefix="feedtally-checkpoints-")
        if sc is not None:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    return root.rstrip("/")


@dataclass(frozen=True)
class RunFolder:
    """A run's folder: ``checkpoint(job)`` and ``output(name)`` paths inside it."""

    path: str

    def checkpoint(self, job: str) -> str:
        return f"{self.path}/checkpoints/{job}"

    def output(self, name: str) -> str:
        return f"{self.path}/{name}"


def run_folder(spark: SparkSession, name: str) -> RunFolder:
    """A new, unused folder for one run of job ``name`` under the checkpoint root."""
    return RunFolder(f"{checkpoint_root(spark)}/feedtally-runs/{name}-{uuid.uuid4().hex}")
