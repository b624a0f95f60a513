"""Where jobs keep intermediate and scratch output.

Jobs that write (stores, exports, report files, stream checkpoints) take
their target folders as arguments. Callers that need a scratch location
use the session's checkpoint folder, which on a cluster is a shared file
system; it is read from the session and never invented here.
"""

from __future__ import annotations

import tempfile
import uuid
from zlib import crc32

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (`spark.checkpoint.dir`, or the one
    set with SparkContext.setCheckpointDir)."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
        # A single-machine session has no shared file system to name; give
        # it a private folder of its own.
        folder = tempfile.mkdtemp(prefix="ridelens-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def refreshed_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under the checkpoint folder that runs of one purpose over one
    source share, each replacing what the last one left."""
    return f"{checkpoint_root(spark)}/{purpose}-{crc32(source.rstrip('/').encode()):08x}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
