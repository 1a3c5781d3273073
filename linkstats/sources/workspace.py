"""Where jobs keep the tables they write when the caller names no folder.

Jobs write under the shared folder the session names in its checkpoint
directory (``spark.checkpoint.dir``), one fresh subfolder per run. Only in
local mode, when no checkpoint directory is set, a fresh local temporary
folder is used and made the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by the cluster, "
            "or pass an explicit output folder"
        )
    root = tempfile.mkdtemp(prefix="linkstats-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
