"""Where jobs keep what they write: changelogs, checkpoints and derived tables.

Everything lives under the session's ``spark.checkpoint.dir``, which on a
cluster must name a folder every executor can reach. A session without that
setting is accepted only on a local master, where a fresh temporary folder is
taken and set as the checkpoint folder. Each job takes its own new subfolder,
so runs never share or clobber one another's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="shoptally-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job's output, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
