"""Run folders for streaming checkpoints and written tables.

Streams and gated writes need a durable folder that every executor can
reach. It comes from the session's ``spark.checkpoint.dir`` (or the
SparkContext checkpoint directory), which a cluster points at shared
storage. Only on a local master, where that setting is commonly unset, does
this module create a fresh temporary folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without that setting a new temporary folder is created
    and registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="candlewick-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
