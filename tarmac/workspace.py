"""Where jobs put the tables, logs and checkpoints they create.

Jobs that write derive their locations from the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh temporary folder, registered as its checkpoint folder.
Every run takes a new, uniquely named sub-folder; nothing is deleted.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tarmac-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(shared_root(spark), "tarmac-runs", f"{name}-{stamp}-{uuid.uuid4().hex[:8]}")
