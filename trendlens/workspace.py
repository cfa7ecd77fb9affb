"""Where jobs keep checkpoints, stream state and intermediate tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent and Spark runs in
local mode (tests, a laptop) does the library pick a fresh temporary folder
and register it as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a local temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="trendlens-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def kept_dir(spark: SparkSession, kind: str, source: str) -> str:
    """The place of what the library keeps about ``source``, the same in every session that
    shares ``spark.checkpoint.dir``; without that setting it lasts as long as the session."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:32]
    return f"{root.rstrip('/')}/trendlens/{kind}/{name}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/trendlens/{name}-{uuid.uuid4().hex}"
