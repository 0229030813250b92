"""Where jobs put their outputs and checkpoints when the caller names no folder.

The folder comes from ``spark.checkpoint.dir``, which a cluster points at
shared storage.  Only a local session without that setting gets a private
temporary folder; on a cluster the setting is required, because a folder on
one machine is invisible to the others and lost with them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    base = spark.conf.get(_SETTING, None) or sc.getConf().get(_SETTING, None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_SETTING} to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="window-metrics-")
    sc.setCheckpointDir(base)
    return base


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder, unique to this run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
