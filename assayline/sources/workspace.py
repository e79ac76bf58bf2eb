"""Where jobs write their intermediate and output tables.

Jobs that write (sinks, checkpoints, named tables, stream state) put their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
Every run takes a new sub-folder, so reruns never collide and nothing that
existed before is overwritten.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _session_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, one is created and set on
    the session, as tests need; on a cluster the setting is required.
    """
    root = _session_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="assayline-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_CHECKPOINT_KEY, root)
    return _session_checkpoint_dir(spark).rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job; Spark creates it with the first write."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{checkpoint_root(spark)}/assayline/{safe}-{uuid.uuid4().hex[:12]}"


def run_table_name(label: str) -> str:
    """A fresh catalog table name for one run of a job."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label).lower()
    return f"{safe}_{uuid.uuid4().hex[:12]}"
