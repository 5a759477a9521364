"""Where jobs put the tables they write when the caller names no location.

Tables land in the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor must be able to read and write it).  Each run gets its own
sub-folder, so reruns never clobber a table another job is still reading.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Reads the setting and, failing that, the checkpoint folder set on the
    running context.  When neither is set, a local-mode session (one machine,
    as in tests) gets a fresh temporary folder; any other session raises,
    because a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmetrics-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tripmetrics/{job}/{uuid.uuid4().hex}"
