"""Where jobs keep intermediate tables.

Jobs that publish tables take explicit destination paths. Jobs that need a
scratch location (a checkpoint, a staging table) use the shared folder the
cluster names in ``spark.checkpoint.dir``; a machine-local folder would vanish
with the executor that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. A
    single-machine session (``local`` master) without one gets a fresh temporary
    folder, set as its checkpoint folder; on a cluster a missing setting is an
    error, since a machine-local folder would not survive the loss of a node.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="meterlake-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/meterlake/{job}/{uuid.uuid4().hex}"
