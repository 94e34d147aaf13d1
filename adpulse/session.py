"""Session settings and shared storage locations.

All event times in this library are UTC wall-clock values, so every job pins
the session time zone to UTC before it builds a plan.  Intermediate tables and
streaming checkpoints live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); a folder is created only for local sessions that
have none configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def pin_utc(spark: SparkSession) -> None:
    """Make date, hour and timestamp text conversions use UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder that holds checkpoints and job outputs.

    The session's ``spark.checkpoint.dir`` wins.  Without it, a local-mode
    session gets a fresh temporary folder (set as its checkpoint folder);
    a cluster session without one is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so job outputs and checkpoints survive executor loss"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        folder = tempfile.mkdtemp(prefix="adpulse-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_ROOTS[key] = folder
    return _LOCAL_ROOTS[key]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/adpulse/{job}/{uuid.uuid4().hex}"
