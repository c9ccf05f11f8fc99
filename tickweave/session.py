"""Session settings the jobs rely on, and the shared work folder.

All times are handled in UTC: window bounds and hour/minute buckets are
reported as UTC wall-clock times, so every job pins the session time zone.

Jobs that persist state (merged tables, stream checkpoints, quarantine
tables) write below the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage; it is never invented there.
Only a local-mode session without the setting gets a fresh temporary folder,
which is what the test suite relies on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job depends on."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    # A feed message that names a field twice is still JSON.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint directory.

    A local-mode session without one gets a fresh temporary folder (and it is
    registered as the checkpoint directory so later calls agree).  Any other
    master must be configured with ``spark.checkpoint.dir``.
    """
    root = _checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running stateful jobs"
        )
    root = tempfile.mkdtemp(prefix="tickweave-")
    spark.sparkContext.setCheckpointDir(root)
    return _checkpoint_root(spark).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the work root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df):
    """Write ``df`` once to the checkpoint directory and read it from there.

    Used where a plan reads the same expensive input (decoded messages) in
    two branches: the branches then share one computation, and the lineage
    is cut, so a lost executor re-reads the checkpoint instead of re-parsing.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
