"""Session settings and the shared work folder.

Jobs that write (table versions, exported files, streaming checkpoints) put
their output under the cluster's shared checkpoint folder, read from the
session as ``spark.checkpoint.dir`` or the SparkContext checkpoint directory.
The library never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry. Adaptive execution re-plans
# joins from runtime sizes (broadcast only after a measured small side) and
# splits skewed shuffle partitions; the time zone pins the few clock
# expressions that depend on it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dockflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Read from ``spark.checkpoint.dir`` or the SparkContext checkpoint
    directory. When the session names neither, the folder ``_dockflow`` under
    the session's warehouse directory (a location the cluster configures for
    table data) is used and registered as the checkpoint directory.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_dockflow"
        if not spark.sparkContext.master.startswith("local[") and found.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    return shared_dir(spark)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/dockflow/{purpose}/{uuid.uuid4().hex[:12]}"
