"""Session settings and the storage locations jobs write to."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: instants are interpreted in UTC, and adaptive
# execution re-plans joins, coalesces small shuffles and splits skewed ones.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "lakeshore", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to a session someone else created.

    Only runtime SQL settings are touched, so this is safe on a shared session.
    """
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that store tables or stream checkpoints put them below this folder,
    so that every executor (and a restarted job) sees them. Without that
    setting, the checkpoint folder given to ``SparkContext.setCheckpointDir``
    is used, and failing that the catalog's warehouse folder.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return root.rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """A fresh version folder of a named table, for one rebuild.

    Jobs write each rebuild into a new version and then point the catalog name
    at it, so the switch is atomic for readers and results read from the
    previous version stay valid. Older versions are left for a retention
    policy to remove.
    """
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return f"{storage_root(spark)}/lakeshore/tables/{name}/{version}"


def run_location(spark: SparkSession, name: str) -> str:
    """A fresh location for one run of an append-style job."""
    return f"{storage_root(spark)}/lakeshore/runs/{name}-{uuid.uuid4().hex}"


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, for lineage cuts."""
    return f"{storage_root(spark)}/lakeshore/checkpoints/{name}-{uuid.uuid4().hex}"
