"""Session settings and shared storage locations.

Business times are stored as wall-clock ``timestamp_ntz`` values in the
business zone.  The session zone is pinned to UTC so that no implicit
conversion shifts them; the only zone arithmetic is explicit.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# The zone in which plants report their warnings and users read their alerts.
BUSINESS_ZONE = "Asia/Taipei"
# That zone keeps UTC+8 all year (no daylight saving), so UTC times convert to
# business wall-clock time by a fixed offset.
BUSINESS_UTC_OFFSET_HOURS = 8


def build_session(app_name: str = "sunfleet", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs expect.

    Adaptive execution re-plans joins at run time, coalesces small shuffle
    partitions and splits skewed ones: one plant or company can hold a large
    share of all rows.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session: the SparkContext's checkpoint directory or
    the ``spark.checkpoint.dir`` setting.  Only a local-mode session without
    either gets a fresh temporary folder; on a cluster a machine-local folder
    would be lost with its executor, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="sunfleet-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
