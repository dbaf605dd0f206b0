"""Session helpers: a tuned local session for tests and a per-run workspace.

Jobs that write tables put them in a workspace below the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; :func:`build_session` only sets it when the caller leaves it unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings that matter for every job in the library: adaptive execution
# (runtime join re-planning, skew splitting and partition coalescing) and a
# fixed session time zone, since all timestamps are stored without a zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "quiosque", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``spark.checkpoint.dir`` is kept when the environment provides it.  Only
    a local master (one machine) gets a fresh temporary folder when it is
    unset; on a cluster it stays unset and jobs that write ask for it.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get(CHECKPOINT_KEY, None) and master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="quiosque-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, folder)
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    return f"{shared_folder(spark)}/quiosque/{job}-{uuid.uuid4().hex[:12]}"
