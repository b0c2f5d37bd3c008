"""Session settings and the shared work folder.

The operators never change session settings.  ``build_session`` is a
convenience for scripts and tests that want the settings this library is
tuned for; on a cluster the same keys belong in ``spark-defaults.conf``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are planned around.  Adaptive execution matters most:
# the hub account makes a few join keys hot, and the skew-join rule splits the
# partitions that hold them at runtime.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "friendgraph",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and job outputs.

    This is the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
    Only when none is configured (a laptop or a test) is a fresh local folder
    created and registered as the checkpoint folder; on a cluster that is an
    error, as executors would not see each other's files.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="friendgraph-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under :func:`work_dir` that no earlier run has used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
