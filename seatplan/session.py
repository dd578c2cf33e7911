"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from seatplan import __version__

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce by target size rather than keeping one task per core: most
    # shuffles here carry small partial aggregates.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoints (taken before every publish) are deleted once no longer
    # referenced, so a long-running or hourly job does not fill the folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "seatplan", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs assume (AQE, UTC, ANSI).

    On a cluster pass ``master=None`` and let spark-submit decide; extra
    settings are given as keyword arguments with dots replaced by ``__``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged outputs and stream state.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and
    Spark runs in local mode (tests, a laptop) is a fresh local folder made and
    installed as the checkpoint folder; on a cluster an unset setting is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        configured = tempfile.mkdtemp(prefix="seatplan-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scoped_path(spark: SparkSession, job: str, *scope: str) -> str:
    """A stable folder under the work folder for ``job`` run over ``scope``.

    The same job over the same inputs always maps to the same folder, so a
    rerun replaces its own outputs and a restarted stream finds its checkpoint.
    The library version is part of the folder, so a new release never resumes
    state written by an older one.
    """
    key = hashlib.sha1("\x1f".join(scope).encode()).hexdigest()[:12]
    return os.path.join(work_dir(spark), "seatplan", f"v{__version__}", job, key)
