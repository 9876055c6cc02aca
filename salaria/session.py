"""Session construction and the shared work folder."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def build_session(app_name: str = "salaria", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time, no constraint inference and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # The payroll plans derive dozens of CASE columns from one another;
               # inferring constraints over all of them costs more driver time
               # than the few IS NOT NULL filters it would add.
               .config("spark.sql.constraintPropagation.enabled", "false")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  In local mode, where it is often
    unset, a private folder is created and registered so checkpoints work too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="salaria-")
    spark.sparkContext.setCheckpointDir(path)
    log.warning("spark.checkpoint.dir unset; using local folder %s", path)
    return path


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
