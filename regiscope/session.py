"""Session settings and the shared work folder.

The library never creates the SparkSession for a caller who already has one;
``build_session`` is a convenience for scripts and tests.  The settings it applies
are the ones every plan in this package is designed around:

* adaptive query execution, so shuffle partition counts follow the real data size,
  small derived join sides are turned into broadcasts at run time, and a join
  partition that holds a hot key is split (``skewJoin``);
* UTC session time zone, so timestamps read from the registers are not shifted;
* the web UI off: batch jobs do not need it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "regiscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session configured for the register workflows."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(ADAPTIVE_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or a folder set with
    ``SparkContext.setCheckpointDir``).  Only in local mode, where the one machine
    is the whole cluster, a fresh local folder is set when none is configured; on
    a real cluster an unset value is an error, because a machine-local folder is
    not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="regiscope-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a folder shared by all executors"
    )


def lasting_dir(spark: SparkSession) -> str:
    """The folder of tables that later sessions use again.

    The setting ``spark.regiscope.store`` names it.  Without the setting it is the configured checkpoint
    folder itself, not the part of it that Spark makes for one session.
    """
    return (
        spark.conf.get("spark.regiscope.store", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or shared_dir(spark)
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that no earlier run has used."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
