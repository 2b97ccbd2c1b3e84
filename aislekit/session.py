"""Spark session defaults and the shared storage folder used by jobs that write.

Every job that persists a table (new catalog versions, quarantine tables,
stream checkpoints, archives) writes below one root: the folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that folder is shared by all
executors, so a lost executor never takes written state with it.  Only when
the setting is missing (a laptop or a test run) does :func:`storage_root`
create a private scratch folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on; all are runtime SQL confs, safe to set on a live session.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "aislekit") -> SparkSession:
    """A session for local runs and tests: UTC, AQE on, UI off, Arrow transfer on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in SQL_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the session time zone so date arithmetic never depends on the host."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the cluster's checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset, a scratch
    folder is created and registered, which is only appropriate off-cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
            root = tempfile.mkdtemp(prefix="aislekit-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the storage root."""
    return f"{storage_root(spark)}/aislekit/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a table that ``job`` keeps from run to run for the tables below ``source``.

    It lies in the folder that ``spark.checkpoint.dir`` names, so later sessions find it again; without that setting
    it lasts as long as the session.
    """
    own = storage_root(spark)
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or own
    return f"{root.rstrip('/')}/aislekit-tables/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
