"""Session construction and per-run scratch space.

Jobs that write intermediate tables, checkpoints or stream state put them in a
fresh folder below the cluster's shared checkpoint directory
(``spark.checkpoint.dir``).  Only a local-mode session without that setting
gets a private temporary folder, which keeps tests self-contained.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "clickloom", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time zone (all formatting of dates and times is UTC), adaptive
    execution with skew-join splitting, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for durable intermediates: the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; a missing
    setting is an error there.  A local-mode session without it gets a new
    private temporary folder, registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="clickloom-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a directory and return it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root(spark) + "/rdd-checkpoints")
    return sc.getCheckpointDir()


class Workspace:
    """A fresh folder and catalog database owned by one job run.

    Nothing in it is shared with other runs, so a job may overwrite its own
    tables freely and a retried run never clobbers the output of another one.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        token = uuid.uuid4().hex[:12]
        safe = re.sub(r"[^a-z0-9_]", "_", label.lower())
        self.path = f"{scratch_root(spark)}/clickloom/{safe}-{token}"
        self.database = f"cl_{safe}_{token}"
        self._db_created = False

    def sub(self, name: str) -> str:
        """Path of a sub-folder of this workspace."""
        return f"{self.path}/{name}"

    def table(self, name: str) -> str:
        """Qualified name of a catalog table in this run's database, created on first use."""
        if not self._db_created:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.path}/db'")
            self._db_created = True
        return f"{self.database}.{name}"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every parsed or formatted time in the jobs is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")

