"""Session helpers: building a session, the checkpoint folder and lineage cuts.

Jobs in this package never pick a machine-local folder on a cluster.  Lineage
is cut with reliable checkpoints written to the folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without that setting gets
a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "shelfspark.work.dir"
_FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shelfspark") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Small shuffles of CPU-heavy rows (JSON bodies, titles) keep one partition per core;
        # large shuffles are sized by total bytes over cores, far above this floor.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set from ``spark.checkpoint.dir`` if needed.

    A local session with no setting gets a new folder of its own; a cluster
    session with no setting is an error, since a local folder would not be
    visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="shelfspark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs, under the shared work or checkpoint folder."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/shelfspark-work"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so lost executors are not replayed from scratch.

    Nothing reads the job's shuffle files once the checkpoint is written, so Spark deletes them
    right away instead of when the driver next collects garbage.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(_FREE_SHUFFLES_CONF, "false")
    spark.conf.set(_FREE_SHUFFLES_CONF, "true")
    try:
        # A plan takes the setting when it is made.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(_FREE_SHUFFLES_CONF, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers that run pandas functions.

    On a cluster the package is installed on every node (or passed with
    ``--py-files``); in local mode a zip of it is added to the session once.
    """
    sc = spark.sparkContext
    if not _is_local(spark) or sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="shelfspark-pkg-"), "shelfspark.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)
