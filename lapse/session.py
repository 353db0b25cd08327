"""Session settings and the shared working folder.

Jobs that write (feature tables, models, prediction logs, stream checkpoints)
place their output under the folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; it is only filled in here
when it is unset and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def get_or_create_session(master: str = "local[*]", app_name: str = "lapse",
                          shuffle_partitions: int = 8, driver_memory: str = "16g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared working folder, creating a local one only in local mode.

    ``spark.checkpoint.dir`` cannot change in a running session, so when it is
    unset the folder is given to the SparkContext instead and read back from it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is unset; point it at shared storage before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapse-work-"))
    return sc.getCheckpointDir()


def ship_code_by_value() -> None:
    """Pickle this package's functions by value into Python worker closures.

    Shapley values and large-model scoring run in Python workers; with this
    the workers need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def cut_lineage(df):
    """Materialise ``df`` once in the shared checkpoint folder and continue from there.

    Used where a small intermediate result feeds several actions, so the
    plan above it runs once and a lost executor recomputes from the files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', which works for local paths and URIs alike."""
    out = root.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder."""
    return join_path(ensure_checkpoint_dir(spark), "lapse", *parts)


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so concurrent runs never collide."""
    return work_path(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def new_run_id() -> str:
    return uuid.uuid4().hex
