"""Session helpers: a local session for tests and the shared work folder.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tributary") -> SparkSession:
    """A local session configured the way the jobs expect."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``.  A local session without it gets a new
    folder under the system temp directory; a cluster session without it is
    an error, because executors cannot share a machine-local folder.
    """
    path = spark.conf.get(CHECKPOINT_SETTING, None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="tributary-")
        spark.conf.set(CHECKPOINT_SETTING, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """The folder of the table that a job keeps for the inputs in ``base_dir``: the same on every run."""
    inputs = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{job}/table-{inputs}"


def local_path(path: str) -> str | None:
    """The file-system path when ``path`` is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def materialize(df, job: str):
    """Writes ``df`` once to a new folder in the shared folder and reads it back.

    This cuts the lineage like a checkpoint but computes ``df`` only once,
    and the table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
