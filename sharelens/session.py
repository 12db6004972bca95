"""Where a job may keep files it materialises between stages."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_DIR_KEY = "sharelens.store.dir"
FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A job never invents a machine-local folder: without a shared folder it fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/sharelens-{purpose}-{uuid.uuid4().hex}"


def store_root(spark: SparkSession) -> str:
    """Folder of the share store that jobs publish to: ``sharelens.store.dir``, or a new one when it is unset."""
    root = spark.conf.get(STORE_DIR_KEY, None)
    return root.rstrip("/") if root else scratch_dir(spark, "store")


def computed_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` into the shared checkpoint folder, read it from there, and free the shuffle files this took.

    Spark otherwise keeps them until its driver collects garbage, so a job of many
    steps would hold the files of all of them at once. A setting of the session's own stands.
    """
    conf = df.sparkSession.conf
    ours = conf.get(FREE_SHUFFLES_KEY) != "true"
    if ours:
        conf.set(FREE_SHUFFLES_KEY, "true")
    try:
        freeing = df.select("*")  # a DataFrame keeps the setting it was made under
    finally:
        if ours:
            conf.unset(FREE_SHUFFLES_KEY)
    return freeing.checkpoint(eager=True)


def free_unused_files(spark: SparkSession) -> None:
    """Free the shuffle files of RDDs that nothing refers to any more, which Spark does when its driver collects garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
