"""Session settings the jobs rely on.

Jobs cut lineage and keep their stored state under the shared folder named by
``spark.checkpoint.dir``. On a cluster that setting points at shared storage;
when a session leaves it unset, a folder under the session's warehouse folder
is used instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
TEXTS_AT_ONCE = 500


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getCheckpointDir()
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the checkpoint folder, setting one only when the session has none.

    Without ``spark.checkpoint.dir`` the folder is ``fallback`` or, by
    default, a folder under the session's ``spark.sql.warehouse.dir``, which a
    cluster points at its shared storage.
    """
    value = checkpoint_dir(spark)
    if value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(value)
        return value
    if fallback is None:
        fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/stellate-checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark) or fallback


def tune_for_warehouse(spark: SparkSession) -> None:
    """Settings the plans assume: UTC clock and adaptive execution with skew handling."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def tune_for_texts(spark: SparkSession) -> None:
    """Python gets at most ``TEXTS_AT_ONCE`` rows at a time: whole texts are long, and each task holds a few batches of them."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key))
    if not 0 < now <= TEXTS_AT_ONCE:
        spark.conf.set(key, str(TEXTS_AT_ONCE))
