"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around.  AQE re-plans joins and coalesces
# shuffle partitions at runtime; skew-join handling splits hot partitions
# (the data has one state holding a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "epistar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under ``spark.checkpoint.dir``.

    Used for staging and streaming checkpoints that every executor must see.
    Raises when the cluster names no shared folder: a machine-local temporary
    folder would not survive the loss of an executor.
    """
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for work files")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a small, reused intermediate result in the shared checkpoint folder.

    A plan that feeds several branches would otherwise be recomputed -- and
    its source re-scanned -- once per branch.  ``checkpoint()`` writes it once
    to ``spark.checkpoint.dir``, which survives the loss of executors; when
    the cluster names no such folder the plan is returned unchanged.
    """
    if checkpoint_dir(df.sparkSession) and df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
