"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

# Settings every job of the package relies on. Adaptive execution re-plans
# shuffles at run time (coalescing small partitions, splitting skewed ones);
# times carry no zone, so the session zone is pinned to keep dates stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ridelens", conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the package's recommended settings.

    ``DataFrame.checkpoint`` writes under the SparkContext's checkpoint
    folder; it is pointed at ``spark.checkpoint.dir`` when that is set.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_folder(spark)
    return spark


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Use ``spark.checkpoint.dir`` for ``DataFrame.checkpoint`` if no folder is set yet."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep intermediate tables there, because a
    machine-local temporary folder does not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), *parts)


def result_store(spark: SparkSession) -> str:
    """The shared folder of results that later calls and sessions can use again."""
    return work_path(spark, "ridelens", "results")
