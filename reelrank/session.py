"""Spark session settings for reelrank jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every reelrank job relies on: adaptive execution re-plans joins and
# coalesces partitions at run time, skew-join splitting protects against hot
# customers and films, timestamps are compared without a zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "reelrank",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with reelrank's defaults.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    It comes from the cluster's ``spark.checkpoint.dir`` setting; jobs never
    invent a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return root.rstrip("/")
