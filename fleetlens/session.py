"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every fleetlens job relies on: adaptive execution re-plans joins
# and coalesces partitions at run time, skewed sort-merge joins are split,
# and zone-less timestamps stay zone-less.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings fleetlens expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only when that is unset and
    Spark runs in local mode is a private folder created and registered;
    on a cluster an unset folder is an error, because a machine-local path
    would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fleetlens jobs")
    folder = tempfile.mkdtemp(prefix="fleetlens-")
    sc.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for job outputs that take no explicit path."""
    base = shared_dir(spark)
    # The checkpoint folder may be a URI; join with '/' so both forms work.
    return "/".join([base.rstrip("/"), "fleetlens", *parts])


def checkpoint(df):
    """Reliable checkpoint in the shared folder, computing the plan only once.

    A reliable checkpoint writes its files in a second pass; persisting the
    rows first lets that pass read them back instead of recomputing the plan.
    """
    shared_dir(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
