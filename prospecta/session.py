"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (business times are
# zone-less wall times), adaptive execution with skew-join splitting, and
# ANSI semantics so bad casts fail loudly unless a try_ form is used.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (de-duplication keys) lives in RocksDB on local disk
    # with checkpointed snapshots, not on the JVM heap, so it can grow with
    # the feeds.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "prospecta",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    On a cluster, pass no master and let spark-submit decide; local runs
    pass e.g. ``local[8]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable part of SESSION_SETTINGS to a live session."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings cannot change on a running session; the
            # builder path sets them instead.
            pass
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go here so that a lost executor
    never takes state with it. The setting must be present; tests set it
    when a bare local session lacks one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/prospecta/{job}/{uuid.uuid4().hex}"
