"""Session settings and storage locations used by the jobs."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC reporting, adaptive execution with skew
# splitting, and Parquet dates written without calendar rebasing (the year-1
# default instant must survive a round trip).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    # Checkpointed intermediate results are removed by Spark once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Streaming state in RocksDB (off the JVM heap, checkpointed as changelogs).
# Worth it when state is large, e.g. event-id de-duplication over a long
# watermark at a high event rate; for per-rover state of a modest fleet the
# default in-memory store commits faster.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "fleetlens", master: str | None = None,
                  large_state: bool = False, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**RECOMMENDED_CONF, **(LARGE_STATE_CONF if large_state else {})}
    for key, value in {**base, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Reports are computed and shown in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key in ("spark.sql.parquet.datetimeRebaseModeInWrite",
                "spark.sql.parquet.int96RebaseModeInWrite"):
        spark.conf.set(key, "CORRECTED")


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder for job state: an explicit root, else ``spark.checkpoint.dir``.

    Streaming checkpoints, state tables and written archives must live on storage
    every executor and a restarted driver can reach, so a machine-local default is
    never invented here.
    """
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise ValueError("no storage root: pass one or set spark.checkpoint.dir to a shared folder")
    return configured


def fresh_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return posixpath.join(storage_root(spark, root).rstrip("/"), "fleetlens",
                          f"{name}-{uuid.uuid4().hex}")
