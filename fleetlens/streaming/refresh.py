"""Re-evaluate the fleet views on a timer so silent rovers turn stale without new data.

An idle topic triggers no micro-batch, so the refresh is driven by a tick
source: every tick reads the stored states and the alert service's bounded
feed (never the whole alert topic) and writes the fleet view, the summary and
the latest alerts as of the tick's time.
"""

from __future__ import annotations

import posixpath
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import config as C
from fleetlens import schemas
from fleetlens.operators.alerts import expire_feed, latest_alerts
from fleetlens.operators.reports import fleet_summary
from fleetlens.operators.state import current_stored_states, fleet_state_view
from fleetlens.sources.stores import read_state_versions, read_version, read_versions, write_version
from fleetlens.streaming.alert_jobs import AlertStore
from fleetlens.streaming.runner import checkpoint, start


def ticks(spark: SparkSession, every_seconds: float = 2.0, start_at=None) -> DataFrame:
    """One row per refresh.  With ``start_at`` the tick times are start_at + i x every
    (repeatable replays); without it each refresh uses the clock."""
    millis = int(every_seconds * 1000)
    if start_at is None:
        return (spark.readStream.format("rate").option("rowsPerSecond", 1).load()
                .select(F.current_timestamp().alias("timestamp")))
    if isinstance(start_at, str):
        start_at = datetime.fromisoformat(start_at.replace("Z", "+00:00"))
    if start_at.tzinfo is None:
        start_at = start_at.replace(tzinfo=timezone.utc)
    return (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1)
            .option("advanceMillisPerBatch", millis)
            .option("startTimestamp", int(start_at.timestamp() * 1000)).load())


# A version's own folder names its batch, so kept states carry the batch that wrote them by another name.
_KEPT_STATE = T.StructType([T.StructField("storedBatch" if f.name == "batch_id" else f.name, f.dataType)
                            for f in schemas.STORED_STATE.fields])


def recent_state_versions(spark: SparkSession, states_path: str, root: str, tick: int,
                          keep_every: int = 30) -> DataFrame:
    """Stored states for refresh number ``tick``: those kept by an earlier refresh and the versions since.

    Every ``keep_every``-th refresh keeps the current row of each rover under ``root``.  A refresh thus reads
    only the versions written during the last ``keep_every`` ones, however long the service has run.  The last kept
    batch is read again, as it may still have been under way.  Where nothing was kept, all versions are read.
    """
    versions, kept = read_state_versions(spark, states_path), posixpath.join(root, "kept_states")

    def since(keeper: int) -> DataFrame:
        states = read_version(spark, kept, keeper, _KEPT_STATE).withColumnRenamed("storedBatch", "batch_id")
        last = states.agg(F.max("batch_id")).first()[0]
        return versions if last is None else states.unionByName(versions.where(F.col("batch_id") >= last))

    keeper = tick // keep_every
    if tick % keep_every == 0:
        current = current_stored_states(since(keeper - 1))
        write_version(current.withColumnRenamed("batch_id", "storedBatch"), kept, keeper)
    return since(keeper)


def start_fleet_refresh(tick_stream: DataFrame, states_path: str, alert_store_root: str,
                        root: str, *, take: int = C.LATEST_ALERTS_TAKE,
                        trigger: dict | None = None) -> StreamingQuery:
    """Every tick: fleet view, fleet summary and latest alerts as of the tick time.

    ``states_path`` holds stored state versions; ``alert_store_root`` is the root
    of a running alert service (see ``alert_jobs``), whose feed is read.
    """
    alert_store = AlertStore(alert_store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        as_of = batch.agg(F.max("timestamp")).scalar()
        view = fleet_state_view(recent_state_versions(spark, states_path, root, batch_id), as_of)
        write_version(view.withColumn("snapshotTime", as_of), posixpath.join(root, "fleet_view"),
                      batch_id)
        write_version(fleet_summary(view).withColumn("snapshotTime", as_of),
                      posixpath.join(root, "fleet_summary"), batch_id)
        feed = expire_feed(alert_store.read_feed(spark), as_of)
        write_version(latest_alerts(feed, take).withColumn("snapshotTime", as_of),
                      posixpath.join(root, "latest_alerts"), batch_id)

    writer = tick_stream.writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint(root, "fleet_refresh"))
    return start(writer, trigger or {"processingTime": "2 seconds"})


def read_refresh_summaries(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.LongType()) for n in
                           ("total", "healthy", "warning", "stale", "dead")]
                          + [T.StructField("snapshotTime", T.TimestampType())])
    return read_versions(spark, posixpath.join(root, "fleet_summary"), schema)
