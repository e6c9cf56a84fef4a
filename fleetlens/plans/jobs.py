"""Jobs that write: streaming services replayed over captured topics, backfills, compaction.

Each run writes into a fresh folder under the session's storage root
(``spark.checkpoint.dir``) and returns what it stored, read back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas
from fleetlens.functions import instant
from fleetlens.operators import alerts as A
from fleetlens.operators import ingest as I
from fleetlens.operators import state as ST
from fleetlens.operators.air_model import air_model, corner_sums, estimate_air, usable_readings
from fleetlens.operators.ordered import materialize
from fleetlens.operators.reprocess import REPROCESSED, reprocess_archive
from fleetlens.plans import tables as t
from fleetlens.plans.tables import CAPTURE_CLOSE
from fleetlens.session import fresh_location
from fleetlens.sources.lake import compact_lake, read_lake, write_lake
from fleetlens.sources.stores import look_up, write_for_lookup
from fleetlens.streaming import alert_jobs, curation_job, event_time_jobs, live_store, refresh, state_jobs
from fleetlens.streaming.ingest_job import start_telemetry_ingest
from fleetlens.streaming.runner import await_all


def telemetry_ingest_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the raw-topic job over the captured raw topic; return the archived lake rows."""
    root = root or fresh_location(spark, "telemetry-ingest")
    await_all(start_telemetry_ingest(t.topic_stream(spark, tables_dir, "raw_messages"), root))
    return read_lake(spark, posixpath.join(root, "lake"))


def lake_backfill(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Backfill the date-partitioned lake from the captured raw topic in one batch."""
    root = root or fresh_location(spark, "lake-backfill")
    lake = posixpath.join(root, "lake")
    write_lake(I.lake_rows(t.parsed_raw(spark, tables_dir)), lake)
    return read_lake(spark, lake)


def lake_compaction_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the archive at a new location in few files per date, without redelivered copies."""
    target = posixpath.join(root or fresh_location(spark, "lake-compaction"), "lake")
    compact_lake(t.lake(spark, tables_dir), target)
    return read_lake(spark, target)


def lake_reprocess_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the archive at a new location from the messages it keeps; return it with what was recovered."""
    target = posixpath.join(root or fresh_location(spark, "lake-reprocess"), "lake")
    write_lake(reprocess_archive(t.lake(spark, tables_dir)), target, "errorifexists", REPROCESSED.names)
    return spark.read.schema(REPROCESSED).parquet(target).select(*REPROCESSED.names)


def air_quality_model(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Learn air quality by place and time from the archive and store the model under ``root``.

    Returns every usable reading beside the estimate of the model without the readings of its rover.
    """
    root = root or fresh_location(spark, "air-model")
    readings = materialize(usable_readings(t.lake(spark, tables_dir)))
    by_rover, model = posixpath.join(root, "by_rover"), posixpath.join(root, "model")
    corner_sums(readings).write.parquet(by_rover)
    sums = spark.read.parquet(by_rover)
    air_model(sums).write.parquet(model)
    return estimate_air(readings, spark.read.parquet(model), without=sums).select("eventId", "airQualityRaw", "estimate")


def curated_telemetry_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Curate the captured raw topic; return its trusted readings, once each."""
    root = root or fresh_location(spark, "curated-telemetry")
    await_all([curation_job.start_curation(t.topic_stream(spark, tables_dir, "raw_messages"), root)])
    return curation_job.CuratedTelemetry(root).readings(spark)


def alert_store_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the alert service over the captured alert topic; return the alert log."""
    root = root or fresh_location(spark, "alert-store")
    await_all([alert_jobs.start_alert_store(t.topic_stream(spark, tables_dir, "alert_messages"),
                                            root)])
    return alert_jobs.AlertStore(root).read_log(spark)


def alert_feed_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the bounded feed from the alert topic; return the feed after the last batch."""
    root = root or fresh_location(spark, "alert-feed")
    await_all([alert_jobs.start_alert_feed(t.topic_stream(spark, tables_dir, "alert_messages"),
                                           root)])
    return alert_jobs.AlertStore(root).read_feed(spark)


def alert_counts_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ten-minute alert counts maintained as a stream; return the final counts."""
    root = root or fresh_location(spark, "alert-counts")
    await_all([alert_jobs.start_alert_counts(t.topic_stream(spark, tables_dir, "alert_messages"),
                                             root)])
    return alert_jobs.read_alert_counts(spark, root)


def latest_state_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Maintain latest states from the clean topic; return the resolved state table."""
    root = root or fresh_location(spark, "latest-state")
    await_all([state_jobs.start_latest_state(t.topic_stream(spark, tables_dir, "clean_messages"),
                                             root)])
    return state_jobs.StateStore(root).current(spark).select(*schemas.STATE_COLUMNS)


def state_materializer_job(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE,
                           root: str | None = None) -> DataFrame:
    """Run the state service (with expiry) over the clean topic; return states alive at as_of."""
    root = root or fresh_location(spark, "state-materializer")
    await_all([state_jobs.start_state_materializer(
        t.topic_stream(spark, tables_dir, "clean_messages"), root)])
    return state_jobs.states_at(spark, root, as_of)


def live_store_job(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE, root: str | None = None) -> DataFrame:
    """Keep the dashboard's live store from the clean and alert topics; return its values alive at as_of."""
    root = root or fresh_location(spark, "live-store")
    await_all([live_store.start_live_store(t.topic_stream(spark, tables_dir, "clean_messages"),
                                           t.topic_stream(spark, tables_dir, "alert_messages"), root)])
    return live_store.LiveStore(root).values(spark, as_of)


def fleet_view_from_clean_topic(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE,
                                root: str | None = None) -> DataFrame:
    """The dashboard path end to end: the state service (with expiry) runs over the
    clean topic, then the fleet query reads its store: active ids, unexpired and
    valid states, staleness at ``as_of``, ranked by rover id."""
    root = root or fresh_location(spark, "fleet-view")
    await_all([state_jobs.start_state_materializer(
        t.topic_stream(spark, tables_dir, "clean_messages"), root)])
    store = state_jobs.StateStore(root)
    states = state_jobs.states_at(spark, root, as_of)
    return ST.fleet_state(states, as_of, ids=store.read_active_ids(spark))


def compact_state_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the current row of each rover to a new location; return the compacted table."""
    target = posixpath.join(root or fresh_location(spark, "state-compaction"), "fleet_states")
    ST.current_stored_states(t.state_versions(spark, tables_dir)).write.mode("errorifexists") \
        .parquet(target)
    return spark.read.schema(schemas.STORED_STATE).parquet(target)


def alerted_rovers(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE, root: str | None = None) -> DataFrame:
    """The present state of just those rovers that the current alert feed names.

    Current states are stored for lookup once; the feed is bounded, so its rover ids go to the scan
    as a filter.
    """
    states = posixpath.join(root or fresh_location(spark, "alerted-rovers"), "states")
    write_for_lookup(ST.current_stored_states(t.state_versions(spark, tables_dir)), states, "roverId")
    feed = A.alert_feed_at(t.decoded_alerts(spark, tables_dir), as_of)
    ids = [r.roverId for r in feed.select("roverId").distinct().collect() if r.roverId is not None]
    found = look_up(spark, states, schemas.STORED_STATE, "roverId", ids)
    return A.alerted_rovers(feed, ST.live_states(found, instant(as_of)))


def dedupe_stream_watermark(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming eventId deduplication within a watermark over the raw topic."""
    root = root or fresh_location(spark, "dedupe-stream")
    raw = t.topic_stream(spark, tables_dir, "raw_messages")
    await_all([event_time_jobs.start_dedupe_stream(raw, root)])
    return event_time_jobs.read_deduped(spark, root, schemas.PARSED_ENVELOPE)


def stale_rover_events_stream(spark: SparkSession, tables_dir: str,
                              root: str | None = None) -> DataFrame:
    """Stale and resumed events emitted by the stream over the clean topic."""
    root = root or fresh_location(spark, "stale-events")
    await_all([event_time_jobs.start_stale_events(
        t.topic_stream(spark, tables_dir, "clean_messages"), root)])
    return event_time_jobs.read_stale_events(spark, root)


def fleet_refresh_stream(spark: SparkSession, tables_dir: str, refreshes: int = 3,
                         start_at=CAPTURE_CLOSE, root: str | None = None) -> DataFrame:
    """Replay ``refreshes`` dashboard refreshes two seconds apart from ``start_at``;
    return the fleet summary written at each.

    The alert service first stores the feed from the alert topic; each refresh
    then reads the stored states and that feed.
    """
    root = root or fresh_location(spark, "fleet-refresh")
    alert_root = posixpath.join(root, "alert-service")
    await_all([alert_jobs.start_alert_feed(t.topic_stream(spark, tables_dir, "alert_messages"),
                                           alert_root)])
    for _ in range(refreshes):
        ticks = refresh.ticks(spark, 2.0, start_at)
        await_all([refresh.start_fleet_refresh(
            ticks, t.path(tables_dir, "fleet_states"), alert_root, root,
            trigger={"availableNow": True})])
    return refresh.read_refresh_summaries(spark, root)
