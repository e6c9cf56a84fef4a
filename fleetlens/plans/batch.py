"""Batch jobs: each reads the tables it needs from ``tables_dir`` and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions import instant
from fleetlens.operators import alerts as A
from fleetlens.operators import anomalies, plumes
from fleetlens.operators import decode as D
from fleetlens.operators import gaps as G
from fleetlens.operators import history as H
from fleetlens.operators import ingest as I
from fleetlens.operators import reports as R
from fleetlens.operators import sensors as S
from fleetlens.operators import state as ST
from fleetlens.operators.ordered import with_position
from fleetlens.plans import tables as t
from fleetlens.plans.tables import CAPTURE_CLOSE, FINAL_BATCH, MIDWAY_BATCH

# --- raw topic -------------------------------------------------------------


def parse_raw_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages parsed permissively into the 16 archive columns."""
    return t.parsed_raw(spark, tables_dir)


def rejected_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages ingest drops (no eventId, empty or broken value)."""
    return I.rejected_raw_messages(t.raw_topic(spark, tables_dir))


def clean_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean-topic messages ingest publishes."""
    return I.clean_messages(t.parsed_raw(spark, tables_dir))


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts ingest derives: at most one per reading."""
    return I.stream_alerts(t.parsed_raw(spark, tables_dir))


def alert_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert-topic messages ingest publishes."""
    return I.alert_messages(I.stream_alerts(t.parsed_raw(spark, tables_dir)))


def dedupe_by_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered raw messages removed: first arrival of each eventId."""
    return I.dedupe_by_event_id(t.parsed_raw_envelopes(spark, tables_dir))


def key_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope keys that disagree with the payload rover id."""
    return I.key_mismatch_audit(t.parsed_raw(spark, tables_dir))


def ingest_delay_per_rover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-to-broker delay statistics per rover."""
    return I.ingest_delay_per_rover(t.parsed_raw(spark, tables_dir))


def aqi_sensor_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported versus calibrated AQI per rover."""
    return S.aqi_sensor_disagreement(t.parsed_raw(spark, tables_dir))


def fleet_state_from_raw(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE,
                         stale_after_seconds: float = C.STALE_AFTER_SECONDS) -> DataFrame:
    """End to end from the raw topic: each rover's state now, validated, stale-marked, ranked."""
    states = ST.latest_state_from_raw(t.parsed_raw_envelopes(spark, tables_dir))
    live = ST.live_states(states.withColumn("ingestTime", F.lit(None).cast("timestamp")),
                          instant(as_of), None, stale_after_seconds)
    return with_position(live, ["roverId"], "rank")


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At-least-once copies per topic partition, over the raw, clean and alert topics."""
    topics = t.raw_topic(spark, tables_dir).unionByName(t.clean_topic(spark, tables_dir)) \
        .unionByName(t.alert_topic(spark, tables_dir))
    return I.redelivery_audit(topics)


# --- clean topic -----------------------------------------------------------


def decode_clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly decoded clean readings with defaults."""
    return t.decoded_clean(spark, tables_dir)


def reading_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and active alert rules of every decoded reading."""
    return ST.reading_health(t.decoded_clean(spark, tables_dir))


def latest_rover_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rover's newest reading as its fleet state."""
    return ST.latest_rover_state(t.decoded_clean(spark, tables_dir))


def flag_out_of_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings the state store would skip as late."""
    return ST.flag_out_of_order(t.decoded_clean(spark, tables_dir))


def out_of_order_per_rover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late readings per rover."""
    return ST.out_of_order_per_rover(ST.flag_out_of_order(t.decoded_clean(spark, tables_dir)))


def active_rovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rover ids with an accepted state write."""
    return ST.active_rovers(t.decoded_clean(spark, tables_dir))


def stale_episodes(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE) -> DataFrame:
    """Event-time stretches of silence longer than the stale limit, per rover."""
    return H.stale_episodes(t.decoded_clean(spark, tables_dir), as_of)


def merge_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored states upserted with the states computed from the clean topic."""
    stored = ST.current_stored_states(t.state_versions(spark, tables_dir))
    return ST.merge_state(stored, ST.latest_rover_state(t.decoded_clean(spark, tables_dir)))


# --- alert topic -----------------------------------------------------------


def rejected_clean_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-topic messages the strict decoder skips, with the reason."""
    return D.rejected_clean_messages(t.clean_topic(spark, tables_dir))


def rejected_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert-topic messages the strict decoder skips, with the reason."""
    return D.rejected_alert_messages(t.alert_topic(spark, tables_dir))


def decode_alert_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly decoded alerts with defaults."""
    return t.decoded_alerts(spark, tables_dir)


def alerts_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed alert store: last arrival per alertId."""
    return A.alerts_by_id(t.decoded_alerts(spark, tables_dir))


def recent_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bounded feed of the last 100 alerts."""
    return A.recent_alerts(t.decoded_alerts(spark, tables_dir))


def alert_feed_at(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE) -> DataFrame:
    """The feed as read at an instant, with whole-feed expiry."""
    return A.alert_feed_at(t.decoded_alerts(spark, tables_dir), as_of)


def latest_alerts_view(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE,
                       take: int | None = C.LATEST_ALERTS_TAKE) -> DataFrame:
    """The latest-alerts query."""
    return A.latest_alerts_view(alert_feed_at(spark, tables_dir, as_of), take)


def alert_report(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE) -> DataFrame:
    """Display lines of the latest alerts."""
    return R.alert_report(latest_alerts_view(spark, tables_dir, as_of), as_of)


def alert_counts_per_10min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert volume per type in ten-minute event-time windows."""
    return A.alert_counts_per_window(t.decoded_alerts(spark, tables_dir), 10)


# --- stored state ----------------------------------------------------------


def current_stored_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current stored row of each rover."""
    return ST.current_stored_states(t.state_versions(spark, tables_dir))


def stored_states_at_batch(spark: SparkSession, tables_dir: str,
                           batch_id: int = MIDWAY_BATCH) -> DataFrame:
    """Each rover's stored row as it stood after a batch."""
    return ST.current_stored_states(t.state_versions(spark, tables_dir), batch_id)


def fleet_state_view(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE) -> DataFrame:
    """The fleet query."""
    return ST.fleet_state_view(t.state_versions(spark, tables_dir), as_of)


def _live(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """The fleet view's rows without its rank (reports do not need the order)."""
    current = ST.current_stored_states(t.state_versions(spark, tables_dir))
    return ST.live_states(current, instant(as_of))


def fleet_summary(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE) -> DataFrame:
    """One-row fleet health summary."""
    return R.fleet_summary(_live(spark, tables_dir, as_of))


def roster_report(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE) -> DataFrame:
    """Per-rover roster lines."""
    return R.roster_report(_live(spark, tables_dir, as_of), as_of)


def rover_map_positions(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE) -> DataFrame:
    """Grid positions and AQI colours of live rovers."""
    return R.rover_map_positions(_live(spark, tables_dir, as_of))


def fleet_position_forecast(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE) -> DataFrame:
    """Dead-reckoned positions of the fleet now."""
    return R.fleet_position_forecast(_live(spark, tables_dir, as_of), as_of)


def _fleet_at(versions: DataFrame, batch_id: int) -> DataFrame:
    as_of = R.write_time_of_batch(versions, batch_id)
    current = ST.current_stored_states(versions, batch_id)
    return ST.live_states(current, as_of)


def snapshot_diff(spark: SparkSession, tables_dir: str, first_batch: int = MIDWAY_BATCH,
                  second_batch: int = FINAL_BATCH) -> DataFrame:
    """Rovers that left, appeared or stayed between the fleets at two batches."""
    versions = t.state_versions(spark, tables_dir)
    return R.snapshot_diff(_fleet_at(versions, first_batch), _fleet_at(versions, second_batch))


def fleet_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet view after every stored batch (batch_id, asOf and the 12 state fields)."""
    return R.fleet_at_batches(t.state_versions(spark, tables_dir))


def aqi_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 900 rover positions across fleet snapshots, coloured by AQI."""
    return R.aqi_trace(t.state_versions(spark, tables_dir))


def fleet_summary_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet summary counts after every stored batch."""
    return R.fleet_summary_per_batch(t.state_versions(spark, tables_dir))


# --- lake ------------------------------------------------------------------


def lake_date_replay(spark: SparkSession, tables_dir: str, start="2026-02-24",
                     end="2026-02-26") -> DataFrame:
    """Archived rows of an event-date range."""
    return t.lake(spark, tables_dir, start, end)


def replay_lake_to_clean_topic(spark: SparkSession, tables_dir: str, start="2026-02-24",
                               end="2026-02-26") -> DataFrame:
    """Archived rows of a date range re-published as clean-topic messages."""
    return I.clean_messages(t.lake(spark, tables_dir, start, end))


def rebuild_state_from_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rover's latest state rebuilt from the whole archive."""
    return H.rebuild_state_from_lake(t.lake(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes over each rover's archived readings."""
    return H.status_transitions(t.lake(spark, tables_dir))


def rover_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First death, last live reading before it, and revival per rover."""
    return H.rover_deaths(t.lake(spark, tables_dir))


def rover_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rover and day summary of archived readings."""
    return H.rover_daily_summary(t.lake(spark, tables_dir))


def aqi_band_counts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived readings per day and AQI band."""
    return H.aqi_band_counts_per_day(t.lake(spark, tables_dir))


def daily_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts the archive raises per day and type."""
    return A.daily_alert_counts(t.lake(spark, tables_dir))


def rovers_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct rovers per day."""
    return H.rovers_per_day_approx(t.lake(spark, tables_dir))


def aqi_quantiles_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate AQI percentiles per day."""
    return H.aqi_quantiles_per_day_approx(t.lake(spark, tables_dir))


def battery_drain_rate_per_rover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured battery drain per rover."""
    return H.battery_drain_rate_per_rover(t.lake(spark, tables_dir))


def aqi_grid_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly air-quality map: readings, rovers, mean and worst AQI per grid cell."""
    return H.aqi_grid_per_hour(t.lake(spark, tables_dir))


def rover_depletion_forecast(spark: SparkSession, tables_dir: str, as_of=CAPTURE_CLOSE) -> DataFrame:
    """When each live rover's battery runs out, at the drain rate measured in the archive."""
    drain = H.battery_drain_rate_per_rover(t.lake(spark, tables_dir))
    return H.depletion_forecast(_live(spark, tables_dir, as_of), drain, as_of)


def impossible_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose position is unreachable from the previous one."""
    return H.impossible_jumps(t.lake(spark, tables_dir))


# --- recorded readings -----------------------------------------------------


def calibrate_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed AQI of recorded readings."""
    return S.calibrate_aqi(t.recorded(spark, tables_dir))


def backfill_liveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded readings with liveness, event type and trace id filled."""
    return S.backfill_liveness(t.recorded(spark, tables_dir))


def encode_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded readings as raw telemetry messages."""
    return S.encode_raw_messages(t.recorded(spark, tables_dir))


def project_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions one minute after each recorded reading."""
    return S.project_position(t.recorded(spark, tables_dir), 60.0)


def project_battery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery 100 seconds after each recorded reading."""
    return S.project_battery(t.recorded(spark, tables_dir), 100.0)


def missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in each rover's sequence numbers over the raw topic."""
    return G.missing_readings(t.parsed_raw(spark, tables_dir))


def sensor_bias_per_rover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How high each rover's air sensor reads beside other rovers at the same place and hour."""
    return G.sensor_bias_per_rover(I.dedupe_by_event_id(t.parsed_raw_envelopes(spark, tables_dir)))


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting conditions: runs of alerts of one rover and type."""
    return A.alert_incidents(alerts_by_id(spark, tables_dir))


def pollution_plumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas of polluted air in the archive, followed from hour to hour."""
    return plumes.pollution_plumes(t.lake(spark, tables_dir))


def telemetry_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived readings that fit neither their rover's normal behaviour nor the fleet's."""
    return anomalies.telemetry_anomalies(t.lake(spark, tables_dir))
