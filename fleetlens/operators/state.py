"""Per-rover state: health, latest reading, late-data flags, stored versions, fleet view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens import schemas
from fleetlens.functions import (
    active_alerts, instant, micros_between, status, truncate_to_millis, year_one)
from fleetlens.functions.timecols import MICROS_PER_SECOND
from fleetlens.operators.ordered import range_bucket, time_bucket, with_position, with_prefix_max

ARRIVAL = ["ingestTime", "partition", "offset"]
RAW_ARRIVAL = ["kafkaTimestamp", "partition", "offset"]


def _health_cols(low_battery=C.LOW_BATTERY_PERCENT, pollution_aqi=C.POLLUTION_AQI):
    args = (F.col("isAlive"), F.col("batteryPercent"), F.col("airQualityIndex"),
            F.col("eventType"), low_battery, pollution_aqi)
    return status(*args).alias("status"), active_alerts(*args).alias("activeAlerts")


def with_status(readings: DataFrame, **rules) -> DataFrame:
    """status: Dead, else Warning (low battery or pollution), else Healthy."""
    return readings.withColumn("status", _health_cols(**rules)[0])


def with_active_alerts(readings: DataFrame, **rules) -> DataFrame:
    """activeAlerts: every rule that holds (DEAD_ROVER, LOW_BATTERY, HIGH_AIR_POLLUTION)."""
    return readings.withColumn("activeAlerts", _health_cols(**rules)[1])


def reading_health(decoded: DataFrame, **rules) -> DataFrame:
    """Status (Dead, Warning, Healthy) and every alert rule that holds, per decoded reading."""
    return decoded.select("partition", "offset", "roverId", "eventId", *_health_cols(**rules))


def fill_reading_defaults(readings: DataFrame) -> DataFrame:
    """Null measures become 0, null isAlive false, null eventTime 0001-01-01 (clean defaults)."""
    zeros = {c: 0 for c in ["latitude", "longitude", "headingDegrees", "speedMetersPerSecond",
                            "airQualityRaw", "batteryPercent", "airQualityIndex", "sequence"]
             if c in readings.columns}
    out = readings.fillna(zeros).fillna({"isAlive": False})
    if "eventTime" in out.columns:
        out = out.withColumn("eventTime", F.coalesce("eventTime", year_one()))
    return out


def to_fleet_state(readings: DataFrame, carry: tuple[str, ...] = (), **rules) -> DataFrame:
    """Map readings to the 12 fleet-state fields (plus any ``carry`` columns)."""
    return readings.select(
        "roverId", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        "headingDegrees", "speedMetersPerSecond", "batteryPercent", "airQualityIndex",
        F.col("eventTime").alias("lastSeenUtc"), *_health_cols(**rules),
        F.col("sequence").alias("processedSequence"), F.col("eventId").alias("lastEventId"),
        *carry)


def _after_epoch(ts: Column) -> Column:
    return F.coalesce(ts > F.timestamp_micros(F.lit(0)), F.lit(False))


def pick_latest(readings: DataFrame, arrival: list[str]) -> DataFrame:
    """Each rover's winning reading, as the state store keeps it.

    Among readings after the epoch the greatest eventTime wins and ties go to
    the earliest arrival; a rover with no such reading keeps its last arrival.
    Computed with max_by, which combines rows inside each task before the
    shuffle, so a rover with very many readings does not overload one task.
    """
    valid = _after_epoch(F.col("eventTime"))
    sign = F.when(valid, F.lit(-1)).otherwise(F.lit(1))
    arrival_key = [sign * (F.unix_micros(c) if c.endswith("Time") or c == "kafkaTimestamp"
                           else F.col(c).cast("long")) for c in arrival]
    order = F.struct(valid.alias("v"), F.when(valid, F.col("eventTime")).alias("t"),
                     *[k.alias(f"a{i}") for i, k in enumerate(arrival_key)])
    payload = [c for c in readings.columns if c != "roverId"]
    return (readings.where(F.col("roverId").isNotNull()).groupBy("roverId")
            .agg(F.max_by(F.struct(*payload), order).alias("w")).select("roverId", "w.*"))


latest_per_rover = pick_latest


def latest_rover_state(decoded: DataFrame, **rules) -> DataFrame:
    """Each rover's newest decoded reading mapped to the 12-field fleet state."""
    return to_fleet_state(pick_latest(decoded, ARRIVAL), **rules)


def latest_state_from_raw(parsed_envelopes: DataFrame, **rules) -> DataFrame:
    """Fleet state straight from parsed raw messages, as the clean hop would give it:
    times truncated to milliseconds, clean defaults, arrival in broker order."""
    readings = (parsed_envelopes.drop("json", "kafkaKey").where(F.col("roverId").isNotNull())
                .withColumn("eventTime", truncate_to_millis(F.col("eventTime"))))
    return latest_rover_state_by(fill_reading_defaults(readings), RAW_ARRIVAL, **rules)


def latest_rover_state_by(readings: DataFrame, arrival: list[str], **rules) -> DataFrame:
    return to_fleet_state(pick_latest(readings, arrival), **rules)


def flag_out_of_order(decoded: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Readings the state store would skip: at or before the greatest earlier event time.

    Per rover, in arrival order, M is the greatest eventTime after the epoch among
    strictly earlier arrivals; a reading is out of order when M exists and its
    eventTime is at or before M.  The running maximum is computed per slice of
    the arrival order and combined across slices.
    """
    scanned = with_newest_before(decoded, bucket_seconds)
    return scanned.select("partition", "offset", "roverId", "eventId", "eventTime", "outOfOrder")


def with_newest_before(decoded: DataFrame,
                       bucket_seconds: int | None = None) -> DataFrame:
    """Readings of known rovers (partition, offset, ingestTime, roverId, eventId,
    eventTime) with ``newestBefore`` (M) and ``outOfOrder``.

    For an accepted reading M is also the event time of the rover's previous
    accepted reading, since accepted event times only grow.  Arrival times can
    be crowded (a replayed or back-filled topic), so by default the scan is
    split into balanced range slices of (rover, arrival); ``bucket_seconds``
    splits by arrival-time windows instead, which avoids materializing the input.
    """
    # Only the columns the scan and its callers need are carried (and materialized).
    rows = decoded.where(F.col("roverId").isNotNull()).select(
        "partition", "offset", "ingestTime", "roverId", "eventId", "eventTime")
    value = F.when(_after_epoch(F.col("eventTime")), F.col("eventTime"))
    order = [F.col(c) for c in ARRIVAL]
    if bucket_seconds is None:
        rows, bucket = range_bucket(rows, ["roverId"], order)
    else:
        bucket = time_bucket(F.col("ingestTime"), bucket_seconds)
    scanned = with_prefix_max(rows, ["roverId"], order, value, bucket, "newestBefore")
    if bucket_seconds is None:
        scanned = scanned.drop("_range_bucket")
    flag = F.coalesce(F.col("newestBefore").isNotNull()
                      & (F.col("eventTime") <= F.col("newestBefore")), F.lit(False))
    return scanned.withColumn("outOfOrder", flag)


def out_of_order_per_rover(flags: DataFrame) -> DataFrame:
    return (flags.groupBy("roverId").agg(F.count(F.lit(1)).alias("readings"),
                                         F.count_if("outOfOrder").alias("outOfOrder"))
            .withColumn("share", F.col("outOfOrder") / F.col("readings")))


def active_rovers(decoded: DataFrame) -> DataFrame:
    """Ids with at least one accepted state write: every decoded rover id."""
    return decoded.where(F.col("roverId").isNotNull()).select("roverId").distinct()


def current_stored_states(versions: DataFrame, up_to_batch: int | None = None) -> DataFrame:
    """The stored row of each rover with the highest batch_id (optionally <= a batch)."""
    if up_to_batch is not None:
        versions = versions.where(F.col("batch_id") <= F.lit(int(up_to_batch)))
    payload = [c for c in versions.columns if c != "roverId"]
    best = F.max_by(F.struct(*payload), F.col("batch_id"))
    return (versions.groupBy("roverId").agg(best.alias("s")).select("roverId", "s.*")
            .select(*versions.columns))


def _blank(c: Column) -> Column:
    return c.isNull() | ~c.rlike(r"(?U)\S")


def is_valid_state(df_cols=None) -> Column:
    """Usable state: ids not blank, last seen after the epoch, coordinates in range."""
    return (~_blank(F.col("roverId")) & ~_blank(F.col("lastEventId"))
            & _after_epoch(F.col("lastSeenUtc"))
            & F.coalesce(F.col("lat").between(-90.0, 90.0), F.lit(False))
            & F.coalesce(F.col("lon").between(-180.0, 180.0), F.lit(False)))


def valid_states(states: DataFrame) -> DataFrame:
    """States the fleet query can show (see ``is_valid_state``)."""
    return states.where(is_valid_state())


def active_states(ids: DataFrame, states: DataFrame) -> DataFrame:
    """The state of each active rover id; ids without a state drop out (a semi join)."""
    return states.join(ids.select("roverId").distinct(), "roverId", "left_semi")


def expire_keys(stored: DataFrame, as_of, ttl_seconds: float = C.STATE_TTL_SECONDS,
                write_time: str = "ingestTime") -> DataFrame:
    """Rows written at most ``ttl`` before ``as_of``: the read side of key expiry."""
    return stored.where(F.coalesce(micros_between(instant(as_of), F.col(write_time))
                                   <= F.lit(int(ttl_seconds * MICROS_PER_SECOND)), F.lit(False)))


def with_freshness(states: DataFrame, as_of: Column,
                   stale_after_seconds: float = C.STALE_AFTER_SECONDS) -> DataFrame:
    """Read-time staleness: older than the limit and not Dead becomes Stale + STALE_ROVER."""
    alerts = F.coalesce(F.col("activeAlerts"), F.array().cast("array<string>"))
    stale = (F.coalesce(micros_between(as_of, F.col("lastSeenUtc"))
                        > F.lit(int(stale_after_seconds * MICROS_PER_SECOND)), F.lit(False))
             & ~F.coalesce(F.col("status") == F.lit(C.STATUS_DEAD), F.lit(False)))
    with_stale = F.when(F.array_contains(alerts, C.ALERT_STALE), alerts).otherwise(
        F.array_append(alerts, F.lit(C.ALERT_STALE)))
    return (states.withColumn("status", F.when(stale, F.lit(C.STATUS_STALE))
                              .otherwise(F.col("status")))
            .withColumn("activeAlerts", F.when(stale, with_stale).otherwise(alerts)))


def live_states(stored: DataFrame, as_of: Column, ttl_seconds: float | None = C.STATE_TTL_SECONDS,
                stale_after_seconds: float = C.STALE_AFTER_SECONDS) -> DataFrame:
    """Unexpired, valid states with read-time freshness (no ordering)."""
    rows = stored if ttl_seconds is None else expire_keys(stored, as_of, ttl_seconds)
    return with_freshness(valid_states(rows), as_of, stale_after_seconds).select(
        *schemas.STATE_COLUMNS)


def fleet_state_view(versions: DataFrame, as_of, ttl_seconds: float | None = C.STATE_TTL_SECONDS,
                     stale_after_seconds: float = C.STALE_AFTER_SECONDS,
                     up_to_batch: int | None = None) -> DataFrame:
    """The fleet query: live valid states, stale marking, rank by roverId (bytewise)."""
    current = current_stored_states(versions, up_to_batch)
    live = live_states(current, instant(as_of), ttl_seconds, stale_after_seconds)
    return with_position(live, ["roverId"], "rank")


def fleet_state(states: DataFrame, as_of, ids: DataFrame | None = None,
                stale_after_seconds: float = C.STALE_AFTER_SECONDS) -> DataFrame:
    """The fleet query over current states: active ids, validity, freshness, rank by roverId."""
    rows = states if ids is None else active_states(ids, states)
    live = with_freshness(valid_states(rows), instant(as_of), stale_after_seconds)
    return with_position(live.select(*schemas.STATE_COLUMNS), ["roverId"], "rank")


def merge_state(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming states: incoming wins when nothing usable is stored or it is newer.

    A stored row is unusable when its lastSeenUtc is null or at/before the epoch.
    """
    s = stored.select(*[F.col(c).alias("s_" + c) for c in schemas.STATE_COLUMNS])
    i = incoming.select(*[F.col(c).alias("i_" + c) for c in schemas.STATE_COLUMNS])
    joined = s.join(i, F.col("s_roverId") == F.col("i_roverId"), "full_outer")
    take_incoming = (F.col("i_roverId").isNotNull()
                     & (F.col("s_roverId").isNull() | ~_after_epoch(F.col("s_lastSeenUtc"))
                        | F.coalesce(F.col("i_lastSeenUtc") > F.col("s_lastSeenUtc"),
                                     F.lit(False))))
    return joined.select(*[F.when(take_incoming, F.col("i_" + c)).otherwise(F.col("s_" + c))
                           .alias(c) for c in schemas.STATE_COLUMNS])
