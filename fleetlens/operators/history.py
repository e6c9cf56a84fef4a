"""Analytics over the telemetry archive (lake) and the decoded clean stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions import aqi_band, dead_reckon, instant, micros_between
from fleetlens.functions.timecols import MICROS_PER_SECOND
from fleetlens.operators.ordered import range_bucket, time_bucket, with_previous
from fleetlens.operators.state import (
    _health_cols, fill_reading_defaults, to_fleet_state, with_newest_before)

# Order of a rover's archived readings: event time, broker time, then eventId and
# a 64-bit hash of the payload text to break the remaining ties deterministically.
LAKE_ORDER = ["eventTime", "kafkaTimestamp", "eventId", "_payloadHash"]


def _with_tie_break(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_payloadHash", F.xxhash64("json"))


def _timed_rows(lake: DataFrame) -> DataFrame:
    """Archived rows with a rover and an event time, null measures defaulted, with status."""
    rows = lake.where(F.col("roverId").isNotNull() & F.col("eventTime").isNotNull())
    status, _ = _health_cols()
    return fill_reading_defaults(rows).withColumn("status", status)


def rebuild_state_from_lake(lake: DataFrame) -> DataFrame:
    """Every rover's latest state from the whole archive (greatest event time, then
    earliest broker time), as a backfill of the state store."""
    rows = fill_reading_defaults(lake.where(F.col("roverId").isNotNull()
                                            & F.col("eventTime").isNotNull()))
    payload = [c for c in rows.columns if c not in ("roverId", "json", "eventDate")]
    order = F.struct(F.col("eventTime"), (-F.unix_micros("kafkaTimestamp")).alias("k"))
    winners = rows.groupBy("roverId").agg(F.max_by(F.struct(*payload), order).alias("w"))
    return to_fleet_state(winners.select("roverId", "w.*"))


def _scan_slices(rows: DataFrame, bucket_seconds: int | None):
    """Scan buckets for the archive's event-time order.

    By default balanced range slices of (rover, event time, broker time): many
    redelivered copies of one reading share an event time and would otherwise
    crowd one window.  ``bucket_seconds`` uses event-time windows instead.
    """
    order = [F.col(c) for c in LAKE_ORDER]
    if bucket_seconds is None:
        return range_bucket(rows, ["roverId"], order)
    return rows, time_bucket(F.col("eventTime"), bucket_seconds)


def status_transitions(lake: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Each change of a rover's status between consecutive archived readings
    (event time, then broker time)."""
    rows = _with_tie_break(_timed_rows(lake)).select("roverId", "eventId", "status", *LAKE_ORDER)
    rows, bucket = _scan_slices(rows, bucket_seconds)
    scanned = with_previous(rows, ["roverId"], [F.col(c) for c in LAKE_ORDER], ["status"], bucket)
    return (scanned.where(F.col("prev_status").isNotNull()
                          & (F.col("prev_status") != F.col("status")))
            .select("roverId", "eventTime", "eventId", F.col("prev_status").alias("fromStatus"),
                    F.col("status").alias("toStatus")))


def rover_deaths(lake: DataFrame, salts: int = 16) -> DataFrame:
    """First Dead reading per rover, its last live reading before that, and revival.

    The first death per rover is an aggregation (combined inside each task before
    the shuffle).  Rows are then matched with it by a join salted on the row, with
    the small per-rover table repeated once per salt, so a rover holding many
    rows is spread over ``salts`` tasks; the final figures are aggregations again.
    """
    rows = _timed_rows(lake)
    dead = F.col("status") == F.lit(C.STATUS_DEAD)
    first = (rows.where(dead).groupBy("roverId").agg(F.min("eventTime").alias("firstDeadAt"))
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(int(salts) - 1)))))
    salted = rows.withColumn("_salt", F.pmod(F.hash("eventId", "kafkaTimestamp", "eventTime"),
                                             F.lit(int(salts))))
    j = salted.join(first, ["roverId", "_salt"])
    t, first_at = F.col("eventTime"), F.col("firstDeadAt")
    return j.groupBy("roverId").agg(
        F.min(first_at).alias("firstDeadAt"),
        F.max(F.when(~dead & (t < first_at), t)).alias("lastAliveBefore"),
        F.coalesce(F.max(~dead & (t > first_at)), F.lit(False)).alias("revived"))


def rover_daily_summary(lake: DataFrame) -> DataFrame:
    """Per rover and day: rows, distinct events, lowest battery, worst AQI, first/last seen."""
    rows = lake.where(F.col("roverId").isNotNull() & F.col("eventDate").isNotNull())
    return rows.groupBy("roverId", "eventDate").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("eventId").alias("events"),
        F.min("batteryPercent").alias("minBattery"), F.max("airQualityIndex").alias("maxAqi"),
        F.min("eventTime").alias("firstSeen"), F.max("eventTime").alias("lastSeen"))


def aqi_band_counts_per_day(lake: DataFrame) -> DataFrame:
    """Archived readings per day and dashboard AQI band."""
    return (lake.where(F.col("eventDate").isNotNull())
            .groupBy("eventDate", aqi_band(F.col("airQualityIndex")).alias("band"))
            .agg(F.count(F.lit(1)).alias("readings")))


def rovers_per_day_approx(lake: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting rovers per day (HyperLogLog++)."""
    return (lake.where(F.col("eventDate").isNotNull()).groupBy("eventDate")
            .agg(F.approx_count_distinct("roverId", relative_sd).cast("long").alias("rovers")))


def aqi_quantiles_per_day_approx(lake: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile AQI per day."""
    q = F.percentile_approx("airQualityIndex", [0.5, 0.9, 0.99], accuracy)
    rows = lake.where(F.col("eventDate").isNotNull() & F.col("airQualityIndex").isNotNull())
    return (rows.groupBy("eventDate").agg(q.alias("q"))
            .select("eventDate", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def battery_drain_rate_per_rover(lake: DataFrame) -> DataFrame:
    """Least-squares battery drain (percent per hour) while alive, per rover.

    Repeats of an eventId within a rover count once.  Null when a rover has
    fewer than two distinct event times.
    """
    rows = lake.where(F.col("roverId").isNotNull() & F.col("eventTime").isNotNull()
                      & F.col("batteryPercent").isNotNull() & F.coalesce(F.col("isAlive"), F.lit(False))
                      & F.col("eventId").isNotNull() & (F.col("eventId") != ""))
    once = rows.groupBy("roverId", "eventId").agg(F.any_value("eventTime").alias("t"),
                                                  F.any_value("batteryPercent").alias("b"))
    hours = F.unix_micros("t") / F.lit(3600.0 * MICROS_PER_SECOND)
    return once.groupBy("roverId").agg(
        F.count(F.lit(1)).alias("readings"),
        (-F.regr_slope(F.col("b"), hours)).alias("drainPerHour"),
        (F.min("t") < F.max("t")).alias("_spread")).select(
        "roverId", "readings", F.when(F.col("_spread"), F.col("drainPerHour")).alias("drainPerHour"))


def stale_episodes(decoded: DataFrame, as_of, stale_after_seconds: float = C.STALE_AFTER_SECONDS,
                   bucket_seconds: int | None = None) -> DataFrame:
    """Every stretch of more than the limit without an accepted reading, per rover.

    Accepted readings are those not out of order with an event time after the
    epoch; for them the newest earlier event time of the rover is exactly the
    previous accepted reading, so one ordered scan finds every gap.  A rover
    silent since its last reading has an open episode (resumedAt null) when
    ``as_of`` is past the limit.
    """
    limit = int(stale_after_seconds * MICROS_PER_SECOND)
    rows = with_newest_before(decoded, bucket_seconds)
    acc = rows.where(~F.col("outOfOrder") & (F.col("eventTime") > F.timestamp_micros(F.lit(0))))
    gaps = (acc.where(micros_between(F.col("eventTime"), F.col("newestBefore")) > F.lit(limit))
            .select("roverId", F.timestamp_micros(F.unix_micros("newestBefore") + F.lit(limit))
                    .alias("staleFrom"), F.col("eventTime").alias("resumedAt")))
    last = acc.groupBy("roverId").agg(F.max("eventTime").alias("t"))
    open_ = (last.where(micros_between(instant(as_of), F.col("t")) > F.lit(limit))
             .select("roverId", F.timestamp_micros(F.unix_micros("t") + F.lit(limit)).alias("staleFrom"),
                     F.lit(None).cast("timestamp").alias("resumedAt")))
    return gaps.unionByName(open_)


def _meters(lat1, lon1, lat2, lon2):
    """Equirectangular distance in metres; accurate for the short hops between readings."""
    dy = (lat2 - lat1) * F.lit(C.METERS_PER_DEGREE)
    dx = (lon2 - lon1) * F.lit(C.METERS_PER_DEGREE) * F.cos(F.radians((lat1 + lat2) / 2))
    return F.sqrt(dx * dx + dy * dy)


def impossible_jumps(lake: DataFrame, tolerance_meters: float = 100.0,
                     bucket_seconds: int | None = None) -> DataFrame:
    """Readings whose position cannot be reached from the rover's previous reading.

    Between consecutive readings (event time order) a rover covers at most its
    speed times the elapsed time, whatever its heading; a reading farther than
    that from the previous one, beyond ``tolerance_meters`` of positioning
    error, is flagged.  Each flagged row also gives its distance from the
    dead-reckoned prediction (previous position advanced along its heading;
    dead rovers predicted to stay put).
    """
    rows = lake.where(F.col("roverId").isNotNull() & F.col("eventTime").isNotNull()
                      & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    carry = ["eventId", "eventTime", "latitude", "longitude", "headingDegrees",
             "speedMetersPerSecond", "isAlive"]
    rows = _with_tie_break(rows).select(*dict.fromkeys(["roverId", *carry, *LAKE_ORDER]))
    rows, bucket = _scan_slices(rows, bucket_seconds)
    s = with_previous(rows, ["roverId"], [F.col(c) for c in LAKE_ORDER], carry, bucket)
    s = s.where(F.col("prev_eventTime").isNotNull())
    dt = micros_between(F.col("eventTime"), F.col("prev_eventTime")) / F.lit(float(MICROS_PER_SECOND))
    top_speed = F.greatest(F.coalesce(F.col("prev_speedMetersPerSecond"), F.lit(0.0)),
                           F.coalesce(F.col("speedMetersPerSecond"), F.lit(0.0)))
    moving = F.coalesce(F.col("prev_isAlive"), F.lit(False))
    plat, plon = dead_reckon(F.col("prev_latitude"), F.col("prev_longitude"),
                             F.coalesce(F.col("prev_headingDegrees"), F.lit(0.0)),
                             F.coalesce(F.col("prev_speedMetersPerSecond"), F.lit(0.0)), dt)
    plat = F.when(moving, plat).otherwise(F.col("prev_latitude"))
    plon = F.when(moving, plon).otherwise(F.col("prev_longitude"))
    out = s.select(
        "roverId", "eventId", "eventTime", F.col("prev_eventId").alias("prevEventId"),
        F.col("prev_eventTime").alias("prevEventTime"),
        _meters(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"),
                F.col("longitude")).alias("distanceMeters"),
        (top_speed * dt).alias("reachableMeters"),
        _meters(plat, plon, F.col("latitude"), F.col("longitude")).alias("deviationMeters"))
    return out.where(~(F.col("distanceMeters") <= F.col("reachableMeters") + F.lit(tolerance_meters)))


def aqi_grid_per_hour(lake: DataFrame, cell_degrees: float = 0.005) -> DataFrame:
    """Air quality mapped per hour and square grid cell of ``cell_degrees``.

    Each archived reading counts once: redelivered copies share an eventId, or the
    rover and event time where the id is empty.  Readings need an event time, an AQI and valid coordinates.  Cells are given
    by integer indices floor(lat / cell), floor(lon / cell) and their south-west
    corner.  Aggregation combines rows inside each task first, so a crowded cell
    does not overload one task.
    """
    rows = lake.where(F.col("eventId").isNotNull() & F.col("eventTime").isNotNull()
                      & F.col("airQualityIndex").isNotNull()
                      & F.col("latitude").between(-90.0, 90.0)
                      & F.col("longitude").between(-180.0, 180.0))
    unnamed = F.col("eventId") == ""
    reading = ["eventId", F.when(unnamed, F.col("roverId")).alias("_rover"),
               F.when(unnamed, F.col("eventTime")).alias("_time")]
    once = rows.groupBy(*reading).agg(F.min(F.struct(
        "kafkaTimestamp", "roverId", "eventTime", "latitude", "longitude", "airQualityIndex"))
        .alias("first")).select("first.*")
    hour = 3600 * MICROS_PER_SECOND
    us = F.unix_micros("eventTime")
    cells = once.select(
        F.timestamp_micros(us - F.pmod(us, F.lit(hour))).alias("hourStart"),
        F.floor(F.col("latitude") / F.lit(cell_degrees)).alias("latCell"),
        F.floor(F.col("longitude") / F.lit(cell_degrees)).alias("lonCell"),
        "roverId", "airQualityIndex")
    return (cells.groupBy("hourStart", "latCell", "lonCell").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("roverId").alias("rovers"),
        F.avg("airQualityIndex").alias("avgAqi"), F.max("airQualityIndex").alias("maxAqi"))
        .withColumn("cellLat", F.col("latCell") * F.lit(cell_degrees))
        .withColumn("cellLon", F.col("lonCell") * F.lit(cell_degrees))
        .select("hourStart", "latCell", "lonCell", "cellLat", "cellLon", "readings", "rovers",
                "avgAqi", "maxAqi"))


def depletion_forecast(view: DataFrame, drain: DataFrame, as_of) -> DataFrame:
    """When each live rover's battery runs out at its measured drain rate.

    hoursLeft = batteryPercent / drainPerHour for draining rovers (0 once the
    battery is empty); null when the rover is not measured as draining.
    depletesAt = as_of + hoursLeft, to the second; null when that is over a century away.
    """
    j = view.select("roverId", "batteryPercent").join(
        drain.select("roverId", "drainPerHour"), "roverId", "left")
    hours = (F.when(F.col("batteryPercent") <= 0, F.lit(0.0))
             .when(F.col("drainPerHour") > 0, F.col("batteryPercent") / F.col("drainPerHour")))
    # A forecast instant is meaningful to the second; beyond a century it means nothing.
    soon = F.when(hours < F.lit(876_000.0), hours)
    at = F.timestamp_seconds(F.unix_seconds(instant(as_of)) + F.round(soon * F.lit(3600.0)).cast("long"))
    return j.select("roverId", "batteryPercent", "drainPerHour", hours.alias("hoursLeft"),
                    at.alias("depletesAt"))
