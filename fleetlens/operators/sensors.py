"""Recorded readings: calibration, producer backfills, forecasts and raw re-encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens import schemas
from fleetlens.functions import battery_after, calibrated_aqi, dead_reckon
from fleetlens.operators.ingest import MICROS_FORMAT, to_json_utc


def calibrate_aqi(readings: DataFrame) -> DataFrame:
    """Recomputed AQI next to the recorded one."""
    return readings.select("eventId", "airQualityRaw", "airQualityIndex",
                           calibrated_aqi(F.col("airQualityRaw")).alias("calibratedAqi"))


def aqi_sensor_disagreement(parsed: DataFrame) -> DataFrame:
    """Per rover: readings, how many report an AQI other than the calibrated one, worst gap."""
    rows = parsed.where(F.col("roverId").isNotNull() & F.col("airQualityIndex").isNotNull()
                        & F.col("airQualityRaw").isNotNull())
    diff = F.abs(F.col("airQualityIndex").cast("long")
                 - calibrated_aqi(F.col("airQualityRaw")).cast("long"))
    return rows.withColumn("_d", diff).groupBy("roverId").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("_d") != 0).alias("mismatches"),
        F.coalesce(F.max("_d"), F.lit(0)).cast("int").alias("maxAbsDiff"))


def backfill_liveness(readings: DataFrame) -> DataFrame:
    """Fill missing isAlive (battery > 0), eventType (from isAlive) and traceId."""
    alive = F.coalesce(F.col("isAlive"), F.col("batteryPercent") > F.lit(C.DEAD_BATTERY_PERCENT))
    event_type = F.coalesce(F.col("eventType"),
                            F.when(alive, F.lit(C.EVENT_TELEMETRY))
                            .when(~alive, F.lit(C.EVENT_DIED)))
    trace = F.coalesce(F.col("traceId"), F.concat(F.lit("trace-"), F.col("roverId"), F.lit("-"),
                                                  F.col("sequence").cast("string")))
    return (readings.withColumn("isAlive", alive).withColumn("eventType", event_type)
            .withColumn("traceId", trace).select(*schemas.RAW_RECORD.names))


with_liveness = backfill_liveness


def encode_raw_messages(readings: DataFrame) -> DataFrame:
    """Keyed 15-field raw messages (times with six fraction digits) for replay or backfill."""
    fields = [F.col(c) for c in schemas.RAW_RECORD.names]
    return readings.select(F.col("roverId").alias("key"),
                           to_json_utc(fields, MICROS_FORMAT).alias("value"))


encode_raw = encode_raw_messages


def project_position(readings: DataFrame, dt_seconds: float = 60.0) -> DataFrame:
    """Where each live reading's rover will be ``dt`` later; others stay put."""
    lat2, lon2 = dead_reckon(F.col("lat"), F.col("lon"), F.col("headingDegrees"),
                             F.col("speedMetersPerSecond"), F.lit(float(dt_seconds)))
    alive = F.coalesce(F.col("isAlive"), F.lit(False))
    return readings.select("eventId", F.when(alive, lat2).otherwise(F.col("lat")).alias("lat2"),
                           F.when(alive, lon2).otherwise(F.col("lon")).alias("lon2"))


def project_battery(readings: DataFrame, dt_seconds: float = 100.0) -> DataFrame:
    """Battery ``dt`` ahead at the fleet's drain rate for live readings; others unchanged."""
    alive = F.coalesce(F.col("isAlive"), F.lit(False))
    drained = battery_after(F.col("batteryPercent"), F.lit(float(dt_seconds)))
    return readings.select("eventId", "batteryPercent",
                           F.when(alive, drained).otherwise(F.col("batteryPercent")).alias("battery2"))
