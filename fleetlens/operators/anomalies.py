"""Readings that fit neither their rover's normal behaviour nor the fleet's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import calibrated_aqi, seconds_between
from fleetlens.operators.air_model import air_model, corner_sums, estimate_air, usable_readings
from fleetlens.operators.ordered import materialize

# What is watched, with the least spread that counts as normal for it:
# metres per second while alive, raw air quality beyond what other rovers measured nearby, AQI points off the
# calibration of the raw value, and seconds from the reading to the broker.
LEAST_SPREAD = {"speed": 0.5, "air": 0.05, "calibration": 1.0, "delay": 1.0}


def reading_signals(lake: DataFrame) -> DataFrame:
    """``eventId, roverId, eventTime, signal, value``: the watched values of each event's first archived reading.

    A signal whose inputs are missing gives no row; readings without an id are left out.
    """
    columns = ["kafkaTimestamp", "roverId", "eventTime", "isAlive", "speedMetersPerSecond", "airQualityIndex",
               "airQualityRaw"]
    once = (lake.where("eventId <> ''").groupBy("eventId").agg(F.min(F.struct(*columns)).alias("first"))
            .select("eventId", "first.*"))
    usable = materialize(usable_readings(lake))
    sums = materialize(corner_sums(usable))
    expected = estimate_air(usable, air_model(sums), without=sums).select("eventId", "estimate")
    values = {"speed": F.when(F.col("isAlive"), F.col("speedMetersPerSecond")),
              "air": F.col("airQualityRaw") - F.col("estimate"),
              "calibration": F.col("airQualityIndex") - calibrated_aqi(F.col("airQualityRaw")),
              "delay": seconds_between(F.col("kafkaTimestamp"), F.col("eventTime"))}
    signals = F.array(*[F.struct(F.lit(name).alias("signal"), value.cast("double").alias("value"))
                        for name, value in values.items()])
    return (once.join(expected, "eventId", "left").select("eventId", "roverId", "eventTime", F.inline(signals))
            .where("value is not null"))


def _distance(value: Column, quartiles: Column, least_spread: Column) -> Column:
    """Distance from the median in standard deviations, judged by the quartiles so that outliers don't widen it."""
    return F.abs(value - quartiles[1]) / F.greatest((quartiles[2] - quartiles[0]) / 1.349, least_spread)


def telemetry_anomalies(lake: DataFrame, limit: float = 6.0, enough_readings: int = 20) -> DataFrame:
    """One row per reading and signal that lies ``limit`` or more spreads from both its rover's and the fleet's median.

    ``score`` is the smaller of the two distances.  A rover with fewer than ``enough_readings`` values, or a
    reading without a rover, is judged by the fleet alone.
    """
    signals = materialize(reading_signals(lake))
    usual = signals.rollup("signal", "roverId").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], 1000).alias("quartiles"))
    usual = materialize(usual)
    rovers = usual.where((F.col("level") == 0) & (F.col("n") >= enough_readings)).select(
        "signal", "roverId", F.col("quartiles").alias("rover"))
    fleet = usual.where("level = 1").select("signal", F.col("quartiles").alias("fleet"))     # one row per signal
    least = F.create_map(*[F.lit(x) for pair in LEAST_SPREAD.items() for x in pair])[F.col("signal")]
    judged = signals.join(F.broadcast(fleet), "signal").join(rovers, ["signal", "roverId"], "left")
    score = F.least(_distance(F.col("value"), F.col("rover"), least), _distance(F.col("value"), F.col("fleet"), least))
    return judged.withColumn("score", score).where(F.col("score") >= limit).select(
        "eventId", "roverId", "eventTime", "signal", "value", F.col("rover")[1].alias("roverMedian"),
        F.col("fleet")[1].alias("fleetMedian"), "score")
