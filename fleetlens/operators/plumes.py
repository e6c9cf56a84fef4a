"""Connected areas of polluted air, followed from hour to hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens import schemas
from fleetlens.functions.timecols import MICROS_PER_SECOND
from fleetlens.operators.linked import least_linked
from fleetlens.operators.ordered import materialize

HOUR_MICROS = 3600 * MICROS_PER_SECOND


def polluted_cells(lake: DataFrame, cells_per_degree: int = 200, pollution_aqi: float = C.POLLUTION_AQI) -> DataFrame:
    """Grid cells and hours whose readings average ``pollution_aqi`` or more: ``cell, readings, meanAqi``.

    ``cell`` holds the hour since 1970 and the cell's rows and columns from the equator and the prime
    meridian.  Copies that redelivery archived again count once.  Readings without a time, place or AQI are left out.
    """
    located = lake.where(F.col("eventTime").isNotNull() & F.col("airQualityIndex").isNotNull()
                         & (F.abs("latitude") < 1e6) & (F.abs("longitude") < 1e6))
    # Copies agree in all but their broker time; a digest stands for the long text.
    message = [c for c in schemas.LAKE.names if c not in ("kafkaTimestamp", "json")]
    once = located.select(*message, F.sha2("json", 256).alias("text")).distinct()
    micros = F.unix_micros("eventTime")
    cell = F.struct(((micros - F.pmod(micros, F.lit(HOUR_MICROS))) / HOUR_MICROS).cast("long").alias("hour"),
                    F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("latCell"),
                    F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("lonCell"))
    return (once.groupBy(cell.alias("cell"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("airQualityIndex").alias("meanAqi"))
            .where(F.col("meanAqi") >= pollution_aqi))


def touching(cells: DataFrame) -> DataFrame:
    """Links ``a, b`` between cells one step apart in exactly one of hour, row and column."""
    steps = [F.struct(*[(F.col("cell")[name] + F.lit(int(name == moved))).alias(name)
                        for name in ("hour", "latCell", "lonCell")]) for moved in ("hour", "latCell", "lonCell")]
    onward = cells.select(F.col("cell").alias("a"), F.explode(F.array(*steps)).alias("b"))
    return onward.join(cells.select(F.col("cell").alias("b")), "b").select("a", "b")


def pollution_plumes(lake: DataFrame, **grid) -> DataFrame:
    """One row per plume: polluted cells connected through touching ones, however far it drifts, splits or merges.

    ``firstHour, latCell, lonCell`` is its earliest cell (least row, then column), ``lastHour`` its last hour,
    ``worstAqi`` the highest mean of a cell.  Every polluted cell belongs to exactly one plume.
    """
    cells = materialize(polluted_cells(lake, **grid))
    groups = least_linked(touching(cells)).withColumnRenamed("item", "cell")
    members = cells.join(groups, "cell", "left").withColumn("first", F.coalesce("least", "cell"))
    start = lambda hour: F.timestamp_seconds(hour * 3600)
    return members.groupBy("first").agg(
        F.max("cell.hour").alias("last"), F.count(F.lit(1)).alias("cells"), F.sum("readings").alias("readings"),
        F.max("meanAqi").alias("worstAqi")).select(
        start(F.col("first.hour")).alias("firstHour"), "first.latCell", "first.lonCell",
        start(F.col("last")).alias("lastHour"), "cells", "readings", "worstAqi")
