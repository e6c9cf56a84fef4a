"""Motion model, battery forecast and sensor calibration of a rover."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens import config as C


def wrap_heading(heading: Column) -> Column:
    """Heading in degrees wrapped into [0, 360)."""
    return F.pmod(heading, F.lit(360.0))


def dead_reckon(lat: Column, lon: Column, heading: Column, speed: Column, dt_seconds: Column):
    """Position after ``dt`` seconds at constant speed and heading.

    The longitude step uses the new latitude.  Returns (lat2, lon2) columns.
    """
    h = F.radians(wrap_heading(heading))
    d = speed * dt_seconds
    lat2 = lat + d * F.cos(h) / F.lit(C.METERS_PER_DEGREE)
    lon2 = lon + d * F.sin(h) / (F.lit(C.METERS_PER_DEGREE) * F.cos(F.radians(lat2)))
    return lat2, lon2


def battery_after(battery: Column, dt_seconds: Column,
                  drain_per_second: float = C.BATTERY_DRAIN_PER_SECOND) -> Column:
    """max(0, battery - drain * dt); null stays null."""
    return F.when(battery.isNotNull() & dt_seconds.isNotNull(),
                  F.greatest(battery - F.lit(drain_per_second) * dt_seconds, F.lit(0.0)))


def calibrated_aqi(raw: Column) -> Column:
    """AQI from the raw sensor value: 70 + 50 * raw, rounded half to even."""
    value = F.lit(C.AQI_CALIBRATION_OFFSET) + F.lit(C.AQI_CALIBRATION_SCALE) * raw
    return F.bround(value, 0).try_cast("int")
