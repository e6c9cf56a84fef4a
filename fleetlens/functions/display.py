"""Dashboard calculations: AQI bands and colours, grid positions, human ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens import config as C


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; a null stays null (least/greatest alone would skip it)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def aqi_band(aqi: Column) -> Column:
    """<= 50 good, <= 100 moderate, <= 150 unhealthy, else hazard; null reads as 0."""
    a = F.coalesce(aqi, F.lit(0))
    return (F.when(a <= 50, "good").when(a <= 100, "moderate").when(a <= 150, "unhealthy")
            .otherwise("hazard"))


def aqi_intensity(aqi: Column) -> Column:
    return clamp((aqi - F.lit(C.AQI_RAMP_START)) / F.lit(C.AQI_RAMP_SPAN), 0.0, 1.0)


def aqi_hue(aqi: Column) -> Column:
    return F.lit(C.AQI_HUE_MAX) - F.lit(C.AQI_HUE_MAX) * aqi_intensity(aqi)


def grid_x(lon: Column) -> Column:
    x = F.lit(50.0) + (lon - F.lit(C.GRID_ORIGIN_LON)) / F.lit(C.GRID_HALF_RANGE_DEG) * 50.0
    return clamp(x, C.GRID_MIN_PERCENT, C.GRID_MAX_PERCENT)


def grid_y(lat: Column) -> Column:
    y = F.lit(50.0) - (lat - F.lit(C.GRID_ORIGIN_LAT)) / F.lit(C.GRID_HALF_RANGE_DEG) * 50.0
    return clamp(y, C.GRID_MIN_PERCENT, C.GRID_MAX_PERCENT)


def round_half_away(x: Column, digits: int = 1) -> Column:
    """Decimal rounding with halves away from zero."""
    return F.round(x, digits)


def human_age(as_of: Column, seen: Column) -> Column:
    """'{s}s ago' under a minute, else '{m}m ago'; '--' when the time is unknown.

    s = max(0, floor(ms / 1000 + 0.5)) over whole milliseconds; minutes round the
    same way.
    """
    ms = F.unix_millis(as_of) - F.unix_millis(seen)
    s = F.greatest(F.lit(0), F.floor(ms / F.lit(1000.0) + F.lit(0.5)))
    minutes = F.floor(s / F.lit(60.0) + F.lit(0.5))
    text = F.when(s < 60, F.concat(s.cast("string"), F.lit("s ago"))).otherwise(
        F.concat(minutes.cast("string"), F.lit("m ago")))
    return F.when(seen.isNull(), F.lit("--")).otherwise(text)
