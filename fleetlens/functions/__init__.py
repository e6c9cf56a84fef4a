"""Column-expression builders shared by the operators.

Each function takes and returns ``pyspark.sql.Column`` objects made of built-in
Spark SQL functions, so they stay inside whole-stage code generation.
"""

from fleetlens.functions.timecols import (
    EPOCH_MICROS, YEAR_ONE_MICROS, instant, micros_between, parse_instant, seconds_between,
    truncate_to_millis, utc_clock, utc_date, year_one)
from fleetlens.functions.display import (
    aqi_band, aqi_hue, aqi_intensity, clamp, grid_x, grid_y, human_age, round_half_away)
from fleetlens.functions.motion import (
    battery_after, calibrated_aqi, dead_reckon, wrap_heading)

__all__ = [
    "EPOCH_MICROS", "YEAR_ONE_MICROS", "instant", "micros_between", "parse_instant",
    "seconds_between", "truncate_to_millis", "utc_clock", "utc_date", "year_one",
    
    "aqi_band", "aqi_hue", "aqi_intensity", "clamp", "grid_x", "grid_y", "human_age",
    "round_half_away", "battery_after", "calibrated_aqi", "dead_reckon", "wrap_heading",
]
