"""Default parameters of the fleet rules.

All of them are keyword arguments of the operators; these are the defaults
the fleet's services ship with.
"""

from __future__ import annotations

# Alert and health thresholds.
POLLUTION_AQI = 100          # airQualityIndex >= this raises HIGH_AIR_POLLUTION
LOW_BATTERY_PERCENT = 20.0   # batteryPercent <= this raises LOW_BATTERY
DEAD_BATTERY_PERCENT = 0.0   # batteryPercent <= this means the rover is dead

# The state service writes one batch of changed rovers every this many seconds.
STATE_BATCH_SECONDS = 5

# Read-time freshness and write-time expiry, in seconds.
STALE_AFTER_SECONDS = 30
STATE_TTL_SECONDS = 300

# Bounded feeds.
ALERT_FEED_SIZE = 100
LATEST_ALERTS_TAKE = 20
TRACE_POINTS = 900

# Dashboard grid: origin (lat, lon) and half-range in degrees.
GRID_ORIGIN_LAT = 52.2297
GRID_ORIGIN_LON = 21.0122
GRID_HALF_RANGE_DEG = 0.06
GRID_MIN_PERCENT = 3.0
GRID_MAX_PERCENT = 97.0

# Colour ramp of the AQI trace: intensity = (aqi - 50) / 90, hue = 128 - 128 * intensity.
AQI_RAMP_START = 50.0
AQI_RAMP_SPAN = 90.0
AQI_HUE_MAX = 128.0

# Motion model: metres per degree of latitude, battery drain per second.
METERS_PER_DEGREE = 111320.0
BATTERY_DRAIN_PER_SECOND = 0.03

# Sensor calibration: aqi = round_half_even(70 + 50 * raw).
AQI_CALIBRATION_OFFSET = 70.0
AQI_CALIBRATION_SCALE = 50.0

# Message topics.
RAW_TOPIC = "rover.telemetry.raw"
CLEAN_TOPIC = "rover.telemetry.clean"
ALERT_TOPIC = "rover.alerts"

# Status and alert vocabularies.
STATUS_DEAD = "Dead"
STATUS_WARNING = "Warning"
STATUS_HEALTHY = "Healthy"
STATUS_STALE = "Stale"
ALERT_DEAD = "DEAD_ROVER"
ALERT_LOW_BATTERY = "LOW_BATTERY"
ALERT_POLLUTION = "HIGH_AIR_POLLUTION"
ALERT_STALE = "STALE_ROVER"
EVENT_TELEMETRY = "telemetry"
EVENT_DIED = "rover_died"

# Width of the time buckets that split a rover's readings for ordered scans
# (previous reading, running maximum).  A rover that reports very often is then
# processed by many tasks instead of one.
SCAN_BUCKET_SECONDS = 300
