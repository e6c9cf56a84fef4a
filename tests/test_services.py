"""The pipeline's service functions, and lakes that a stream and a backfill share."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from fleetlens.operators.history import aqi_grid_per_hour
from fleetlens.sources.stores import write_version


def test_grid_keeps_readings_without_an_id_apart(spark):
    # Made-up readings: two of one rover, one of another, and a redelivered copy.
    at = lambda minute: dt.datetime(2026, 3, 1, 12, minute)
    rows = [("", "a", at(1), 10.0, 10.0, 50, at(2)), ("", "a", at(3), 10.0, 10.0, 70, at(4)),
            ("", "b", at(1), 10.0, 10.0, 90, at(2)), ("", "b", at(1), 10.0, 10.0, 90, at(9)),
            ("x", "a", at(5), 10.0, 10.0, 30, at(6)), ("x", "a", at(5), 10.0, 10.0, 30, at(7))]
    lake = spark.createDataFrame(rows, "eventId string, roverId string, eventTime timestamp, latitude double, "
                                       "longitude double, airQualityIndex int, kafkaTimestamp timestamp")
    (cell,) = aqi_grid_per_hour(lake).collect()
    assert (cell.readings, cell.rovers, cell.avgAqi, cell.maxAqi) == (4, 2, 60.0, 90)
