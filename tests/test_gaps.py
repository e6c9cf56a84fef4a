"""Lost sequence numbers, sensor bias and alert incidents on small made-up rows."""

from __future__ import annotations

import datetime as dt
from fleetlens.operators.gaps import missing_readings, sensor_bias_per_rover

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_gaps_are_found_within_and_between_slices(spark):
    rows = [("a", None, n) for n in (1, 2, 2, 5, 9, 10, 31)] + [(None, "b", -3), (None, "b", 0), (None, None, 7), ("c", "c", None)]
    found = missing_readings(spark.createDataFrame(rows, "kafkaKey string, roverId string, sequence int"), slice_size=5)
    assert sorted(map(tuple, found.collect())) == [
        ("a", 2, 5, 2), ("a", 5, 9, 3), ("a", 10, 31, 20), ("b", -3, 0, 2)]


def test_bias_compares_with_other_rovers_only(spark):
    rows = [("a", NOON, 1.0, 1.0, 0.9), ("a", NOON, 1.0, 1.0, 0.7), ("b", NOON, 1.001, 1.001, 0.5),
            ("c", NOON, 2.0, 1.0, 0.1), ("d", NOON, 1.0, 1.0, None), ("b", NOON + dt.timedelta(hours=1), 1.0, 1.0, 9.0)]
    found = sensor_bias_per_rover(spark.createDataFrame(
        rows, "roverId string, eventTime timestamp, latitude double, longitude double, airQualityRaw double"))
    assert {r.roverId: (r.readings, round(r.bias, 9)) for r in found.collect()} == {"a": (2, 0.3), "b": (1, -0.3)}
