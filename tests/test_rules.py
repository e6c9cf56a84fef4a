"""Health, alert, parsing and decoding rules on small made-up messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import decode, ingest, state
from tests.builders import ABSENT, clean, envelopes, iso

# (AQI, battery, isAlive, eventType, stream alert, status, activeAlerts); None = field absent.
HEALTH = [
    (99, 20.1, True, "telemetry", None, "Healthy", []),
    (100, 50, True, "telemetry", "HIGH_AIR_POLLUTION", "Warning", ["HIGH_AIR_POLLUTION"]),
    (99, 20, True, "telemetry", "LOW_BATTERY", "Warning", ["LOW_BATTERY"]),
    (100, 20, True, "telemetry", "HIGH_AIR_POLLUTION", "Warning", ["LOW_BATTERY", "HIGH_AIR_POLLUTION"]),
    (80, 0, True, "telemetry", "LOW_BATTERY", "Dead", ["DEAD_ROVER", "LOW_BATTERY"]),
    (120, 0, False, "rover_died", "HIGH_AIR_POLLUTION", "Dead",
     ["DEAD_ROVER", "LOW_BATTERY", "HIGH_AIR_POLLUTION"]),
    (80, 50, False, "telemetry", None, "Dead", ["DEAD_ROVER"]),
    (80, 50, True, "ROVER_DIED", None, "Dead", ["DEAD_ROVER"]),
    (None, 10, True, "telemetry", "LOW_BATTERY", "Warning", ["LOW_BATTERY"]),
    (80, None, True, "telemetry", None, "Dead", ["DEAD_ROVER", "LOW_BATTERY"]),
    (80, 50, None, "telemetry", None, "Dead", ["DEAD_ROVER"]),
    (80, 50, True, None, None, "Healthy", []),
]


def _opt(v):
    return ABSENT if v is None else v


@pytest.mark.parametrize("aqi,battery,alive,etype,alert,status,alerts", HEALTH)
def test_health_and_alert_rules(spark, aqi, battery, alive, etype, alert, status, alerts):
    msg = clean(airQualityIndex=_opt(aqi), batteryPercent=_opt(battery), isAlive=_opt(alive),
                eventType=_opt(etype))
    health = state.reading_health(decode.decode_clean_records(envelopes(spark, [msg]))).collect()
    assert [(r.status, r.activeAlerts) for r in health] == [(status, alerts)]
    raw = {"eventId": "e1", "roverId": "rover-1", "timestampUtc": iso(0),
           "airQualityIndex": aqi, "batteryPercent": battery, "isAlive": alive, "eventType": etype}
    raw = {k: v for k, v in raw.items() if v is not None}
    parsed = ingest.parse_raw_telemetry(envelopes(spark, [raw], topic="rover.telemetry.raw"))
    got = [r.alertType for r in ingest.stream_alerts(parsed).collect()]
    assert got == ([] if alert is None else [alert])


# Made-up raw payloads exercising the permissive parser.
RAW_CASES = [
    (None, None), ("", None), ("   ", None), ("null", None), ('{"eventId":"x","roverId":"ro', None),
    ('[{"eventId":"x"}]', None), ("{}", None),
    ('{"eventId":""}', ("", None)),
    ('{"eventId":"a","airQualityIndex":103.0}', ("a", None)),
    ('{"eventId":"a","airQualityIndex":3000000000}', ("a", None)),
    ('{"eventId":"a","airQualityIndex":"103"}', ("a", None)),
    ('{"eventId":"a","airQualityIndex":103,"firmware":"1.2"}', ("a", 103)),
    ('{\n  "eventId" : "a",\n  "airQualityIndex" : 7\n}', ("a", 7)),
]


@pytest.mark.parametrize("text,expected", RAW_CASES)
def test_permissive_raw_parse(spark, text, expected):
    env = envelopes(spark, [text], topic="rover.telemetry.raw")
    rows = ingest.parse_raw_telemetry(env).collect()
    rejected = ingest.rejected_raw_messages(env).count()
    if expected is None:
        assert rows == [] and rejected == 1
    else:
        assert [(r.eventId, r.airQualityIndex) for r in rows] == [expected] and rejected == 0


@pytest.mark.parametrize("text,instant", [
    ("nope", None),
    ("2024-01-01T07:05Z", "2024-01-01 07:05:00.000000"),
    ("2024-01-01T07:05+01:00", "2024-01-01 06:05:00.000000"),
    ("2024-01-01T07:05", "2024-01-01 07:05:00.000000"),
    ("2024-1-1T7:5:1Z", None),
    ("2024-01-01T07:05:01 Z", None),
    ("2024-01-01T07:05:01Z\n", None),
    ("2024-13-01T07:05:01Z", None),
    ("2024-01-01T01:30:00+02:00", "2023-12-31 23:30:00.000000"),
    ("2024-01-01T00:00:00.1239999Z", "2024-01-01 00:00:00.123999"),
    ("2024-01-01T00:00:00", "2024-01-01 00:00:00.000000"),
    ("", None),
])
def test_event_time_parsing(spark, text, instant):
    env = envelopes(spark, [{"eventId": "a", "timestampUtc": text}], topic="rover.telemetry.raw")
    lake = ingest.lake_rows(ingest.parse_raw_telemetry(env))
    row = lake.select(F.date_format("eventTime", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"),
                      F.col("eventDate").cast("string").alias("d")).first()
    if instant is None:
        assert row.t is None and row.d is None
    else:
        assert row.t == instant
        assert row.d == instant[:10]


# Made-up clean payloads for the strict decoder: (text, kept?).
STRICT_CASES = [
    (None, False), ("", False), (" ", False), ("null", False), ('{"eventId":"x"', False),
    ("[]", False), ("{}", True), ('{"eventId":""}', True),
    ('{"eventId":"a","airQualityIndex":103.0}', False),
    ('{"eventId":"a","airQualityIndex":3000000000}', False),
    ('{"eventId":"a","airQualityIndex":"103"}', False),
    ('{"eventId":"a","isAlive":"true"}', False),
    ('{"eventId":"a","eventTime":"n/a"}', False),
    ('{"eventId":"a","schemaVersion":2}', True),
    ('{"eventId":"a","eventTime":null,"batteryPercent":null}', True),
]


@pytest.mark.parametrize("text,kept", STRICT_CASES)
def test_strict_clean_decode(spark, text, kept):
    if text == "{}":
        df = decode.decode_clean_records(envelopes(spark, [text]))
        r = df.select(F.unix_micros("eventTime").alias("us"), "batteryPercent", "isAlive",
                      "roverId", "sequence").collect()
        assert [(x.us, x.batteryPercent, x.isAlive, x.roverId, x.sequence) for x in r] == [
            (-62135596800000000, 0.0, False, None, 0)]
        return
    assert decode.decode_clean_records(envelopes(spark, [text])).count() == (1 if kept else 0)


def test_strict_alert_decode_defaults(spark):
    env = envelopes(spark, ['{"alertId":"a:LOW_BATTERY","alertType":"LOW_BATTERY"}',
                            '{"alertId":"b","airQualityIndex":"101"}'], topic="rover.alerts")
    rows = decode.decode_alert_records(env).select(
        "alertId", "batteryPercent", "airQualityIndex", F.unix_micros("eventTime").alias("us")).collect()
    assert [tuple(r) for r in rows] == [("a:LOW_BATTERY", 0.0, 0, -62135596800000000)]


def test_a_reading_becomes_clean_message_alert_and_state(spark):
    raw = {"eventId": "made-up-1", "roverId": "rover-31", "timestampUtc": "2026-03-01T22:05:07.25Z",
           "lat": 51.5, "lon": 20.25, "headingDegrees": 10.0, "speedMetersPerSecond": 0.5,
           "batteryPercent": 20.0, "airQualityIndex": 99, "airQualityRaw": 0.58, "isAlive": True,
           "eventType": "telemetry", "sequence": 9}
    parsed = ingest.parse_raw_telemetry(envelopes(spark, [raw], topic="rover.telemetry.raw"))
    assert ingest.stream_alerts(parsed).first().alertId == "made-up-1:LOW_BATTERY"
    published = [m.value for m in ingest.clean_messages(parsed).collect()]
    row = state.latest_rover_state(decode.decode_clean_records(envelopes(spark, published))).first()
    assert (row.roverId, row.status, row.activeAlerts) == ("rover-31", "Warning", ["LOW_BATTERY"])
    assert (row.lat, row.lon, row.processedSequence) == (51.5, 20.25, 9)
    assert row.lastSeenUtc.isoformat().startswith("2026-03-01T22:05:07.25")


def test_decoded_and_rejected_account_for_every_message(spark, data_root):
    import os

    from fleetlens.sources.topics import read_topic

    for name, decoder, rejected in [
            ("clean_messages", decode.decode_clean_records, decode.rejected_clean_messages),
            ("alert_messages", decode.decode_alert_records, decode.rejected_alert_messages)]:
        env = read_topic(spark, os.path.join(data_root, "odd", f"{name}.parquet"))
        kept = decoder(env).select("partition", "offset")
        dropped = rejected(env).select("partition", "offset")
        assert kept.join(dropped, ["partition", "offset"]).count() == 0
        assert kept.count() + dropped.count() == env.count()
    raw = read_topic(spark, os.path.join(data_root, "odd", "raw_messages.parquet"))
    assert (ingest.parse_raw_envelopes(raw).count() + ingest.rejected_raw_messages(raw).count()
            == raw.count())
