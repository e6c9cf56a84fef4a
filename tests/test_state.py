"""Latest-state, validity, freshness, feed and expiry rules on made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import decode, ingest, state
from tests.builders import at, clean, envelopes, iso, stored


def _latest(spark, msgs):
    return state.latest_rover_state(decode.decode_clean_records(envelopes(spark, msgs)))


def test_greatest_event_time_wins_and_late_reading_is_flagged(spark):
    msgs = [clean(t=10, eventId="a"), clean(t=30, eventId="b"), clean(t=20, eventId="c")]
    assert _latest(spark, msgs).first().lastEventId == "b"
    flags = state.flag_out_of_order(decode.decode_clean_records(envelopes(spark, msgs)))
    assert {r.eventId: r.outOfOrder for r in flags.collect()} == {"a": False, "b": False, "c": True}


def test_first_arrival_wins_ties_and_sequence_is_ignored(spark):
    msgs = [clean(t=10, eventId="a", sequence=1), clean(t=10, eventId="b", sequence=9)]
    assert _latest(spark, msgs).first().lastEventId == "a"


def test_redelivered_copy_is_out_of_order(spark):
    msgs = [clean(t=10, eventId="a"), clean(t=10, eventId="a")]
    flags = state.flag_out_of_order(decode.decode_clean_records(envelopes(spark, msgs)))
    assert [r.outOfOrder for r in flags.orderBy("offset").collect()] == [False, True]


def test_millisecond_ties_from_raw(spark):
    raws = [{"eventId": "a", "roverId": "r", "timestampUtc": iso(10.0001, 4), "lat": 1.0, "lon": 1.0,
             "batteryPercent": 50.0, "isAlive": True},
            {"eventId": "b", "roverId": "r", "timestampUtc": iso(10.0009, 4), "lat": 1.0, "lon": 1.0,
             "batteryPercent": 50.0, "isAlive": True}]
    parsed = ingest.parse_raw_envelopes(envelopes(spark, raws, topic="rover.telemetry.raw"))
    assert state.latest_state_from_raw(parsed).first().lastEventId == "a"


def test_dead_is_not_final(spark):
    msgs = [clean(t=10, eventId="a", isAlive=False), clean(t=20, eventId="b")]
    assert _latest(spark, msgs).first().status == "Healthy"


def test_rover_without_valid_time_keeps_last_arrival(spark):
    msgs = [{"eventId": "a", "roverId": "r"}, {"eventId": "b", "roverId": "r"}]
    assert _latest(spark, msgs).select("lastEventId").first()[0] == "b"


def test_merge_incoming_beats_unusable_stored(spark):
    epoch = at(0).replace(year=1970, month=1, day=1, hour=0)
    st = state.current_stored_states(stored(spark, [dict(batch_id=1, roverId="r", lastSeenUtc=epoch,
                                                        lastEventId="old")]))
    inc = _latest(spark, [clean(rover="r", t=-10 ** 9, eventId="new")])
    assert state.merge_state(st, inc).first().lastEventId == "new"


def test_newest_invalid_version_hides_rover(spark):
    v = stored(spark, [dict(batch_id=2, roverId="r", lastSeenUtc=at(10)),
                       dict(batch_id=4, roverId="r", lastSeenUtc=at(20), lat=95.0)])
    assert state.fleet_state_view(v, at(25), ttl_seconds=None).count() == 0


@pytest.mark.parametrize("fields,kept", [
    (dict(lat=90.0, lon=180.0), True), (dict(lat=-90.0, lon=-180.0), True),
    (dict(lastSeenUtc=at(0).replace(year=1970, month=1, day=1, hour=0)), False),
    (dict(roverId="\t"), False), (dict(roverId=" "), False), (dict(lastEventId=" "), False),
    (dict(lat=None), False), (dict(lon=-180.5), False),
])
def test_validity(spark, fields, kept):
    row = dict(batch_id=1, roverId="r", lastSeenUtc=at(10))
    row.update(fields)
    assert state.fleet_state_view(stored(spark, [row]), at(20), ttl_seconds=None).count() == int(kept)


@pytest.mark.parametrize("age,status,alerts_in,expected", [
    (30, "Healthy", [], ("Healthy", [])),
    (30.001, "Healthy", [], ("Stale", ["STALE_ROVER"])),
    (-5, "Healthy", [], ("Healthy", [])),
    (60, "Dead", ["DEAD_ROVER"], ("Dead", ["DEAD_ROVER"])),
    (60, "Warning", ["LOW_BATTERY"], ("Stale", ["LOW_BATTERY", "STALE_ROVER"])),
    (60, "Warning", ["STALE_ROVER"], ("Stale", ["STALE_ROVER"])),
    (60, None, None, ("Stale", ["STALE_ROVER"])),
])
def test_freshness(spark, age, status, alerts_in, expected):
    v = stored(spark, [dict(batch_id=1, roverId="r", lastSeenUtc=at(100), status=status,
                            activeAlerts=alerts_in)])
    row = state.fleet_state_view(v, at(100 + age), ttl_seconds=None).first()
    assert (row.status, row.activeAlerts) == expected


def test_ttl_on_stored_write_time(spark):
    v = stored(spark, [dict(batch_id=1, roverId="r", lastSeenUtc=at(5), ingestTime=at(5))])
    assert state.fleet_state_view(v, at(305), stale_after_seconds=10 ** 6).count() == 1
    assert state.fleet_state_view(v, at(305.001), stale_after_seconds=10 ** 6).count() == 0


def _alert(spark, writes, event_times=None):
    event_times = event_times or [0] * len(writes)
    rows = [{"alertId": f"a{i}", "alertType": "LOW_BATTERY", "eventId": f"e{i}", "roverId": "r",
             "eventTime": iso(t)} for i, t in enumerate(event_times)]
    env = envelopes(spark, rows, topic="rover.alerts")
    times = F.create_map(*[x for i, w in enumerate(writes) for x in (F.lit(i), F.lit(at(w)))])
    env = env.withColumn("timestamp", times[F.col("offset")])
    return decode.decode_alert_records(env)
