"""Step operators used on their own."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlens.operators import decode, ingest, state
from tests.builders import at, clean, envelopes, stored


def test_active_states_drops_ids_without_state(spark):
    states = state.current_stored_states(stored(spark, [dict(batch_id=1, roverId="a"),
                                                        dict(batch_id=1, roverId="b")]))
    ids = spark.createDataFrame([("a",), ("c",), ("a",)], "roverId string")
    assert [r.roverId for r in state.active_states(ids, states).collect()] == ["a"]


def test_fleet_state_ranks_live_rows(spark):
    states = state.current_stored_states(stored(spark, [
        dict(batch_id=1, roverId="b", lastSeenUtc=at(0)), dict(batch_id=1, roverId="a", lastSeenUtc=at(0)),
        dict(batch_id=1, roverId="c", lastSeenUtc=at(0), lat=95.0)]))
    got = state.fleet_state(states, at(10)).select("roverId", "rank").orderBy("rank").collect()
    assert [(r.roverId, r.rank) for r in got] == [("a", 1), ("b", 2)]


def test_expire_keys(spark):
    v = stored(spark, [dict(batch_id=1, roverId="a", ingestTime=at(0)),
                       dict(batch_id=2, roverId="b", ingestTime=at(100))])
    assert [r.roverId for r in state.expire_keys(v, at(350)).collect()] == ["b"]


def test_normalize_utc_and_steps_compose(spark):
    df = spark.createDataFrame([("2024-01-01T01:30:00+02:00",), ("2024-01-01T00:00:00",)], "t string")
    got = [r.us for r in ingest.normalize_utc(df, "t").select(F.unix_micros("t").alias("us")).collect()]
    assert got == [1704065400000000, 1704067200000000]
    env = envelopes(spark, [{"eventId": "e", "roverId": "r", "airQualityIndex": 120}],
                    topic="rover.telemetry.raw")
    parsed = ingest.normalize_telemetry(ingest.drop_unidentified(
        ingest.parse_telemetry(ingest.decode_envelope(env))))
    alert = ingest.with_alert_id(ingest.classify_alert(ingest.filter_alerting(parsed))).first()
    assert (alert.alertType, alert.alertId) == ("HIGH_AIR_POLLUTION", "e:HIGH_AIR_POLLUTION")


def test_status_and_alert_columns(spark):
    dec = decode.decode_clean_records(envelopes(spark, [clean(batteryPercent=10.0)]))
    row = state.with_active_alerts(state.with_status(dec)).first()
    assert (row.status, row.activeAlerts) == ("Warning", ["LOW_BATTERY"])


def test_version_written_once_when_retried(spark, scratch):
    from fleetlens.sources.stores import read_versions, write_version
    from pyspark.sql import types as T

    rows = spark.createDataFrame([("a",), ("b",)], "roverId string")
    for _ in range(2):
        write_version(rows, os.path.join(scratch, "store"), 7)
    got = read_versions(spark, os.path.join(scratch, "store"),
                        T.StructType([T.StructField("roverId", T.StringType())]))
    assert sorted((r.batch_id, r.roverId) for r in got.collect()) == [(7, "a"), (7, "b")]


def test_impossible_jumps_flags_unreachable_positions(spark):
    from fleetlens.operators import history
    from fleetlens import schemas

    # Made-up archive rows of one rover: a plausible move, then a teleport.
    rows = [("k", at(0), "e1", "r", at(0), 52.0, 21.0, 0.0, 1.0, 80, 0.2, 50.0, True, "telemetry", 1, "{}", None),
            ("k", at(100), "e2", "r", at(100), 52.0009, 21.0, 0.0, 1.0, 80, 0.2, 50.0, True, "telemetry", 2, "{}", None),
            ("k", at(110), "e3", "r", at(110), 52.1, 21.0, 0.0, 1.0, 80, 0.2, 50.0, True, "telemetry", 3, "{}", None)]
    lake = spark.createDataFrame(rows, schemas.LAKE)
    got = history.impossible_jumps(lake).collect()
    assert [r.eventId for r in got] == ["e3"]
    assert got[0].distanceMeters > 10000 and got[0].reachableMeters == 10.0


def test_crowded_hot_rover_is_split_and_flagged_exactly(spark):
    from fleetlens.operators.ordered import range_bucket

    # Made-up crowded replay: one rover's 400 readings share one broker instant
    # and arrive in offset order; event times go up and down.
    n = 400
    msgs = [clean(rover="hot", t=(i * 7) % 97, eventId=f"h{i}") for i in range(n)]
    msgs += [clean(rover=f"r{i}", t=i, eventId=f"c{i}") for i in range(20)]
    env = envelopes(spark, msgs).withColumn("timestamp", F.lit(at(0)))
    dec = decode.decode_clean_records(env)
    ranged, bucket = range_bucket(dec.where(F.col("roverId") == "hot"), ["roverId"],
                                  [F.col("ingestTime"), F.col("partition"), F.col("offset")], 8)
    buckets = [r.b for r in ranged.select(bucket.alias("b")).orderBy("offset").collect()]
    assert buckets == sorted(buckets) and len(set(buckets)) > 1
    flags = {r.eventId: r.outOfOrder for r in state.flag_out_of_order(dec).collect()}
    best, expected = None, {}
    for i in range(n):
        t = (i * 7) % 97
        expected[f"h{i}"] = best is not None and t <= best
        best = t if best is None else max(best, t)
    assert {k: v for k, v in flags.items() if k.startswith("h")} == expected


def test_kafka_reader_options_are_set_without_connecting(spark):
    from fleetlens.sources.topics import _kafka_options

    opts = _kafka_options("broker:9092", "rover.telemetry.raw", {"minPartitions": "64"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "rover.telemetry.raw",
                    "minPartitions": "64"}


def test_compacted_table_plus_newer_versions_resolve_together(spark, scratch):
    from fleetlens.sources.stores import read_state_versions

    old = stored(spark, [dict(batch_id=1, roverId="a", lastEventId="a1"),
                         dict(batch_id=2, roverId="a", lastEventId="a2"),
                         dict(batch_id=2, roverId="b", lastEventId="b2")])
    compacted = os.path.join(scratch, "compacted")
    state.current_stored_states(old).write.parquet(compacted)
    newer = os.path.join(scratch, "newer")
    stored(spark, [dict(batch_id=3, roverId="b", lastEventId="b3")]).write.parquet(newer)
    got = state.current_stored_states(read_state_versions(spark, compacted, newer))
    assert {r.roverId: r.lastEventId for r in got.collect()} == {"a": "a2", "b": "b3"}


def test_many_copies_of_one_reading_keep_transitions_exact(spark):
    from fleetlens import schemas
    from fleetlens.operators import history

    # Made-up archive: 300 redelivered copies of one healthy reading, then a dead one.
    base = ("k", None, "e1", "r", at(10), 52.0, 21.0, 0.0, 1.0, 80, 0.2, 50.0, True, "telemetry", 1,
            "{}", None)
    rows = [base[:1] + (at(10 + i),) + base[2:] for i in range(300)]
    rows.append(("k", at(400), "e2", "r", at(20), 52.0, 21.0, 0.0, 0.0, 80, 0.2, 0.0, False,
                 "rover_died", 2, "{}", None))
    lake = spark.createDataFrame(rows, schemas.LAKE)
    got = history.status_transitions(lake).collect()
    assert [(r.eventId, r.fromStatus, r.toStatus) for r in got] == [("e2", "Healthy", "Dead")]


def test_batch_published_messages_read_back_as_a_topic(spark, scratch):
    from fleetlens.sources.topics import read_topic, write_topic

    msgs = spark.createDataFrame([("rover-1", '{"eventId":"e1"}'), ("rover-2", '{"eventId":"e2"}')],
                                 "key string, value string")
    write_topic(msgs, path=os.path.join(scratch, "topic"), topic="rover.telemetry.raw")
    env = read_topic(spark, os.path.join(scratch, "topic"))
    assert sorted(r.eventId for r in ingest.parse_raw_telemetry(env).collect()) == ["e1", "e2"]
    assert env.select("partition", "offset").distinct().count() == 2


def test_captured_envelopes_have_growing_offsets(spark):
    from fleetlens.sources.topics import as_envelopes

    msgs = spark.createDataFrame([(f"rover-{i % 5}", f'{{"i":{i}}}') for i in range(50)],
                                 "key string, value string").repartition(3)
    first = as_envelopes(msgs, "t", 1).collect()
    second = as_envelopes(msgs, "t", 2).collect()
    assert len({(r.partition, r.offset) for r in first}) == 50
    for p in {r.partition for r in first}:
        assert max(r.offset for r in first if r.partition == p) < min(
            r.offset for r in second if r.partition == p)
