"""Reprocessing, plumes, the air model and anomalies over the archive, against plain versions."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.air_model import air_model, corner_sums, estimate_air, usable_readings
from fleetlens.operators.anomalies import telemetry_anomalies
from fleetlens.operators.linked import least_linked
from fleetlens.operators.plumes import pollution_plumes
from fleetlens.operators.reprocess import reprocess_archive
from fleetlens.plans import jobs
from fleetlens.sources.lake import read_lake
from tests.builders import at, iso


def archive(spark, rows):
    """Archive rows from dicts; columns that a row doesn't name are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.LAKE.names) for r in rows], schemas.LAKE)


# A made-up message text, the archived values, and what reading the text again should give.
REREAD = [
    ({"airQualityIndex": "103"}, {}, {"airQualityIndex": 103}),
    ({"airQualityIndex": 103.0, "sequence": 10000000.0}, {}, {"airQualityIndex": 103, "sequence": 10000000}),
    ({"airQualityIndex": 103.5}, {"airQualityIndex": 7}, {"airQualityIndex": 7}),
    ({"sequence": 2**31}, {}, {"sequence": None}),
    ({"lat": "52.5", "lon": " -1e1 "}, {}, {"latitude": 52.5, "longitude": -10.0}),
    ({"lat": "fifty", "lon": "0x10"}, {"latitude": 1.0}, {"latitude": 1.0, "longitude": None}),
    ({"isAlive": "false"}, {}, {"isAlive": False}),
    ({"isAlive": "no"}, {"isAlive": True}, {"isAlive": True}),
    ({"isAlive": 1}, {}, {"isAlive": None}),
    ({"timestampUtc": iso(5)}, {}, {"eventTime": at(5)}),
    ({"timestampUtc": "unknown"}, {"eventTime": at(9)}, {"eventTime": at(9)}),
    ({"roverId": " R 1 ", "stationId": " s", "traceId": ""}, {"roverId": "old"}, {"roverId": " R 1 ", "stationId": " s", "traceId": ""}),
    ({"roverId": None}, {"roverId": "old"}, {"roverId": "old", "stationId": None}),
    ("[1]", {"eventId": "old"}, {"eventId": "old"}), (None, {"eventId": "old"}, {"eventId": "old"}),
    ('{"eventId":"a","lat":', {"eventId": "old"}, {"eventId": "old", "latitude": None}),
    ('{"eventId":"a"} junk', {}, {"eventId": "a"}), ("", {}, {"eventId": None}),
]


def test_archived_messages_are_read_again(spark):
    rows = [{"kafkaKey": str(i), "json": json.dumps(m) if isinstance(m, dict) else m} | old
            for i, (m, old, _) in enumerate(REREAD)]
    source = archive(spark, rows)
    got = {int(r.kafkaKey): r for r in reprocess_archive(source).withColumn("eventTime", F.unix_micros("eventTime")).collect()}
    assert len(got) == len(REREAD)
    for i, (_, old, expected) in enumerate(REREAD):
        for column, value in expected.items():
            value = int(value.timestamp()) * 10**6 if column == "eventTime" else value
            assert got[i][column] == value, (i, column)
        found = [c for c in schemas.LAKE.names if c in expected and expected[c] is not None and c not in old]
        assert got[i].recovered == found + (["eventDate"] if got[i].eventDate else []), i


def test_reprocessing_again_changes_nothing(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    new = jobs.lake_reprocess_job(spark, folder, root=scratch)
    assert new.count() == spark.read.parquet(f"{folder}/lake_history.parquet").count()
    assert new.where("size(recovered) > 0").count() > 0
    again = reprocess_archive(new)
    assert again.where("size(recovered) > 0").count() == 0
    rest = [c for c in new.columns if c != "recovered"]
    assert new.select(rest).exceptAll(again.select(rest)).count() == 0
    assert read_lake(spark, f"{scratch}/lake").count() == new.count()


def reachable(links):
    """The least item reachable from each linked item."""
    least = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("links", [
    [], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 40)] + [(99, i) for i in range(30, 60)],
    [(random.Random(7).randrange(10**6) % 90, (i * 37) % 90) for i in range(20)],
    [(a, b) for s in [random.Random(3)] for a, b in [(s.randrange(120), s.randrange(120)) for _ in range(90)]]])
def test_linked_groups_equal_a_walk_over_all_links(spark, links):
    found = least_linked(spark.createDataFrame(links + [(None, 1), (5, 5)], "a long, b long"))
    apart = [(a, b) for a, b in links if a != b]
    assert {r.item: r.least for r in found.collect()} == reachable(apart)


def plain_plumes(rows):
    """Plumes by hand, from distinct (micros, latitude, longitude, aqi, ...) rows."""
    cells = defaultdict(list)
    for micros, lat, lon, aqi, *_ in rows:
        cells[micros // 3_600_000_000, math.floor(lat * 200), math.floor(lon * 200)].append(aqi)
    bad = {c: v for c, v in cells.items() if sum(v) / len(v) >= 100}
    links = [(c, n) for c in bad for n in [(c[0] + 1, c[1], c[2]), (c[0], c[1] + 1, c[2]), (c[0], c[1], c[2] + 1)] if n in bad]
    least = {c: c for c in bad} | reachable(links)
    plumes = defaultdict(list)
    for c in bad:
        plumes[least[c]].append(c)
    return sorted((*first, max(c[0] for c in group), len(group), sum(len(bad[c]) for c in group),
                   round(max(sum(bad[c]) / len(bad[c]) for c in group), 6)) for first, group in plumes.items())


def found_plumes(lake):
    rows = pollution_plumes(lake).withColumn("firstHour", F.unix_seconds("firstHour")).withColumn("lastHour", F.unix_seconds("lastHour"))
    return sorted((r.firstHour // 3600, r.latCell, r.lonCell, r.lastHour // 3600, r.cells, r.readings, round(r.worstAqi, 6))
                  for r in rows.collect())


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_plumes_equal_a_walk_over_the_cells(spark, data_root, tables):
    lake = spark.read.parquet(f"{data_root}/{tables}/lake_history.parquet")
    rest = [c for c in schemas.LAKE.names if c != "kafkaTimestamp"]
    rows = (lake.select(rest).distinct().dropna(subset=["eventTime", "latitude", "longitude", "airQualityIndex"])
            .select(F.unix_micros("eventTime"), "latitude", "longitude", "airQualityIndex").collect())
    expected = plain_plumes(rows)
    assert found_plumes(lake) == expected and len(expected) > 10


def test_a_plume_drifts_and_copies_count_once(spark):
    spots = [(0, 52.0, 21.0, 120), (1, 52.0, 21.0, 130), (1, 52.006, 21.0, 110), (2, 52.006, 21.0, 100),
             (3, 52.0, 21.0, 150), (0, 52.006, 21.006, 99)]
    rows = [{"eventId": str(i), "kafkaTimestamp": at(0), "eventTime": at(3600 * h), "latitude": lat, "longitude": lon,
             "airQualityIndex": aqi} for i, (h, lat, lon, aqi) in enumerate(spots)]
    copies = [rows[0] | {"kafkaTimestamp": at(9)}, rows[0] | {"latitude": None}, rows[0] | {"eventTime": None}]
    got = found_plumes(archive(spark, rows + copies))
    assert [(p[3] - p[0], *p[4:]) for p in got] == [(2, 4, 4, 130.0), (0, 1, 1, 150.0)]
    assert found_plumes(archive(spark, [])) == []


def test_a_rover_left_out_equals_a_model_that_never_saw_it(spark, data_root):
    readings = usable_readings(spark.read.parquet(f"{data_root}/sf0.01/lake_history.parquet")).cache()
    sums = corner_sums(readings)
    estimates = estimate_air(readings, air_model(sums), without=sums).cache()
    assert estimates.count() == readings.count() and estimates.where("estimate is null").count() == 0
    for rover in ["rover-0", readings.agg(F.max("roverId")).first()[0]]:
        own = readings.where(F.col("roverId") == rover)
        unseen = estimate_air(own, air_model(corner_sums(readings.where(F.col("roverId") != rover))))
        both = unseen.select("eventId", F.col("estimate").alias("other")).join(estimates, "eventId").collect()
        assert both and all(r.other == pytest.approx(r.estimate, abs=1e-12) for r in both)
    error = F.sqrt(F.avg((F.col("estimate") - F.col("airQualityRaw")) ** 2)) / F.stddev_pop("airQualityRaw")
    assert estimates.agg(error).first()[0] < 0.85


def test_air_estimates_of_few_readings(spark):
    row = {"eventId": "a", "roverId": "r", "kafkaTimestamp": at(5), "eventTime": at(0), "latitude": 52.0, "longitude": 21.0,
           "airQualityRaw": 0.5}
    later = row | {"kafkaTimestamp": at(6), "airQualityRaw": 9.0}
    alone = usable_readings(archive(spark, [row, later, row | {"eventId": ""}, row | {"eventId": "b", "roverId": None}]))
    sums = corner_sums(alone)
    assert [(r.eventId, r.airQualityRaw, r.estimate) for r in estimate_air(alone, air_model(sums), without=sums).collect()] == [("a", 0.5, None)]
    # Far from every reading the model answers with the mean; where it has readings, with those.
    model = air_model(corner_sums(usable_readings(archive(spark, [row, row | {"eventId": "c", "latitude": 10.0, "airQualityRaw": 1.5}]))))
    points = spark.createDataFrame([(1, -80.0, 3.0, at(10**7)), (2, 52.0, 21.0, at(0))],
                                   "id int, latitude double, longitude double, eventTime timestamp")
    got = {r.id: r.estimate for r in estimate_air(points, model).collect()}
    assert got[1] == pytest.approx(1.0) and 0.5 <= got[2] < 0.75


def test_anomalies_stand_out_from_rover_and_fleet(spark):
    random_ = random.Random(5)
    rows = [{"eventId": f"{rover}-{i}", "roverId": f"rover-{rover}", "kafkaTimestamp": at(60 * i + 1), "eventTime": at(60 * i),
             "latitude": 52.0 + rover / 1000, "longitude": 21.0, "isAlive": True, "speedMetersPerSecond": 3 + random_.random(),
             "airQualityRaw": 0.4, "airQualityIndex": 90} for rover in range(4) for i in range(40)]
    rows[5] |= {"speedMetersPerSecond": 40.0}
    rows[50] |= {"airQualityRaw": 1.4, "airQualityIndex": 140}
    rows[90] |= {"airQualityIndex": 200}
    rows[130] |= {"kafkaTimestamp": at(9000)}
    # A rover that is always fast fits itself; a new one is judged by the fleet.
    rows += [rows[0] | {"eventId": f"fast-{i}", "roverId": "fast", "speedMetersPerSecond": 30.0} for i in range(30)]
    rows += [rows[0] | {"eventId": "new", "roverId": "new", "speedMetersPerSecond": 30.0}, rows[0] | {"eventId": "none", "roverId": None}]
    rows += [rows[5] | {"kafkaTimestamp": at(99999)}, {"eventId": "bare"}, {"eventId": None, "speedMetersPerSecond": 99.0}]
    got = {(r.eventId, r.signal) for r in telemetry_anomalies(archive(spark, rows)).collect()}
    assert got == {("0-5", "speed"), ("1-10", "air"), ("2-10", "calibration"), ("3-10", "delay"), ("new", "speed")}
    assert telemetry_anomalies(archive(spark, [])).count() == 0
