"""Curated readings and the compacted archive account for every message."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.curate import judge_messages, without
from fleetlens.plans import jobs
from fleetlens.sources.lake import compact_lake, read_lake, write_lake
from fleetlens.streaming import curation_job
from fleetlens.streaming.curation_job import CuratedTelemetry
from tests.builders import at, envelopes, iso


def raw(event="e", t=1.0, **fields):
    """A made-up raw message; None leaves a field out."""
    record = {"eventId": event, "roverId": "rover-1", "timestampUtc": iso(t), "lat": 52.0, "lon": 21.0} | fields
    return {k: v for k, v in record.items() if v is not None}


# Deliberately broken messages, made up for this test.
REASONS = [
    (raw(), None), (raw(lat=90, lon=-180), None), (None, "empty"), ("", "empty"), (" \n", "empty"),
    ("null", "malformed"), ('{"eventId":"a","lat":', "malformed"), ("[{}]", "malformed"), ("{}", "no event id"),
    (raw(None), "no event id"), (raw(""), "no event id"), (raw(" "), "no event id"), (raw(roverId=" "), "no rover id"),
    (raw(timestampUtc="n/a"), "no event time"), (raw(timestampUtc="1970-01-01T00:00:00Z"), "no event time"),
    (raw(lat=95), "no position"), (raw(lon=None), "no position"), (raw(lat="52"), "no position"),
]


def test_every_message_is_usable_or_has_a_reason(spark):
    judged = judge_messages(envelopes(spark, [m for m, _ in REASONS]))
    assert [r.reason for r in judged.orderBy("offset").collect()] == [reason for _, reason in REASONS]


def positions(rows):
    return sorted((r.partition, r.offset) for r in rows.collect())


def test_copies_are_found_within_and_across_batches(spark, scratch):
    tables = CuratedTelemetry(scratch)
    first = envelopes(spark, [raw("a"), raw("b", lat=95), raw("a", t=9), raw("b")])
    tables.add(first, 0)
    later = envelopes(spark, [raw("a"), raw("c"), raw("b"), "junk"], start=4)
    for _ in range(2):                                   # the second time is a retry
        tables.add(later, 1)
    assert positions(tables.readings(spark)) == [(0, 0), (0, 3), (0, 5)]
    assert positions(tables.copies(spark)) == [(0, 2), (0, 4), (0, 6)]
    assert positions(tables.quarantine(spark)) == [(0, 1), (0, 7)]


def test_texts_are_neither_shuffled_nor_kept(spark, scratch, monkeypatch):
    plans, write = {}, curation_job.write_version

    def noting_plans(rows, path, batch_id):
        plans[os.path.basename(path)] = rows._jdf.queryExecution().executedPlan().toString()
        write(rows, path, batch_id)

    monkeypatch.setattr(curation_job, "write_version", noting_plans)
    CuratedTelemetry(scratch).add(envelopes(spark, [raw("a"), raw("a"), "junk"]), 0)
    for table in ("readings", "quarantine"):
        assert "hashpartitioning" not in plans[table] and "InMemoryTableScan" not in plans[table]


def test_many_copies_are_left_out_like_few(spark):
    messages = spark.range(9).selectExpr("0 AS partition", "id AS offset", "'text' AS json")
    copies = messages.where("offset % 3 = 2").select("partition", "offset")
    assert positions(without(messages, copies)) == positions(without(messages, copies, few=1)) == [
        (0, i) for i in (0, 1, 3, 4, 6, 7)]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_a_captured_topic_is_accounted_for(spark, data_root, scratch, tables):
    folder = os.path.join(data_root, tables)
    readings = jobs.curated_telemetry_job(spark, folder, root=scratch)
    kept = CuratedTelemetry(scratch)
    messages = spark.read.parquet(f"{folder}/raw_messages.parquet")
    parts = [readings, kept.copies(spark), kept.quarantine(spark)]
    assert sum(p.count() for p in parts) == messages.count()
    assert readings.select("eventId").distinct().count() == readings.count() > 0
    # The first usable arrival of each event, found by sorting.
    usable = judge_messages(messages).where("reason is null").toPandas()
    first = usable.sort_values(["kafkaTimestamp", "partition", "offset"]).drop_duplicates("eventId")
    assert positions(readings) == sorted(zip(first["partition"].tolist(), first["offset"].tolist()))


def lake_row(event, seconds=0, **fields):
    values = {"kafkaTimestamp": at(seconds), "eventId": event, "json": "{}", "latitude": 1.5,
              "eventDate": dt.date(2026, 3, 1)} | fields
    return tuple(values.get(c) for c in schemas.LAKE.names)


def test_compaction_keeps_the_earliest_copy_and_everything_else(spark, scratch):
    rows = [lake_row("a", 5), lake_row("a", 2), lake_row("a", 2, latitude=None), lake_row("a", 7, latitude=None),
            lake_row("a", 1, json="{ }"), lake_row("A", 3), lake_row("", 4), lake_row("n", 8, eventDate=None),
            lake_row("n", 6, eventDate=None)]
    source = spark.createDataFrame(rows, schemas.LAKE)
    compact_lake(source, f"{scratch}/new")
    summary = ["eventId", F.unix_seconds("kafkaTimestamp"), "latitude", "json", "eventDate"]
    rows_of = lambda df: sorted(map(str, df.select(*summary).collect()))
    kept = spark.createDataFrame([rows[i] for i in (1, 2, 4, 5, 6, 8)], schemas.LAKE)
    assert rows_of(read_lake(spark, f"{scratch}/new")) == rows_of(kept)


def data_files(folder):
    return {d: [f for f in files if f.endswith(".parquet")] for d, _, files in os.walk(folder) if "eventDate=" in d}


def test_many_small_files_become_few_and_stay_so(spark, data_root, scratch):
    source = spark.read.parquet(f"{data_root}/sf0.001/lake_history.parquet")
    write_lake(source.repartition(12), f"{scratch}/old")
    assert max(map(len, data_files(f"{scratch}/old").values())) > 6
    old = read_lake(spark, f"{scratch}/old")
    compact_lake(old, f"{scratch}/new")
    new = read_lake(spark, f"{scratch}/new")
    assert {len(f) for f in data_files(f"{scratch}/new").values()} == {1}
    compact_lake(new, f"{scratch}/again", file_bytes=5_000)
    again = read_lake(spark, f"{scratch}/again")
    assert max(map(len, data_files(f"{scratch}/again").values())) > 1
    assert new.exceptAll(again).count() == again.exceptAll(new).count() == 0
    assert old.count() == source.count() > new.count()
    rest = [c for c in schemas.LAKE.names if c != "kafkaTimestamp"]
    assert new.count() == source.select(*rest).distinct().count()


def test_each_file_of_the_new_archive_has_a_task_of_its_own(spark, data_root, scratch):
    source = spark.read.parquet(f"{data_root}/sf0.001/lake_history.parquet")
    compact_lake(source, f"{scratch}/new", file_bytes=5_000, part_bytes=20_000)
    tasks = [name.split("-")[1] for files in data_files(f"{scratch}/new").values() for name in files]
    assert len(tasks) == len(set(tasks)) > 10
