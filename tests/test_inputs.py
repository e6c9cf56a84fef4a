"""Tables stored as folders of part files, and messages that only look like JSON objects."""

from __future__ import annotations

import pytest

from fleetlens.operators.decode import decode_clean_records
from fleetlens.operators.ingest import parse_raw_telemetry, rejected_raw_messages
from fleetlens.sources.stores import version_path, write_version
from fleetlens.sources.topics import read_topic_stream
from tests.builders import clean, envelopes


@pytest.mark.parametrize("parts", [1, 3])
def test_a_folder_of_parts_streams_whole_whatever_its_name(spark, scratch, parts):
    table = f"{scratch}/messages.parquet"
    envelopes(spark, [clean(t=i) for i in range(9)]).repartition(parts).write.parquet(table)
    out = f"{scratch}/out"
    query = (read_topic_stream(spark, table).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(out).count() == 9


def test_text_after_an_object_is_ignored_in_raw_messages_only(spark):
    # Deliberately malformed, made up for this test.
    trailing = ['{"eventId":"a"} {"eventId":"b"}', '{"eventId":"c"} junk }', ' {"eventId":"d"}}']
    broken = ["{'eventId':'e'}", '[{"eventId":"f"}]', 'junk {"eventId":"g"}', '{"eventId":"h","lat":1', '{"eventId":"i" "lat":1}']
    messages = envelopes(spark, [*trailing, *broken])
    assert [r.eventId for r in parse_raw_telemetry(messages).collect()] == ["a", "c", "d"]
    assert parse_raw_telemetry(messages).count() == len(trailing)
    assert rejected_raw_messages(messages).count() == len(broken)
    assert decode_clean_records(messages).count() == 0


def test_values_that_are_not_numbers_or_full_instants_are_null(spark):
    row = parse_raw_telemetry(envelopes(spark, [
        {"eventId": "a", "lat": "NaN", "timestampUtc": "12:30:00"}])).first()
    assert row.latitude is None and row.eventTime is None


def test_a_retry_replaces_what_a_failed_write_left(spark, scratch):
    rows = spark.range(3).selectExpr("id", "0L AS batch_id")
    rows.drop("batch_id").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(version_path(scratch, 0))
    write_version(rows, scratch, 0)
    assert spark.read.parquet(version_path(scratch, 0)).count() == 3
