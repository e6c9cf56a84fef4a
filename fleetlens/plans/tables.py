"""Locations and readers of the fleet tables in a folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.decode import decode_alert_records, decode_clean_records
from fleetlens.operators.ingest import parse_raw_envelopes, parse_raw_telemetry
from fleetlens.session import use_utc
from fleetlens.sources.lake import read_lake
from fleetlens.sources.stores import read_recorded_readings, read_state_versions
from fleetlens.sources.topics import read_topic, read_topic_stream

# Instant the reports are read at unless told otherwise: the close of the
# capture window the tables were recorded in (broker and write times end there).
CAPTURE_CLOSE = "2026-03-02T03:00:00Z"
# The stored batch halfway through the capture (written at 2026-03-02T00:00:00Z)
# and the last one.
MIDWAY_BATCH = 2160
FINAL_BATCH = 4320


def path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, path(tables_dir, "raw_messages"))


def clean_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, path(tables_dir, "clean_messages"))


def alert_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, path(tables_dir, "alert_messages"))


def topic_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_topic_stream(spark, path(tables_dir, name))


def parsed_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_raw_telemetry(raw_topic(spark, tables_dir))


def parsed_raw_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_raw_envelopes(raw_topic(spark, tables_dir))


def decoded_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_clean_records(clean_topic(spark, tables_dir))


def decoded_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_alert_records(alert_topic(spark, tables_dir))


def lake(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    use_utc(spark)
    return read_lake(spark, path(tables_dir, "lake_history"), start, end)


def state_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_state_versions(spark, path(tables_dir, "fleet_states"))


def recorded(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_recorded_readings(spark, path(tables_dir, "recorded_readings"))
