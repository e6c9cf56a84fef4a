"""Readers and writers: message topics, the telemetry lake, the state and alert stores."""

from fleetlens.sources.topics import (
    read_topic, read_topic_stream, topic_sink, write_topic)
from fleetlens.sources.lake import lake_sink, read_lake, read_lake_stream, write_lake
from fleetlens.sources.stores import (
    read_versions, write_version, read_recorded_readings, read_state_versions)

__all__ = ["read_topic", "read_topic_stream", "topic_sink", "write_topic", "lake_sink",
           "read_lake", "read_lake_stream", "write_lake", "read_versions", "write_version",
           "read_recorded_readings", "read_state_versions"]
