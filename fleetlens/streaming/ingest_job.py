"""The raw-topic job: archive parsed telemetry and publish clean and alert messages.

The raw topic is parsed once, by the lake sink, which appends the parsed rows to
the date-partitioned lake exactly once.  The clean and alert sinks stream the
lake's committed rows (the file sink's log lists only committed files) and
publish their messages; each of the three queries has its own checkpoint and
resumes independently after a stop.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlens import config as C
from fleetlens.operators.ingest import (
    alert_messages, clean_messages, lake_rows, parse_raw_telemetry, stream_alerts)
from fleetlens.sources.lake import lake_sink, read_lake_stream
from fleetlens.sources.stores import ensure_folder
from fleetlens.sources.topics import topic_sink
from fleetlens.streaming.runner import await_all, checkpoint, runs_out, start


def start_telemetry_ingest(raw_envelopes: DataFrame, root: str, *,
                           clean_sink: dict | None = None, alert_sink: dict | None = None,
                           lake_path: str | None = None,
                           trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the three sink queries of the ingest job.

    ``raw_envelopes`` is a streaming DataFrame of raw-topic envelopes.  Sinks
    default to folders under ``root``; pass ``{"servers": ..., "topic": ...}``
    to publish to Kafka.  With a run-to-completion trigger the publishing
    queries start once the lake query has archived everything available.
    """
    spark = raw_envelopes.sparkSession
    lake = lake_path or posixpath.join(root, "lake")
    clean = clean_sink or {"path": posixpath.join(root, "clean_topic"), "topic": C.CLEAN_TOPIC}
    alerts = alert_sink or {"path": posixpath.join(root, "alert_topic"), "topic": C.ALERT_TOPIC}
    archive = start(lake_sink(lake_rows(parse_raw_telemetry(raw_envelopes)), lake,
                              checkpoint(root, "lake")), trigger)
    if runs_out(trigger):
        await_all([archive])
    ensure_folder(spark, lake)
    parsed = read_lake_stream(spark, lake)
    return [
        archive,
        start(topic_sink(clean_messages(parsed), checkpoint(root, "clean"), **clean), trigger),
        start(topic_sink(alert_messages(stream_alerts(parsed)), checkpoint(root, "alerts"), **alerts),
              trigger),
    ]
