"""Event-time streaming with watermarks: deduplication and stale-rover events.

Both bound their state with a watermark on arrival times, so late uploads and rovers
whose clocks are wrong lose nothing; only messages that arrive out of order by more
than the watermark delay are dropped.  The batch operators (``dedupe_by_event_id``,
``stale_episodes``) have no such bound and give the exact answer for replays.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import config as C
from fleetlens.functions.timecols import MICROS_PER_SECOND
from fleetlens.operators.decode import decode_clean_records
from fleetlens.operators.ingest import parse_raw_envelopes
from fleetlens.streaming.runner import checkpoint, start


def start_dedupe_stream(raw_envelopes: DataFrame, root: str, watermark: str = "1 hour",
                        trigger: dict | None = None) -> StreamingQuery:
    """Parsed raw messages, each eventId kept once while within the watermark.

    The watermark follows the broker's clock, which every message has: late uploads,
    undated readings and rovers whose clocks run ahead lose nothing.  ``watermark`` is how
    much later a copy may arrive, and how far topic partitions may lag.  The state holds every eventId seen within the watermark, so
    at high event rates run it in a session built with ``large_state=True``
    (RocksDB state store).
    """
    parsed = parse_raw_envelopes(raw_envelopes)
    deduped = parsed.withWatermark("kafkaTimestamp", watermark).dropDuplicatesWithinWatermark(["eventId"])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("path", posixpath.join(root, "deduped"))
              .option("checkpointLocation", checkpoint(root, "dedupe")))
    return start(writer, trigger)


def read_deduped(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(posixpath.join(root, "deduped"))


STALE_EVENT = T.StructType([T.StructField("roverId", T.StringType()),
                            T.StructField("staleFromUs", T.LongType()),
                            T.StructField("resumedUs", T.LongType()),
                            T.StructField("event", T.StringType())])
_LAST = T.StructType([T.StructField("lastUs", T.LongType()),
                      T.StructField("openUs", T.LongType())])


def _stale_fold(limit_us: int):
    import pandas as pd

    columns = list(STALE_EVENT.names)

    def fold(key, chunks, state):
        rover = key[0]
        last, open_from = (state.get if state.exists else (None, None))
        out = []
        if state.hasTimedOut:
            open_from = last + limit_us
            out.append((rover, open_from, None, "stale"))
            state.update((last, open_from))
            yield pd.DataFrame(out, columns=columns)
            return
        batch = pd.concat(list(chunks), ignore_index=True)
        batch = batch.sort_values(["ingestUs", "partition", "offset"], kind="mergesort")
        for t in batch["eventUs"].tolist():
            if last is not None and t <= last:
                continue
            if last is not None and t - last > limit_us:
                out.append((rover, last + limit_us, int(t), "resumed"))
            last, open_from = int(t), None
        state.update((last, open_from))
        # A clock that runs ahead doesn't put the alarm off; a late upload raises it at once.
        due = (min(last, int(batch["ingestUs"].iloc[-1])) + limit_us) // 1000 + 1
        state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        if out:
            yield pd.DataFrame(out, columns=columns)

    return fold


def start_stale_events(clean_envelopes: DataFrame, root: str,
                       stale_after_seconds: float = C.STALE_AFTER_SECONDS,
                       watermark: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Emit ``stale`` when a rover stays silent past the limit (the watermark passes
    its last reading + limit) and ``resumed`` when a reading ends a gap.

    ``watermark`` is how far topic partitions may lag behind each other.
    """
    readings = (decode_clean_records(clean_envelopes)
                .where(F.col("roverId").isNotNull()
                       & (F.col("eventTime") > F.timestamp_micros(F.lit(0))))
                .withWatermark("ingestTime", watermark)
                .withColumn("eventUs", F.unix_micros("eventTime"))
                .withColumn("ingestUs", F.unix_micros("ingestTime")))
    events = readings.groupBy("roverId").applyInPandasWithState(
        _stale_fold(int(stale_after_seconds * MICROS_PER_SECOND)), STALE_EVENT, _LAST,
        "append", "EventTimeTimeout")
    out = events.select("roverId", F.timestamp_micros("staleFromUs").alias("staleFrom"),
                        F.timestamp_micros("resumedUs").alias("resumedAt"), "event")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", posixpath.join(root, "stale_events"))
              .option("checkpointLocation", checkpoint(root, "stale_events")))
    return start(writer, trigger)


def read_stale_events(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([T.StructField("roverId", T.StringType()),
                           T.StructField("staleFrom", T.TimestampType()),
                           T.StructField("resumedAt", T.TimestampType()),
                           T.StructField("event", T.StringType())])
    return spark.read.schema(schema).parquet(posixpath.join(root, "stale_events"))
