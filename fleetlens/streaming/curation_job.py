"""The curation job: the raw topic as a table of trusted readings, with everything else accounted for."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.operators.curate import POSITION, judge_messages, later_copies, quarantined, without
from fleetlens.sources.stores import read_version, read_versions, write_version
from fleetlens.streaming.runner import checkpoint, start

_TYPES = {f.name: f for f in schemas.PARSED_ENVELOPE.fields}
_QUARANTINE = T.StructType([_TYPES[c] for c in ("partition", "offset", "kafkaTimestamp", "kafkaKey", "json")]
                           + [T.StructField("reason", T.StringType())])
_COPIES = T.StructType([_TYPES[c] for c in ("partition", "offset", "eventId")])


@dataclass(frozen=True)
class CuratedTelemetry:
    """Tables of the curation job under one root; each message is in exactly one of them."""

    root: str

    def _path(self, table: str) -> str:
        return posixpath.join(self.root, table)

    def readings(self, spark: SparkSession) -> DataFrame:
        """Valid readings, once per eventId."""
        return read_versions(spark, self._path("readings"), schemas.PARSED_ENVELOPE).drop("batch_id")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Unusable messages with their text and the reason."""
        return read_versions(spark, self._path("quarantine"), _QUARANTINE).drop("batch_id")

    def copies(self, spark: SparkSession) -> DataFrame:
        """Positions of later valid messages with the eventId of a reading."""
        return read_versions(spark, self._path("copies"), _COPIES).drop("batch_id")

    def add(self, envelopes: DataFrame, batch_id: int) -> None:
        """Sort one micro-batch into the tables.

        A retried batch is judged against earlier batches only, so each table it had already
        written stays right.  Messages are parsed again for each table: their texts would fill memory and
        disk if they were kept, and only the positions of copies decide which messages are readings.
        """
        spark = envelopes.sparkSession
        judged = judge_messages(envelopes)
        usable = judged.where(F.col("reason").isNull())
        places = usable.select("kafkaTimestamp", *_COPIES.names).persist()
        try:
            earlier = read_versions(spark, self._path("readings"), schemas.PARSED_ENVELOPE).where(
                F.col("batch_id") < batch_id).select("eventId")
            write_version(later_copies(places, earlier).select(*_COPIES.names), self._path("copies"), batch_id)
        finally:
            places.unpersist()
        copies = read_version(spark, self._path("copies"), batch_id, _COPIES).select(*POSITION)
        write_version(without(usable, copies).select(*schemas.PARSED_ENVELOPE.names), self._path("readings"), batch_id)
        write_version(quarantined(judged), self._path("quarantine"), batch_id)


def start_curation(raw_envelopes: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the curated tables up to date from the raw topic, resuming after stops."""
    tables = CuratedTelemetry(root)
    writer = raw_envelopes.writeStream.foreachBatch(tables.add).option(
        "checkpointLocation", checkpoint(root, "curation"))
    return start(writer, trigger)
