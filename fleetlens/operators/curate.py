"""Trusted readings: every raw message is a reading, a later copy of one, or set aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ingest import decode_envelope, normalize_telemetry, parse_telemetry

QUARANTINE_COLUMNS = ["partition", "offset", "kafkaTimestamp", "kafkaKey", "json", "reason"]
POSITION = ["partition", "offset"]


def _has_text(c: Column) -> Column:
    """Something other than Unicode white space."""
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))


def unusable_reason() -> Column:
    """Why a parsed message can't be trusted, the first rule that it breaks; null if none.

    ``empty`` (no value or white space), ``malformed`` (no complete JSON object), ``no event id``, ``no rover id``,
    ``no event time`` (absent, unreadable or not after 1970) and ``no position`` (absent or off the globe).
    """
    rules = [("empty", _has_text(F.col("json"))),
             ("malformed", F.col("eventId").isNotNull() | F.json_object_keys("json").isNotNull()),
             ("no event id", _has_text(F.col("eventId"))),
             ("no rover id", _has_text(F.col("roverId"))),
             ("no event time", F.col("eventTime") > F.timestamp_micros(F.lit(0))),
             ("no position", F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))]
    return F.coalesce(*[F.when(~F.coalesce(holds, F.lit(False)), F.lit(reason)) for reason, holds in rules])


def judge_messages(envelopes: DataFrame) -> DataFrame:
    """Every raw message with its parsed columns and ``reason``, in one pass."""
    parsed = normalize_telemetry(parse_telemetry(decode_envelope(envelopes)))
    return parsed.withColumn("reason", unusable_reason())


def later_copies(usable: DataFrame, earlier: DataFrame) -> DataFrame:
    """Usable messages whose eventId arrived before, in ``usable`` itself or among the ids of ``earlier``.

    Needs only the eventId, broker time and position of the messages, so their long texts stay where they are.
    """
    first = usable.groupBy("eventId").agg(F.min(F.struct("kafkaTimestamp", *POSITION)).alias("first"))
    new = first.join(earlier, "eventId", "left_anti").select("first.partition", "first.offset")
    return usable.join(new, POSITION, "left_anti")


def without(messages: DataFrame, positions: DataFrame, few: int = 1_000_000) -> DataFrame:
    """The messages at other positions; up to ``few`` positions are sent to the messages, more are joined by a shuffle."""
    how = "broadcast" if positions.count() <= few else "shuffle_hash"
    return messages.join(positions.hint(how), POSITION, "left_anti")


def quarantined(judged: DataFrame) -> DataFrame:
    """The messages set aside, with their original text and the reason."""
    return judged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
