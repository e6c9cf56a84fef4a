"""Strict decoding of clean and alert messages into typed records.

A message is skipped whole when its value is missing, blank, the literal
``null``, truncated, not a single JSON object, or when a present field has the
wrong type (quoted number, fraction or out-of-range value for an integer, an
eventTime that is not an instant).  Absent or null fields take type defaults:
numbers 0, booleans false, eventTime 0001-01-01T00:00:00Z; text stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions import parse_instant, year_one
from fleetlens.operators.ingest import STRICT_JSON, parse_once, single_object

_CORRUPT = "_corrupt_record"


def decode_records(envelopes: DataFrame, wire: T.StructType) -> DataFrame:
    """Decode message values strictly into the ``wire`` record, skipping bad messages whole.

    Returns partition, offset, ingestTime (broker time) and the wire fields as
    sent (absent fields null; eventTime still text).
    """
    text = F.col("_text")
    with_corrupt = T.StructType(wire.fields + [T.StructField(_CORRUPT, T.StringType())])
    # The corrupt-record column is named explicitly so that the optimizer cannot
    # narrow the parse to the fields in use and let mistyped messages through.
    record = F.from_json(text, with_corrupt, {**STRICT_JSON, "mode": "PERMISSIVE",
                                              "columnNameOfCorruptRecord": _CORRUPT})
    df = envelopes.select("partition", "offset", F.col("timestamp").alias("ingestTime"),
                          F.col("value").cast("string").alias("_text"))
    df = parse_once(df, F.when(single_object(text), record), "r")
    r = F.col("r")
    ok = r.isNotNull() & r[_CORRUPT].isNull()
    if "eventTime" in wire.names:
        ok = ok & (r["eventTime"].isNull() | parse_instant(r["eventTime"]).isNotNull())
    return (df.where(F.coalesce(ok, F.lit(False)))
            .select("partition", "offset", "ingestTime", *[r[f.name].alias(f.name) for f in wire.fields]))


def fill_defaults(records: DataFrame, wire: T.StructType) -> DataFrame:
    """Absent values take type defaults: numbers 0, booleans false, eventTime
    0001-01-01T00:00:00Z (parsed from text); text stays null."""
    out = []
    for c in records.columns:
        field = wire[c] if c in wire.names else None
        col = F.col(c)
        if field is None:
            out.append(col)
        elif c == "eventTime":
            out.append(F.coalesce(parse_instant(col), year_one()).alias(c))
        elif isinstance(field.dataType, (T.DoubleType, T.IntegerType)):
            out.append(F.coalesce(col, F.lit(0).cast(field.dataType)).alias(c))
        elif isinstance(field.dataType, T.BooleanType):
            out.append(F.coalesce(col, F.lit(False)).alias(c))
        else:
            out.append(col)
    return records.select(*out)


def decode_clean_records(envelopes: DataFrame) -> DataFrame:
    """Decoded clean readings with partition, offset and ingestTime (= broker time)."""
    return fill_defaults(decode_records(envelopes, schemas.CLEAN_WIRE),
                         schemas.CLEAN_WIRE).select(*schemas.DECODED_CLEAN_COLUMNS)


def decode_alert_records(envelopes: DataFrame) -> DataFrame:
    """Decoded alerts with partition, offset and ingestTime (= broker time)."""
    return fill_defaults(decode_records(envelopes, schemas.ALERT_WIRE),
                         schemas.ALERT_WIRE).select(*schemas.DECODED_ALERT_COLUMNS)


def rejected_records(envelopes: DataFrame, wire: T.StructType) -> DataFrame:
    """Messages the strict decoder skips, with the reason, for auditing.

    Reasons: ``empty`` (null or blank value), ``malformed`` (not a single JSON
    object), ``mistyped`` (a present field of the wrong type) and ``bad time``
    (an eventTime that is not an instant).  Together with the decoded records
    this accounts for every message once.
    """
    text = F.col("_text")
    with_corrupt = T.StructType(wire.fields + [T.StructField(_CORRUPT, T.StringType())])
    record = F.from_json(text, with_corrupt, {**STRICT_JSON, "mode": "PERMISSIVE",
                                              "columnNameOfCorruptRecord": _CORRUPT})
    df = envelopes.select("partition", "offset", "timestamp",
                          F.col("value").cast("string").alias("_text"))
    df = parse_once(df, F.when(single_object(text), record), "r")
    r = F.col("r")
    blank = text.isNull() | (F.btrim(text, F.lit(" \t\n\r")) == "")
    # Only messages the parser flagged are parsed a second time to tell a broken
    # document from a mistyped field.
    malformed = r.isNull() | (r[_CORRUPT].isNotNull() & F.json_object_keys(text).isNull())
    mistyped = r[_CORRUPT].isNotNull()
    bad_time = F.lit(False)
    if "eventTime" in wire.names:
        bad_time = r["eventTime"].isNotNull() & parse_instant(r["eventTime"]).isNull()
    reason = (F.when(blank, "empty").when(malformed, "malformed").when(mistyped, "mistyped")
              .when(bad_time, "bad time"))
    return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", F.col("_text").alias("json"), "reason"))


def rejected_clean_messages(envelopes: DataFrame) -> DataFrame:
    return rejected_records(envelopes, schemas.CLEAN_WIRE)


def rejected_alert_messages(envelopes: DataFrame) -> DataFrame:
    return rejected_records(envelopes, schemas.ALERT_WIRE)
