"""Read archived messages again, to recover what their first parse dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions import parse_instant, utc_date
from fleetlens.operators.ingest import parse_telemetry

# The archive's columns that come from the message, with the message's name for each.
_FIELDS = {c: {"latitude": "lat", "longitude": "lon", "eventTime": "timestampUtc"}.get(c, c)
           for c in schemas.CLEAN_FIELDS}
_FIELD_ORDER = [c for c in schemas.LAKE.names if c in _FIELDS]
# Fields that the archive keeps only inside the message text.
ADDED_FIELDS = ["stationId", "traceId"]

REPROCESSED = T.StructType(schemas.LAKE.fields + [T.StructField(c, T.StringType()) for c in ADDED_FIELDS]
                           + [T.StructField("recovered", T.ArrayType(T.StringType()))])

_AS_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in [*_FIELDS.values(), *ADDED_FIELDS]])
_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\z"


def _lenient(text: Column, kind: T.DataType) -> Column:
    """A field's text as ``kind``, whether the message quoted it or not."""
    bare = F.btrim(text, F.lit(" \t\n\r"))
    number = F.when(bare.rlike(_NUMBER), bare.try_cast("double"))
    if isinstance(kind, T.DoubleType):
        return number
    if isinstance(kind, T.IntegerType):
        return F.when(number == F.floor(number), number.try_cast("int"))
    if isinstance(kind, T.BooleanType):
        return F.when(bare == "true", True).when(bare == "false", False)
    if isinstance(kind, T.TimestampType):
        return parse_instant(text)
    return text


def reprocess_archive(lake: DataFrame) -> DataFrame:
    """Every archived row with its columns read again from ``json``, which stays as it is.

    Quoted numbers and booleans count as if unquoted and 103.0 as the integer 103.  A field without a usable
    value in the message keeps the archived value.  ``recovered`` names the columns, eventDate included, that
    were null and no longer are.  Reading the result again changes nothing.
    """
    archived = lake.select(*schemas.LAKE.names)
    read = parse_telemetry(archived, "message", _AS_TEXT)
    kinds = {f.name: f.dataType for f in schemas.LAKE.fields}
    new = {c: F.coalesce(_lenient(F.col("message")[_FIELDS[c]], kinds[c]), F.col(c)) for c in _FIELD_ORDER}
    rows = read.select("kafkaKey", "kafkaTimestamp", "json", F.struct(*schemas.LAKE.names).alias("old"),
                       *[value.alias(c) for c, value in new.items()],
                       *[F.col("message")[c].alias(c) for c in ADDED_FIELDS])
    rows = rows.withColumn("eventDate", utc_date(F.col("eventTime")))
    found = [F.when(F.col("old")[c].isNull() & F.col(c).isNotNull(), F.lit(c)) for c in [*_FIELD_ORDER, "eventDate"]]
    return rows.withColumn("recovered", F.array_compact(F.array(*found))).select(*REPROCESSED.names)
