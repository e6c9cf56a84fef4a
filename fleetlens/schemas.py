"""Record schemas of the fleet's topics, archive and state store."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B, TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                     T.BooleanType(), T.TimestampType())


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Envelope of a message as a topic consumer sees it (Kafka's columns).
ENVELOPE = _struct([("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
                    ("partition", I), ("offset", L), ("timestamp", TS)])

# The 13 raw payload fields ingest parses; stationId and traceId stay in the text.
RAW_PARSE = _struct([
    ("eventId", S), ("roverId", S), ("timestampUtc", S), ("lat", D), ("lon", D),
    ("headingDegrees", D), ("speedMetersPerSecond", D), ("batteryPercent", D),
    ("airQualityIndex", I), ("airQualityRaw", D), ("isAlive", B), ("eventType", S),
    ("sequence", I)])

# All 15 fields of a raw telemetry message, typed (recorded readings).
RAW_RECORD = _struct([
    ("eventId", S), ("roverId", S), ("stationId", S), ("timestampUtc", TS), ("lat", D),
    ("lon", D), ("headingDegrees", D), ("speedMetersPerSecond", D), ("batteryPercent", D),
    ("airQualityIndex", I), ("airQualityRaw", D), ("isAlive", B), ("eventType", S),
    ("sequence", I), ("traceId", S)])

CLEAN_FIELDS = ["eventId", "roverId", "eventTime", "latitude", "longitude", "headingDegrees",
                "speedMetersPerSecond", "airQualityIndex", "airQualityRaw", "batteryPercent",
                "isAlive", "eventType", "sequence"]

# Clean record; eventTime is carried as text on the wire and checked separately.
CLEAN_WIRE = _struct([
    ("eventId", S), ("roverId", S), ("eventTime", S), ("latitude", D), ("longitude", D),
    ("headingDegrees", D), ("speedMetersPerSecond", D), ("airQualityIndex", I),
    ("airQualityRaw", D), ("batteryPercent", D), ("isAlive", B), ("eventType", S),
    ("sequence", I)])

ALERT_FIELDS = ["alertId", "alertType", "eventId", "roverId", "eventTime", "latitude",
                "longitude", "airQualityIndex", "airQualityRaw", "batteryPercent"]

ALERT_WIRE = _struct([
    ("alertId", S), ("alertType", S), ("eventId", S), ("roverId", S), ("eventTime", S),
    ("latitude", D), ("longitude", D), ("airQualityIndex", I), ("airQualityRaw", D),
    ("batteryPercent", D)])

# Parsed raw message as archived (the lake row without its partition column).
PARSED_COLUMNS = ["kafkaKey", "kafkaTimestamp", "eventId", "roverId", "eventTime", "latitude",
                  "longitude", "headingDegrees", "speedMetersPerSecond", "airQualityIndex",
                  "airQualityRaw", "batteryPercent", "isAlive", "eventType", "sequence", "json"]

LAKE = _struct([
    ("kafkaKey", S), ("kafkaTimestamp", TS), ("eventId", S), ("roverId", S), ("eventTime", TS),
    ("latitude", D), ("longitude", D), ("headingDegrees", D), ("speedMetersPerSecond", D),
    ("airQualityIndex", I), ("airQualityRaw", D), ("batteryPercent", D), ("isAlive", B),
    ("eventType", S), ("sequence", I), ("json", S), ("eventDate", T.DateType())])

STATE_COLUMNS = ["roverId", "lat", "lon", "headingDegrees", "speedMetersPerSecond",
                 "batteryPercent", "airQualityIndex", "lastSeenUtc", "status", "activeAlerts",
                 "processedSequence", "lastEventId"]

FLEET_STATE = _struct([
    ("roverId", S), ("lat", D), ("lon", D), ("headingDegrees", D), ("speedMetersPerSecond", D),
    ("batteryPercent", D), ("airQualityIndex", I), ("lastSeenUtc", TS), ("status", S),
    ("activeAlerts", T.ArrayType(S)), ("processedSequence", I), ("lastEventId", S)])

# A stored state version: the state plus the batch that wrote it and its write time.
STORED_STATE = _struct([("batch_id", L), ("ingestTime", TS)] +
                       [(f.name, f.dataType) for f in FLEET_STATE.fields])
STORED_STATE_COLUMNS = [f.name for f in STORED_STATE.fields]

DECODED_CLEAN_COLUMNS = ["partition", "offset", "ingestTime", "eventId", "roverId", "eventTime",
                         "latitude", "longitude", "headingDegrees", "speedMetersPerSecond",
                         "airQualityIndex", "airQualityRaw", "batteryPercent", "isAlive",
                         "eventType", "sequence"]

DECODED_ALERT_COLUMNS = ["partition", "offset", "ingestTime"] + ALERT_FIELDS


def _decoded(wire: T.StructType, names: list[str]) -> T.StructType:
    types = {f.name: f.dataType for f in wire.fields}
    types.update({"partition": I, "offset": L, "ingestTime": TS, "eventTime": TS})
    return _struct([(n, types[n]) for n in names])


# Decoded records as the alert and state services store them.
DECODED_ALERT = _decoded(ALERT_WIRE, DECODED_ALERT_COLUMNS)
DECODED_CLEAN = _decoded(CLEAN_WIRE, DECODED_CLEAN_COLUMNS)
ALERT_FEED = T.StructType([T.StructField("feedRank", I)] + DECODED_ALERT.fields)

# A parsed raw message with its envelope position (what de-duplication keeps).
PARSED_ENVELOPE = T.StructType([T.StructField("partition", I), T.StructField("offset", L)]
                               + [f for f in LAKE.fields if f.name != "eventDate"])
