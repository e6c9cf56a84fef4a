"""Raw telemetry ingest: parse, audit, archive rows, clean and alert messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens import schemas
from fleetlens.functions import (
    alert_type, is_alerting, parse_instant, seconds_between, utc_date)

# Formats of instants on the wire: milliseconds on the clean and alert topics,
# microseconds in raw messages rebuilt from recorded readings.
MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def single_object(text: Column) -> Column:
    """Text that is one JSON object and nothing else (surrounding JSON whitespace allowed)."""
    trimmed = F.btrim(text, F.lit(" \t\n\r"))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(trimmed.startswith("{") & trimmed.endswith("}") & alone, F.lit(False))


# Standard JSON only: no NaN or infinity, no single quotes.
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Adds the parsed struct ``name`` so that it is computed once per row.

    A filter on a parsed field would otherwise be pushed below the projection
    and parse every message a second time; exploding a one-element array keeps
    the parse in a single operator.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def to_json_utc(fields: list[Column], timestamp_format: str = MILLIS_FORMAT) -> Column:
    """A JSON object of the fields; null fields are left out, instants written in UTC."""
    return F.to_json(F.struct(*fields), {"timestampFormat": timestamp_format, "timeZone": "UTC",
                                         "ignoreNullFields": "true"})


def decode_envelope(envelopes: DataFrame) -> DataFrame:
    """Key and value as text, with the broker time and the message position."""
    return envelopes.select(
        "partition", "offset", F.col("key").cast("string").alias("kafkaKey"),
        F.col("timestamp").alias("kafkaTimestamp"), F.col("value").cast("string").alias("json"))


def parse_telemetry(decoded: DataFrame, into: str = "payload", fields=schemas.RAW_PARSE) -> DataFrame:
    """Parse ``json`` permissively into the struct ``into`` (the 13 raw fields unless told otherwise).

    A missing, null or mistyped field becomes null while the others stand; text
    after a complete JSON object is ignored; any other value gives a struct of nulls or a null
    struct.  Field names are case-sensitive.
    """
    text = F.col("json")
    begins = F.ltrim(text, F.lit(" \t\n\r")).startswith("{")
    return parse_once(decoded, F.when(begins, F.from_json(text, fields, STRICT_JSON)), into)


def _identified(into: str = "payload") -> Column:
    return F.coalesce(F.col(into)["eventId"].isNotNull(), F.lit(False))


def drop_unidentified(parsed: DataFrame, into: str = "payload") -> DataFrame:
    """Keep messages whose payload has an eventId (empty text counts as one)."""
    return parsed.where(_identified(into))


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a UTC instant; zoneless text is UTC, bad text is null."""
    return parse_instant(text)


def normalize_telemetry(parsed: DataFrame, into: str = "payload") -> DataFrame:
    """Flatten the payload: lat/lon become latitude/longitude, timestampUtc eventTime."""
    p = F.col(into)
    return parsed.select(
        "partition", "offset", "kafkaKey", "kafkaTimestamp",
        p["eventId"].alias("eventId"), p["roverId"].alias("roverId"),
        parse_event_time(p["timestampUtc"]).alias("eventTime"),
        p["lat"].alias("latitude"), p["lon"].alias("longitude"),
        p["headingDegrees"].alias("headingDegrees"),
        p["speedMetersPerSecond"].alias("speedMetersPerSecond"),
        p["airQualityIndex"].alias("airQualityIndex"), p["airQualityRaw"].alias("airQualityRaw"),
        p["batteryPercent"].alias("batteryPercent"), p["isAlive"].alias("isAlive"),
        p["eventType"].alias("eventType"), p["sequence"].alias("sequence"), "json")


def normalize_utc(df: DataFrame, *columns: str) -> DataFrame:
    """Text instants to UTC timestamps: zoneless text is UTC, others are converted."""
    return df.select(*[parse_instant(F.col(c)).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def parse_raw_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parsed raw messages plus their envelope position (partition, offset).

    Only a message without an eventId (null, empty or broken value included) is
    dropped; text is kept exactly as sent.
    """
    return normalize_telemetry(drop_unidentified(parse_telemetry(decode_envelope(envelopes))))


def parse_raw_telemetry(envelopes: DataFrame) -> DataFrame:
    """The 16 parsed columns of each raw message that has an eventId."""
    return parse_raw_envelopes(envelopes).select(*schemas.PARSED_COLUMNS)


def rejected_raw_messages(envelopes: DataFrame) -> DataFrame:
    """Raw messages that ingest drops, for auditing silent losses."""
    return (parse_telemetry(decode_envelope(envelopes)).where(~_identified())
            .select("partition", "offset", F.col("kafkaTimestamp").alias("timestamp"),
                    "kafkaKey", "json"))


def with_event_date(parsed: DataFrame) -> DataFrame:
    """The lake's partition column: UTC date of eventTime, null when unknown."""
    return parsed.withColumn("eventDate", utc_date(F.col("eventTime")))


def lake_rows(parsed: DataFrame) -> DataFrame:
    return with_event_date(parsed.select(*schemas.PARSED_COLUMNS))


def encode_clean(parsed: DataFrame) -> DataFrame:
    """Clean-topic messages: key = payload roverId, value = the 13-field clean record
    (null fields left out, eventTime in UTC milliseconds)."""
    return parsed.select(F.col("roverId").alias("key"),
                         to_json_utc([F.col(c) for c in schemas.CLEAN_FIELDS]).alias("value"))


clean_messages = encode_clean


def filter_alerting(parsed: DataFrame, low_battery: float = C.LOW_BATTERY_PERCENT,
                    pollution_aqi: int = C.POLLUTION_AQI) -> DataFrame:
    """Readings with AQI >= 100 or battery <= 20; a null value fails its test."""
    return parsed.where(is_alerting(F.col("batteryPercent"), F.col("airQualityIndex"),
                                    low_battery, pollution_aqi))


def classify_alert(readings: DataFrame, pollution_aqi: int = C.POLLUTION_AQI) -> DataFrame:
    """alertType: HIGH_AIR_POLLUTION when AQI >= 100, else LOW_BATTERY (one per reading)."""
    return readings.withColumn("alertType", alert_type(F.col("airQualityIndex"), pollution_aqi))


def with_alert_id(alerts: DataFrame) -> DataFrame:
    """The deterministic alertId ``eventId:alertType``."""
    return alerts.withColumn("alertId", F.concat(F.col("eventId"), F.lit(":"), F.col("alertType")))


def stream_alerts(parsed: DataFrame, low_battery: float = C.LOW_BATTERY_PERCENT,
                  pollution_aqi: int = C.POLLUTION_AQI) -> DataFrame:
    """At most one alert per reading: pollution first, else low battery.

    A lasting condition alerts on every reading and repeats give repeats.
    """
    alerts = with_alert_id(classify_alert(filter_alerting(parsed, low_battery, pollution_aqi),
                                          pollution_aqi))
    return alerts.select(*schemas.ALERT_FIELDS)


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alert-topic messages: key = roverId, value = the 10-field alert."""
    return alerts.select(F.col("roverId").alias("key"),
                         to_json_utc([F.col(c) for c in schemas.ALERT_FIELDS]).alias("value"))


alert_messages = encode_alerts


def dedupe_by_event_id(parsed_envelopes: DataFrame) -> DataFrame:
    """First arrival (kafkaTimestamp, partition, offset) of each eventId.

    Aggregated with min_by, so every task combines its rows before the shuffle
    and an eventId repeated many times never gathers in one place.
    """
    cols = [c for c in parsed_envelopes.columns if c != "eventId"]
    first = F.min_by(F.struct(*cols), F.struct("kafkaTimestamp", "partition", "offset"))
    out = parsed_envelopes.groupBy("eventId").agg(first.alias("r")).select("eventId", "r.*")
    return out.select(*parsed_envelopes.columns)


def key_mismatch_audit(parsed: DataFrame) -> DataFrame:
    """Messages whose envelope key differs from the payload roverId, per pair."""
    return (parsed.where(~F.col("kafkaKey").eqNullSafe(F.col("roverId")))
            .groupBy("kafkaKey", "roverId").agg(F.count(F.lit(1)).alias("messages")))


def ingest_delay_per_rover(parsed: DataFrame) -> DataFrame:
    """Seconds from event time to broker time per rover (negative: clock ahead)."""
    delay = seconds_between(F.col("kafkaTimestamp"), F.col("eventTime"))
    return (parsed.where(F.col("eventTime").isNotNull()).withColumn("_d", delay)
            .groupBy("roverId").agg(F.count(F.lit(1)).alias("readings"),
                                    F.min("_d").alias("minDelaySeconds"),
                                    F.max("_d").alias("maxDelaySeconds"),
                                    F.avg("_d").alias("avgDelaySeconds")))


def redelivery_audit(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct messages and redelivered copies.

    A copy has the same key and value as an earlier message.  Payloads are
    reduced to SHA-256 digests before the shuffle, so only fixed-size keys move
    however large the values are.
    """
    digest = envelopes.select(
        "topic", "partition",
        F.sha2(F.coalesce(F.col("key"), F.lit(b"")), 256).alias("k"), F.col("key").isNull().alias("kn"),
        F.sha2(F.coalesce(F.col("value"), F.lit(b"")), 256).alias("v"), F.col("value").isNull().alias("vn"))
    per_message = digest.groupBy("topic", "partition", "k", "kn", "v", "vn").agg(
        F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("distinctMessages"),
        (F.sum("n") - F.count(F.lit(1))).alias("redelivered"))
