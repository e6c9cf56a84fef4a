"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
EPOCH_MICROS = 0
# 0001-01-01T00:00:00Z, the default instant of an absent time field.
YEAR_ONE_MICROS = -62_135_596_800 * MICROS_PER_SECOND

# Date and time to the minute at least, then seconds, fraction and zone if given.
_ISO_8601 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def instant(value) -> Column:
    """A timestamp literal from an ISO-8601 text (zone required) or a datetime."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
        return F.timestamp_micros(F.lit(micros))
    text = str(value)
    parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return instant(parsed)


def year_one() -> Column:
    return F.timestamp_micros(F.lit(YEAR_ONE_MICROS))


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a UTC instant.

    A ``Z`` or ``+hh:mm`` suffix is honoured, a text without a zone is read as
    UTC, seconds may be missing, fractions beyond microseconds are truncated and any
    other text gives null.
    """
    minute, rest = F.substring(text, 1, 16), F.substring(text, 17, 100)
    full = F.when(rest.startswith(":"), text).otherwise(F.concat(minute, F.lit(":00"), rest))
    zoned = F.when(text.rlike(_ZONE_SUFFIX), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(text.rlike(_ISO_8601), F.try_to_timestamp(zoned))


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(later: Column, earlier: Column) -> Column:
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_SECOND))


def truncate_to_millis(ts: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(ts))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_clock(ts: Column) -> Column:
    """HH:mm:ss of an instant in UTC."""
    secs = F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND)), F.lit(86_400))
    return F.concat_ws(":", _two_digits(F.floor(secs / 3600)),
                       _two_digits(F.floor(F.pmod(secs, 3600) / 60)), _two_digits(F.pmod(secs, 60)))


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")
