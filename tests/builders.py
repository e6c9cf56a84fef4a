"""Small made-up inputs for tests: envelopes, readings and stored states."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from fleetlens import schemas

T0 = datetime(2026, 3, 1, 21, 0, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def envelopes(spark, values, topic="rover.telemetry.clean", start=0, step=1.0, partition=0):
    """One envelope per value (dict -> JSON text, str -> as is, None -> null), in arrival order."""
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v) if isinstance(v, dict) else v
        key = v.get("roverId") if isinstance(v, dict) else None
        rows.append((None if key is None else key.encode(), None if text is None else text.encode(),
                     topic, partition, start + i, at(step * i)))
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def iso(seconds: float, digits: int = 3) -> str:
    t = at(seconds)
    frac = f"{t.microsecond:06d}"[:digits]
    return t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{frac}" if digits else "") + "Z"


def clean(rover="rover-1", t=0.0, **fields):
    """A made-up clean reading at T0 + t seconds."""
    rec = {"eventId": f"e-{rover}-{t}", "roverId": rover, "eventTime": iso(t),
           "latitude": 52.23, "longitude": 21.01, "headingDegrees": 90.0,
           "speedMetersPerSecond": 1.0, "airQualityIndex": 80, "airQualityRaw": 0.2,
           "batteryPercent": 50.0, "isAlive": True, "eventType": "telemetry", "sequence": 1}
    rec.update(fields)
    return {k: v for k, v in rec.items() if v is not _ABSENT}


_ABSENT = object()
ABSENT = _ABSENT


def stored(spark, rows):
    """Stored state versions from dicts with batch_id, roverId and any state fields."""
    base = {"ingestTime": None, "lat": 52.23, "lon": 21.01, "headingDegrees": 0.0,
            "speedMetersPerSecond": 0.0, "batteryPercent": 50.0, "airQualityIndex": 80,
            "lastSeenUtc": None, "status": "Healthy", "activeAlerts": [],
            "processedSequence": 1, "lastEventId": "e"}
    out = []
    for r in rows:
        d = dict(base)
        d.update(r)
        if d["ingestTime"] is None:
            d["ingestTime"] = at(5 * d["batch_id"])
        out.append(tuple(d[c] for c in schemas.STORED_STATE_COLUMNS))
    return spark.createDataFrame(out, schemas.STORED_STATE)
