"""Plain-SQL statements of the batch jobs, for DuckDB over views named after the tables.

They restate each job's rules independently of the DataFrame code (JSON typing
by ``json_type``, ordering by window functions) and serve as checks of it.
Instants are compared in UTC; run them in a UTC DuckDB session.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2026-03-02 03:00:00+00'"
EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"
YEAR_ONE = "TIMESTAMPTZ '0001-01-01 00:00:00+00'"


def _text(f):
    return (f"CASE WHEN json_type(j, '$.{f}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract_string(j, '$.{f}') END")


def _double(f):
    return (f"CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(j, '$.{f}') AS DOUBLE) END")


def _int(f):
    return (f"CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') AND "
            f"TRY_CAST(json_extract_string(j, '$.{f}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(json_extract_string(j, '$.{f}') AS INTEGER) END")


def _bool(f):
    return (f"CASE WHEN json_type(j, '$.{f}') = 'BOOLEAN' "
            f"THEN json_extract_string(j, '$.{f}') = 'true' END")


_ACCEPT = {"text": "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')",
           "double": "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')",
           "bool": "('BOOLEAN', 'NULL')"}

_RAW_FIELDS = [("eventId", "text"), ("roverId", "text"), ("timestampUtc", "text"),
               ("lat", "double"), ("lon", "double"), ("headingDegrees", "double"),
               ("speedMetersPerSecond", "double"), ("batteryPercent", "double"),
               ("airQualityIndex", "int"), ("airQualityRaw", "double"), ("isAlive", "bool"),
               ("eventType", "text"), ("sequence", "int")]

_CLEAN_FIELDS = [("eventId", "text"), ("roverId", "text"), ("eventTime", "text"),
                 ("latitude", "double"), ("longitude", "double"), ("headingDegrees", "double"),
                 ("speedMetersPerSecond", "double"), ("airQualityIndex", "int"),
                 ("airQualityRaw", "double"), ("batteryPercent", "double"), ("isAlive", "bool"),
                 ("eventType", "text"), ("sequence", "int")]

_ALERT_FIELDS = [("alertId", "text"), ("alertType", "text"), ("eventId", "text"),
                 ("roverId", "text"), ("eventTime", "text"), ("latitude", "double"),
                 ("longitude", "double"), ("airQualityIndex", "int"), ("airQualityRaw", "double"),
                 ("batteryPercent", "double")]

_FN = {"text": _text, "double": _double, "int": _int, "bool": _bool}


def _typed(f, kind):
    return f"{_FN[kind](f)} AS {f}"


def _envelope(table):
    return (f"SELECT \"partition\", \"offset\", \"timestamp\", decode(key) AS k, decode(value) AS v, "
            f"CASE WHEN regexp_matches(decode(value), '^\\s*\\{{') "
            f"AND regexp_matches(decode(value), '\\}}\\s*$') AND json_valid(decode(value)) "
            f"AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j FROM {table}")


def _zoned(expr):
    return (f"TRY_CAST(CASE WHEN regexp_matches({expr}, '([Zz]|[+-][0-9]{{2}}:?[0-9]{{2}})$') "
            f"THEN {expr} ELSE {expr} || 'Z' END AS TIMESTAMPTZ)")


PARSED_RAW = f"""
SELECT "partition", "offset", k AS kafkaKey, "timestamp" AS kafkaTimestamp,
       eventId, roverId, {_zoned('timestampUtc')} AS eventTime, lat AS latitude, lon AS longitude,
       headingDegrees, speedMetersPerSecond, airQualityIndex, airQualityRaw, batteryPercent,
       isAlive, eventType, "sequence", v AS json
FROM (SELECT *, {', '.join(_typed(f, k) for f, k in _RAW_FIELDS)}
      FROM ({_envelope('raw_messages')}) e) x
WHERE eventId IS NOT NULL
"""

PARSED_COLS = ("kafkaKey, kafkaTimestamp, eventId, roverId, eventTime, latitude, longitude, "
               "headingDegrees, speedMetersPerSecond, airQualityIndex, airQualityRaw, "
               "batteryPercent, isAlive, eventType, \"sequence\", json")


def _strict(table, fields, defaults):
    typed = ", ".join(_typed(f, k) for f, k in fields)
    ok = []
    for f, k in fields:
        if k == "int":
            ok.append(f"(json_type(j, '$.{f}') IS NULL OR json_type(j, '$.{f}') = 'NULL' "
                      f"OR {_int(f)} IS NOT NULL)")
        else:
            ok.append(f"coalesce(json_type(j, '$.{f}') IN {_ACCEPT[k]}, true)")
    ok.append(f"(eventTime IS NULL OR {_zoned('eventTime')} IS NOT NULL)")
    cols = []
    for f, k in fields:
        if f == "eventTime":
            cols.append(f"coalesce({_zoned('eventTime')}, {YEAR_ONE}) AS eventTime")
        elif k in ("double",):
            cols.append(f"coalesce({f}, 0.0) AS {f}")
        elif k == "int":
            cols.append(f"coalesce({f}, 0) AS {f}")
        elif k == "bool":
            cols.append(f"coalesce({f}, false) AS {f}")
        else:
            cols.append(f)
    return f"""
SELECT "partition", "offset", "timestamp" AS ingestTime, {', '.join(cols)}
FROM (SELECT *, {typed} FROM ({_envelope(table)}) e WHERE j IS NOT NULL) x
WHERE {' AND '.join(ok)}
"""


def _rejected(table, fields):
    mistyped = []
    for f, k in fields:
        if k == "int":
            mistyped.append(f"NOT (json_type(j, '$.{f}') IS NULL OR json_type(j, '$.{f}') = 'NULL' "
                            f"OR {_int(f)} IS NOT NULL)")
        else:
            mistyped.append(f"NOT coalesce(json_type(j, '$.{f}') IN {_ACCEPT[k]}, true)")
    ws = "' ' || chr(9) || chr(10) || chr(13)"
    bad_time = (f"(json_extract_string(j, '$.eventTime') IS NOT NULL AND json_type(j, '$.eventTime') <> 'NULL' "
                f"AND {_zoned(_text('eventTime'))} IS NULL)")
    return f"""
SELECT * FROM (
  SELECT "partition", "offset", "timestamp", v AS json,
         CASE WHEN v IS NULL OR trim(v, {ws}) = '' THEN 'empty'
              WHEN j IS NULL THEN 'malformed'
              WHEN {' OR '.join(mistyped)} THEN 'mistyped'
              WHEN {bad_time} THEN 'bad time' END AS reason
  FROM ({_envelope(table)}) e) x
WHERE reason IS NOT NULL
"""


DECODED_CLEAN = _strict("clean_messages", _CLEAN_FIELDS, None)
DECODED_ALERTS = _strict("alert_messages", _ALERT_FIELDS, None)

CLEAN_COLS = ("\"partition\", \"offset\", ingestTime, eventId, roverId, eventTime, latitude, "
              "longitude, headingDegrees, speedMetersPerSecond, airQualityIndex, airQualityRaw, "
              "batteryPercent, isAlive, eventType, \"sequence\"")
ALERT_COLS = ("\"partition\", \"offset\", ingestTime, alertId, alertType, eventId, roverId, "
              "eventTime, latitude, longitude, airQualityIndex, airQualityRaw, batteryPercent")

DEAD = "(NOT isAlive OR batteryPercent <= 0 OR coalesce(lower(eventType) = 'rover_died', false))"
STATUS = (f"CASE WHEN {DEAD} THEN 'Dead' WHEN batteryPercent <= 20 OR airQualityIndex >= 100 "
          f"THEN 'Warning' ELSE 'Healthy' END")
ALERTS = (f"list_filter([CASE WHEN {DEAD} THEN 'DEAD_ROVER' END, "
          f"CASE WHEN batteryPercent <= 20 THEN 'LOW_BATTERY' END, "
          f"CASE WHEN airQualityIndex >= 100 THEN 'HIGH_AIR_POLLUTION' END], lambda x: x IS NOT NULL)")

STATE_COLS = ("roverId, lat, lon, headingDegrees, speedMetersPerSecond, batteryPercent, "
              "airQualityIndex, lastSeenUtc, status, activeAlerts, processedSequence, lastEventId")


def _to_state(src):
    return (f"SELECT roverId, latitude AS lat, longitude AS lon, headingDegrees, "
            f"speedMetersPerSecond, batteryPercent, airQualityIndex, eventTime AS lastSeenUtc, "
            f"{STATUS} AS status, {ALERTS} AS activeAlerts, \"sequence\" AS processedSequence, "
            f"eventId AS lastEventId FROM ({src}) s")


def _latest(src, arrival):
    arr_asc = ", ".join(arrival)
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY roverId ORDER BY
      (eventTime > {EPOCH}) DESC,
      CASE WHEN eventTime > {EPOCH} THEN eventTime END DESC,
      {', '.join(f'CASE WHEN eventTime > {EPOCH} THEN {a} END ASC' for a in arrival)},
      {', '.join(f'{a} DESC' for a in arrival)}) AS rn
  FROM ({src}) d WHERE roverId IS NOT NULL) r WHERE rn = 1
"""


LATEST_ROVER_STATE = _to_state(_latest(DECODED_CLEAN, ["ingestTime", "\"partition\"", "\"offset\""]))

FLAGS = f"""
SELECT "partition", "offset", roverId, eventId, eventTime,
       coalesce(m IS NOT NULL AND eventTime <= m, false) AS outOfOrder
FROM (SELECT *, max(CASE WHEN eventTime > {EPOCH} THEN eventTime END) OVER (
        PARTITION BY roverId ORDER BY ingestTime, "partition", "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM ({DECODED_CLEAN}) d WHERE roverId IS NOT NULL) x
"""

STORED_CURRENT = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY roverId ORDER BY batch_id DESC) AS rn
                            FROM fleet_states) s WHERE rn = 1
"""


def _stored_at(n):
    return f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY roverId ORDER BY batch_id DESC) AS rn
                            FROM fleet_states WHERE batch_id <= {n}) s WHERE rn = 1
"""


VALID = (f"roverId IS NOT NULL AND regexp_matches(roverId, '[^\\s\\x{{00A0}}\\x{{2000}}-\\x{{200A}}"
         f"\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1680}}\\x{{0085}}]') "
         f"AND lastEventId IS NOT NULL AND regexp_matches(lastEventId, '[^\\s\\x{{00A0}}"
         f"\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1680}}"
         f"\\x{{0085}}]') AND lastSeenUtc > {EPOCH} AND lat BETWEEN -90 AND 90 "
         f"AND lon BETWEEN -180 AND 180")


def _fresh(src, as_of, limit=30):
    stale = (f"(epoch_us({as_of}) - epoch_us(lastSeenUtc) > {limit * 1000000} "
             f"AND coalesce(status <> 'Dead', true))")
    alerts = "coalesce(activeAlerts, []::VARCHAR[])"
    return (f"SELECT roverId, lat, lon, headingDegrees, speedMetersPerSecond, batteryPercent, "
            f"airQualityIndex, lastSeenUtc, CASE WHEN {stale} THEN 'Stale' ELSE status END AS status, "
            f"CASE WHEN {stale} AND NOT list_contains({alerts}, 'STALE_ROVER') "
            f"THEN list_append({alerts}, 'STALE_ROVER') ELSE {alerts} END AS activeAlerts, "
            f"processedSequence, lastEventId FROM ({src}) f")


def _view(src, as_of, ttl=True):
    ttl_cond = f"epoch_us({as_of}) - epoch_us(ingestTime) <= 300000000 AND " if ttl else ""
    return _fresh(f"SELECT * FROM ({src}) c WHERE {ttl_cond}{VALID}", as_of)


FLEET_VIEW = f"""
SELECT *, CAST(row_number() OVER (ORDER BY encode(roverId)) AS INTEGER) AS rank
FROM ({_view(STORED_CURRENT, AS_OF)}) v
"""


def _summary(src):
    cls = "CASE WHEN status IS NULL OR status = '' THEN 'stale' ELSE lower(status) END"
    return (f"SELECT count(*) AS total, "
            + ", ".join(f"count(*) FILTER (WHERE {cls} = '{k}') AS {k}"
                        for k in ("healthy", "warning", "stale", "dead"))
            + f" FROM ({src}) v")


def _write_time(n):
    # Batch N is written at 2026-03-01T21:00:00Z + N x 5 s.
    return f"(TIMESTAMPTZ '2026-03-01 21:00:00+00' + INTERVAL ({n * 5}) SECOND)"


def _fleet_at(n):
    return _view(_stored_at(n), _write_time(n))


LAKE_TIMED = f"""
SELECT roverId, eventTime, kafkaTimestamp, eventId, json,
       coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
       coalesce(headingDegrees, 0) AS headingDegrees,
       coalesce(speedMetersPerSecond, 0) AS speedMetersPerSecond,
       coalesce(batteryPercent, 0) AS batteryPercent, coalesce(airQualityIndex, 0) AS airQualityIndex,
       coalesce("sequence", 0) AS "sequence", coalesce(isAlive, false) AS isAlive, eventType
FROM lake_history WHERE roverId IS NOT NULL AND eventTime IS NOT NULL
"""

SQL = {
    "parse_raw_telemetry": f"SELECT {PARSED_COLS} FROM ({PARSED_RAW}) p",
    "rejected_raw_messages": f"""
SELECT e."partition", e."offset", e."timestamp", e.k AS kafkaKey, e.v AS json
FROM ({_envelope('raw_messages')}) e
WHERE NOT EXISTS (SELECT 1 FROM ({PARSED_RAW}) p WHERE p."partition" = e."partition"
                  AND p."offset" = e."offset")""",
    "stream_alerts": f"""
SELECT eventId || ':' || t AS alertId, t AS alertType, eventId, roverId, eventTime, latitude,
       longitude, airQualityIndex, airQualityRaw, batteryPercent
FROM (SELECT *, CASE WHEN airQualityIndex >= 100 THEN 'HIGH_AIR_POLLUTION' ELSE 'LOW_BATTERY' END AS t
      FROM ({PARSED_RAW}) p WHERE airQualityIndex >= 100 OR batteryPercent <= 20) a""",
    "dedupe_by_event_id": f"""
SELECT "partition", "offset", {PARSED_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY kafkaTimestamp, "partition", "offset") AS rn
  FROM ({PARSED_RAW}) p) d WHERE rn = 1""",
    "key_mismatch_audit": f"""
SELECT kafkaKey, roverId, count(*) AS messages FROM ({PARSED_RAW}) p
WHERE kafkaKey IS DISTINCT FROM roverId GROUP BY kafkaKey, roverId""",
    "ingest_delay_per_rover": f"""
SELECT roverId, count(*) AS readings, min(d) AS minDelaySeconds, max(d) AS maxDelaySeconds,
       avg(d) AS avgDelaySeconds
FROM (SELECT roverId, (epoch_us(kafkaTimestamp) - epoch_us(eventTime)) / 1e6 AS d
      FROM ({PARSED_RAW}) p WHERE eventTime IS NOT NULL) x GROUP BY roverId""",
    "aqi_sensor_disagreement": f"""
SELECT roverId, count(*) AS readings, count(*) FILTER (WHERE d <> 0) AS mismatches,
       CAST(coalesce(max(d), 0) AS INTEGER) AS maxAbsDiff
FROM (SELECT roverId, abs(CAST(airQualityIndex AS BIGINT)
                          - CAST(round_even(70 + 50 * airQualityRaw, 0) AS BIGINT)) AS d
      FROM ({PARSED_RAW}) p WHERE roverId IS NOT NULL AND airQualityIndex IS NOT NULL
      AND airQualityRaw IS NOT NULL) x GROUP BY roverId""",
    "fleet_state_from_raw": f"""
SELECT *, CAST(row_number() OVER (ORDER BY encode(roverId)) AS INTEGER) AS rank FROM ({_fresh(
        f"SELECT * FROM ({_to_state(_latest(f'''
            SELECT "partition", "offset", kafkaTimestamp, eventId, roverId,
                   coalesce(make_timestamptz((epoch_us(eventTime) // 1000) * 1000), {YEAR_ONE}) AS eventTime,
                   coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
                   coalesce(headingDegrees, 0) AS headingDegrees,
                   coalesce(speedMetersPerSecond, 0) AS speedMetersPerSecond,
                   coalesce(airQualityIndex, 0) AS airQualityIndex,
                   coalesce(batteryPercent, 0) AS batteryPercent, coalesce(isAlive, false) AS isAlive,
                   eventType, coalesce("sequence", 0) AS "sequence"
            FROM ({PARSED_RAW}) p WHERE roverId IS NOT NULL''',
            ['kafkaTimestamp', '"partition"', '"offset"']))}) s WHERE {VALID}", AS_OF)}) v""",
    "decode_clean_records": f"SELECT {CLEAN_COLS} FROM ({DECODED_CLEAN}) d",
    "decode_alert_records": f"SELECT {ALERT_COLS} FROM ({DECODED_ALERTS}) d",
    "reading_health": f"""
SELECT "partition", "offset", roverId, eventId, {STATUS} AS status, {ALERTS} AS activeAlerts
FROM ({DECODED_CLEAN}) d""",
    "latest_rover_state": LATEST_ROVER_STATE,
    "flag_out_of_order": FLAGS,
    "out_of_order_per_rover": f"""
SELECT roverId, count(*) AS readings, count(*) FILTER (WHERE outOfOrder) AS outOfOrder,
       count(*) FILTER (WHERE outOfOrder) / count(*) AS share FROM ({FLAGS}) f GROUP BY roverId""",
    "active_rovers": f"SELECT DISTINCT roverId FROM ({DECODED_CLEAN}) d WHERE roverId IS NOT NULL",
    "stale_episodes": f"""
WITH acc AS (SELECT roverId, eventTime FROM ({FLAGS}) f WHERE NOT outOfOrder AND eventTime > {EPOCH}),
seq AS (SELECT roverId, eventTime, lag(eventTime) OVER (PARTITION BY roverId ORDER BY eventTime) AS prev,
               lead(eventTime) OVER (PARTITION BY roverId ORDER BY eventTime) AS nxt FROM acc)
SELECT roverId, prev + INTERVAL 30 SECOND AS staleFrom, eventTime AS resumedAt FROM seq
WHERE prev IS NOT NULL AND epoch_us(eventTime) - epoch_us(prev) > 30000000
UNION ALL
SELECT roverId, eventTime + INTERVAL 30 SECOND, NULL FROM seq
WHERE nxt IS NULL AND epoch_us({AS_OF}) - epoch_us(eventTime) > 30000000""",
    "merge_state": f"""
SELECT {', '.join(f'CASE WHEN take THEN i_{c} ELSE s_{c} END AS {c}' for c in STATE_COLS.split(', '))}
FROM (SELECT {', '.join(f's.{c} AS s_{c}' for c in STATE_COLS.split(', '))},
             {', '.join(f'i.{c} AS i_{c}' for c in STATE_COLS.split(', '))},
             (i.roverId IS NOT NULL AND (s.roverId IS NULL OR s.lastSeenUtc IS NULL
              OR s.lastSeenUtc <= {EPOCH} OR i.lastSeenUtc > s.lastSeenUtc)) AS take
      FROM (SELECT {STATE_COLS} FROM ({STORED_CURRENT}) c) s
      FULL OUTER JOIN ({LATEST_ROVER_STATE}) i ON s.roverId = i.roverId) j""",
    "alerts_by_id": f"""
SELECT {ALERT_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY alertId
        ORDER BY ingestTime DESC, "partition" DESC, "offset" DESC) AS rn
      FROM ({DECODED_ALERTS}) d WHERE alertId IS NOT NULL) x WHERE rn = 1""",
    "recent_alerts": f"""
SELECT CAST(rn AS INTEGER) AS feedRank, {ALERT_COLS} FROM (
  SELECT *, row_number() OVER (ORDER BY ingestTime DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({DECODED_ALERTS}) d) x WHERE rn <= 100""",
    "current_stored_states": STORED_CURRENT,
    "stored_states_at_batch": _stored_at(2160),
    "fleet_state_view": FLEET_VIEW,
    "fleet_summary": _summary(FLEET_VIEW),
    "roster_report": f"""
SELECT roverId, status, airQualityIndex, round(batteryPercent, 1) AS battery,
       CAST(floor(headingDegrees + 0.5) AS BIGINT) AS heading,
       CASE WHEN lastSeenUtc IS NULL THEN '--'
            WHEN s < 60 THEN CAST(s AS VARCHAR) || 's ago'
            ELSE CAST(CAST(floor(s / 60 + 0.5) AS BIGINT) AS VARCHAR) || 'm ago' END AS age
FROM (SELECT *, CAST(greatest(0, floor((epoch_ms({AS_OF}) - epoch_ms(lastSeenUtc)) / 1000 + 0.5))
                     AS BIGINT) AS s FROM ({FLEET_VIEW}) v) x""",
    "rover_map_positions": f"""
SELECT roverId,
  CASE WHEN lon IS NOT NULL THEN least(greatest(50 + (lon - 21.0122) / 0.06 * 50, 3), 97) END AS x,
  CASE WHEN lat IS NOT NULL THEN least(greatest(50 - (lat - 52.2297) / 0.06 * 50, 3), 97) END AS y,
  CASE WHEN airQualityIndex IS NOT NULL THEN least(greatest((airQualityIndex - 50) / 90, 0), 1) END AS intensity,
  128 - 128 * CASE WHEN airQualityIndex IS NOT NULL THEN least(greatest((airQualityIndex - 50) / 90, 0), 1) END AS hue
FROM ({FLEET_VIEW}) v""",
    "snapshot_diff": f"""
SELECT coalesce(a.roverId, b.roverId) AS roverId,
       CASE WHEN b.roverId IS NULL THEN 'left' WHEN a.roverId IS NULL THEN 'appeared' ELSE 'stayed' END AS change
FROM ({_fleet_at(2160)}) a FULL OUTER JOIN ({_fleet_at(4320)}) b ON a.roverId = b.roverId""",
    "lake_date_replay": """
SELECT * FROM lake_history WHERE eventDate BETWEEN DATE '2026-02-24' AND DATE '2026-02-26'""",
    "rebuild_state_from_lake": _to_state(f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY roverId ORDER BY eventTime DESC,
        kafkaTimestamp ASC) AS rn FROM ({LAKE_TIMED}) l) x WHERE rn = 1"""),
    "status_transitions": f"""
SELECT roverId, eventTime, eventId, prev AS fromStatus, status AS toStatus FROM (
  SELECT *, lag(status) OVER (PARTITION BY roverId ORDER BY eventTime, kafkaTimestamp, eventId, json) AS prev
  FROM (SELECT *, {STATUS} AS status FROM ({LAKE_TIMED}) l) s) x
WHERE prev IS NOT NULL AND prev <> status""",
    "rover_deaths": f"""
WITH s AS (SELECT roverId, eventTime, {STATUS} = 'Dead' AS dead FROM ({LAKE_TIMED}) l),
f AS (SELECT roverId, min(eventTime) AS firstDeadAt FROM s WHERE dead GROUP BY roverId)
SELECT f.roverId, f.firstDeadAt,
       max(s.eventTime) FILTER (WHERE NOT s.dead AND s.eventTime < f.firstDeadAt) AS lastAliveBefore,
       coalesce(bool_or(NOT s.dead AND s.eventTime > f.firstDeadAt), false) AS revived
FROM f JOIN s ON s.roverId = f.roverId GROUP BY f.roverId, f.firstDeadAt""",
    "rover_daily_summary": """
SELECT roverId, eventDate, count(*) AS rows, count(DISTINCT eventId) AS events,
       min(batteryPercent) AS minBattery, max(airQualityIndex) AS maxAqi,
       min(eventTime) AS firstSeen, max(eventTime) AS lastSeen
FROM lake_history WHERE roverId IS NOT NULL AND eventDate IS NOT NULL GROUP BY roverId, eventDate""",
    "aqi_band_counts_per_day": """
SELECT eventDate, band, count(*) AS readings FROM (
  SELECT eventDate, CASE WHEN coalesce(airQualityIndex, 0) <= 50 THEN 'good'
                         WHEN airQualityIndex <= 100 THEN 'moderate'
                         WHEN airQualityIndex <= 150 THEN 'unhealthy' ELSE 'hazard' END AS band
  FROM lake_history WHERE eventDate IS NOT NULL) b GROUP BY eventDate, band""",
    "daily_alert_counts": """
SELECT eventDate, alertType, count(*) AS alerts, count(DISTINCT roverId) AS rovers FROM (
  SELECT eventDate, roverId, CASE WHEN airQualityIndex >= 100 THEN 'HIGH_AIR_POLLUTION'
                                  ELSE 'LOW_BATTERY' END AS alertType
  FROM lake_history WHERE eventDate IS NOT NULL AND (airQualityIndex >= 100 OR batteryPercent <= 20)) a
GROUP BY eventDate, alertType""",
    "battery_drain_rate_per_rover": """
SELECT roverId, count(*) AS readings,
       CASE WHEN count(DISTINCT t) >= 2 THEN -regr_slope(b, epoch_us(t) / 3.6e9) END AS drainPerHour
FROM (SELECT roverId, eventId, any_value(eventTime) AS t, any_value(batteryPercent) AS b
      FROM lake_history WHERE roverId IS NOT NULL AND eventTime IS NOT NULL
      AND batteryPercent IS NOT NULL AND isAlive AND eventId IS NOT NULL AND eventId <> ''
      GROUP BY roverId, eventId) x GROUP BY roverId""",
    "calibrate_aqi": """
SELECT eventId, airQualityRaw, airQualityIndex,
       CAST(round_even(70 + 50 * airQualityRaw, 0) AS INTEGER) AS calibratedAqi FROM recorded_readings""",
    "backfill_liveness": """
SELECT eventId, roverId, stationId, timestampUtc, lat, lon, headingDegrees, speedMetersPerSecond,
       batteryPercent, airQualityIndex, airQualityRaw, alive AS isAlive,
       coalesce(eventType, CASE WHEN alive THEN 'telemetry' WHEN NOT alive THEN 'rover_died' END) AS eventType,
       "sequence", coalesce(traceId, 'trace-' || roverId || '-' || CAST("sequence" AS VARCHAR)) AS traceId
FROM (SELECT *, coalesce(isAlive, batteryPercent > 0) AS alive FROM recorded_readings) r""",
    "project_battery": """
SELECT eventId, batteryPercent,
       CASE WHEN coalesce(isAlive, false) AND batteryPercent IS NOT NULL THEN greatest(batteryPercent - 3, 0) ELSE batteryPercent END AS battery2
FROM recorded_readings""",
    "project_position": """
SELECT eventId, CASE WHEN coalesce(isAlive, false) THEN lat2 ELSE lat END AS lat2,
       CASE WHEN coalesce(isAlive, false)
            THEN lon + d * sin(radians(h)) / (111320 * cos(radians(lat2))) ELSE lon END AS lon2
FROM (SELECT *, lat + d * cos(radians(h)) / 111320 AS lat2 FROM (
        SELECT *, ((headingDegrees % 360) + 360) % 360 AS h, speedMetersPerSecond * 60 AS d
        FROM recorded_readings) a) b""",
    "alert_counts_per_10min": f"""
SELECT make_timestamptz(epoch_us(eventTime) - ((epoch_us(eventTime) % 600000000) + 600000000) % 600000000)
         AS windowStart, alertType, count(*) AS alerts
FROM ({DECODED_ALERTS}) d GROUP BY 1, 2""",
}



_ALERT_VIEW_COLS = ("alertId, alertType, eventId, roverId, eventTime, latitude, longitude, "
                    "airQualityIndex, airQualityRaw, batteryPercent")

# The feed over all pushes: a push more than 300 s after the previous one starts
# a new run; the feed is the newest 100 pushes of the last run, empty once the
# last push is more than 300 s old.
ALERT_FEED_AT = f"""
WITH pushes AS (
  SELECT *, row_number() OVER (ORDER BY ingestTime DESC, "partition" DESC, "offset" DESC) AS newest,
         coalesce(epoch_us(ingestTime) - epoch_us(lag(ingestTime) OVER (
             ORDER BY ingestTime, "partition", "offset")) > 300000000, false) AS starts_run
  FROM ({DECODED_ALERTS}) d),
runs AS (SELECT *, sum(CAST(starts_run AS INTEGER)) OVER (ORDER BY ingestTime, "partition", "offset"
                                                      ROWS UNBOUNDED PRECEDING) AS run FROM pushes),
last_run AS (SELECT * FROM runs WHERE run = (SELECT max(run) FROM runs)
             AND epoch_us({AS_OF}) - (SELECT max(epoch_us(ingestTime)) FROM runs) <= 300000000)
SELECT CAST(newest AS INTEGER) AS feedRank, {ALERT_COLS} FROM last_run WHERE newest <= 100
"""

LATEST_ALERTS_VIEW = f"""
SELECT CAST(row_number() OVER (ORDER BY eventTime DESC, feedRank ASC) AS INTEGER) AS viewRank,
       {_ALERT_VIEW_COLS}
FROM ({ALERT_FEED_AT}) f WHERE feedRank <= 20
"""


def _age(ts, as_of=AS_OF):
    s = f"CAST(greatest(0, floor((epoch_ms({as_of}) - epoch_ms({ts})) / 1000 + 0.5)) AS BIGINT)"
    return (f"CASE WHEN {ts} IS NULL THEN '--' WHEN {s} < 60 THEN CAST({s} AS VARCHAR) || 's ago' "
            f"ELSE CAST(CAST(floor({s} / 60 + 0.5) AS BIGINT) AS VARCHAR) || 'm ago' END")


_BATCH_FLEETS = f"""
WITH b AS (SELECT batch_id AS b, max(ingestTime) AS snap_at FROM fleet_states GROUP BY batch_id),
cur AS (SELECT * EXCLUDE (rn) FROM (
          SELECT b.b, b.snap_at, f.*, row_number() OVER (PARTITION BY b.b, f.roverId
                                                        ORDER BY f.batch_id DESC) AS rn
          FROM b JOIN fleet_states f ON f.batch_id <= b.b) x WHERE rn = 1),
live AS (SELECT * FROM cur WHERE epoch_us(snap_at) - epoch_us(ingestTime) <= 300000000 AND {VALID}),
fleets AS (
  SELECT b, snap_at, roverId, lat, lon, airQualityIndex,
         CASE WHEN epoch_us(snap_at) - epoch_us(lastSeenUtc) > 30000000
                   AND coalesce(status <> 'Dead', true) THEN 'Stale' ELSE status END AS status
  FROM live)
"""

FLEET_HISTORY = _BATCH_FLEETS.replace(
    "SELECT b, snap_at, roverId, lat, lon, airQualityIndex,",
    "SELECT b, snap_at, roverId, lat, lon, headingDegrees, speedMetersPerSecond, batteryPercent, "
    "airQualityIndex, lastSeenUtc, processedSequence, lastEventId, "
    "CASE WHEN epoch_us(snap_at) - epoch_us(lastSeenUtc) > 30000000 "
    "AND coalesce(status <> 'Dead', true) AND NOT list_contains(coalesce(activeAlerts, []::VARCHAR[]), "
    "'STALE_ROVER') THEN list_append(coalesce(activeAlerts, []::VARCHAR[]), 'STALE_ROVER') "
    "ELSE coalesce(activeAlerts, []::VARCHAR[]) END AS activeAlerts,") + """
SELECT b AS batch_id, snap_at AS asOf, roverId, lat, lon, headingDegrees, speedMetersPerSecond,
       batteryPercent, airQualityIndex, lastSeenUtc, status, activeAlerts, processedSequence,
       lastEventId FROM fleets
"""

FLEET_SUMMARY_PER_BATCH = _BATCH_FLEETS + """
SELECT b.b AS batch_id, count(f.roverId) AS total,
""" + ", ".join(
    f"count(f.roverId) FILTER (WHERE CASE WHEN f.status IS NULL OR f.status = '' THEN 'stale' "
    f"ELSE lower(f.status) END = '{k}') AS {k}" for k in ("healthy", "warning", "stale", "dead")) + """
FROM b LEFT JOIN fleets f ON f.b = b.b GROUP BY b.b
"""

AQI_TRACE = _BATCH_FLEETS + """
SELECT b AS batch_id, roverId, airQualityIndex,
  CASE WHEN lon IS NOT NULL THEN least(greatest(50 + (lon - 21.0122) / 0.06 * 50, 3), 97) END AS x,
  CASE WHEN lat IS NOT NULL THEN least(greatest(50 - (lat - 52.2297) / 0.06 * 50, 3), 97) END AS y,
  128 - 128 * CASE WHEN airQualityIndex IS NOT NULL
                   THEN least(greatest((airQualityIndex - 50) / 90, 0), 1) END AS hue
FROM fleets ORDER BY b DESC, encode(roverId) DESC LIMIT 900
"""

LAKE_ROWS = (f"SELECT {PARSED_COLS}, CAST(eventTime AT TIME ZONE 'UTC' AS DATE) AS eventDate "
             f"FROM ({PARSED_RAW}) p")

SQL.update({
    "alert_feed_at": ALERT_FEED_AT,
    "latest_alerts_view": LATEST_ALERTS_VIEW,
    "alert_report": f"""
SELECT viewRank, alertType, coalesce(lower(alertType), '') AS typeKey, roverId, airQualityIndex,
       round(batteryPercent, 1) AS battery,
       CASE WHEN eventTime IS NULL THEN '--' ELSE strftime(eventTime AT TIME ZONE 'UTC', '%H:%M:%S') END AS clock,
       {_age('eventTime')} AS age
FROM ({LATEST_ALERTS_VIEW}) v""",
    "fleet_position_forecast": f"""
SELECT roverId,
       CASE WHEN status = 'Dead' THEN lat ELSE lat2 END AS latNow,
       CASE WHEN status = 'Dead' THEN lon
            ELSE lon + d * sin(radians(h)) / (111320 * cos(radians(lat2))) END AS lonNow,
       CASE WHEN status = 'Dead' THEN batteryPercent
            WHEN batteryPercent IS NULL THEN NULL
            ELSE greatest(0, batteryPercent - 0.03 * dt) END AS batteryNow
FROM (SELECT *, lat + d * cos(radians(h)) / 111320 AS lat2 FROM (
        SELECT *, ((headingDegrees % 360) + 360) % 360 AS h, speedMetersPerSecond * dt AS d FROM (
          SELECT *, greatest(0, (epoch_us({AS_OF}) - epoch_us(lastSeenUtc)) / 1e6) AS dt
          FROM ({FLEET_VIEW}) v) a) b) c""",
    "fleet_summary_per_batch": FLEET_SUMMARY_PER_BATCH,
    "aqi_trace": AQI_TRACE,
    "lake_backfill": LAKE_ROWS,
    "telemetry_ingest_job": LAKE_ROWS,
    "alert_store_job": f"SELECT {ALERT_COLS} FROM ({DECODED_ALERTS}) d",
    "alert_feed_stream": SQL["recent_alerts"],
    "alert_counts_stream": SQL["alert_counts_per_10min"],
    "aqi_grid_per_hour": """
SELECT make_timestamptz(epoch_us(eventTime) - ((epoch_us(eventTime) % 3600000000) + 3600000000) % 3600000000)
         AS hourStart,
       CAST(floor(latitude / 0.005) AS BIGINT) AS latCell, CAST(floor(longitude / 0.005) AS BIGINT) AS lonCell,
       CAST(floor(latitude / 0.005) AS BIGINT) * 0.005 AS cellLat,
       CAST(floor(longitude / 0.005) AS BIGINT) * 0.005 AS cellLon,
       count(*) AS readings, count(DISTINCT roverId) AS rovers, avg(airQualityIndex) AS avgAqi,
       max(airQualityIndex) AS maxAqi
FROM (SELECT * FROM (SELECT *, row_number() OVER (
                         PARTITION BY eventId, CASE WHEN eventId = '' THEN roverId END,
                                      CASE WHEN eventId = '' THEN eventTime END
                         ORDER BY kafkaTimestamp, roverId NULLS FIRST, eventTime, latitude, longitude,
                                  airQualityIndex) AS rn
                     FROM lake_history WHERE eventId IS NOT NULL AND eventTime IS NOT NULL
                     AND airQualityIndex IS NOT NULL AND latitude BETWEEN -90 AND 90
                     AND longitude BETWEEN -180 AND 180) x WHERE rn = 1) o
GROUP BY 1, 2, 3, 4, 5
""",
    "rover_depletion_forecast": f"""
SELECT v.roverId, v.batteryPercent, d.drainPerHour,
       CASE WHEN v.batteryPercent <= 0 THEN 0.0 WHEN d.drainPerHour > 0 THEN v.batteryPercent / d.drainPerHour END
         AS hoursLeft,
       make_timestamptz(1000000 * (epoch({AS_OF})::BIGINT + CAST(round(3600.0 * CASE WHEN v.batteryPercent <= 0
         THEN 0.0 WHEN d.drainPerHour > 0 THEN v.batteryPercent / d.drainPerHour END) AS BIGINT)))
         AS depletesAt
FROM ({_view(STORED_CURRENT, AS_OF)}) v LEFT JOIN (""" + '''
SELECT roverId, CASE WHEN min(t) < max(t) THEN -regr_slope(b, epoch_us(t) / 3.6e9) END AS drainPerHour
FROM (SELECT roverId, eventId, any_value(eventTime) AS t, any_value(batteryPercent) AS b
      FROM lake_history WHERE roverId IS NOT NULL AND eventTime IS NOT NULL
      AND batteryPercent IS NOT NULL AND isAlive AND eventId IS NOT NULL AND eventId <> ''
      GROUP BY roverId, eventId) x GROUP BY roverId''' + """) d ON v.roverId = d.roverId
""",
    "rejected_clean_messages": _rejected("clean_messages", _CLEAN_FIELDS),
    "rejected_alert_messages": _rejected("alert_messages", _ALERT_FIELDS),
    "redelivery_audit": """
SELECT topic, "partition", sum(n) AS messages, count(*) AS distinctMessages,
       sum(n) - count(*) AS redelivered
FROM (SELECT topic, "partition", key, value, count(*) AS n
      FROM (SELECT * FROM raw_messages UNION ALL SELECT * FROM clean_messages
            UNION ALL SELECT * FROM alert_messages) m
      GROUP BY topic, "partition", key, value) d
GROUP BY topic, "partition"
""",
    "fleet_history": FLEET_HISTORY,
    "latest_state_stream": LATEST_ROVER_STATE,
    "compact_state_store": STORED_CURRENT,
    "replay_lake_to_clean_topic": None,
})
SQL.pop("replay_lake_to_clean_topic")

SQL["missing_readings"] = f"""
SELECT roverId, n AS lastBefore, after AS firstAfter, CAST(after AS BIGINT) - n - 1 AS missing
FROM (SELECT roverId, n, lead(n) OVER (PARTITION BY roverId ORDER BY n) AS after
      FROM (SELECT DISTINCT coalesce(kafkaKey, roverId) AS roverId, "sequence" AS n FROM ({PARSED_RAW}) p) d
      WHERE roverId IS NOT NULL AND n IS NOT NULL) g
WHERE CAST(after AS BIGINT) - n > 1"""
SQL["alert_incidents"] = f"""
SELECT roverId, alertType, min(eventTime) AS startedAt, max(eventTime) AS endedAt, count(*) AS alerts,
       max(airQualityIndex) AS maxAqi, min(batteryPercent) AS minBattery
FROM (SELECT *, sum(CASE WHEN epoch_us(eventTime) - epoch_us(before) <= 300000000 THEN 0 ELSE 1 END)
                OVER (PARTITION BY roverId, alertType ORDER BY eventTime, alertId) AS incident
      FROM (SELECT *, lag(eventTime) OVER (PARTITION BY roverId, alertType ORDER BY eventTime, alertId) AS before
            FROM ({SQL["alerts_by_id"]}) a
            WHERE roverId IS NOT NULL AND alertType IS NOT NULL AND eventTime > {EPOCH}) b) c
GROUP BY roverId, alertType, incident"""
SQL["sensor_bias_per_rover"] = f"""
WITH r AS (SELECT roverId, airQualityRaw AS v, floor(latitude * 200) AS y, floor(longitude * 200) AS x,
                  epoch_us(eventTime) // 3600000000 AS h
           FROM ({SQL["dedupe_by_event_id"]}) d WHERE roverId IS NOT NULL AND eventTime IS NOT NULL
           AND latitude IS NOT NULL AND longitude IS NOT NULL AND airQualityRaw IS NOT NULL)
SELECT roverId, count(*) AS readings, avg(v - others) AS bias
FROM (SELECT a.roverId, a.v, (SELECT avg(b.v) FROM r b WHERE b.y = a.y AND b.x = a.x AND b.h = a.h
                              AND b.roverId <> a.roverId) AS others FROM r a) c
WHERE others IS NOT NULL GROUP BY roverId"""


def all_statements() -> dict[str, str]:
    return dict(SQL)


def statement(name: str) -> str:
    return SQL[name]
