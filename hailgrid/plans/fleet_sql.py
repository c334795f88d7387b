"""DuckDB SQL reference implementations of the `fleet` queries."""

from hailgrid.plans.shared_sql import (
    ZONE_MAP_CTE,
    MATCHES_CTE,
    MESSAGES_CTE,
    HAS_VALID_COORDINATES,
    PINGS_CTE,
    REQUESTS_CTE,
    STATUSES_CTE,
    seconds,
    build_query,
    build_zone_lookup_cte,
)

UNRETIRED_CTE = """
unretired AS (
  SELECT * FROM roster r
  WHERE NOT EXISTS (FROM matches m WHERE m.driverid = r.driverid AND m.batch_time > r.active_at))"""

WAITING_CTE = """
waiting AS (
  SELECT DISTINCT * FROM requests
  WHERE (requesttime >= (SELECT max(batch_time) FROM matches)) IS NOT FALSE)"""

LATEST_DRIVER_STATUS = build_query(STATUSES_CTE, "SELECT * FROM latest_statuses")

DRIVER_ROSTER = build_query(STATUSES_CTE, "SELECT * FROM roster")

DRIVER_LOCATIONS = build_query(PINGS_CTE, "SELECT * FROM positions")

AVAILABLE_DRIVERS = build_query(
    STATUSES_CTE,
    PINGS_CTE,
    MATCHES_CTE,
    UNRETIRED_CTE,
    "SELECT driverid, active_at, lat, lon FROM unretired JOIN positions USING (driverid)",
)

EVICT_DRIVER_POSITIONS = build_query(
    PINGS_CTE,
    MATCHES_CTE,
    """
SELECT * FROM (SELECT * FROM track
               WHERE (pingtime < (SELECT max(batch_time) FROM matches)) IS NOT FALSE
               QUALIFY pingtime = max(pingtime) OVER (PARTITION BY driverid)) p
WHERE NOT EXISTS (FROM matches m WHERE m.driverid = p.driverid AND m.batch_time > p.pingtime)""",
)

MERGE_DRIVER_STATUS = build_query(
    STATUSES_CTE,
    MESSAGES_CTE,
    """
SELECT driverid, requesttime, active,
       CASE WHEN was_stored THEN 'kept'
            WHEN bool_or(was_stored) OVER (PARTITION BY driverid) THEN 'updated'
            ELSE 'inserted' END AS change
FROM (SELECT *, true AS was_stored FROM statuses UNION ALL SELECT *, false FROM arrived_statuses)
QUALIFY row_number() OVER (
  PARTITION BY driverid ORDER BY requesttime DESC, active DESC, was_stored DESC) = 1""",
)

DRIVER_SESSIONS = build_query(
    STATUSES_CTE,
    """
instants AS (SELECT driverid, requesttime, bool_or(active) AS active FROM statuses GROUP BY ALL),
spells AS (
  SELECT a.driverid, min(a.requesttime) AS started_at, off.requesttime AS ended_at,
         count(*) AS n_activations
  FROM (FROM instants WHERE active) a
  ASOF LEFT JOIN (FROM instants WHERE NOT active) off
    ON a.driverid = off.driverid AND a.requesttime < off.requesttime
  GROUP BY ALL)""",
    f"""
SELECT driverid, row_number() OVER (PARTITION BY driverid ORDER BY started_at) AS session_no,
       started_at, ended_at, n_activations, {seconds('started_at', 'ended_at')} AS seconds
FROM spells""",
)

DRIVER_ZONE_VISITS = build_query(
    ZONE_MAP_CTE,
    PINGS_CTE,
    build_zone_lookup_cte("SELECT lat, lon FROM pings"),
    """
moves AS (
  SELECT *, row_number() OVER w = 1 OR movement_id IS DISTINCT FROM lag(movement_id) OVER w AS moved
  FROM track LEFT JOIN zone_of USING (lat, lon)
  WINDOW w AS (PARTITION BY driverid ORDER BY pingtime))""",
    """
SELECT driverid, visit_no, movement_id,
       min(pingtime) AS first_ping, max(pingtime) AS last_ping, count(*) AS n_pings
FROM (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY driverid ORDER BY pingtime) AS visit_no
      FROM moves)
GROUP BY ALL""",
)

AUDIT_MATCHES = build_query(
    STATUSES_CTE,
    MATCHES_CTE,
    """
timed AS (
  SELECT *, (SELECT max(requesttime) FROM statuses s
             WHERE s.driverid = m.driverid AND s.requesttime < m.batch_time) AS status_time
  FROM matches m)""",
    """
SELECT *, CASE
  WHEN status_time IS NULL THEN 'no_status'
  WHEN NOT EXISTS (FROM statuses s
                   WHERE s.driverid = t.driverid AND s.requesttime = t.status_time AND s.active)
    THEN 'inactive'
  WHEN count(*) OVER (PARTITION BY driverid, batch_time) > 1 THEN 'double_booked'
  WHEN EXISTS (FROM matches m WHERE m.driverid = t.driverid
               AND m.batch_time > t.status_time AND m.batch_time < t.batch_time)
    THEN 'not_reactivated'
  ELSE 'ok' END AS finding
FROM timed t""",
)

DASHBOARD_SNAPSHOT = build_query(
    REQUESTS_CTE,
    STATUSES_CTE,
    PINGS_CTE,
    MATCHES_CTE,
    UNRETIRED_CTE,
    WAITING_CTE,
    """
last_rides AS (
  SELECT q.* FROM matches m JOIN last_quotes q USING (batch_id, riderid, driverid)
  WHERE m.batch_time = (SELECT max(batch_time) FROM matches))""",
    """
SELECT 'free_driver' AS layer, driverid AS id, lat, lon FROM unretired
JOIN positions USING (driverid)
UNION ALL SELECT 'waiting_rider', riderid, lat, lon FROM waiting
UNION ALL SELECT 'matched_driver', driverid, driver_lat, driver_lon FROM last_rides
UNION ALL SELECT 'pickup', riderid, pickup_lat, pickup_lon FROM last_rides""",
)

EVENT_QUALITY_REPORT = build_query(
    ZONE_MAP_CTE,
    """
placed AS (
  SELECT 'rider_requests' AS source, riderid AS id, requesttime AS time, lat, lon
  FROM rider_requests
  UNION ALL SELECT 'driver_pings', driverid, pingtime, lat, lon FROM driver_pings)""",
    build_zone_lookup_cte("SELECT lat, lon FROM placed"),
    f"""
checked AS (
  SELECT source, id, time, [lat, lon] AS content,
         CASE WHEN id IS NULL OR time IS NULL OR lat IS NULL OR lon IS NULL THEN 'missing'
              WHEN NOT ({HAS_VALID_COORDINATES}) THEN 'bad_point'
              WHEN movement_id IS NULL THEN 'outside' ELSE 'good' END AS verdict
  FROM placed LEFT JOIN zone_of USING (lat, lon)
  UNION ALL
  SELECT 'driver_status', driverid, requesttime, [CAST(active AS DOUBLE)],
         IF(driverid IS NULL OR requesttime IS NULL OR active IS NULL, 'missing', 'good')
  FROM driver_status)""",
    """
SELECT source, count(verdict) AS n_rows,
       count(*) FILTER (verdict = 'missing') AS n_missing,
       count(*) FILTER (verdict = 'bad_point') AS n_bad_point,
       count(*) FILTER (verdict = 'outside') AS n_outside,
       count(*) FILTER (verdict = 'good') AS n_good,
       n_good - count(DISTINCT (id, time, content)) FILTER (verdict = 'good') AS n_repeats,
       (SELECT count(*) FROM (SELECT 1 FROM checked j
         WHERE j.source = logs.source AND verdict = 'good'
                              GROUP BY id, time HAVING count(DISTINCT content) > 1)) AS n_conflicts
FROM (VALUES ('rider_requests'), ('driver_status'), ('driver_pings')) logs(source)
LEFT JOIN checked USING (source)
GROUP BY source""",
)
