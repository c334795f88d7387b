"""DuckDB reference SQL for the final results of the `streams` queries."""

from hailgrid.plans.fleet_sql import WAITING_CTE
from hailgrid.plans.shared_sql import (
    ZONE_MAP_CTE,
    MATCHES_CTE,
    MESSAGES_CTE,
    PINGS_CTE,
    REQUESTS_CTE,
    STATUSES_CTE,
    iso_timestamp,
    seconds,
    build_query,
    window_start,
    build_zone_lookup_cte,
)

_IS_LATEST_STATUS = "row_number() OVER (PARTITION BY driverid ORDER BY requesttime DESC, active DESC) = 1"

PUBLISH_DRIVER_EVENTS = rf"""
SELECT *, CAST(json_object('driverid', driverid, 'requestTime', request_time, 'active', active)
               AS VARCHAR) AS payload
FROM (SELECT post_id, 'DRIVER' AS topic, TRY_CAST(driverid AS BIGINT) AS driverid,
             endpoint = '/driver/activate' AS active, {iso_timestamp('received_at')} AS request_time
      FROM form_posts p
      WHERE endpoint IN ('/driver/activate', '/driver/deactivate')
        AND regexp_full_match(p.driverid, ' *[+-]?\d+ *'))
WHERE driverid IS NOT NULL"""

STREAM_RIDER_REQUESTS = build_query(
    MESSAGES_CTE,
    "SELECT riderid, lat, lon, requesttime, message_id FROM messages WHERE riderid IS NOT NULL",
)

STREAM_DRIVER_STATUS = build_query(
    MESSAGES_CTE,
    "SELECT driverid, requesttime, active, message_id FROM messages WHERE driverid IS NOT NULL",
)

STREAM_REQUEST_BATCHES = build_query(
    REQUESTS_CTE,
    f"""
SELECT riderid, lat, lon, requesttime, {window_start('requesttime')}
       + INTERVAL 2 MINUTE AS batch_time
FROM requests""",
)

STREAM_LAND_REQUESTS = build_query(
    MESSAGES_CTE,
    """
SELECT DISTINCT message_id, IF(valid, 'landed', 'rejected') AS outcome, riderid, lat, lon,
       requesttime
FROM messages WHERE topic = 'RIDER'""",
)

STREAM_DRIVER_POOL = build_query(
    MESSAGES_CTE, f"SELECT * FROM arrived_statuses QUALIFY {_IS_LATEST_STATUS}"
)

STREAM_TOPIC_HEALTH = build_query(
    MESSAGES_CTE,
    f"""
SELECT window_start, topic, count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (NOT valid) AS n_invalid,
       count(DISTINCT message_id) FILTER (requesttime < window_start) AS n_late,
       max({seconds('requesttime', 'broker_time')}) AS max_lag
FROM (SELECT *, {window_start('broker_time')} AS window_start FROM messages)
GROUP BY ALL""",
)

STREAM_DISPATCH_WINDOWS = build_query(
    REQUESTS_CTE,
    f"""
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, count(*) AS n_requests,
       count(DISTINCT riderid) AS n_riders, list(DISTINCT riderid ORDER BY riderid) AS riders
FROM (SELECT DISTINCT *, {window_start('requesttime')} AS window_start FROM requests)
GROUP BY window_start""",
)

STREAM_WAITING_RIDERS = build_query(
    REQUESTS_CTE, MATCHES_CTE, WAITING_CTE, "SELECT * FROM waiting"
)

STREAM_ZONE_DEMAND = build_query(
    ZONE_MAP_CTE,
    REQUESTS_CTE,
    build_zone_lookup_cte("SELECT lat, lon FROM requests"),
    f"""
SELECT {window_start('requesttime')} - to_minutes(back) AS window_start, movement_id,
       count(*) AS n_requests, max(requesttime) AS last_request
FROM (SELECT DISTINCT *, unnest([0, 2, 4, 6, 8]) AS back FROM requests)
      JOIN zone_of USING (lat, lon)
GROUP BY ALL""",
)

STREAM_FLEET_MAP = build_query(
    ZONE_MAP_CTE,
    STATUSES_CTE,
    PINGS_CTE,
    build_zone_lookup_cte("SELECT lat, lon FROM positions"),
    f"""
SELECT driverid, requesttime AS status_time, active, pingtime, lat, lon, movement_id
FROM (SELECT * FROM statuses QUALIFY {_IS_LATEST_STATUS})
FULL JOIN positions USING (driverid) LEFT JOIN zone_of USING (lat, lon)""",
)

STREAM_ACTIVATION_POSITIONS = build_query(
    STATUSES_CTE,
    PINGS_CTE,
    """
SELECT a.driverid, active_at, pingtime, lat, lon
FROM (SELECT DISTINCT driverid, requesttime AS active_at FROM statuses WHERE active) a
LEFT JOIN track t
  ON t.driverid = a.driverid AND pingtime >= active_at AND pingtime < active_at + INTERVAL 2 MINUTE
QUALIFY row_number() OVER (PARTITION BY a.driverid, active_at ORDER BY pingtime) = 1""",
)

STREAM_STALE_POSITIONS = build_query(
    PINGS_CTE,
    """
SELECT driverid, pingtime AS last_ping,
       lead(pingtime) OVER (PARTITION BY driverid ORDER BY pingtime) AS next_ping
FROM track
QUALIFY coalesce(next_ping, max(pingtime) OVER ()) > last_ping + INTERVAL 600 SECOND""",
)
