"""DuckDB SQL reference implementations of the `conversions` queries."""

from hailgrid.plans.shared_sql import (
    CELLS_CTE,
    ZONE_MAP_CTE,
    MESSAGES_CTE,
    PICKUP_TIME_EXPR,
    REQUESTS_CTE,
    SHAPES_CTE,
    STATUSES_CTE,
    iso_timestamp,
    label,
    build_query,
    utc_hour,
    window_start,
    build_zone_lookup_cte,
)

WRITE_BASE_PARQUET = "SELECT DISTINCT * FROM travel_times"

SCAN_PARQUET_VIEW = """
SELECT movement_id, display_name, count(DISTINCT destid) AS n_destinations
FROM zones LEFT JOIN travel_times ON sourceid = movement_id GROUP BY ALL"""

FILTER_LOCATED_TRIPS = (
    "SELECT * FROM taxi_trips WHERE origin_block_latitude IS NOT NULL"
)

PROJECT_PICKUPS = f"""
SELECT origin_block_latitude AS lat, origin_block_longitude AS lon, {PICKUP_TIME_EXPR} AS date
FROM ({FILTER_LOCATED_TRIPS})"""

PARSE_PICKUP_TIME = f"""
SELECT trip_id, origindatetime_tr, {PICKUP_TIME_EXPR} AS pickup_time FROM taxi_trips"""

BATCH_HOUR_OF_DAY = build_query(
    REQUESTS_CTE,
    f"""
SELECT riderid, requesttime, {window_start('requesttime')} + INTERVAL 2 MINUTE AS batch_time,
       {utc_hour('batch_time')} AS hod
FROM requests""",
)

FORMAT_TIMESTAMPS = build_query(
    REQUESTS_CTE,
    f"""
SELECT riderid, requesttime, {iso_timestamp('requesttime')} AS iso_time, {label('requesttime')} AS label
FROM requests""",
)

DECODE_JSON_EVENTS = build_query(MESSAGES_CTE, "SELECT * FROM messages")

ENCODE_JSON_EVENTS = build_query(
    STATUSES_CTE,
    f"""
SELECT *, CAST(json_object('driverid', driverid, 'requestTime', {iso_timestamp('requesttime')}, 'active',
       active)
               AS VARCHAR) AS payload
FROM statuses""",
)

POINT_COORDINATES = build_query(
    SHAPES_CTE,
    """
SELECT movement_id, CAST(generate_subscripts(points, 1) AS INTEGER) AS point_no,
       unnest(points)[2] AS lat, unnest(points)[1] AS lon
FROM (SELECT movement_id, flatten(flatten(shape)) AS points FROM shapes)""",
)

POINT_INTERSECTS_POLYGON = build_query(
    ZONE_MAP_CTE,
    """
middles AS (
  SELECT movement_id, (min(y1) + max(y1)) / 2 AS lat, (min(x1) + max(x1)) / 2 AS lon
  FROM borders GROUP BY ALL)""",
    build_zone_lookup_cte("SELECT lat, lon FROM middles"),
    """
SELECT movement_id, lat, lon, city IS NOT NULL AS covered
FROM middles LEFT JOIN zone_of_all USING (movement_id, lat, lon)""",
)

CELL_CENTRES = build_query(CELLS_CTE, "SELECT * FROM cells")
