"""Common table expressions (CTEs) and helpers shared by the DuckDB reference queries."""


def build_query(*parts: str) -> str:
    """Build a query from a sequence of CTEs followed by the final SELECT."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + select


def parse_wkt_sql(wkt: str) -> str:
    """Return SQL that parses WKT into polygons of `[lon, lat]` rings via a list literal."""
    body = rf"regexp_extract({wkt}, '\(.*\)', 0, 's')"
    pairs = rf"regexp_replace({body}, '([^\s(),]+)\s+([^\s(),]+)', '(\1,\2)', 'g')"
    nested = f"IF({wkt} ILIKE '%MULTI%', {pairs}, '(' || {pairs} || ')')"
    return f"TRY_CAST(translate({nested}, '()', '[]') AS DOUBLE[][][][])"


def build_zone_edges_cte(name: str, shapes: str) -> str:
    """Build a CTE with one row per boundary edge of the zones in `shapes`."""
    return f"""
{name} AS MATERIALIZED (
  SELECT movement_id, city, polygon_no, ring_no,
         ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM (SELECT *, unnest(range(1, len(ring))) AS i
        FROM (SELECT movement_id, city, polygon_no,
                     generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
              FROM (SELECT movement_id, city,
                           generate_subscripts(shape, 1) AS polygon_no, unnest(shape) AS polygon
                    FROM {shapes}))))"""


def build_zone_lookup_cte(
    points: str, name: str = "zone_of", edges: str = "borders"
) -> str:
    """Build point-in-polygon lookup CTEs for the `(lat, lon)` rows of the `points` query.

    `<name>_all` lists every zone covering a point; `<name>` keeps the one with the lowest ID.
    """
    return f"""
{name}_all AS MATERIALIZED (
  SELECT DISTINCT lat, lon, movement_id, city
  FROM (SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
        FROM (SELECT DISTINCT * FROM ({points}) AS points(lat, lon))
        JOIN (SELECT *, unnest(generate_series(floor(least(y1, y2) * 512)::BIGINT,
                                               floor(greatest(y1, y2) * 512)::BIGINT)) AS band
              FROM {edges}) ON band = floor(lat * 512)
        WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2))
  GROUP BY lat, lon, movement_id, city, polygon_no
  HAVING bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
      OR count(*) FILTER ((y1 > lat) != (y2 > lat) AND (side > 0) = (y2 > y1)
        AND isfinite(lon)) % 2 = 1),
{name} AS (
  SELECT lat, lon, min(movement_id) AS movement_id, arg_min(city, movement_id) AS city
  FROM {name}_all GROUP BY lat, lon)"""


def window_start(time: str) -> str:
    return f"time_bucket(INTERVAL 2 MINUTE, {time})"


def utc_hour(time: str) -> str:
    return f"CAST(hour(make_timestamp(epoch_us({time}))) AS INTEGER)"


def label(time: str) -> str:
    return f"strftime(make_timestamp(epoch_us({time})), '%Y%m%d-%H%M%S-%f')"


def iso_timestamp(time: str) -> str:
    formatted = f"strftime(make_timestamp(epoch_us({time})), '%Y-%m-%dT%H:%M:%S.%f')"
    return f"replace({formatted}, '.000000', '')"


def seconds(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


HAS_VALID_COORDINATES = "abs(lat) <= 90 AND abs(lon) <= 180"

SHAPES_CTE = f"shapes AS (SELECT movement_id, city, {parse_wkt_sql('geometry')} AS shape FROM zones)"
ZONE_MAP_CTE = f"{SHAPES_CTE},{build_zone_edges_cte('borders', 'shapes')}"

REQUESTS_CTE = f"""
requests AS (
  SELECT riderid, requesttime, lat, lon FROM rider_requests
  WHERE riderid IS NOT NULL AND requesttime IS NOT NULL AND {HAS_VALID_COORDINATES})"""

STATUSES_CTE = """
statuses AS (
  SELECT driverid, requesttime, active FROM driver_status
  WHERE driverid IS NOT NULL AND requesttime IS NOT NULL AND active IS NOT NULL),
latest_statuses AS (
  SELECT * FROM statuses QUALIFY requesttime = max(requesttime) OVER (PARTITION BY driverid)),
roster AS (SELECT DISTINCT driverid, requesttime AS active_at FROM latest_statuses WHERE active)"""

PINGS_CTE = f"""
pings AS (SELECT driverid, pingtime, lat, lon FROM driver_pings WHERE {HAS_VALID_COORDINATES}),
track AS (
  SELECT * FROM pings
  QUALIFY row_number() OVER (PARTITION BY driverid, pingtime ORDER BY lat DESC, lon DESC) = 1),
positions AS (SELECT * FROM track QUALIFY pingtime = max(pingtime) OVER (PARTITION BY driverid))"""

HISTORY_CTE = """
history AS (
  SELECT DISTINCT sourceid, destid, hod,
         mean_travel_time AS mean, standard_deviation_travel_time AS deviation
  FROM travel_times)"""

ESTIMATE_EXPRS = """
IF(sourceid = destid, 0, coalesce(mean, 99999)) AS avg,
IF(sourceid = destid, 300, coalesce(deviation, 99999)) AS std"""

PICKUP_TIME_EXPR = r"""
IF(regexp_full_match(origindatetime_tr, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d'),
   try_strptime(origindatetime_tr || ' +00', '%m/%d/%Y %H:%M %z'), NULL)"""

TRIPS_CTE = f"""
trips AS (
  SELECT DISTINCT trip_id, origin_block_latitude AS lat, origin_block_longitude AS lon,
         destination_block_latitude AS to_lat, destination_block_longitude AS to_lon, duration,
         {PICKUP_TIME_EXPR} AS pickup_time
  FROM taxi_trips)"""

CELLS_CTE = rf"""
cells AS (
  SELECT hexid, daytype, traversals,
         IF(closed, list_reduce([p[2] FOR p IN ring[:-2]], lambda a, b: a + b, 0e0)
                    / (len(ring) - 1), NULL) AS lat,
         IF(closed, list_reduce([p[1] FOR p IN ring[:-2]], lambda a, b: a + b, 0e0)
                    / (len(ring) - 1), NULL) AS lon
  FROM (SELECT DISTINCT hexid, daytype, traversals, ({parse_wkt_sql('wktgeometry')})[1][1] AS ring,
               regexp_full_match(wktgeometry, '(?i)\s*POLYGON\s*\(\s*\([^()]+\)\s*\)\s*')
                 AND len(ring) >= 4 AND ring[1] = ring[-1] AS closed
        FROM traversals))"""

MESSAGES_CTE = rf"""
payloads AS MATERIALIZED (
  SELECT message_id, topic, broker_time, IF(json_valid(text), text, NULL) AS j
  FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)),
payload_fields AS (
  SELECT message_id, topic, broker_time,
    IF(json_type(j, '$.riderid') LIKE '%BIGINT', TRY_CAST(j ->> 'riderid' AS BIGINT), NULL)
      AS riderid,
    IF(json_type(j, '$.lat') != 'VARCHAR', TRY_CAST(j ->> 'lat' AS DOUBLE), NULL) AS lat,
    IF(json_type(j, '$.lon') != 'VARCHAR', TRY_CAST(j ->> 'lon' AS DOUBLE), NULL) AS lon,
    IF(json_type(j, '$.driverid') LIKE '%BIGINT', TRY_CAST(j ->> 'driverid' AS BIGINT), NULL)
      AS driverid,
    IF(json_type(j, '$.active') = 'BOOLEAN', (j ->> 'active') = 'true', NULL) AS active,
    IF(regexp_full_match(j ->> 'requestTime',
      '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?'),
       TRY_CAST((j ->> 'requestTime') || '+00' AS TIMESTAMPTZ), NULL) AS requesttime,
    (topic = 'RIDER' AND requesttime IS NOT NULL AND riderid IS NOT NULL AND {HAS_VALID_COORDINATES}) IS TRUE
      AS is_request,
    topic = 'DRIVER' AND requesttime IS NOT NULL AND driverid IS NOT NULL
      AND active IS NOT NULL AS is_status
  FROM payloads),
messages AS (
  SELECT message_id, topic, broker_time, is_request OR is_status AS valid,
         IF(is_request, riderid, NULL) AS riderid,
         IF(is_request, lat, NULL) AS lat, IF(is_request, lon, NULL) AS lon,
         IF(is_status, driverid, NULL) AS driverid, IF(is_status, active, NULL) AS active,
         IF(valid, requesttime, NULL) AS requesttime
  FROM payload_fields),
arrived_statuses AS (SELECT driverid, requesttime, active FROM messages
  WHERE driverid IS NOT NULL)"""

BOUNDARY_DELIVERY_CTE = r"""
features AS MATERIALIZED (
  SELECT file_id, city, generate_subscripts(items, 1) AS feature_no, unnest(items) AS feature
  FROM (SELECT file_id, city, j -> '$.features[*]' AS items
        FROM (SELECT *, IF(json_valid(geojson), geojson, NULL) AS j FROM zone_files)
        WHERE (j ->> 'type') = 'FeatureCollection')),
delivered AS (
  SELECT movement_id, city, display_name, shape
  FROM (SELECT *, feature ->> '$.properties.DISPLAY_NAME' AS display_name,
          IF(regexp_full_match(CAST(feature -> '$.properties.MOVEMENT_ID' AS VARCHAR),
            '-?\d+|"\d+"'),
             TRY_CAST(feature ->> '$.properties.MOVEMENT_ID' AS BIGINT), NULL) AS movement_id,
          TRY_CAST(CASE feature ->> '$.geometry.type'
                   WHEN 'Polygon' THEN '[' || (feature ->> '$.geometry.coordinates') || ']'
                   WHEN 'MultiPolygon' THEN feature ->> '$.geometry.coordinates'
                   END AS DOUBLE[][][][]) AS shape
        FROM features)
  WHERE movement_id IS NOT NULL AND list_min([len(polygon) FOR polygon IN shape]) > 0
    AND list_bool_and([len(ring) >= 4 AND ring[1] = ring[-1] FOR ring IN flatten(shape)])
    AND list_bool_and([len(p) = 2 AND list_count(p) = 2 FOR p IN flatten(flatten(shape))])
  QUALIFY row_number() OVER (PARTITION BY movement_id
    ORDER BY file_id DESC, feature_no DESC) = 1)"""

EDGES_CTE = """
edges AS (
  SELECT batch_id, riderid, driverid, min(actualtime) AS cost
  FROM route_quotes WHERE actualtime >= 0 GROUP BY ALL)"""

MATCHES_CTE = """
matches AS (SELECT DISTINCT batch_id, batch_time, riderid, driverid FROM plan_pairs WHERE executed),
last_quotes AS (
  SELECT * FROM route_quotes
  QUALIFY quote_id = max(quote_id) OVER (PARTITION BY batch_id, riderid, driverid))"""

_QUOTED_POINTS = """SELECT driver_lat, driver_lon FROM route_quotes
                    UNION SELECT pickup_lat, pickup_lon FROM route_quotes"""

QUOTED_LEGS_CTE = f"""{ZONE_MAP_CTE},{HISTORY_CTE},{build_zone_lookup_cte(_QUOTED_POINTS)},
quoted_legs AS (
  SELECT *, {ESTIMATE_EXPRS}
  FROM (SELECT q.*, d.movement_id AS sourceid, p.movement_id AS destid, p.city,
               {utc_hour('batch_time')} AS hod
        FROM route_quotes q
        LEFT JOIN zone_of d ON d.lat = driver_lat AND d.lon = driver_lon
        LEFT JOIN zone_of p ON p.lat = pickup_lat AND p.lon = pickup_lon)
  LEFT JOIN history USING (sourceid, destid, hod))"""
