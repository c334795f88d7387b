"""DuckDB SQL reference implementations of the `geography` queries."""

from hailgrid.plans.shared_sql import (
    CELLS_CTE,
    BOUNDARY_DELIVERY_CTE,
    ZONE_MAP_CTE,
    PINGS_CTE,
    REQUESTS_CTE,
    TRIPS_CTE,
    build_zone_edges_cte,
    build_query,
    utc_hour,
    build_zone_lookup_cte,
)

_REQUEST_POINTS = "SELECT lat, lon FROM requests"

LOCATE_RIDERS = build_query(
    ZONE_MAP_CTE,
    REQUESTS_CTE,
    build_zone_lookup_cte(_REQUEST_POINTS),
    "SELECT * FROM requests JOIN zone_of_all USING (lat, lon)",
)

LOCATE_DRIVERS = build_query(
    ZONE_MAP_CTE,
    PINGS_CTE,
    build_zone_lookup_cte("SELECT lat, lon FROM pings"),
    "SELECT * EXCLUDE (city) FROM pings JOIN zone_of_all USING (lat, lon)",
)

ZONE_GEOMETRY_PROFILE = build_query(
    ZONE_MAP_CTE,
    """
rings AS (
  SELECT movement_id, polygon_no, ring_no, count(*) + 1 AS n_points,
         min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north,
         abs(fsum((x2 - x1) * (y1 + y2))) / 2 AS area
  FROM borders GROUP BY ALL)""",
    """
SELECT movement_id, CAST(count(*) FILTER (ring_no = 1) AS INTEGER) AS n_polygons,
       CAST(count(*) FILTER (ring_no > 1) AS INTEGER) AS n_holes,
       CAST(sum(n_points) AS INTEGER) AS n_points,
       min(west) AS min_lon, min(south) AS min_lat, max(east) AS max_lon, max(north) AS max_lat,
       sum(IF(ring_no = 1, area, -area)) AS area
FROM rings GROUP BY ALL""",
)

UNCOVERED_REQUESTS = build_query(
    ZONE_MAP_CTE,
    REQUESTS_CTE,
    build_zone_lookup_cte(_REQUEST_POINTS),
    """
outside AS (SELECT DISTINCT * FROM requests ANTI JOIN zone_of USING (lat, lon)),
nearest AS (
  SELECT lat, lon, city AS nearest_city,
         sqrt(pow(lon - x1 - t * (x2 - x1), 2) + pow(lat - y1 - t * (y2 - y1), 2)) AS distance
  FROM (SELECT *, greatest(0, least(1, ((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1))
                                       / nullif(pow(x2 - x1, 2) + pow(y2 - y1, 2), 0))) AS t
        FROM (SELECT DISTINCT lat, lon FROM outside)
        JOIN borders ON lat >= least(y1, y2) - 0.06 AND lat <= greatest(y1, y2) + 0.06)
  WHERE distance <= 0.05
  QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance, movement_id) = 1)""",
    "SELECT * FROM outside LEFT JOIN nearest USING (lat, lon)",
)

REZONING_IMPACT = build_query(
    ZONE_MAP_CTE,
    REQUESTS_CTE,
    BOUNDARY_DELIVERY_CTE,
    """
new_shapes AS (
  SELECT movement_id, city, shape FROM delivered
  UNION ALL SELECT * FROM shapes ANTI JOIN delivered USING (movement_id))""",
    build_zone_edges_cte("new_borders", "new_shapes"),
    build_zone_lookup_cte(_REQUEST_POINTS),
    build_zone_lookup_cte(_REQUEST_POINTS, "new_zone_of", "new_borders"),
    """
moves AS (
  SELECT a.movement_id AS old_zone, b.movement_id AS new_zone
  FROM (SELECT DISTINCT * FROM requests)
  LEFT JOIN zone_of a USING (lat, lon) LEFT JOIN new_zone_of b USING (lat, lon))""",
    """
SELECT movement_id,
  (SELECT count(*) FROM moves WHERE old_zone = movement_id) AS n_before,
  (SELECT count(*) FROM moves WHERE new_zone = movement_id) AS n_after,
  (SELECT count(*) FROM moves WHERE old_zone = movement_id AND new_zone = movement_id) AS n_stayed,
  (SELECT count(*) FROM moves WHERE old_zone = movement_id AND new_zone IS NULL) AS n_lost,
  (SELECT count(*) FROM moves WHERE old_zone IS NULL AND new_zone = movement_id) AS n_won
FROM new_shapes""",
)

ZONE_TRAVERSAL_ACTIVITY = build_query(
    ZONE_MAP_CTE,
    CELLS_CTE,
    build_zone_lookup_cte("SELECT lat, lon FROM cells"),
    """
SELECT movement_id, daytype, count(*) AS n_cells,
       CAST(sum(traversals) AS BIGINT) AS total_traversals,
       first(hexid ORDER BY traversals DESC, hexid) FILTER (traversals IS NOT NULL) AS busiest_hexid
FROM cells JOIN zone_of USING (lat, lon) GROUP BY ALL""",
)

ZONE_HOURLY_PICKUPS = build_query(
    ZONE_MAP_CTE,
    TRIPS_CTE,
    build_zone_lookup_cte("SELECT lat, lon FROM trips"),
    f"""
SELECT *, n_pickups / sum(n_pickups) OVER (PARTITION BY city, hod) AS city_share
FROM (SELECT movement_id, {utc_hour('pickup_time')} AS hod, city, count(*) AS n_pickups,
             count(DISTINCT floor(epoch(pickup_time) / 86400)) AS n_days
      FROM trips JOIN zone_of USING (lat, lon) WHERE pickup_time IS NOT NULL GROUP BY ALL)""",
)

APPROX_BUSIEST_PICKUP_POINTS = build_query(
    ZONE_MAP_CTE,
    """
origins AS (SELECT origin_block_latitude AS lat, origin_block_longitude AS lon FROM taxi_trips)""",
    build_zone_lookup_cte("SELECT lat, lon FROM origins"),
    """
SELECT lat, lon, city, count(*) AS approx_pickups
FROM origins JOIN zone_of USING (lat, lon) GROUP BY lat, lon, city
QUALIFY count(*) > 0.01e0 * sum(count(*)) OVER (PARTITION BY city)""",
)
