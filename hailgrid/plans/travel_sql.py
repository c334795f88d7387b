"""DuckDB reference SQL for the `travel` queries."""

from hailgrid.plans.shared_sql import (
    EDGES_CTE,
    ESTIMATE_EXPRS,
    HISTORY_CTE,
    ZONE_MAP_CTE,
    QUOTED_LEGS_CTE,
    TRIPS_CTE,
    build_query,
    utc_hour,
    build_zone_lookup_cte,
)

ZONE_PAIRS_CTE = f"""{HISTORY_CTE},
zone_pairs AS (
  SELECT *
  FROM (SELECT city, CAST(unnest(range(24)) AS INTEGER) AS hod,
               a.movement_id AS sourceid, b.movement_id AS destid
        FROM zones a JOIN zones b USING (city))
  LEFT JOIN history USING (sourceid, destid, hod))"""

ZONE_COST_MATRIX = build_query(
    ZONE_PAIRS_CTE,
    f"""
SELECT hod, sourceid, destid,
       CASE WHEN sourceid = destid THEN 'same_zone'
            WHEN mean IS NOT NULL AND deviation IS NOT NULL THEN 'history'
            WHEN mean IS NOT NULL OR deviation IS NOT NULL THEN 'partial'
            ELSE 'unknown' END AS basis,
       {ESTIMATE_EXPRS}, avg + 3 * std AS cost
FROM zone_pairs""",
)

TRAVEL_TIME_COVERAGE = build_query(
    ZONE_PAIRS_CTE,
    """
SELECT a.city, a.hod, count(*) FILTER (apart) AS n_pairs, count(a.mean) FILTER (apart) AS n_known,
       count(b.mean) FILTER (a.mean IS NULL) AS n_reverse_only,
       count(DISTINCT a.sourceid)
         - count(DISTINCT a.sourceid) FILTER (apart AND a.mean IS NOT NULL) AS n_cut_off,
       avg(a.mean) FILTER (apart) AS mean_seconds
FROM (SELECT *, sourceid != destid AS apart FROM zone_pairs) a
JOIN zone_pairs b ON a.hod = b.hod AND a.sourceid = b.destid AND a.destid = b.sourceid
GROUP BY ALL""",
)

COMPLETE_TRAVEL_TIMES = build_query(
    ZONE_PAIRS_CTE,
    """
legs AS MATERIALIZED (SELECT * FROM zone_pairs WHERE sourceid != destid AND mean > 0),
chains AS (
  SELECT hod, sourceid, destid, mean AS path_seconds, 1 AS n_legs FROM legs
  UNION ALL
  SELECT c.hod, c.sourceid, l.destid, min(path_seconds + mean), n_legs + 1
  FROM chains c JOIN legs l ON l.hod = c.hod AND l.sourceid = c.destid
  WHERE n_legs < (SELECT max(n) FROM (SELECT count(*) AS n FROM zones GROUP BY city))
  GROUP BY c.hod, c.sourceid, l.destid, n_legs)""",
    """
SELECT hod, sourceid, destid, path_seconds, n_legs
FROM zone_pairs LEFT JOIN chains USING (hod, sourceid, destid)
WHERE sourceid != destid AND (mean > 0) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY hod, sourceid, destid ORDER BY path_seconds, n_legs) = 1""",
)

REFRESH_TRAVEL_TIMES = build_query(
    ZONE_MAP_CTE,
    TRIPS_CTE,
    build_zone_lookup_cte(
        "SELECT lat, lon FROM trips UNION SELECT to_lat, to_lon FROM trips"
    ),
    f"""
measured AS (
  SELECT a.movement_id AS sourceid, b.movement_id AS destid, {utc_hour('pickup_time')} AS hod,
         avg(duration), stddev_samp(duration), exp(avg(ln(duration))),
           exp(stddev_samp(ln(duration))),
         count(*) AS n_trips
  FROM trips t JOIN zone_of a USING (lat, lon) JOIN zone_of b ON b.lat = to_lat AND b.lon = to_lon
  WHERE duration > 0 AND pickup_time IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 2),
known AS (SELECT DISTINCT * FROM travel_times)""",
    """
SELECT *, CAST(NULL AS BIGINT) AS n_trips, 'kept' AS change
FROM known ANTI JOIN measured USING (sourceid, destid, hod)
UNION ALL
SELECT m.*, IF(k.hod IS NULL, 'inserted', 'updated')
FROM measured m LEFT JOIN known k USING (sourceid, destid, hod)""",
)

ENRICH_ROUTE_TIMES = """
SELECT quote_id, batch_id, riderid, driverid,
       IF(way <= 0.0625,
          CAST(floor(60 + 8192 * way) AS BIGINT) + IF(pickup_lon > driver_lon, 15, 0),
          NULL) AS route_seconds,
       route_seconds - actualtime AS drift
FROM (SELECT *, abs(pickup_lon - driver_lon) + abs(pickup_lat - driver_lat) AS way
      FROM route_quotes)"""

FILL_UNROUTED_COSTS = build_query(
    QUOTED_LEGS_CTE,
    EDGES_CTE,
    """
SELECT batch_id, riderid, driverid, e.cost IS NOT NULL AS routed,
       coalesce(e.cost, avg + 3 * std) AS cost
FROM quoted_legs LEFT JOIN edges e USING (batch_id, riderid, driverid)
QUALIFY quote_id = max(quote_id) OVER (PARTITION BY batch_id, riderid, driverid)""",
)

ESTIMATE_ACCURACY = build_query(
    QUOTED_LEGS_CTE,
    """
SELECT city, basis, count(*) AS n_quotes, avg(actualtime) AS mean_actual,
       IF(basis = 'unknown', NULL, avg(avg)) AS mean_estimate,
       IF(basis = 'unknown', NULL, avg(abs(actualtime - avg))) AS mean_abs_error,
       IF(basis = 'unknown', NULL, count(*) FILTER (actualtime > avg + 3 * std)) AS n_over
FROM (SELECT *, CASE WHEN sourceid = destid THEN 'same_zone'
                     WHEN mean + deviation IS NOT NULL THEN 'history' ELSE 'unknown' END AS basis
      FROM quoted_legs WHERE actualtime >= 0 AND sourceid IS NOT NULL AND destid IS NOT NULL)
GROUP BY city, basis""",
)
