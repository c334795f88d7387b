"""DuckDB SQL reference implementations of the `dispatch` queries with a unique correct result."""

from hailgrid.plans.shared_sql import (
    ESTIMATE_EXPRS,
    HISTORY_CTE,
    ZONE_MAP_CTE,
    PINGS_CTE,
    REQUESTS_CTE,
    STATUSES_CTE,
    build_query,
    utc_hour,
    window_start,
    build_zone_lookup_cte,
)

BATCHES_CTE = f"""{ZONE_MAP_CTE},{REQUESTS_CTE},{STATUSES_CTE},{PINGS_CTE},
{build_zone_lookup_cte('SELECT lat, lon FROM requests UNION SELECT lat, lon FROM pings')},
riders AS (
  SELECT *
  FROM (SELECT {window_start('requesttime')} + INTERVAL 2 MINUTE AS batch_time, * FROM requests
        QUALIFY row_number() OVER (
          PARTITION BY batch_time, riderid ORDER BY requesttime DESC, lat DESC, lon DESC) = 1)
  LEFT JOIN zone_of USING (lat, lon)),
seen_statuses AS (
  SELECT * FROM (SELECT DISTINCT batch_time FROM riders) JOIN statuses ON requesttime < batch_time
  QUALIFY row_number() OVER (
    PARTITION BY batch_time, driverid ORDER BY requesttime DESC, active DESC) = 1),
pool AS (
  SELECT batch_time, s.driverid, requesttime AS active_at, lat, lon, movement_id, city
  FROM (FROM seen_statuses WHERE active) s
  ASOF JOIN track t ON s.driverid = t.driverid AND batch_time > pingtime
  JOIN zone_of USING (lat, lon)),
people AS (
  SELECT batch_time, city, movement_id, riderid, NULL::BIGINT AS driverid FROM riders
  WHERE city IS NOT NULL
  UNION ALL SELECT batch_time, city, movement_id, NULL, driverid FROM pool)"""

PAIRS_CTE = f"""{BATCHES_CTE},{HISTORY_CTE},
pairs AS (
  SELECT *, CAST(rank() OVER (PARTITION BY batch_time, riderid ORDER BY avg) AS INTEGER)
         AS candidate_rank,
         CAST(floor(60 + 8192 * (abs(dx) + abs(dy))) AS BIGINT) + IF(dx > 0, 15, 0) AS true_seconds
  FROM (SELECT *, {ESTIMATE_EXPRS}, pickup_lon - driver_lon AS dx, pickup_lat - driver_lat AS dy
        FROM (SELECT batch_time, riderid, driverid, city, n_riders, active_at,
                     d.movement_id AS sourceid, r.movement_id AS destid,
                       {utc_hour('batch_time')} AS hod,
                     d.lat AS driver_lat, d.lon AS driver_lon, r.lat AS pickup_lat,
                       r.lon AS pickup_lon
              FROM (SELECT *, count(*) OVER (PARTITION BY batch_time, city) AS n_riders
                    FROM riders) r
              JOIN pool d USING (batch_time, city))
        LEFT JOIN history USING (sourceid, destid, hod)))"""

BATCH_RIDERS = build_query(BATCHES_CTE, "SELECT * FROM riders")

BATCH_DRIVER_POOL = build_query(BATCHES_CTE, "SELECT * FROM pool")

COUNT_SUPPLY_DEMAND = build_query(
    BATCHES_CTE,
    """
SELECT batch_time, city, count(riderid) AS n_riders, count(driverid) AS n_drivers,
       n_riders * n_drivers AS n_pairs, greatest(n_riders - n_drivers, 0) AS shortage
FROM people GROUP BY batch_time, city""",
)

ZONE_SUPPLY_DEMAND = build_query(
    BATCHES_CTE,
    HISTORY_CTE,
    f"""
SELECT batch_time, movement_id, n_riders, n_drivers,
       n_drivers + (SELECT count(*) FROM pool d JOIN history ON sourceid = d.movement_id
                    WHERE d.batch_time = z.batch_time AND d.city = z.city AND destid = z.movement_id
                      AND sourceid != destid AND hod = {utc_hour('d.batch_time')} AND mean <= 300)
                        AS n_nearby
FROM (SELECT batch_time, city, movement_id, count(riderid) AS n_riders, count(driverid) AS n_drivers
      FROM people GROUP BY ALL) z""",
)

ESTIMATE_PAIR_TIMES = build_query(
    PAIRS_CTE,
    "SELECT batch_time, riderid, driverid, city, sourceid, destid, avg, std FROM pairs",
)

SHORTLIST_CANDIDATES = build_query(
    PAIRS_CTE,
    """
SELECT batch_time, riderid, driverid, city, avg, candidate_rank, n_riders
FROM pairs WHERE candidate_rank <= 2 * n_riders""",
)

PRICE_CANDIDATE_PAIRS = build_query(
    PAIRS_CTE,
    """
SELECT batch_time, riderid, driverid, city,
       IF(candidate_rank <= 2 * n_riders, true_seconds, NULL) AS route_seconds,
       coalesce(route_seconds, avg + 3 * std) AS cost
FROM pairs""",
)

SHORTLIST_TRADEOFF = build_query(
    PAIRS_CTE,
    """
SELECT city, factor, count(*) AS n_pairs, count(*) FILTER (listed) AS n_calls,
       count(DISTINCT (batch_time, riderid)) AS n_requests,
       count(DISTINCT (batch_time, riderid)) FILTER (listed AND true_seconds = best) AS n_best_found
FROM (SELECT *, candidate_rank <= factor * n_riders AS listed
      FROM (SELECT *, unnest([1, 2, 4]) AS factor,
                   min(true_seconds) OVER (PARTITION BY batch_time, riderid) AS best
            FROM pairs))
GROUP BY ALL""",
)

NEAREST_DRIVERS = build_query(
    PAIRS_CTE,
    """
SELECT batch_time, riderid,
       CAST(row_number() OVER (PARTITION BY batch_time, riderid
         ORDER BY distance, driverid) AS INTEGER) AS place,
       driverid, distance
FROM (SELECT *, sqrt(dx * dx + dy * dy) AS distance FROM pairs)
QUALIFY place <= 5""",
)

ASSIGN_FIRST_COME = build_query(
    BATCHES_CTE,
    """
SELECT batch_time, riderid, city, queue_no, driverid
FROM (SELECT *, row_number() OVER (PARTITION BY batch_time, city
      ORDER BY requesttime, riderid) AS queue_no
      FROM riders WHERE city IS NOT NULL)
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY batch_time, city
      ORDER BY active_at, driverid) AS queue_no
           FROM pool) USING (batch_time, city, queue_no)""",
)
