"""DuckDB reference SQL for the `assignment` queries that have a unique correct result."""

from hailgrid.plans.shared_sql import (
    EDGES_CTE,
    MATCHES_CTE,
    REQUESTS_CTE,
    label,
    build_query,
)

SCORES_CTE = f"""{EDGES_CTE},
priced AS (
  SELECT * FROM (SELECT DISTINCT batch_id, riderid, driverid, plan_id FROM plan_pairs)
  LEFT JOIN edges USING (batch_id, riderid, driverid)),
scores AS (
  SELECT batch_id, plan_id, n_pairs, n_unpriced,
         (SELECT count(DISTINCT riderid) FROM edges e
          WHERE e.batch_id = p.batch_id AND NOT list_contains(p.served, e.riderid)) AS n_skipped,
         IF(n_unpriced = 0, total, NULL) AS total_cost, one_to_one
  FROM (SELECT batch_id, plan_id, count(*) AS n_pairs, count(*) - count(cost) AS n_unpriced,
               CAST(sum(cost) AS BIGINT) AS total, list(riderid) AS served,
               least(count(DISTINCT riderid), count(DISTINCT driverid)) = count(*) AS one_to_one
        FROM priced GROUP BY ALL) p),
checked AS (SELECT *, one_to_one AND n_unpriced = 0 AND n_skipped = 0 AS valid FROM scores),
winners AS (
  SELECT batch_id, plan_id, total_cost FROM checked WHERE valid
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY total_cost, plan_id) = 1)"""

RIDES_CTE = f"""{MATCHES_CTE},{REQUESTS_CTE},
rides AS (
  SELECT {label('batch_time')} AS batch_label, batch_id, riderid, driverid,
         (SELECT max(requesttime) FROM requests r
          WHERE r.riderid = q.riderid AND r.requesttime < q.batch_time) AS requesttime,
         pickup_lat, pickup_lon, driver_lat, driver_lon
  FROM last_quotes q SEMI JOIN matches USING (batch_id, riderid, driverid))"""

ASSIGN_GREEDY = build_query(
    EDGES_CTE,
    """
taking AS (
  SELECT DISTINCT batch_id, []::BIGINT[] AS riders, []::BIGINT[] AS drivers, NULL::BIGINT AS cost
  FROM edges
  UNION ALL
  SELECT batch_id, list_append(riders, riderid), list_append(drivers, driverid), e.cost
  FROM taking JOIN edges e USING (batch_id)
  WHERE NOT list_contains(riders, riderid) AND NOT list_contains(drivers, driverid)
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY e.cost, riderid, driverid) = 1)""",
    """
SELECT batch_id, riders[-1] AS riderid, drivers[-1] AS driverid, cost
FROM taking WHERE cost IS NOT NULL""",
)

SPLIT_BATCH_COMPONENTS = build_query(
    EDGES_CTE,
    """
rivals AS MATERIALIZED (
  SELECT DISTINCT batch_id, a.riderid, b.riderid AS rival
  FROM edges a JOIN edges b USING (batch_id, driverid)),
linked AS (
  SELECT batch_id, riderid, riderid AS origin FROM edges
  UNION
  SELECT batch_id, rival, origin FROM linked JOIN rivals USING (batch_id, riderid)
  WHERE origin < rival),
labelled AS (SELECT batch_id, riderid, min(origin) AS component FROM linked GROUP BY ALL)""",
    """
SELECT * FROM labelled
JOIN (SELECT batch_id, component, count(DISTINCT riderid) AS n_riders,
             count(DISTINCT driverid) AS n_drivers, count(*) AS n_edges
      FROM edges JOIN labelled USING (batch_id, riderid) GROUP BY ALL)
            USING (batch_id, component)""",
)

PIVOT_COST_MATRIX = build_query(
    """
cells AS (
  SELECT batch_id, riderid, driverid, CAST(sum(actualtime) AS BIGINT) AS cost,
         dense_rank() OVER (PARTITION BY batch_id ORDER BY riderid) AS row_no,
         dense_rank() OVER (PARTITION BY batch_id ORDER BY driverid) AS column_no,
         count(DISTINCT driverid) OVER (PARTITION BY batch_id) AS n_columns
  FROM route_quotes WHERE actualtime IS NOT NULL GROUP BY batch_id, riderid, driverid)""",
    """
SELECT batch_id, riderid, row_no, n_columns, list(column_no ORDER BY column_no) AS column_nos,
       list(driverid ORDER BY column_no) AS driverids, list(cost ORDER BY column_no) AS costs
FROM cells GROUP BY ALL""",
)

SCORE_PLANS = build_query(SCORES_CTE, "SELECT * FROM checked")

BEST_PLAN = build_query(
    SCORES_CTE,
    """
SELECT batch_id, riderid, plan_id, driverid, cost, total_cost
FROM priced JOIN winners USING (batch_id, plan_id)""",
)

EXPORT_RIDES = build_query(RIDES_CTE, "SELECT * FROM rides")
