"""DuckDB reference SQL for the `steps` queries."""

from hailgrid.plans import assignment_sql
from hailgrid.plans.assignment_sql import RIDES_CTE, SCORES_CTE
from hailgrid.plans.dispatch_sql import PAIRS_CTE
from hailgrid.plans.fleet_sql import UNRETIRED_CTE
from hailgrid.plans.shared_sql import (
    EDGES_CTE,
    HISTORY_CTE,
    MATCHES_CTE,
    MESSAGES_CTE,
    PINGS_CTE,
    QUOTED_LEGS_CTE,
    REQUESTS_CTE,
    STATUSES_CTE,
    build_query,
    utc_hour,
    window_start,
)

UNION_DRIVER_EVENTS = build_query(
    STATUSES_CTE,
    MESSAGES_CTE,
    "SELECT * FROM statuses UNION ALL SELECT * FROM arrived_statuses",
)

LAST_EVENT_TIME = build_query(
    STATUSES_CTE, "SELECT DISTINCT driverid, requesttime FROM latest_statuses"
)

FILTER_ACTIVE_DRIVERS = build_query(
    STATUSES_CTE, "SELECT * FROM latest_statuses WHERE active"
)

ATTACH_DRIVER_POSITIONS = build_query(
    STATUSES_CTE, PINGS_CTE, "SELECT * FROM roster JOIN positions USING (driverid)"
)

RETIRE_MATCHED_DRIVERS = build_query(
    STATUSES_CTE, MATCHES_CTE, UNRETIRED_CTE, "SELECT * FROM unretired"
)

CANDIDATE_PAIRS = build_query(
    PAIRS_CTE,
    """
SELECT batch_time, riderid, driverid, city, sourceid, destid,
       driver_lat, driver_lon, pickup_lat, pickup_lon
FROM pairs""",
)

RANK_CANDIDATES = build_query(
    PAIRS_CTE,
    "SELECT batch_time, riderid, driverid, city, avg, candidate_rank FROM pairs",
)

SLICE_TRAVEL_TIMES = build_query(
    HISTORY_CTE,
    REQUESTS_CTE,
    f"newest AS (SELECT {window_start('max(requesttime)')} + INTERVAL 2 MINUTE AS t FROM requests)",
    f"""
SELECT sourceid, destid, mean AS avg, deviation AS std
FROM history WHERE hod = (SELECT {utc_hour('t')} FROM newest)""",
)

ATTACH_TRAVEL_TIMES = build_query(
    QUOTED_LEGS_CTE,
    "SELECT quote_id, sourceid, destid, hod, mean AS avg, deviation AS std FROM quoted_legs",
)

OVERRIDE_SAME_ZONE = build_query(
    QUOTED_LEGS_CTE,
    """
SELECT quote_id, sourceid, destid, hod,
       IF(sourceid = destid, 0, mean) AS avg, IF(sourceid = destid, 300, deviation) AS std
FROM quoted_legs""",
)

FILL_MISSING_TIMES = build_query(
    QUOTED_LEGS_CTE, "SELECT quote_id, sourceid, destid, hod, avg, std FROM quoted_legs"
)

FINAL_PAIR_COST = build_query(
    QUOTED_LEGS_CTE,
    """
SELECT quote_id, IF(actualtime >= 0, actualtime, NULL) AS route_seconds, avg, std,
       coalesce(route_seconds, avg + 3 * std) AS cost
FROM quoted_legs""",
)

ATTACH_ROUTE_TIMES = build_query(SCORES_CTE, "SELECT * FROM priced")

ASSIGN_DISTRIBUTED = assignment_sql.ASSIGN_GREEDY

SCORE_ASSIGNMENTS = build_query(
    SCORES_CTE, "SELECT batch_id, plan_id, total_cost FROM scores"
)

BEST_ASSIGNMENT = build_query(SCORES_CTE, "SELECT * FROM winners")

JOIN_ASSIGNMENT = build_query(
    EDGES_CTE,
    MATCHES_CTE,
    """
SELECT batch_id, riderid, driverid, batch_time, driver_lat, driver_lon, pickup_lat, pickup_lon, cost
FROM (FROM last_quotes SEMI JOIN matches USING (batch_id, riderid, driverid))
LEFT JOIN edges USING (batch_id, riderid, driverid)""",
)

PROJECT_RIDES = build_query(
    RIDES_CTE, "SELECT * EXCLUDE (batch_label, batch_id) FROM rides"
)

WRITE_RIDES_CSV = build_query(RIDES_CTE, "SELECT * EXCLUDE (batch_id) FROM rides")
