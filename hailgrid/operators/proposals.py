"""Score and select proposed plans, and audit executed plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, unix_micros

from hailgrid.operators.events import usable
from hailgrid.operators.fleet import STATUS_COLUMNS
from hailgrid.operators.ordering import asof_join
from hailgrid.operators.quotes import PAIR_KEYS, last_quotes
from hailgrid.operators.skew import salted_join
from hailgrid.workspace import materialize

PLAN_KEYS = ("batch_id", "plan_id")
MATCH_COLUMNS = ("batch_id", "batch_time", "riderid", "driverid")


def executed(plan_pairs: DataFrame) -> DataFrame:
    """Return the plan pairs whose driver was dispatched."""
    return plan_pairs.filter("executed")


def get_last_dispatch_micros(plan_pairs: DataFrame) -> int | None:
    """Return the latest dispatch time in epoch microseconds, or None if there are no dispatches."""
    return executed(plan_pairs).agg(unix_micros(F.max("batch_time"))).first()[0]


def join_plan_costs(plan_pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each plan's distinct pairs to their `cost`, which is null if no edge matches."""
    pairs = plan_pairs.select(*PLAN_KEYS, "riderid", "driverid").distinct()
    return pairs.join(edges, list(PAIR_KEYS), "left")


def score_plans(pair_costs: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the total cost and validity of each plan in the output of `join_plan_costs`.

    A plan is valid if it is one-to-one, has a cost for every pair and covers every servable rider.
    """
    plan_stats = pair_costs.groupBy(*PLAN_KEYS).agg(
        count("*").alias("n_pairs"),
        expr("count_if(cost IS NULL) AS n_unpriced"),
        F.sum("cost").alias("priced_cost"),
        count_distinct("driverid").alias("n_drivers"),
    )
    servable_riders = edges.selectExpr(
        "batch_id", "riderid", "true AS servable"
    ).distinct()
    rider_counts = (
        pair_costs.select(*PLAN_KEYS, "riderid")
        .distinct()
        .join(servable_riders, ["batch_id", "riderid"], "left")
        .groupBy(*PLAN_KEYS)
        .agg(count("*").alias("n_riders"), count("servable").alias("n_served"))
    )
    servable_counts = servable_riders.groupBy("batch_id").agg(
        count("*").alias("n_servable")
    )
    return (
        salted_join(
            plan_stats.join(rider_counts, list(PLAN_KEYS)),
            servable_counts,
            ["batch_id"],
            spread_by=["plan_id"],
            how="left",
        )
        .selectExpr(
            *PLAN_KEYS,
            "n_pairs",
            "n_unpriced",
            "coalesce(n_servable, 0) - n_served AS n_skipped",
            "IF(n_unpriced = 0, priced_cost, NULL) AS total_cost",
            "n_riders = n_pairs AND n_drivers = n_pairs AS one_to_one",
        )
        .selectExpr("*", "one_to_one AND n_unpriced = 0 AND n_skipped = 0 AS valid")
    )


def select_best_plan_pairs(plan_pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the pairs of each batch's cheapest valid plan, breaking ties by lowest plan id."""
    pair_costs = materialize(join_plan_costs(plan_pairs, edges))
    best_plans = select_cheapest_valid_plans(score_plans(pair_costs, edges))
    return salted_join(pair_costs, best_plans, PLAN_KEYS, spread_by=["riderid"]).select(
        "batch_id", "riderid", "plan_id", "driverid", "cost", "total_cost"
    )


def select_cheapest_valid_plans(scores: DataFrame) -> DataFrame:
    """Return `(batch_id, plan_id, total_cost)` for each batch's best plan from `score_plans`."""
    return (
        scores.filter("valid")
        .groupBy("batch_id")
        .agg(F.min(struct("total_cost", "plan_id")).alias("best"))
        .select("batch_id", "best.plan_id", "best.total_cost")
    )


def get_match_quotes(matches: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the `last_quotes` rows for the pairs in `matches`."""
    return filter_matched_pairs(last_quotes(quotes), matches)


def filter_matched_pairs(pairs: DataFrame, matches: DataFrame) -> DataFrame:
    return pairs.join(
        matches.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_semi"
    )


def build_executed_rides(
    plan_pairs: DataFrame, quotes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return executed matches with both positions and the rider's latest prior `requesttime`."""
    request_times = usable(requests).selectExpr(
        "riderid", "requesttime AS batch_time", "requesttime"
    )
    rides = get_match_quotes(executed(plan_pairs), quotes)
    return asof_join(rides, request_times, ["riderid"], "batch_time")


def audit_executed_matches(plan_pairs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Label each executed match with the first driver pool rule it violates, or 'ok'."""
    booking_keys = ["driverid", "batch_time"]
    matches = executed(plan_pairs).select(*MATCH_COLUMNS).distinct()
    bookings = matches.groupBy(*booking_keys).agg(count("*").alias("n_riders"))
    status_events = usable(statuses).select(
        "driverid",
        col("requesttime").alias("batch_time"),
        struct(*STATUS_COLUMNS).alias("status"),
    )
    dispatches = bookings.selectExpr(*booking_keys, "batch_time AS last_sent")
    driver_history = status_events.unionByName(dispatches, allowMissingColumns=True)
    findings = asof_join(
        bookings, driver_history, ["driverid"], "batch_time"
    ).selectExpr(
        *booking_keys,
        "status.requesttime AS status_time",
        """CASE WHEN status IS NULL THEN 'no_status'
                WHEN NOT status.active THEN 'inactive'
                WHEN n_riders > 1 THEN 'double_booked'
                WHEN last_sent > status.requesttime THEN 'not_reactivated'
                ELSE 'ok' END AS finding""",
    )
    return matches.join(findings, booking_keys).select(
        *MATCH_COLUMNS, "status_time", "finding"
    )
