"""Dispatch reports on service levels, shortlist cost, and supply and demand by zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hailgrid.functions.times import (
    HOUR_SECONDS,
    floor_time,
    hour_of_day,
    seconds_between,
)
from hailgrid.operators.batches import BATCH_KEYS, count_by_zone
from hailgrid.operators.candidates import Candidates, is_shortlisted
from hailgrid.operators.estimates import EstimateRules, history
from hailgrid.operators.neighbours import DistanceMetric, find_drivers_in_radius
from hailgrid.operators.ordering import add_group_row_number
from hailgrid.operators.routing import StreetGridProvider
from hailgrid.workspace import materialize


def compute_service_levels(
    outcomes: DataFrame, rules: EstimateRules = EstimateRules()
) -> DataFrame:
    """Compute match counts and the mean and exact p90 wait time per city and hour.

    Wait time is measured from request to pickup, and is null for rides with an unknown cost.
    """
    group_keys = ["city", "hour_start"]
    is_unknown_cost = col("cost") >= rules.unknown
    wait_seconds = seconds_between("requesttime", "batch_time") + col("cost")
    riders = outcomes.filter("city IS NOT NULL").select(
        "city",
        floor_time("batch_time", HOUR_SECONDS).alias("hour_start"),
        "riderid",
        expr("outcome = 'matched' AS matched"),
        is_unknown_cost.alias("unknown"),
        when(~is_unknown_cost, wait_seconds).alias("wait"),
    )
    ranked = add_group_row_number(
        riders.withColumn("has_wait", isnotnull("wait")),
        [*group_keys, "has_wait"],
        ["wait", "riderid"],
        "place",
        total="n_waits",
    )
    return ranked.groupBy(*group_keys).agg(
        count("*").alias("n_riders"),
        count_if("matched").alias("n_matched"),
        count_if("unknown").alias("n_unknown_cost"),
        avg("wait").alias("mean_wait"),
        expr("min(wait) FILTER (WHERE 10 * place >= 9 * n_waits) AS p90_wait"),
    )


def evaluate_shortlist_factors(
    candidates: Candidates,
    provider: StreetGridProvider,
    factors: Sequence[int] = (1, 2, 4),
) -> DataFrame:
    """Count routing calls and requests with a best driver shortlisted, per city and factor.

    Pairs and calls are counted at lane level. Each rider's best drivers come from a
    nearest-neighbour search using the provider's own metric, which avoids a rider-driver cross
    join within each batch.
    """
    lane_keys = [*BATCH_KEYS, "sourceid", "destid"]
    lanes = materialize(
        candidates.lanes().selectExpr(
            *lane_keys,
            "candidate_rank",
            "n_riders",
            "zone_riders * zone_drivers AS n_pairs"
        )
    )
    time_metric = DistanceMetric(
        provider.unrounded_seconds, slack=1 + max(-provider.eastbound_seconds, 0)
    )
    nearest_drivers = find_drivers_in_radius(
        candidates.riders, candidates.drivers, 1, time_metric
    )
    best_per_rider = (
        nearest_drivers.groupBy(*lane_keys, "riderid")
        .agg(F.min(provider.seconds()).alias("seconds"))
        .join(lanes, lane_keys)
        .groupBy(*BATCH_KEYS, "riderid", "n_riders")
        .agg(
            F.min(struct(isnull("seconds"), "seconds", "candidate_rank")).alias("best")
        )
        .selectExpr(
            "city",
            "best.candidate_rank",
            "n_riders",
            "0L AS n_pairs",
            "1L AS n_requests",
        )
    )
    shortlisted = is_shortlisted(col("factor")).cast("int")
    return (
        best_per_rider.union(
            lanes.selectExpr("city", "candidate_rank", "n_riders", "n_pairs", "0L")
        )
        .withColumn("factor", explode(lit(list(factors))))
        .groupBy("city", "factor")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.sum(col("n_pairs") * shortlisted).alias("n_calls"),
            F.sum("n_requests").alias("n_requests"),
            F.sum(col("n_requests") * shortlisted).alias("n_best_found"),
        )
    )


def compute_zone_supply_demand(
    riders: DataFrame,
    drivers: DataFrame,
    travel_times: DataFrame,
    nearby_seconds: float = 300,
) -> DataFrame:
    """Count riders, drivers, and drivers within `nearby_seconds`, per batch and zone."""
    zone_counts = materialize(count_by_zone(riders, drivers))
    short_legs = history(travel_times).filter(col("avg") <= nearby_seconds)
    neighbour_supply = (
        zone_counts.filter("n_drivers > 0")
        .withColumns({"sourceid": col("movement_id"), "hod": hour_of_day("batch_time")})
        .join(short_legs.filter("sourceid != destid"), ["sourceid", "hod"])
        .groupBy(*BATCH_KEYS, col("destid").alias("movement_id"))
        .agg(F.sum("n_drivers").alias("next_door"))
    )
    return zone_counts.join(
        neighbour_supply, [*BATCH_KEYS, "movement_id"], "left"
    ).selectExpr(
        "batch_time",
        "movement_id",
        "n_riders",
        "n_drivers",
        "n_drivers + coalesce(next_door, 0) AS n_nearby",
    )
