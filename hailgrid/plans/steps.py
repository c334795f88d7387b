"""Queries that expose intermediate dispatch steps, for tracing how a ride was assigned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from hailgrid.functions.times import hour_of_day
from hailgrid.matching.greedy import greedy_across_tasks
from hailgrid.operators import estimates, fleet, messages, proposals, quotes
from hailgrid.operators.batches import build_all_pairs, with_batch_time
from hailgrid.operators.candidates import with_cost
from hailgrid.operators.events import usable
from hailgrid.operators.routing import ENDPOINT_COLUMNS
from hailgrid.plans.assignment import BY_BATCH, score_plans
from hailgrid.plans.dispatch import PAIR
from hailgrid.plans.inputs import Inputs
from hailgrid.sources.rides import RIDE, read_rides, write_rides
from hailgrid.sources.tables import read_table
from hailgrid.workspace import make_scratch_path


def union_driver_events(spark: SparkSession, folder: str) -> DataFrame:
    """Union valid landed statuses with valid statuses from the topic, keeping duplicates."""
    tables = Inputs(spark, folder)
    topic_statuses = messages.filter_valid_statuses(
        messages.decode(tables["topic_messages"])
    )
    return fleet.append_status_events(usable(tables["driver_status"]), topic_statuses)


def last_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp of each driver's latest status event."""
    return fleet.get_latest_event_times(read_table(spark, folder, "driver_status"))


def filter_active_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's latest status events, filtered to activations."""
    return fleet.get_latest_status_events(
        read_table(spark, folder, "driver_status")
    ).filter("active")


def attach_driver_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Join active drivers to their latest position, dropping drivers without one."""
    tables = Inputs(spark, folder)
    positions = fleet.get_latest_positions(tables["driver_pings"])
    return fleet.get_active_drivers(tables["driver_status"]).join(positions, "driverid")


def retire_matched_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return active drivers, excluding those matched since their latest activation."""
    tables = Inputs(spark, folder)
    latest_matches = fleet.get_latest_matches(proposals.executed(tables["plan_pairs"]))
    active_drivers = fleet.get_active_drivers(tables["driver_status"])
    return fleet.exclude_matched_since(active_drivers, "active_at", latest_matches)


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rider-driver pairs in each batch, with their zones and positions."""
    pairs = build_all_pairs(*Inputs(spark, folder).batches)
    return pairs.select(*PAIR, "sourceid", "destid", *ENDPOINT_COLUMNS)


def rank_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each rider's candidate pairs by estimated travel time; ties share a rank."""
    return (
        Inputs(spark, folder).candidates.pairs().select(*PAIR, "avg", "candidate_rank")
    )


def slice_travel_times(
    spark: SparkSession, folder: str, hour: int | None = None
) -> DataFrame:
    """Return travel times for one hour of the day, defaulting to the latest batch's hour."""
    tables = Inputs(spark, folder)
    if hour is None:
        requests = with_batch_time(tables["rider_requests"], "requesttime")
        hour = requests.select(hour_of_day(F.max("batch_time"))).first()[0]
    return estimates.history(tables["travel_times"], [hour]).drop("hod")


def attach_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Join each quoted leg to its historical mean and standard deviation, where available."""
    tables = Inputs(spark, folder)
    legs = quotes.with_legs(tables["route_quotes"], tables.index)
    legs_with_history = estimates.attach_history(
        legs, estimates.history(tables["travel_times"])
    )
    return legs_with_history.select("quote_id", *estimates.LEG_KEYS, "avg", "std")


def override_same_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the fixed same-zone estimate to the output of `attach_travel_times`."""
    return estimates.override_same_zone(attach_travel_times(spark, folder))


def fill_missing_times(spark: SparkSession, folder: str) -> DataFrame:
    """Fill estimates still null after `override_same_zone` with the unknown-time sentinel."""
    return estimates.fill_unknown(override_same_zone(spark, folder))


def final_pair_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each quote's cost from its route time, falling back to the pessimistic estimate."""
    tables = Inputs(spark, folder)
    estimated = quotes.with_estimates(
        tables["route_quotes"], tables.index, tables["travel_times"]
    )
    routed = estimated.withColumn(
        "route_seconds", expr("IF(actualtime >= 0, actualtime, NULL)")
    )
    return with_cost(routed).select("quote_id", "route_seconds", "avg", "std", "cost")


def attach_route_times(spark: SparkSession, folder: str) -> DataFrame:
    """Join each proposed pair to its route time, which is null for unrouted pairs."""
    tables = Inputs(spark, folder)
    return proposals.join_plan_costs(
        tables["plan_pairs"], quotes.build_cost_edges(tables["route_quotes"])
    )


def assign_distributed(
    spark: SparkSession, folder: str, task_edges: int = 1000
) -> DataFrame:
    """Run greedy assignment for small executors, capping a task at `task_edges` edges per batch."""
    edges = quotes.build_cost_edges(read_table(spark, folder, "route_quotes"))
    return greedy_across_tasks(edges, BY_BATCH, task_edges)


def score_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each proposed plan's total pickup time, or null if any pair has no route time."""
    return score_plans(spark, folder).select(*proposals.PLAN_KEYS, "total_cost")


def best_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cheapest valid plan in each batch, with its total cost."""
    return proposals.select_cheapest_valid_plans(score_plans(spark, folder))


def join_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return executed pairs with their batch time, positions and route time."""
    tables = Inputs(spark, folder)
    matches = proposals.executed(tables["plan_pairs"])
    return proposals.get_match_quotes(matches, tables["route_quotes"])


def project_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Project executed pairs to rides: rider, driver, request time, pickup and driver position."""
    return Inputs(spark, folder).rides.select(StructType.fromDDL(RIDE).names)


def write_rides_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write rides in the dispatch CSV format and read them back."""
    path = make_scratch_path(spark, "rides")
    write_rides(Inputs(spark, folder).rides, path)
    return read_rides(spark, path)
