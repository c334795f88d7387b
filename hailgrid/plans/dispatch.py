"""Queries that run dispatch, or one of its stages, over the event logs."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.dispatch import reports
from hailgrid.dispatch.batch import dispatch, dispatch_by_local_hours
from hailgrid.dispatch.ledger import RideLedger
from hailgrid.dispatch.policy import GREEDY, MIN_COST, DispatchPolicy, Method
from hailgrid.dispatch.replay import replay
from hailgrid.operators import batches, neighbours
from hailgrid.operators.candidates import price_pairs
from hailgrid.operators.routing import RouteProvider, StreetGridProvider
from hailgrid.plans.inputs import Inputs
from hailgrid.workspace import make_scratch_path

PAIR = ("batch_time", "riderid", "driverid", "city")


def batch_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Group requests into two-minute batches, keeping one per rider and adding its zone."""
    tables = Inputs(spark, folder)
    return batches.riders_per_batch(tables["rider_requests"], tables.index)


def batch_driver_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active drivers and their positions as of each batch time."""
    tables = Inputs(spark, folder)
    return batches.drivers_per_batch(*tables.event_logs(), tables.index)


def count_supply_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count in-zone riders and drivers, candidate pairs and the driver shortage per batch."""
    return batches.count_by_batch(*Inputs(spark, folder).batches)


def zone_supply_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count waiting riders, in-zone drivers and drivers within five minutes per batch and zone."""
    tables = Inputs(spark, folder)
    return reports.compute_zone_supply_demand(*tables.batches, tables["travel_times"])


def estimate_pair_times(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the pickup time of every rider-driver pair in each batch from historical data."""
    pairs = Inputs(spark, folder).candidates.pairs()
    return pairs.select(*PAIR, "sourceid", "destid", "avg", "std")


def shortlist_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs whose estimated pickup time ranks well enough to justify a routing call."""
    shortlist = Inputs(spark, folder).candidates.shortlist()
    return shortlist.select(*PAIR, "avg", "candidate_rank", "n_riders")


def price_candidate_pairs(
    spark: SparkSession, folder: str, provider: RouteProvider = StreetGridProvider()
) -> DataFrame:
    """Compute each pair's cost: its route time if shortlisted, otherwise a pessimistic estimate."""
    pairs = Inputs(spark, folder).candidates.pairs()
    return price_pairs(pairs, provider).select(*PAIR, "route_seconds", "cost")


def shortlist_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare routing call counts and best-driver recall across three shortlist sizes."""
    return reports.evaluate_shortlist_factors(
        Inputs(spark, folder).candidates, StreetGridProvider()
    )


def nearest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest active drivers for each rider."""
    return neighbours.find_nearest_drivers(*Inputs(spark, folder).batches)


def assign_first_come(spark: SparkSession, folder: str) -> DataFrame:
    """Match in FIFO order, pairing the longest-waiting rider with the longest-idle driver."""
    return batches.pair_fifo(*Inputs(spark, folder).batches)


def dispatch_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a distinct driver to each rider in each batch, minimising total pickup time."""
    tables = Inputs(spark, folder)
    output_path = make_scratch_path(spark, "dispatch")
    return dispatch(
        *tables.event_logs(), tables["zones"], tables["travel_times"], output_path
    )


def dispatch_local_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch as in `dispatch_batch`, using the travel times for each city's local hour."""
    tables = Inputs(spark, folder)
    base_dfs = [tables[name] for name in ("zones", "travel_times", "city_time_zones")]
    return dispatch_by_local_hours(
        *tables.event_logs(), *base_dfs, make_scratch_path(spark, "dispatch")
    )


def replay_dispatch_min_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the logs by batch with min-cost matching, removing matched drivers from the pool."""
    return _replay_dispatch(Inputs(spark, folder), MIN_COST).select(
        "batch_time", "riderid", "city", "requesttime", "outcome", "driverid", "cost"
    )


def dispatch_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute match rates and wait times per city and hour under continuous dispatch."""
    return reports.compute_service_levels(
        _replay_dispatch(Inputs(spark, folder), GREEDY)
    )


def _replay_dispatch(tables: Inputs, method: Method) -> DataFrame:
    ledger = RideLedger(tables.spark, make_scratch_path(tables.spark, "replay"))
    policy = DispatchPolicy(method)
    replay(*tables.event_logs(), tables.index, tables["travel_times"], ledger, policy)
    return ledger.outcomes()
