"""Queries that solve, score and compare the assignment problems in the route quote log."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.matching import summaries
from hailgrid.matching.auction import match_by_auction
from hailgrid.matching.components import describe_components
from hailgrid.matching.greedy import match_greedy
from hailgrid.matching.min_cost import match_min_cost
from hailgrid.matching.swaps import improve_by_swaps
from hailgrid.operators import proposals, quotes
from hailgrid.plans.inputs import Inputs
from hailgrid.sources.rides import RIDE, read_rides, write_rides
from hailgrid.sources.tables import read_table
from hailgrid.workspace import materialize, make_scratch_path, run_concurrently

BY_BATCH = ("batch_id",)

# Maximum relative optimality gap that near-optimal matching accepts in exchange for speed.
COST_TOLERANCE = 0.05


def assign_min_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's optimal assignment as one row per rider, with batch totals."""
    edges = _read_edges(spark, folder)
    riders = summaries.summarise_riders(
        edges, match_min_cost(edges, BY_BATCH), BY_BATCH
    )
    return summaries.with_match_totals(riders.drop("n_edges"), BY_BATCH)


def assign_greedy(spark: SparkSession, folder: str) -> DataFrame:
    """Match riders to drivers by repeatedly selecting the lowest-cost remaining pair."""
    return match_greedy(_read_edges(spark, folder), BY_BATCH)


def assign_near_optimal(spark: SparkSession, folder: str) -> DataFrame:
    """Return a maximum-cardinality matching with total cost guaranteed within 5% of optimal."""
    edges = _read_edges(spark, folder)
    matches = match_by_auction(edges, BY_BATCH, COST_TOLERANCE)
    return summaries.summarise_riders(edges, matches, BY_BATCH)


def split_batch_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each rider with its connected component in the rider-driver graph.

    Each component can be solved independently.
    """
    return describe_components(_read_edges(spark, folder), BY_BATCH)


def pivot_cost_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's costs as a sparse matrix with one row per rider."""
    return quotes.build_sparse_cost_matrix(read_table(spark, folder, "route_quotes"))


def score_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each proposed plan's total pickup time and check that it is a valid assignment."""
    edges = _read_edges(spark, folder)
    plan_costs = proposals.join_plan_costs(
        read_table(spark, folder, "plan_pairs"), edges
    )
    return proposals.score_plans(plan_costs, edges)


def best_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rider-driver pairs of each batch's lowest-cost valid plan."""
    return proposals.select_best_plan_pairs(
        read_table(spark, folder, "plan_pairs"), _read_edges(spark, folder)
    )


def improve_plan_by_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Improve each batch's best plan until no driver swap reduces its total cost."""
    initial_plan = materialize(best_plan(spark, folder))
    improved_plan = improve_by_swaps(_read_edges(spark, folder), initial_plan, BY_BATCH)
    join_keys = ["batch_id", "riderid"]
    before = initial_plan.selectExpr(
        *join_keys, "driverid AS start_driverid", "total_cost AS start_total"
    )
    after = summaries.with_match_totals(improved_plan, BY_BATCH).selectExpr(
        *join_keys, "driverid", "cost", "batch_cost AS final_total"
    )
    return before.join(after, join_keys)


def compare_assignment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the size and cost of the optimal, greedy and executed assignments per batch."""
    edges = _read_edges(spark, folder)
    optimal, greedy = run_concurrently(
        spark,
        lambda: match_min_cost(edges, BY_BATCH),
        lambda: match_greedy(edges, BY_BATCH),
    )
    executed_pairs = proposals.executed(read_table(spark, folder, "plan_pairs"))
    executed = proposals.filter_matched_pairs(edges, executed_pairs)
    methods = {"optimal": optimal, "greedy": greedy, "executed": executed}
    return summaries.compare_methods(edges, methods, BY_BATCH)


def export_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Write executed matches with request times and positions to ride files and read them back."""
    path = make_scratch_path(spark, "rides")
    schema = f"batch_id BIGINT, {RIDE}"
    write_rides(Inputs(spark, folder).rides, path, schema)
    return read_rides(spark, path, schema)


def _read_edges(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.build_cost_edges(read_table(spark, folder, "route_quotes"))
