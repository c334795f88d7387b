"""Local search: improve a plan until no driver swap or move to an idle driver lowers its cost."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from hailgrid.matching.groups import TaskLimits
from hailgrid.matching.solve import EDGE_COLUMNS, dense_ids, solve_by_size
from hailgrid.workspace import materialize, materialize_with_count


def improve_by_swaps(
    edges: DataFrame,
    plan: DataFrame,
    keys: Sequence[str],
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Run local search and return the final matches of the riders in `plan`.

    `plan` must be one-to-one and use only `edges`.
    """
    initial_matches = plan.selectExpr(*keys, "riderid", "driverid AS start_driverid")
    flagged_edges = edges.join(initial_matches, [*keys, "riderid"]).withColumn(
        "held", expr("driverid = start_driverid")
    )
    return solve_by_size(
        flagged_edges,
        keys,
        _swap_local,
        _swap_distributed,
        limits,
        (*EDGE_COLUMNS, "held"),
    )


def _swap_local(
    riders: np.ndarray, drivers: np.ndarray, costs: np.ndarray, held: np.ndarray
) -> np.ndarray:
    (riders, n_riders), (drivers, n_drivers) = dense_ids(riders), dense_ids(drivers)
    edge_keys = riders * n_drivers + drivers
    sort_order = np.argsort(edge_keys)
    edge_by_rider = np.empty(n_riders, dtype=np.int64)
    edge_by_rider[riders[held]] = np.flatnonzero(held)
    while True:
        rider_by_driver = np.full(n_drivers, -1)
        rider_by_driver[drivers[edge_by_rider]] = np.arange(n_riders)
        # For each edge, find the rider it would displace and their edge to the vacated driver.
        current = edge_by_rider[riders]
        displaced = rider_by_driver[drivers]
        swap_keys = displaced * n_drivers + drivers[current]
        swap_edges = sort_order[
            np.searchsorted(edge_keys, swap_keys, sorter=sort_order) % len(edge_keys)
        ]
        gain = (
            costs[current]
            - costs
            + np.where(
                displaced >= 0, costs[edge_by_rider[displaced]] - costs[swap_edges], 0
            )
        )
        moves = np.flatnonzero(
            (gain > 0) & ((displaced < 0) | (edge_keys[swap_edges] == swap_keys))
        )
        if len(moves) == 0:
            return edge_by_rider

        updated_drivers = set()
        for edge in moves[np.lexsort((edge_keys[moves], -gain[moves]))]:
            move_drivers = {drivers[edge], drivers[current[edge]]}
            if updated_drivers.isdisjoint(move_drivers):
                updated_drivers |= move_drivers
                edge_by_rider[riders[edge]] = edge
                if displaced[edge] >= 0:
                    edge_by_rider[displaced[edge]] = swap_edges[edge]


def _swap_distributed(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Iteratively apply every move that has the highest gain for both drivers it involves."""
    plan = materialize(edges.filter("held").select(*keys, *EDGE_COLUMNS))
    edges = materialize(edges.select(*keys, *EDGE_COLUMNS))
    swap_edges = edges.selectExpr(
        *keys, "riderid AS other", "driverid AS vacated", "cost AS back_cost"
    )
    new_edges_sql = """filter(array(struct(riderid, driverid, cost),
                                struct(other AS riderid, vacated AS driverid, back_cost AS cost)),
                          edge -> edge.riderid IS NOT NULL)"""
    gain = expr("own_cost - cost + IF(other IS NULL, 0, other_cost - back_cost)")
    while True:
        rider_matches = plan.selectExpr(
            *keys, "riderid", "driverid AS vacated", "cost AS own_cost"
        )
        driver_matches = plan.selectExpr(
            *keys, "driverid", "riderid AS other", "cost AS other_cost"
        )
        candidate_moves = (
            edges.join(rider_matches, [*keys, "riderid"])
            .filter("cost < own_cost")
            .join(driver_matches, [*keys, "driverid"], "left")
            .join(swap_edges, [*keys, "other", "vacated"], "left")
            .withColumn("gain", gain)
            .filter("gain > 0")
        )
        moves, n_moves = materialize_with_count(
            candidate_moves.withColumn(
                "involved", expr("explode(array(driverid, vacated))")
            )
            .groupBy(*keys, "involved")
            .agg(expr(f"max(struct(gain, {new_edges_sql} AS edges)).edges AS edges"))
            .groupBy(*keys, "edges")
            .count()
            .filter("count = 2")
            .select(*keys, inline("edges"))
        )
        if n_moves == 0:
            return plan
        plan = materialize(
            plan.join(moves, [*keys, "riderid"], "left_anti").unionByName(moves)
        )
