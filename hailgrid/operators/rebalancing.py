"""Rebalance idle drivers across zones according to historical demand.

Drivers in the same zone are interchangeable, so the problem is solved on per-zone counts. Its size
depends on the number of zones in a city rather than on the fleet size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, struct

from hailgrid.matching.groups import apply_per_group
from hailgrid.operators.ordering import add_group_row_number
from hailgrid.operators.skew import join_skewed
from hailgrid.workspace import materialize

# Minimum path improvement in seconds. Prevents floating-point error from creating search cycles.
_ROUNDING_TOLERANCE = 1e-7


def rebalance(
    drivers: DataFrame, zones: DataFrame, pickups: DataFrame, legs: DataFrame
) -> DataFrame:
    """Assign each driver a `destid` so that all zone targets are met at minimum total driving time.

    `drivers` has a `movement_id`, `pickups` has `n_pickups` per zone, and `legs` has the `avg`
    travel time for every zone pair in a city. Adds each move's `seconds` and the city-wide total,
    `city_seconds`.
    """
    targets = materialize(compute_zone_targets(drivers, zones, pickups))
    sources = targets.filter("n_drivers > 0").selectExpr(
        "city", "movement_id AS sourceid", "n_drivers"
    )
    destinations = targets.filter("target > 0").selectExpr(
        "movement_id AS destid", "target", "settled"
    )
    options = legs.selectExpr("sourceid", "destid", "avg AS seconds")
    options = options.join(sources, "sourceid").join(destinations, "destid")
    options = options.withColumn(
        "seconds", expr("IF(settled, int(sourceid != destid), seconds)")
    )
    flows = apply_per_group(options, ["city"], _rebalance_city, options.schema)

    source_window = Window.partitionBy("city", "sourceid").orderBy("destid")
    city_total = F.sum(col("n_drivers") * col("seconds")).over(
        Window.partitionBy("city")
    )
    moves_by_source = (
        flows.withColumns(
            {"last": F.sum("n_drivers").over(source_window), "city_seconds": city_total}
        )
        .groupBy("sourceid", "city_seconds")
        .agg(
            F.max("last").alias("n_drivers"),
            sort_array(collect_list(struct("last", "destid", "seconds"))).alias(
                "moves"
            ),
        )
    )
    driver_zones = drivers.selectExpr("driverid", "city", "movement_id AS sourceid")
    ranked_drivers = add_group_row_number(
        driver_zones, ["sourceid"], ["driverid"], "place"
    )
    return (
        join_skewed(
            ranked_drivers, materialize(moves_by_source), ["sourceid"], "n_drivers"
        )
        .withColumn("move", expr("filter(moves, move -> move.last >= place)[0]"))
        .select(*driver_zones.columns, "move.destid", "move.seconds", "city_seconds")
    )


def compute_zone_targets(
    drivers: DataFrame, zones: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Return each zone's current `n_drivers` and its `target` driver count.

    Targets are proportional to pickups and rounded with the largest remainder method. A city with
    no pickups is marked `settled` and keeps its current distribution.
    """
    driver_counts = drivers.groupBy("movement_id").agg(count("*").alias("n_drivers"))
    zone_counts = (
        zones.select("movement_id", "city")
        .join(driver_counts, "movement_id", "left")
        .join(pickups.select("movement_id", "n_pickups"), "movement_id", "left")
        .fillna(0)
    )
    return (
        zone_counts.selectExpr(
            "*",
            "sum(n_drivers) OVER (PARTITION BY city) AS fleet",
            "nullif(sum(n_pickups) OVER (PARTITION BY city), 0) AS demand",
        )
        .withColumn("whole", expr("fleet * n_pickups DIV demand"))
        .withColumn("rest", expr("fleet * n_pickups % demand"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY city ORDER BY rest DESC, movement_id) AS claim",
            "fleet - sum(whole) OVER (PARTITION BY city) AS spare",
        )
        .selectExpr(
            "movement_id",
            "city",
            "n_drivers",
            "coalesce(whole + int(claim <= spare), n_drivers) AS target",
            "demand IS NULL AS settled",
        )
    )


def _rebalance_city(options: pa.Table) -> pa.Table:
    """Return one city's zone pairs with positive optimal flow, with the flow in `n_drivers`."""
    options = options.sort_by([("sourceid", "ascending"), ("destid", "ascending")])
    n_sources = len(options["sourceid"].unique())
    seconds, supply, demand = (
        options[name].to_numpy().reshape(n_sources, -1)
        for name in ("seconds", "n_drivers", "target")
    )
    flows = solve_min_cost_flow(seconds, supply[:, 0], demand[0]).ravel()
    column_index = options.column_names.index("n_drivers")
    return options.set_column(column_index, "n_drivers", pa.array(flows)).filter(
        flows > 0
    )


def solve_min_cost_flow(
    costs: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Solve a balanced transportation problem by successive shortest paths."""
    flows = np.zeros(costs.shape, np.int64)
    supply = supply.copy()
    demand = demand.copy()
    while demand.any():
        source_dist = np.where(supply > 0, 0.0, np.inf)
        prev_sink = np.full(len(supply), -1)
        sink_dist = np.full(len(demand), np.inf)
        prev_source = np.full(len(demand), -1)
        while _relax(sink_dist, prev_source, source_dist + costs.T):
            _relax(
                source_dist, prev_sink, np.where(flows > 0, sink_dist - costs, np.inf)
            )

        sinks = [np.where(demand > 0, sink_dist, np.inf).argmin()]
        while prev_sink[prev_source[sinks[-1]]] >= 0:
            sinks.append(prev_sink[prev_source[sinks[-1]]])
        sources = prev_source[sinks]
        bottleneck = min(
            demand[sinks[0]], supply[sources[-1]], *flows[sources[:-1], sinks[1:]]
        )
        flows[sources, sinks] += bottleneck
        flows[sources[:-1], sinks[1:]] -= bottleneck
        demand[sinks[0]] -= bottleneck
        supply[sources[-1]] -= bottleneck
    return flows


def _relax(dist: np.ndarray, prev: np.ndarray, candidates: np.ndarray) -> bool:
    improved = candidates.min(axis=1) < dist - _ROUNDING_TOLERANCE
    dist[improved], prev[improved] = candidates[improved].min(axis=1), candidates[
        improved
    ].argmin(axis=1)
    return improved.any()
