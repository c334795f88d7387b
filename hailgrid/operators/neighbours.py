"""Exact k-nearest-neighbour search for drivers, avoiding a brute-force scan of large pools.

A large pool's drivers are sorted along a space-filling curve and packed into a balanced tree of
bounding boxes (an R-tree). All riders traverse it level by level. At each level, the candidate
boxes give an upper bound on the distance to the k-th nearest driver. That bound is the rider's
search radius (`reach`), and only boxes whose nearest edge is within it are expanded. A small pool
is a single leaf, so its riders and drivers are shuffled only once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    greatest,
    inline,
    least,
    nth_value,
    row_number,
    sort_array,
    transform,
    when,
)

from hailgrid.functions.geometry import planar_length
from hailgrid.operators.batches import BATCH_KEYS, count_by_batch
from hailgrid.operators.ordering import add_group_row_number
from hailgrid.operators.skew import join_skewed
from hailgrid.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

FANOUT = 12
# Up to this many drivers, a brute-force scan is cheaper than building and traversing a tree.
SMALL_POOL = 512
# Above this many riders in a batch, the most visited nodes are broadcast to avoid join skew.
CROWDED_BATCH = 100_000

_NODE = [*BATCH_KEYS, "node"]
_DRIVER = (
    "driverid",
    "movement_id AS sourceid",
    "lat AS driver_lat",
    "lon AS driver_lon",
)
_AXES = ("lon", "lat")
_ROUNDING_SLACK = 1e-9
# Shifts and masks that spread 32 bits over alternate positions, for Z-order bit interleaving.
_SPREADING = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


@dataclass(frozen=True)
class DistanceMetric:
    """A distance function and its tie tolerance.

    `length` maps the east and north offsets from a driver to a rider to a distance, and must not
    decrease as they grow in magnitude. Drivers up to `slack` beyond the k-th nearest count as ties.
    """

    length: Callable[[Column, Column], Column] = planar_length
    slack: float = 0.0


def find_nearest_drivers(
    riders: DataFrame, drivers: DataFrame, k: int = 5, **options: int
) -> DataFrame:
    """Return each rider's `k` nearest drivers in the same batch, breaking ties by lowest id."""
    distance_window = Window.partitionBy("batch_time", "riderid").orderBy(
        "distance", "driverid"
    )
    return (
        find_drivers_in_radius(riders, drivers, k, **options)
        .withColumn("place", row_number().over(distance_window))
        .filter(f"place <= {k}")
        .select("batch_time", "riderid", "place", "driverid", "distance")
    )


def find_drivers_in_radius(
    riders: DataFrame,
    drivers: DataFrame,
    k: int,
    metric: DistanceMetric = DistanceMetric(),
    **options: int,
) -> DataFrame:
    """Return the candidate pairs within each rider's search radius.

    These include the `k` nearest drivers and at least one driver from each tied location.
    """
    return find_candidate_drivers(riders, drivers, k, metric, **options).filter(
        "distance <= reach"
    )


def find_candidate_drivers(
    riders: DataFrame,
    drivers: DataFrame,
    k: int,
    metric: DistanceMetric = DistanceMetric(),
    fanout: int = FANOUT,
    crowded_batch: int = CROWDED_BATCH,
    small_pool: int = SMALL_POOL,
) -> DataFrame:
    """Return every evaluated pair, with its `distance` and the rider's search radius (`reach`)."""
    is_large = f"n_drivers > {small_pool} OR n_riders > {crowded_batch}"
    large_batches, stats = materialize_with_metrics(
        count_by_batch(riders, drivers).filter(is_large), most_riders=F.max("n_riders")
    )
    queries = riders.filter("city IS NOT NULL").selectExpr(
        *BATCH_KEYS,
        "riderid",
        "movement_id AS destid",
        "lat AS pickup_lat",
        "lon AS pickup_lon",
        "double('inf') AS reach",
    )

    def filter_inputs(how: str) -> list[DataFrame]:
        return [
            df.join(large_batches, list(BATCH_KEYS), how) for df in (queries, drivers)
        ]

    if stats["most_riders"] is None:
        pairs = _search_single_leaf(queries, drivers, k, metric)
    else:
        is_skewed = stats["most_riders"] > crowded_batch
        pairs = _search_single_leaf(*filter_inputs("left_anti"), k, metric).unionByName(
            _search_tree(*filter_inputs("left_semi"), k, metric, fanout, is_skewed)
        )
    distance = metric.length(
        expr("pickup_lon - driver_lon"), expr("pickup_lat - driver_lat")
    )
    return pairs.withColumn("distance", distance)


def _search_single_leaf(
    queries: DataFrame, drivers: DataFrame, k: int, metric: DistanceMetric
) -> DataFrame:
    def distance_from(driver: Column) -> Column:
        delta_lon, delta_lat = (
            col(f"pickup_{axis}") - driver[f"driver_{axis}"] for axis in _AXES
        )
        return metric.length(delta_lon, delta_lat)

    pools = (
        drivers.repartition(get_shuffle_partitions(drivers), *BATCH_KEYS)
        .groupBy(*BATCH_KEYS)
        .agg(expr(f"collect_list(struct({', '.join(_DRIVER)})) AS children"))
    )
    kth_distance = get(sort_array(transform("children", distance_from)), k - 1)
    return (
        queries.join(pools.hint("merge"), list(BATCH_KEYS))
        .withColumn(
            "reach", least("reach", kth_distance + (metric.slack + _ROUNDING_SLACK))
        )
        .select(*queries.columns, inline("children"))
    )


def _search_tree(
    frontier: DataFrame,
    drivers: DataFrame,
    k: int,
    metric: DistanceMetric,
    fanout: int,
    is_skewed: bool,
) -> DataFrame:
    def expand_nodes(frontier: DataFrame, level: DataFrame) -> DataFrame:
        if is_skewed:
            frontier = materialize(frontier)
            visited_nodes = materialize(
                level.join(frontier.groupBy(*_NODE).count(), _NODE)
            )
            joined = join_skewed(frontier, visited_nodes, _NODE, "count")
        else:
            joined = frontier.join(level, _NODE)
        return joined.select(*frontier.drop("node").columns, inline("children"))

    frontier = frontier.selectExpr("*", "0L AS node")
    leaves, *upper_levels = _tree(drivers, k, fanout)
    for level in reversed(upper_levels):
        frontier = _prune_boxes(expand_nodes(frontier, level), k, metric).select(
            frontier.columns
        )
    return expand_nodes(frontier, leaves)


def _tree(drivers: DataFrame, k: int, fanout: int) -> list[DataFrame]:
    """Build the tree levels, leaves first. Nodes have a bounding box, driver count and children."""
    # Boxes cannot separate drivers at the same location, but only the k lowest ids can be returned.
    location_window = Window.partitionBy(*BATCH_KEYS, "lat", "lon").orderBy("driverid")
    eligible = drivers.withColumn("place", row_number().over(location_window)).filter(
        f"place <= {k}"
    )
    ranked = add_group_row_number(
        _with_z_order(eligible.drop("place")),
        BATCH_KEYS,
        ["curve", "driverid"],
        "place",
    )

    def build_parent_level(nodes: DataFrame, *child_fields: str) -> DataFrame:
        return nodes.groupBy(*BATCH_KEYS, expr(f"node DIV {fanout} AS node")).agg(
            F.sum("n_drivers").alias("n_drivers"),
            *(F.min(side).alias(side) for side in ("west", "south")),
            *(F.max(side).alias(side) for side in ("east", "north")),
            expr(f"collect_list(struct({', '.join(child_fields)})) AS children"),
        )

    points = ranked.selectExpr(
        "*",
        "place - 1 AS node",
        "1 AS n_drivers",
        "lon west",
        "lon east",
        "lat south",
        "lat north",
    )
    leaves, stats = materialize_with_metrics(
        build_parent_level(points, *_DRIVER), last=F.max("node")
    )
    levels, max_node_id = [leaves], stats["last"]
    while max_node_id:
        levels.append(
            build_parent_level(
                levels[-1], "node", "n_drivers", "west", "south", "east", "north"
            )
        )
        max_node_id //= fanout
    return [level.select(*_NODE, "children") for level in levels]


def _with_z_order(points: DataFrame) -> DataFrame:
    """Add each point's index on a global Z-order curve, with a resolution of about a centimetre."""
    encoded = points.selectExpr(
        "*", "floor((lon + 180) * 1e7) AS x", "floor((lat + 90) * 1e7) AS y"
    )
    for shift, mask in _SPREADING.items():
        encoded = encoded.withColumns(
            {
                axis: expr(f"({axis} | shiftleft({axis}, {shift})) & {mask}")
                for axis in "xy"
            }
        )
    return encoded.selectExpr(*points.columns, "x | shiftleft(y, 1) AS curve")


def _prune_boxes(boxes: DataFrame, k: int, metric: DistanceMetric) -> DataFrame:
    """Tighten each rider's search radius using the candidate boxes, and drop boxes outside it."""

    def distance_from(lon: str, lat: str) -> Column:
        return metric.length(expr(f"pickup_lon - {lon}"), expr(f"pickup_lat - {lat}"))

    sw, nw, se, ne = (
        distance_from(lon, lat)
        for lon in ("west", "east")
        for lat in ("south", "north")
    )
    # Every side of a box has a driver on it, which bounds the distance to the box's nearest driver.
    nearest_bound = least(
        *(greatest(*side) for side in ((sw, nw), (se, ne), (sw, se), (nw, ne)))
    )
    with_bounds = boxes.withColumns(
        {
            "to_one": nearest_bound,
            "to_k": when(col("n_drivers") >= k, greatest(sw, nw, se, ne)),
            "to_edge": distance_from(
                "least(greatest(pickup_lon, west), east)",
                "least(greatest(pickup_lat, south), north)",
            ),
        }
    )
    rider_window = (
        Window.partitionBy("batch_time", "riderid")
        .orderBy("to_one")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    kth_bound = least(
        nth_value("to_one", k).over(rider_window), F.min("to_k").over(rider_window)
    )
    radius = least("reach", kth_bound + (metric.slack + _ROUNDING_SLACK))
    return (
        with_bounds.filter("to_edge <= reach")
        .withColumn("reach", radius)
        .filter("to_edge <= reach")
    )
