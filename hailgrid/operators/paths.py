"""Shortest paths over known legs, for zone pairs that have no direct travel time."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hailgrid.operators.estimates import LEG_KEYS
from hailgrid.operators.travel_times import (
    get_city_legs,
    count_zones_per_city,
    explode_hours,
    zone_pairs,
)
from hailgrid.workspace import (
    materialize,
    materialize_with_count,
    get_shuffle_partitions,
)

# Up to this many zones, a city's adjacency matrix for one hour fits in a single task.
MAX_ZONES_PER_TASK = 600

_PATH_SCHEMA = "sourceid BIGINT, destid BIGINT, hod INT, path_seconds DOUBLE, n_legs INT, direct BOOLEAN"


def complete_travel_times(
    zones: DataFrame,
    travel_times: DataFrame,
    max_zones_per_task: int = MAX_ZONES_PER_TASK,
) -> DataFrame:
    """Return the shortest path's time and leg count for each hour and zone pair with no direct leg.

    Ties are broken by fewest legs. Both values are null if no path exists.
    """
    legs = get_city_legs(zones, travel_times).filter("avg > 0")
    large_cities, n_large = materialize_with_count(
        count_zones_per_city(zones).filter(col("n_zones") > max_zones_per_task)
    )
    if n_large:
        paths = _find_paths_local(
            legs.join(large_cities, "city", "left_anti")
        ).unionByName(
            _find_paths_distributed(legs.join(large_cities, "city", "left_semi"))
        )
    else:
        paths = _find_paths_local(legs)
    return (
        explode_hours(zone_pairs(zones).filter("sourceid != destid"))
        .join(paths, list(LEG_KEYS), "left")
        .filter("direct IS NOT TRUE")
        .select("hod", "sourceid", "destid", "path_seconds", "n_legs")
    )


def _find_paths_local(legs: DataFrame) -> DataFrame:
    by_city_hour = legs.repartition(
        get_shuffle_partitions(legs), "city", "hod"
    ).groupBy("city", "hod")
    return by_city_hour.applyInArrow(_run_bellman_ford, _PATH_SCHEMA)


def _run_bellman_ford(legs: pa.Table) -> pa.Table:
    """Run Bellman-Ford from all zones at once. Each iteration extends the paths by one leg."""
    endpoints = np.concatenate([legs["sourceid"].to_numpy(), legs["destid"].to_numpy()])
    zone_ids, zone_indices = np.unique(endpoints, return_inverse=True)
    adjacency = np.full((len(zone_ids), len(zone_ids)), np.inf)
    adjacency[tuple(np.split(zone_indices, 2))] = legs["avg"].to_numpy()

    seconds = adjacency.copy()
    n_legs = np.ones(adjacency.shape, dtype=np.int32)
    np.fill_diagonal(seconds, 0)
    improved, path_length = np.isfinite(adjacency), 1
    while improved.any():
        relaxed = seconds.copy()
        for via in np.flatnonzero(improved.any(axis=0)):
            np.minimum(relaxed, seconds[:, via, None] + adjacency[via], out=relaxed)
        improved = relaxed < seconds
        seconds = relaxed
        path_length = path_length + 1
        n_legs[improved] = path_length

    reachable = np.nonzero(np.isfinite(seconds) & (seconds > 0))
    return pa.table(
        {
            "sourceid": zone_ids[reachable[0]],
            "destid": zone_ids[reachable[1]],
            "hod": pa.repeat(legs["hod"][0], len(reachable[0])),
            "path_seconds": seconds[reachable],
            "n_legs": n_legs[reachable],
            "direct": np.isfinite(adjacency[reachable]),
        }
    )


def _find_paths_distributed(legs: DataFrame) -> DataFrame:
    """Run Bellman-Ford with joins, extending only the paths improved in the previous iteration."""
    legs = materialize(legs.select(*LEG_KEYS, "avg"))
    next_legs = legs.selectExpr("hod", "sourceid AS destid", "destid AS onward", "avg")
    paths = legs.selectExpr(
        *LEG_KEYS, "avg AS path_seconds", "1 AS n_legs", "true AS direct"
    )
    path_length, n_improved = 1, 1
    while n_improved:
        extended_paths = (
            paths.filter(col("n_legs") == path_length)
            .join(next_legs, ["hod", "destid"])
            .filter("sourceid != onward")
            .selectExpr(
                "sourceid", "onward", "hod", "path_seconds + avg", "n_legs + 1", "false"
            )
        )
        path_length += 1
        paths, n_improved = materialize_with_count(
            paths.union(extended_paths)
            .groupBy(*LEG_KEYS)
            .agg(
                F.min(struct("path_seconds", "n_legs")).alias("best"),
                F.max("direct").alias("direct"),
            )
            .select(*LEG_KEYS, "best.*", "direct"),
            where=col("n_legs") == path_length,
        )
    return paths
