"""Compute the minimum fleet needed to serve a city's daily trips (Vazifeh et al., 2018).

Each link from a trip's end to a later trip's start saves one vehicle, so this is a maximum
bipartite matching problem. Trips that end (or start) in the same zone at the same time are
interchangeable. Each task therefore receives aggregated counts, whose size is bounded by the
number of zones and timestamps, and trip pairs are never enumerated.
"""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    row_number,
    unix_seconds,
)

from hailgrid.functions.times import DAY_SECONDS, HOUR_SECONDS
from hailgrid.matching.components import label_components
from hailgrid.matching.groups import TaskLimits
from hailgrid.operators.skew import join_skewed
from hailgrid.workspace import materialize, get_shuffle_partitions

_DAY_KEYS = ["city", "day"]
_END = ["destid", "ends"]
_START = ["sourceid", "starts"]
_LINK_SCHEMA = (
    "city STRING, day LONG, destid LONG, ends LONG, sourceid LONG, starts LONG, n LONG"
)


def assign_minimum_fleet(
    zoned_trips: DataFrame, legs: DataFrame, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Assign a `vehicle` to each trip from `map_trips_to_zones`, minimizing the fleet size.

    A vehicle is identified by its first `trip_id` of the day. One trip can follow another if the
    vehicle can reach the pickup in time, based on the `avg` in `legs` for the hour in which the
    earlier trip ends. Adds the daily `fleet_size` and `n_trips`.
    """
    trips = materialize(
        zoned_trips.withColumn("starts", unix_seconds("pickup_time")).selectExpr(
            *("trip_id", "city", "sourceid", "destid", "starts"),
            "starts + duration AS ends",
            f"floor(starts / {DAY_SECONDS}) AS day",
        )
    )
    link_number = expr("explode(sequence(1, n))")
    links = materialize(_count_trip_links(trips, legs).withColumn("n", link_number))
    for id_col, stop_keys, other_keys in (
        ("node", _END, _START),
        ("other", _START, _END),
    ):
        stop_window = Window.partitionBy(*_DAY_KEYS, *stop_keys)
        ranked_trips = trips.select(
            *_DAY_KEYS,
            *stop_keys,
            row_number().over(stop_window.orderBy("trip_id")).alias("place"),
            col("trip_id").alias(id_col),
        )
        ranked_links = links.withColumn(
            "place", row_number().over(stop_window.orderBy(*other_keys, "n"))
        )
        links = ranked_links.join(ranked_trips, [*_DAY_KEYS, *stop_keys, "place"])
    tours = label_components(
        links.select(*_DAY_KEYS, "node", "other"), _DAY_KEYS, limits.task_edges
    )

    tour_window = Window.partitionBy(coalesce("component", "trip_id")).orderBy("starts")
    assignments = materialize(
        trips.join(
            tours.selectExpr("node AS trip_id", "component"), "trip_id", "left"
        ).select(
            "trip_id", *_DAY_KEYS, first("trip_id").over(tour_window).alias("vehicle")
        )
    )
    daily_totals = assignments.groupBy(*_DAY_KEYS).agg(
        expr("count_if(vehicle = trip_id) AS fleet_size"), count("*").alias("n_trips")
    )
    return join_skewed(
        assignments, materialize(daily_totals), _DAY_KEYS, "n_trips"
    ).selectExpr(
        "trip_id",
        "city",
        "date_from_unix_date(int(day)) AS trip_date",
        "vehicle",
        "fleet_size",
        "n_trips",
    )


def _count_trip_links(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Count the vehicles matched from each drop-off (zone, time) to each pickup (zone, time)."""
    stops = (
        trips.selectExpr(
            *_DAY_KEYS,
            "stack(2, true, destid, ends, false, sourceid, starts) AS (is_end, zone, time)",
        )
        .groupBy(*_DAY_KEYS, "is_end", "zone", "time")
        .count()
        .withColumn("hod", expr(f"int(pmod(time, {DAY_SECONDS}) DIV {HOUR_SECONDS})"))
    )
    origins = (
        stops.filter("is_end")
        .selectExpr(*_DAY_KEYS, "zone AS sourceid", "hod")
        .distinct()
    )
    drives = materialize(origins.join(legs.filter("avg >= 0"), ["sourceid", "hod"]))
    stops, drives = (
        df.repartition(get_shuffle_partitions(df), *_DAY_KEYS).groupBy(*_DAY_KEYS)
        for df in (stops, drives)
    )
    return stops.cogroup(drives).applyInArrow(_link_daily_trips, _LINK_SCHEMA)


def _link_daily_trips(stops: pa.Table, drives: pa.Table) -> pa.Table:
    stops = stops.sort_by([(name, "ascending") for name in ("is_end", "time", "zone")])
    ends = stops.filter(stops["is_end"])
    starts = stops[: len(stops) - len(ends)]
    zones = np.unique(
        np.concatenate([stops["zone"].to_numpy(), drives["destid"].to_numpy()])
    )

    def encode_zones(table: pa.Table, name: str) -> np.ndarray:
        return zones.searchsorted(table[name].to_numpy())

    seconds = np.full((len(zones), 24, len(zones)), np.inf)
    leg_index = (
        encode_zones(drives, "destid"),
        drives["hod"].to_numpy(),
        encode_zones(drives, "sourceid"),
    )
    seconds[leg_index] = drives["avg"].to_numpy()
    arrivals = (
        seconds[:, ends["hod"].to_numpy(), encode_zones(ends, "zone")]
        + ends["time"].to_numpy()
    )
    counts = (side["count"].to_numpy() for side in (ends, starts))
    links = find_max_matching(
        arrivals, encode_zones(starts, "zone"), starts["time"].to_numpy(), *counts
    )
    end_indices, start_indices, n = np.array(links, np.int64).reshape(-1, 3).T
    dropoffs = ends.take(end_indices)
    pickups = starts.take(start_indices)
    columns = [
        *dropoffs.select([*_DAY_KEYS, "zone", "time"]),
        pickups["zone"],
        pickups["time"],
        n,
    ]
    return pa.table(columns, names=[*_DAY_KEYS, *_END, *_START, "n"])


def find_max_matching(
    arrivals: np.ndarray,
    zones: np.ndarray,
    times: np.ndarray,
    supply: np.ndarray,
    demand: np.ndarray,
) -> list[tuple[int, int, int]]:
    """Return a maximum matching of trip ends to trip starts as `(end, start, vehicles)` tuples.

    `supply` and `demand` are the vehicle counts per end and per start. A vehicle from end `e` can
    reach zone `z` at `arrivals[z, e]`. Starts must be sorted by `times`.
    """
    supply, demand = supply.copy(), demand.copy()
    inflows: dict[int, Counter] = defaultdict(Counter)

    def augment(path: list[tuple[int, int]]) -> None:
        """Push flow along `path`, linking each end to its start and unlinking it from the next."""
        reverse_edges = [(end, start) for (end, _), (_, start) in pairwise(path)]
        bottleneck = min(
            demand[path[0][1]],
            supply[path[-1][0]],
            *(inflows[s][e] for e, s in reverse_edges),
        )
        demand[path[0][1]] -= bottleneck
        supply[path[-1][0]] -= bottleneck
        for end, start in path:
            inflows[start][end] += bottleneck
        for end, start in reverse_edges:
            inflows[start] -= {end: bottleneck}

    def find_augmenting_path() -> list[tuple[int, int]] | None:
        frontier = np.flatnonzero(supply).tolist()
        prev_start = dict.fromkeys(frontier)
        prev_end = np.full(len(times), -1)
        while frontier:
            earliest = np.array(frontier)[arrivals[:, frontier].argmin(axis=1)][zones]
            reached = np.flatnonzero(
                (prev_end < 0) & (arrivals[zones, earliest] <= times)
            )
            prev_end[reached], frontier = earliest[reached], []
            for start in reached.tolist():
                if demand[start]:
                    path = [(prev_end[start], start)]
                    while (start := prev_start[path[-1][0]]) is not None:
                        path.append((prev_end[start], start))
                    return path
                unvisited_ends = [
                    end for end in inflows[start] if end not in prev_start
                ]
                prev_start.update(dict.fromkeys(unvisited_ends, start))
                frontier += unvisited_ends
        return None

    # A greedy pass finds most links by giving each start the vehicles with the least idle time.
    for start, (zone, time) in enumerate(zip(zones, times)):
        reachable = arrivals[zone] <= time
        while demand[start] and len(
            candidates := np.flatnonzero(reachable & (supply > 0))
        ):
            augment([(candidates[arrivals[zone, candidates].argmax()], start)])
    while path := find_augmenting_path():
        augment(path)
    return [
        (end, start, n) for start, ends in inflows.items() for end, n in ends.items()
    ]
