"""Find waiting spots for idle drivers by running k-means on each city's pickups.

Pickups are first aggregated to a grid, which bounds the input per task regardless of city size.
Centroids are fitted to the grid cells and then snapped to the nearest real pickup point, so every
spot is a location where riders have been picked up. A join then assigns all points to their
nearest spot for counting.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
)

from hailgrid.functions.randomness import DEFAULT_SEED
from hailgrid.operators.skew import salted_join
from hailgrid.workspace import materialize, get_shuffle_partitions

GRID_SIDE = 64

_RESTARTS = 4
_MAX_ITERATIONS = 30


def find_hotspots(points: DataFrame, k: int = 8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return up to `k` numbered hotspots per city, with the count of pickups nearest to each.

    `points` must have `(city, lat, lon, pickups)`, with one row per distinct point.
    """

    def select_city_spots(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["lat", "lon"], ignore_index=True)
        selected = cells.iloc[
            _select_centre_rows(cells, k, np.random.default_rng(seed))
        ]
        coords = selected[["lat", "lon"]].to_dict("records")
        return pd.DataFrame({"city": [cells.city[0]], "spots": [coords]})

    points = materialize(points)
    spots = (
        _aggregate_by_cell(points, k)
        .repartition(get_shuffle_partitions(points), "city")
        .groupBy("city")
        .applyInPandas(
            select_city_spots,
            "city STRING, spots ARRAY<STRUCT<lat DOUBLE, lon DOUBLE>>",
        )
    )
    nearest_spot_sql = """array_min(transform(spots, (s, i) -> struct(
        (s.lat - lat) * (s.lat - lat) + (s.lon - lon) * (s.lon - lon) AS gap,
        i + 1 AS spot_no, s.lat AS lat, s.lon AS lon)))"""
    return (
        salted_join(points, spots, ["city"], spread_by=["lat", "lon"])
        .selectExpr("city", "pickups", f"inline(array({nearest_spot_sql}))")
        .groupBy("city", "spot_no", "lat", "lon")
        .agg(F.sum("pickups").alias("n_pickups"))
        .withColumn("city_pickups", F.sum("n_pickups").over(Window.partitionBy("city")))
    )


def _aggregate_by_cell(points: DataFrame, k: int) -> DataFrame:
    """Return the pickup count, centroid and busiest point (`lat`, `lon`) per city and grid cell.

    Each of a city's `k` busiest points is treated as a separate cell, so there are `k` candidate
    rows even when nearly all points fall in one cell.
    """
    rank_window = Window.partitionBy("city").orderBy(desc("pickups"), "lat", "lon")
    top_points = (
        points.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= k)
        .groupBy("city")
        .agg(sort_array(collect_list(struct("lat", "lon"))).alias("busiest"))
    )
    extent_sql = "greatest(max(lon) - min(lon), max(lat) - min(lat), 1e-9)"
    grids = points.groupBy("city").agg(expr(f"{extent_sql} / {GRID_SIDE} AS cell"))
    return (
        salted_join(
            points, grids.join(top_points, "city"), ["city"], spread_by=["lat", "lon"]
        )
        .groupBy(
            "city",
            expr("floor(lon / cell)"),
            expr("floor(lat / cell)"),
            expr("array_position(busiest, struct(lat, lon))"),
        )
        .agg(
            F.sum("pickups").alias("weight"),
            expr("sum(lat * pickups) / sum(pickups) AS mean_lat"),
            expr("sum(lon * pickups) / sum(pickups) AS mean_lon"),
            F.max(struct("pickups", "lat", "lon")).alias("top"),
        )
        .select("city", "weight", "mean_lat", "mean_lon", "top.lat", "top.lon")
    )


def _select_centre_rows(
    cells: pd.DataFrame, k: int, rng: np.random.Generator
) -> list[int]:
    """Return sorted indices of up to `k` distinct rows nearest the best k-means run's centroids."""
    if len(cells) <= k:
        return list(range(len(cells)))
    means = cells[["mean_lat", "mean_lon"]].to_numpy()
    coords = cells[["lat", "lon"]].to_numpy()
    weights = cells["weight"].to_numpy(dtype=float)

    def fit_and_snap() -> list[int]:
        rows: list[int] = []
        for distances in _squared_distances(_k_means(means, weights, k, rng), coords):
            distances[rows] = np.inf
            rows.append(distances.argmin())
        return sorted(rows)

    runs = [fit_and_snap() for _ in range(_RESTARTS)]
    return min(
        runs,
        key=lambda rows: weights @ _squared_distances(means, coords[rows]).min(axis=1),
    )


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialization (Arthur and Vassilvitskii, 2007)."""
    centres, seed_weights = np.empty((0, 2)), weights
    for _ in range(k):
        seed_weights = seed_weights if seed_weights.any() else weights
        centres = np.vstack(
            [centres, rng.choice(points, p=seed_weights / seed_weights.sum())]
        )
        seed_weights = weights * _squared_distances(points, centres).min(axis=1)

    for _ in range(_MAX_ITERATIONS):
        membership = weights * (
            _squared_distances(centres, points).argmin(axis=0) == np.arange(k)[:, None]
        )
        totals = membership.sum(axis=1, keepdims=True)
        new_centres = np.divide(
            membership @ points, totals, out=centres.copy(), where=totals > 0
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, [0]] - b[:, 0]) ** 2 + (a[:, [1]] - b[:, 1]) ** 2
