"""Geometric measurements of zone boundaries."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from hailgrid.functions import geometry
from hailgrid.functions.columns import prevent_inlining
from hailgrid.operators.skew import JoinSide, tiled_join
from hailgrid.workspace import materialize, get_shuffle_partitions

_CELL_KEYS = ["cell_x", "cell_y"]


def with_shape(zones: DataFrame) -> DataFrame:
    """Add `shape`, parsed from the WKT in `geometry`."""
    return zones.withColumn(
        "shape", prevent_inlining(geometry.shape_from_wkt("geometry"))
    )


def profile_geometries(zones: DataFrame) -> DataFrame:
    """Return each zone's polygon, hole and point counts, bounding box and area."""
    profiles = with_shape(zones).select(
        "movement_id",
        size("shape").alias("n_polygons"),
        (size(geometry.shape_rings("shape")) - size("shape")).alias("n_holes"),
        size(geometry.shape_points("shape")).alias("n_points"),
        geometry.bounding_box(geometry.shape_points("shape")).alias("box"),
        geometry.shape_area("shape").alias("area"),
    )
    return profiles.select(
        "movement_id", "n_polygons", "n_holes", "n_points", "box.*", "area"
    )


def compute_zone_centres(zones: DataFrame) -> DataFrame:
    """Return `(movement_id, centre)`, the centre of each zone's largest polygon bounding box."""
    boxes = transform("shape", lambda polygon: geometry.bounding_box(polygon[0]))
    largest_box_sql = """array_max(transform(boxes, b -> struct(
        (b.max_lon - b.min_lon) * (b.max_lat - b.min_lat) AS area,
        (b.min_lon + b.max_lon) / 2 AS x, (b.min_lat + b.max_lat) / 2 AS y)))"""
    return (
        with_shape(zones)
        .withColumn("boxes", boxes)
        .selectExpr("movement_id", f"inline(array({largest_box_sql}))")
        .select("movement_id", geometry.point("x", "y").alias("centre"))
    )


def find_nearest_borders(
    points: DataFrame, zones: DataFrame, radius: float
) -> DataFrame:
    """Find the nearest border for each point that has one within `radius`.

    Returns `(lat, lon, movement_id, city, distance)`, with ties broken by the lowest zone id.
    Each point is compared only with the edges in nearby grid cells.
    """
    cell_size = 2.0 ** math.ceil(math.log2(radius))
    x, y = col("lon"), col("lat")
    point_cells = (
        points.select("lat", "lon", xxhash64("lat", "lon").alias("point"))
        .distinct()
        .withColumn("cell_x", _explode_cell_range(x - radius, x + radius, cell_size))
        .withColumn("cell_y", _explode_cell_range(y - radius, y + radius, cell_size))
    )
    # To limit skew, split a dense cell's points into tiles, each joined to all of the cell's edges.
    cell_counts = materialize(
        point_cells.groupBy(*_CELL_KEYS).count().withColumn("whole", lit(1))
    )
    point_edge_pairs = tiled_join(
        JoinSide(point_cells.join(cell_counts, _CELL_KEYS), "point", "count"),
        JoinSide(
            _edges_by_cell(zones, cell_size).join(cell_counts, _CELL_KEYS),
            "movement_id",
            "whole",
        ),
        _CELL_KEYS,
    )
    return (
        point_edge_pairs.groupBy("lat", "lon", "movement_id", "city")
        .agg(F.min(geometry.distance_to_edge(col("edge"), x, y)).alias("distance"))
        .filter(col("distance") <= radius)
        .groupBy("lat", "lon")
        .agg(F.min(struct("distance", "movement_id", "city")).alias("nearest"))
        .select("lat", "lon", "nearest.*")
    )


def _edges_by_cell(zones: DataFrame, cell_size: float) -> DataFrame:
    """Index zone edges by grid cell.

    A long edge is split into cell-sized segments so that it is not indexed in every cell of its
    bounding box.
    """
    edge = col("edge")
    step = col("step")
    n_steps = col("steps")

    def explode_segment_cells(start: Column, end: Column) -> Column:
        return _explode_cell_range(
            *(start + (end - start) * i / n_steps for i in (step - 1, step)), cell_size
        )

    return (
        with_shape(zones.repartition(get_shuffle_partitions(zones), "movement_id"))
        .withColumn("edge", explode(geometry.ring_edges(geometry.shape_rings("shape"))))
        .withColumn(
            "steps",
            floor(greatest(F.abs(edge.x2 - edge.x1), edge.y2 - edge.y1) / cell_size)
            + 1,
        )
        .withColumn("step", explode(sequence(lit(1), n_steps)))
        .withColumn("cell_x", explode_segment_cells(edge.x1, edge.x2))
        .withColumn("cell_y", explode_segment_cells(edge.y1, edge.y2))
        .select(*_CELL_KEYS, "movement_id", "city", "edge")
    )


def _explode_cell_range(start: Column, end: Column, cell_size: float) -> Column:
    return explode(sequence(floor(start / cell_size), floor(end / cell_size)))
