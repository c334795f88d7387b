"""Spatial join of points to zones, implemented as an equi-join on grid cells."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnan,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from hailgrid.functions import geometry
from hailgrid.functions.columns import prevent_inlining, memoized
from hailgrid.operators.skew import salted_join
from hailgrid.workspace import materialize_with_metrics, get_shuffle_partitions

MIN_CELL_SIZE = 1 / 256
LEVEL_STEP = 16
MAX_CELLS_PER_SIDE = 32

MAX_BROADCAST_BYTES = 64 * 2**20
_ENTRY_BYTES = 128
_EDGE_BYTES = 48

# SQL predicates for the position of an edge `e` relative to a cell.
_EDGE_IN_CELL_ROW = "cell_y BETWEEN floor(e.y1 / cell_size) AND floor(e.y2 / cell_size)"
_WEST_OF_CELL = "floor(greatest(e.x1, e.x2) / cell_size) < cell_x"
_EAST_OF_CELL = "floor(least(e.x1, e.x2) / cell_size) > cell_x"


@dataclass(frozen=True)
class ZoneIndex:
    """A multi-level grid index of zones, with one row per cell.

    Each cell lists the polygons that intersect it, with only the edges needed for a
    point-in-polygon test there; interior cells need none. Polygons too large for the finest grid
    use a coarser level, so the index size scales with zone boundaries rather than area.

    A point matches at most one row per level, so lookups need no aggregation and also work on
    streams. The index is broadcast if its estimated size is within `MAX_BROADCAST_BYTES`. Larger
    indexes use a shuffle join, where adaptive query execution (AQE) splits skewed cells.
    """

    cells: DataFrame
    cell_sizes: tuple[float, ...]
    fits_broadcast: bool

    @classmethod
    def build(
        cls,
        zones: DataFrame,
        min_cell_size: float = MIN_CELL_SIZE,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "ZoneIndex":
        """Build an index from `(movement_id, city, geometry)` rows with WKT geometries."""
        entry = struct(struct("movement_id", "city").alias("zone"), "edges")
        cells, metrics = materialize_with_metrics(
            _split_into_cells(zones, min_cell_size)
            .groupBy("cell_size", "cell_x", "cell_y")
            .agg(sort_array(collect_list(entry)).alias("entries")),
            cell_sizes=collect_set("cell_size"),
            n_entries=F.sum(F.size("entries")),
            n_edges=F.sum(F.size(flatten("entries.edges"))),
        )
        if not metrics["cell_sizes"]:
            return cls(cells, (min_cell_size,), fits_broadcast=True)
        n_bytes = metrics["n_entries"] * _ENTRY_BYTES + metrics["n_edges"] * _EDGE_BYTES
        return cls(
            cells, tuple(sorted(metrics["cell_sizes"])), n_bytes <= broadcast_bytes
        )

    def with_zone(
        self,
        points: DataFrame,
        lat: str = "lat",
        lon: str = "lon",
        zone: str = "movement_id",
        city: str | None = "city",
    ) -> DataFrame:
        """Add each point's lowest covering zone ID and its city, or nulls if no zone covers it."""
        lowest_zone = prevent_inlining(_find_lowest_zone(lat, lon, *self._lists))
        located = self._probe(points, lat, lon).select(
            *points.columns, lowest_zone.alias("_zone")
        )
        zone_cols = {zone: col("_zone.movement_id")} | (
            {city: col("_zone.city")} if city else {}
        )
        return located.withColumns(zone_cols).drop("_zone")

    def inside_zones(
        self, points: DataFrame, lat: str = "lat", lon: str = "lon"
    ) -> DataFrame:
        """Apply `with_zone` and drop points that no zone covers."""
        return self.with_zone(points, lat, lon).filter(col("movement_id").isNotNull())

    def with_every_zone(
        self, points: DataFrame, lat: str = "lat", lon: str = "lon"
    ) -> DataFrame:
        """Return one row per point and covering zone. Points on a shared boundary yield several."""
        zones = inline(_find_covering_zones(lat, lon, *self._lists))
        return self._probe(points, lat, lon).select(*points.columns, zones)

    @property
    def _lists(self) -> list[str]:
        return [f"_entries{level}" for level in range(len(self.cell_sizes))]

    def _probe(self, points: DataFrame, lat: str, lon: str) -> DataFrame:
        """Join each point to its cell's entries at every grid level, adding the `_lists` columns."""
        columns = points.columns
        for entries_col, size in zip(self._lists, self.cell_sizes):
            grid = (
                self.cells.filter(col("cell_size") == size)
                .selectExpr("cell_x AS _x", "cell_y AS _y", f"entries AS {entries_col}")
                .hint("broadcast" if self.fits_broadcast else "merge")
            )
            keyed = points.withColumns(
                {"_x": _cell_index(lon, size), "_y": _cell_index(lat, size)}
            )
            if points.isStreaming and not self.fits_broadcast:
                # Stateful streaming queries run without AQE, so salt the join to handle hot cells.
                points = salted_join(
                    keyed, grid, ["_x", "_y"], spread_by=columns, how="left"
                )
            else:
                points = keyed.join(grid, ["_x", "_y"], "left")
        return points


@memoized
def _cell_index(coordinate: str, size: float) -> Column:
    return when(~isnan(coordinate), floor(col(coordinate) / size))


def _covers(entry: Column, lat: str, lon: str) -> Column:
    return (F.size(entry.edges) == 0) | geometry.edges_cover(entry.edges, lon, lat)


@memoized
def _find_lowest_zone(lat: str, lon: str, *entry_lists: str) -> Column:
    """Return the covering zone with the lowest ID.

    Entries are sorted by zone, so the test short-circuits after the first match in each list.
    """
    null_zone = lit(None).cast("STRUCT<movement_id BIGINT, city STRING>")

    def keep_first_match(acc: Column, entry: Column) -> Column:
        return coalesce(acc, when(_covers(entry, lat, lon), entry.zone))

    return reduce(
        least, (aggregate(name, null_zone, keep_first_match) for name in entry_lists)
    )


@memoized
def _find_covering_zones(lat: str, lon: str, *entry_lists: str) -> Column:
    entries = reduce(concat, (coalesce(name, array()) for name in entry_lists))
    return array_distinct(
        F.filter(entries, lambda entry: _covers(entry, lat, lon)).zone
    )


def _split_into_cells(zones: DataFrame, min_cell_size: float) -> DataFrame:
    """Return one row per polygon and intersecting cell, with the edges for eastward ray casting."""
    polygons = (
        zones.repartition(get_shuffle_partitions(zones), "movement_id")
        .withColumn("rings", explode(geometry.shape_from_wkt("geometry")))
        .select(
            col("movement_id").cast("bigint"),
            "city",
            geometry.bounding_box(col("rings")[0]).alias("box"),
            geometry.ring_edges("rings").alias("edges"),
        )
    )
    extent = "greatest(box.max_lon - box.min_lon, box.max_lat - box.min_lat)"
    level = f"ceil(log({LEVEL_STEP}, greatest({extent} / {min_cell_size * MAX_CELLS_PER_SIDE}D, 1)))"
    grid_rows = (
        polygons.selectExpr(
            "*", f"{min_cell_size}D * pow({LEVEL_STEP}, {level}) AS cell_size"
        )
        .withColumn("cell_y", _explode_cell_range("box.min_lat", "box.max_lat"))
        .withColumn("edges", expr(f"filter(edges, e -> {_EDGE_IN_CELL_ROW})"))
    )
    cells = grid_rows.withColumn(
        "cell_x", _explode_cell_range("box.min_lon", "box.max_lon")
    ).withColumns(
        {
            "edges": expr(f"filter(edges, e -> NOT {_WEST_OF_CELL})"),
            "centre_x": expr("(cell_x + 0.5D) * cell_size"),
            "centre_y": expr("(cell_y + 0.5D) * cell_size"),
        }
    )
    # A cell that no edge intersects is fully inside or outside, so testing its centre is enough.
    on_boundary = expr(f"exists(edges, e -> NOT {_EAST_OF_CELL})")
    centre_inside = geometry.edges_cover("edges", "centre_x", "centre_y")
    return cells.filter(on_boundary | centre_inside).withColumn(
        "edges", when(on_boundary, col("edges")).otherwise(array())
    )


def _explode_cell_range(low: str, high: str) -> Column:
    return expr(
        f"explode(sequence(floor({low} / cell_size), floor({high} / cell_size)))"
    )
