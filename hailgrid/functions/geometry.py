"""Planar geometry on coordinates in degrees.

A *point* is `STRUCT<x, y>` with x the longitude. A *ring* is a closed array of points, a *polygon*
an array of rings whose first is the shell, and a *shape* an array of polygons. An *edge* is
`STRUCT<x1, y1, x2, y2>`.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    upper,
    when,
    zip_with,
)

from hailgrid.functions.columns import (
    ColumnOrName,
    as_column,
    let,
    full_match,
    memoized,
)
from hailgrid.functions.parsing import DECIMAL_NUMBER, is_finite

MIN_RING_POINTS = 4


def _list_pattern(item: str) -> str:
    # Use a possessive quantifier: Java's regex backtracking overflows the stack on large rings.
    return rf"\({item}(?:,{item})*+\)"


_POLYGON_PATTERN = _list_pattern(_list_pattern(f"{DECIMAL_NUMBER} {DECIMAL_NUMBER}"))
_COMPACT_WKT_PATTERN = (
    f"POLYGON{_POLYGON_PATTERN}|MULTIPOLYGON{_list_pattern(_POLYGON_PATTERN)}"
)


def point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    x = as_column(lon).cast("double")
    y = as_column(lat).cast("double")
    return struct(x.alias("x"), y.alias("y"))


@memoized
def on_globe(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return whether latitude and longitude are both in range. False for NaN."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def planar_length(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)


def wkt_type(text: ColumnOrName) -> Column:
    return upper(regexp_extract(text, r"^\s*(\w+)", 1))


def wkt_point_count(text: ColumnOrName) -> Column:
    """Count the points in well-formed WKT, where exactly one comma separates consecutive points."""
    return length(text) - length(replace(text, lit(","))) + 1


@memoized
def shape_from_wkt(text: ColumnOrName) -> Column:
    """Parse a WKT POLYGON or MULTIPOLYGON into a shape; null for empty or any other input."""

    def parse_ring(ring: Column) -> Column:
        return transform(
            split(ring, ","),
            lambda pair: point(
                substring_index(pair, " ", 1), substring_index(pair, " ", -1)
            ),
        )

    def parse_polygon(rings: Column) -> Column:
        return transform(split(rings, r"\),\("), parse_ring)

    def parse_shape(compact_wkt: Column) -> Column:
        polygons = split(btrim(compact_wkt, lit("MULTIPOLYGON()")), r"\)\),\(\(")
        return when(
            full_match(compact_wkt, _COMPACT_WKT_PATTERN),
            transform(polygons, parse_polygon),
        )

    single_spaced = trim(regexp_replace(upper(text), r"\s+", " "))
    return let(regexp_replace(single_spaced, r" ?([(),]) ?", "$1"), parse_shape)


@memoized
def shape_from_geojson(kind: ColumnOrName, coordinates: ColumnOrName) -> Column:
    """Parse the coordinates of a GeoJSON Polygon or MultiPolygon, as JSON text, into a shape.

    A position that is not a pair becomes a null point, which `is_valid_shape` rejects.
    """
    kind = as_column(kind)
    coordinates = as_column(coordinates)
    wrapped = concat(lit("["), coordinates, lit("]"))
    polygons = when(kind == "Polygon", wrapped).when(
        kind == "MultiPolygon", coordinates
    )

    def parse_ring(ring: Column) -> Column:
        return transform(
            ring, lambda pair: when(size(pair) == 2, point(pair[0], pair[1]))
        )

    parsed = from_json(polygons, "ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>")
    return transform(parsed, lambda polygon: transform(polygon, parse_ring))


@memoized
def shape_to_wkt(shape: ColumnOrName, geometry_type: ColumnOrName) -> Column:
    """Serialize a shape as WKT of the given type. Coordinates round-trip to the same doubles."""

    def format_list(items: Column) -> Column:
        return concat(lit("("), array_join(items, ", "), lit(")"))

    def format_ring(ring: Column) -> Column:
        return format_list(transform(ring, lambda p: concat_ws(" ", p.x, p.y)))

    polygons = transform(
        shape, lambda polygon: format_list(transform(polygon, format_ring))
    )
    body = when(as_column(geometry_type) == "POLYGON", polygons[0]).otherwise(
        format_list(polygons)
    )
    return concat(geometry_type, lit(" "), body)


@memoized
def is_valid_shape(shape: ColumnOrName) -> Column:
    """Return whether the shape and its polygons are non-empty and all rings are valid. Never null.

    A valid ring is closed and has at least `MIN_RING_POINTS` points, all finite.
    """

    def is_valid_ring(ring: Column) -> Column:
        first = get(ring, 0)
        last = try_element_at(ring, lit(-1))
        is_closed = (first.x == last.x) & (first.y == last.y)
        all_finite = forall(ring, lambda p: is_finite(p.x) & is_finite(p.y))
        return (size(ring) >= MIN_RING_POINTS) & is_closed & all_finite

    all_valid = forall(
        shape, lambda polygon: (size(polygon) > 0) & forall(polygon, is_valid_ring)
    )
    return coalesce((size(shape) > 0) & all_valid, lit(False))


def shape_rings(shape: ColumnOrName) -> Column:
    return flatten(shape)


def shape_points(shape: ColumnOrName) -> Column:
    return flatten(flatten(shape))


def bounding_box(points: Column) -> Column:
    return struct(
        array_min(points.x).alias("min_lon"),
        array_min(points.y).alias("min_lat"),
        array_max(points.x).alias("max_lon"),
        array_max(points.y).alias("max_lat"),
    )


def vertex_mean(ring: Column) -> Column:
    """Return the mean of a ring's vertices, excluding the closing vertex."""
    n_vertices = size(ring) - 1
    x, y = (
        _array_sum(F.slice(values, 1, n_vertices)) / n_vertices
        for values in (ring.x, ring.y)
    )
    return point(x, y)


@memoized
def shape_area(shape: ColumnOrName) -> Column:
    """Return the area of the shells minus the holes, regardless of winding order."""

    def ring_area(ring: Column) -> Column:
        # Use the first vertex as the origin to avoid catastrophic cancellation on raw degrees.
        x, y = ring[0].x, ring[0].y
        cross_products = _map_edges(
            ring, lambda a, b: (a.x - x) * (b.y - y) - (b.x - x) * (a.y - y)
        )
        return F.abs(_array_sum(cross_products)) / 2

    def signed_area(ring: Column, ring_index: Column) -> Column:
        return when(ring_index == 0, 1).otherwise(-1) * ring_area(ring)

    return _array_sum(
        transform(shape, lambda polygon: _array_sum(transform(polygon, signed_area)))
    )


@memoized
def ring_edges(rings: ColumnOrName) -> Column:
    """Return the edges of an array of rings, each oriented north (or east, if horizontal).

    Adjacent zones then perform identical floating-point operations on a shared edge, so no point
    can fall between them.
    """

    def make_edge(a: Column, b: Column) -> Column:
        return struct(
            a.x.alias("x1"), a.y.alias("y1"), b.x.alias("x2"), b.y.alias("y2")
        )

    def orient_edge(a: Column, b: Column) -> Column:
        return when(
            (a.y < b.y) | ((a.y == b.y) & (a.x <= b.x)), make_edge(a, b)
        ).otherwise(make_edge(b, a))

    return flatten(transform(rings, lambda ring: _map_edges(ring, orient_edge)))


@memoized
def edges_cover(edges: ColumnOrName, x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return whether a point is inside or on the boundary of a polygon, given its `ring_edges`.

    Uses ray casting: a point is inside if an eastward ray crosses an odd number of edges. Edges
    include their southern endpoint but not their northern one, so a ray through a vertex is
    counted once.
    """
    x, y = as_column(x), as_column(y)
    parity_bit, boundary_bit = 1, 2

    def update_state(state: Column, e: Column) -> Column:
        side = (e.x2 - e.x1) * (y - e.y1) - (e.y2 - e.y1) * (x - e.x1)
        return (
            when((y < e.y1) | (y > e.y2), state)
            .when(
                side > 0, when(y < e.y2, state.bitwiseXOR(parity_bit)).otherwise(state)
            )
            .when(
                (side == 0) & x.between(least(e.x1, e.x2), greatest(e.x1, e.x2)),
                boundary_bit,
            )
            .otherwise(state)
        )

    return aggregate(edges, lit(0), update_state) > 0


def shape_covers(shape: ColumnOrName, location: Column) -> Column:
    """Return whether any polygon covers the point. Hole boundaries count; hole interiors do not."""
    return exists(
        shape, lambda rings: edges_cover(ring_edges(rings), location.x, location.y)
    )


def distance_to_edge(edge: Column, x: Column, y: Column) -> Column:
    dx, dy = edge.x2 - edge.x1, edge.y2 - edge.y1
    dot_product = (x - edge.x1) * dx + (y - edge.y1) * dy
    return (
        when(dot_product <= 0, planar_length(x - edge.x1, y - edge.y1))
        .when(dot_product >= dx * dx + dy * dy, planar_length(x - edge.x2, y - edge.y2))
        .otherwise(
            F.abs(dx * (y - edge.y1) - dy * (x - edge.x1)) / planar_length(dx, dy)
        )
    )


def _map_edges(ring: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(a, b)` to each pair of consecutive points."""
    n_edges = size(ring) - 1
    return zip_with(F.slice(ring, 1, n_edges), F.slice(ring, 2, n_edges), func)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
