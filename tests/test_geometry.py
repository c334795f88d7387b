import random

import pytest
from pyspark.sql.functions import lit

from hailgrid import schemas
from hailgrid.functions import geometry
from hailgrid.operators import activity, borders
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.plans import conversions
from tests import brute_force
from tests.support import (
    NAN,
    bag,
    get_physical_plan,
    records,
    rows,
    make_square_wkt,
    table,
    create_zones_df,
)

POINTS_SCHEMA = "lon DOUBLE, lat DOUBLE"
POLYGON_WITH_HOLE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1))"
DIAMOND = "POLYGON ((0 1, 1 0, 2 1, 1 2, 0 1))"
MULTIPOLYGON = "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((1 1, 3 1, 3 3, 1 1)))"
CONCAVE_POLYGON = (
    "POLYGON ((-2 -2, 2 -2, 2 1, 1 1, 1 -1, 0 -1, 0 1, -1 0, -2 1, -2 -2))"
)


@pytest.mark.parametrize(
    ("wkt", "expected"),
    [
        (
            POLYGON_WITH_HOLE,
            {
                (1.5, 1.5): False,
                (1, 1.5): True,
                (3, 3): True,
                (4, 4): True,
                (4.1, 4): False,
            },
        ),
        (
            DIAMOND,
            {
                (-1, 1): False,
                (0.5, 1): True,
                (0, 0): False,
                (0.5, 0.5): True,
                (0, 2): False,
            },
        ),
        (MULTIPOLYGON, {(2.5, 1.5): True, (1, 1): True, (1.5, 2.5): False}),
    ],
)
def test_shape_covers_includes_boundaries_and_excludes_holes(spark, wkt, expected):
    covered = geometry.shape_covers(
        geometry.shape_from_wkt(lit(wkt)), geometry.point("lon", "lat")
    )
    result = table(spark, POINTS_SCHEMA, expected).withColumn("covered", covered)
    assert {(lon, lat): inside for lon, lat, inside in result.collect()} == expected


@pytest.mark.parametrize(
    ("finest_cell", "broadcast_bytes"),
    [(1 / 256, 2**26), (1 / 8, 0), (0.3, 2**26), (64.0, 0)],
)
def test_zone_index_matches_brute_force_lookup(spark, finest_cell, broadcast_bytes):
    wkts = [
        POLYGON_WITH_HOLE,
        DIAMOND,
        MULTIPOLYGON,
        CONCAVE_POLYGON,
        make_square_wkt(0.25, 0.25, 1 / 64),
        make_square_wkt(-100, -60, 99),
    ]
    zones = create_zones_df(
        spark, *((n, f"city {n}", wkt) for n, wkt in enumerate(wkts))
    )
    rng = random.Random(1)
    points = [(x / 4, y / 4) for x in range(-10, 19) for y in range(-10, 19)]
    points += [(rng.uniform(-3, 5), rng.uniform(-3, 5)) for _ in range(300)]
    shapes = [brute_force.parse_wkt(wkt) for wkt in wkts]
    zones_by_point = {
        p: [n for n, shape in enumerate(shapes) if brute_force.covers(shape, *p)]
        for p in points
    }

    index = ZoneIndex.build(zones, finest_cell, broadcast_bytes)
    points_df = table(spark, POINTS_SCHEMA, points)
    assert rows(index.with_every_zone(points_df)) == bag(
        *((*p, n, f"city {n}") for p in points for n in zones_by_point[p])
    )
    assert rows(index.with_zone(points_df, city=None)) == bag(
        *((*p, min(zones_by_point[p], default=None)) for p in points)
    )


def test_zone_index_is_broadcast_only_within_size_threshold(spark):
    zones = create_zones_df(spark, (1, "a", POLYGON_WITH_HOLE))
    points = table(spark, POINTS_SCHEMA, [(3, 3)])
    assert "BroadcastHashJoin" in get_physical_plan(
        ZoneIndex.build(zones).with_zone(points)
    )
    oversized_index = ZoneIndex.build(zones, broadcast_bytes=100)
    assert "Broadcast" not in get_physical_plan(oversized_index.with_zone(points))


def test_invalid_coordinates_have_no_zone(spark):
    index = ZoneIndex.build(
        create_zones_df(spark, (1, "a", make_square_wkt(-1, -1, 2)))
    )
    invalid_points = [
        (None, 0),
        (0, None),
        (NAN, NAN),
        (0, NAN),
        (float("inf"), 0),
        (1e300, -1e300),
    ]
    assert rows(
        index.with_zone(table(spark, POINTS_SCHEMA, invalid_points)), "movement_id"
    ) == bag(*[(None,)] * 6)


def test_empty_zone_index_returns_null_zone(spark):
    index = ZoneIndex.build(create_zones_df(spark))
    assert rows(index.with_zone(table(spark, POINTS_SCHEMA, [(1, 1)]))) == bag(
        (1, 1, None, None)
    )


def test_profile_ignores_ring_orientation_and_whitespace(spark):
    zones = create_zones_df(
        spark,
        (1, "a", POLYGON_WITH_HOLE),
        (2, "a", MULTIPOLYGON.replace(", ", " ,\n").replace("(", " ( ")),
    )
    assert rows(borders.profile_geometries(zones)) == bag(
        (1, 1, 1, 10, 0, 0, 4, 4, 15), (2, 2, 0, 9, 0, 0, 3, 3, 3)
    )


def test_parses_ring_with_many_vertices(spark):
    ring = ", ".join(f"{x} {x % 2}" for x in range(30_000))
    zones = create_zones_df(spark, (1, "a", f"POLYGON (({ring}, 0 -5, 0 0))"))
    assert rows(borders.profile_geometries(zones), "n_points") == bag((30_002,))


def test_cell_centre_requires_single_valid_closed_ring(spark):
    # Synthetic WKT strings, most of them intentionally malformed.
    centres = {
        " polygon((0 0,3. 0 , +3 .3e1,0 0) ) ": (1, 2),
        "POLYGON ((0 0, 3 0, 3 3, 0 1))": (None, None),
        "POLYGON ((0 0, 3 0, 0 0))": (None, None),
        "POLYGON ((0 0, 3 0, 3 3, 0 0)": (None, None),
        "POLYGON ((0 0, 3 0, 3 3, 0 0)) x": (None, None),
        "POLYGON ((0 0, 3 0, 3 x, 0 0))": (None, None),
        "POLYGON ((0 0, 3 0, 3 1e999, 0 0))": (None, None),
        "POLYGON ((0 0))": (None, None),
        "MULTIPOLYGON (((0 0, 3 0, 3 3, 0 0)))": (None, None),
        POLYGON_WITH_HOLE: (None, None),
        "POLYGON EMPTY": (None, None),
        "": (None, None),
        None: (None, None),
    }
    cells = table(
        spark,
        schemas.TRAVERSALS,
        [(str(wkt), "weekday", None, wkt) for wkt in centres] * 2,
    )
    assert rows(activity.cell_centres(cells), "hexid", "lat", "lon") == bag(
        *((str(wkt), *centre) for wkt, centre in centres.items())
    )


def test_nearest_border_includes_holes_and_long_edges(spark):
    zones = create_zones_df(
        spark,
        (7, "lake", POLYGON_WITH_HOLE),
        (3, "east", make_square_wkt(4.0625, 0)),
        (9, "wide", "POLYGON ((10 10, 70 70, 70 10, 10 10))"),
    )
    points = [
        (1.03125, 1.5),
        (1.5, 1.5),
        (4.03125, 0.5),
        (40, 40.03125),
        (-0.03, -0.02),
    ]
    nearest = borders.find_nearest_borders(
        table(spark, POINTS_SCHEMA, points), zones, 0.05
    )
    assert {(r.lon, r.lat): (r.city, r.distance) for r in nearest.collect()} == {
        (1.03125, 1.5): ("lake", 0.03125),
        (4.03125, 0.5): ("east", 0.03125),
        (40, 40.03125): ("wide", pytest.approx(0.03125 / 2**0.5)),
        (-0.03, -0.02): ("lake", pytest.approx(0.0013**0.5)),
    }


def test_stored_zones_round_trip_through_wkt(spark, four_cities, sql):
    stored = dict(sql.sql("SELECT movement_id, geometry FROM zones").fetchall())
    shapes = {zone_id: brute_force.parse_wkt(wkt) for zone_id, wkt in stored.items()}
    exported = dict(conversions.export_wkt_geometries(spark, four_cities).collect())
    assert {
        zone_id: brute_force.parse_wkt(wkt) for zone_id, wkt in exported.items()
    } == shapes
    assert all(
        exported[zone_id].split()[0] == wkt.split()[0]
        for zone_id, wkt in stored.items()
    )
    assert shapes == {
        zone_id: [[[list(p) for p in ring] for ring in polygon] for polygon in shape]
        for zone_id, shape in conversions.load_wkt_geometries(
            spark, four_cities
        ).collect()
    }


def test_points_use_lon_lat_axis_order(spark, four_cities, sql):
    actual = records(conversions.make_points(spark, four_cities))
    expected = sql.sql("""SELECT riderid, lon, lat FROM rider_requests
           WHERE riderid IS NOT NULL AND requesttime IS NOT NULL AND abs(lat) <= 90
             AND abs(lon) <= 180""")
    assert bag(
        *((r["riderid"], r["point"]["x"], r["point"]["y"]) for r in actual)
    ) == bag(*expected.fetchall())
