"""Loading raw deliveries. The files are made up for the tests, some broken on purpose."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from hailgrid import schemas
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.plans import conversions, geography
from hailgrid.plans.shared_sql import BOUNDARY_DELIVERY_CTE, build_query
from hailgrid.sources import deliveries
from hailgrid.sources.base_tables import (
    BaseTables,
    refresh_travel_times,
    upsert_boundaries,
)
from hailgrid.sources.stores import SnapshotTable
from tests.brute_force import parse_wkt
from tests.raw_files import RING, make_feature_collection, feature, write_raw_folder
from tests.support import bag, rows, settings, make_square_wkt, table, create_zones_df


def test_loads_all_four_sources_idempotently(spark, tmp_path):
    raw_dir = write_raw_folder(tmp_path / "raw")
    (tmp_path / "base").mkdir()
    (unrelated_file := tmp_path / "base" / "notes.txt").write_text("not a base table")
    for _ in range(2):
        base_tables = BaseTables(spark, str(tmp_path / "base"))
        assert rows(base_tables.load_all(raw_dir)) == bag(
            ("travel_times", 3, 2, 1),
            ("cells", 4, 3, 2),
            ("zones", 3, 2, 1),
            ("pickups", 4, 3, 1),
        )
    assert unrelated_file.exists()
    assert rows(spark.sql("SELECT * FROM base_travel_times")) == bag(
        (1, 2, 7, 400.25, 100, 390, 1.2), (2, 5000000001, 0, None, 3, 4, 5)
    )
    assert rows(
        spark.sql("SELECT movement_id, city, display_name FROM base_zones")
    ) == bag((1, "007", ' Praça "Nova" '), (2, "007", None))
    assert rows(base_tables.cells.read()) == bag(
        (" a ", "weekday", 5, 1, 2),
        ("b", "weekend", None, None, None),
        ("", "weekday", 1, None, None),
    )
    assert rows(base_tables.pickups.read()) == bag(
        *[(1.5, 2.5, datetime(2024, 2, 1, 7, 5))] * 2, (0, None, None)
    )
    assert rows(base_tables.rejected_features.read()) == bag(
        (1, 2, "invalid_id"), (2, None, "unreadable_file")
    )


def test_small_boundary_files_are_combined_into_fewer_partitions(spark, tmp_path):
    n_files = 5 * spark.sparkContext.defaultParallelism + 20
    for file_id in range(n_files):
        partition_dir = tmp_path / "city=a" / f"file_id={file_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "map.geojson").write_text(f"[{file_id}]")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        files_df = deliveries.read_boundary_files(spark, str(tmp_path))
        assert files_df.rdd.getNumPartitions() <= n_files / 5
        assert rows(files_df) == bag(*((n, "a", f"[{n}]") for n in range(n_files)))


def test_missing_boundary_folder_raises_but_empty_folder_does_not(spark, tmp_path):
    assert deliveries.read_boundary_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        deliveries.read_boundary_files(spark, str(tmp_path / "mistyped"))


def test_rejects_trip_files_with_mismatched_headers(spark, tmp_path):
    trips_dir = Path(write_raw_folder(tmp_path / "raw"), "taxi_trips")
    swapped_header = (
        "NAME|ORIGIN_BLOCK_LATITUDE|ORIGINDATETIME_TR|ORIGIN_BLOCK_LONGITUDE"
    )
    (trips_dir / "february.txt").write_text(f"{swapped_header}\ne|1.5||2.5\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        BaseTables(spark, str(tmp_path / "base")).load_pickups(str(trips_dir))


def test_upsert_applies_only_latest_valid_feature_per_zone(spark, tmp_path):
    invalid_features = [
        feature(1, "open", [RING[:-1] + [[9, 9]]]),
        feature(1, "short", [[[0, 0], [1, 1], [0, 0]]]),
        feature(1, "empty", []),
        feature(1, "empty ring", [RING, []]),
        feature(1, "empty part", [[RING], []], "MultiPolygon"),
        feature(1, "too flat", RING),
        feature(1, "triples", [[[*position, 0] for position in RING]]),
        feature(1, "text", [[[str(x), y] for x, y in RING]]),
        feature(1, "null", [[RING[0], None, *RING]]),
        feature(1, "point", [0, 0], "Point"),
        {"properties": {"MOVEMENT_ID": 1}, "geometry": None},
        *(
            feature(zone_id, "bad id")
            for zone_id in (None, "", " 1", "-1", 1.5, True, str(2**63))
        ),
        None,
        "not a feature",
    ]
    files = [
        (1, "old town", make_feature_collection(feature(1, "older file"))),
        (
            2,
            "new town",
            make_feature_collection(
                feature("1", "earlier"), feature("001", None), *invalid_features
            ),
        ),
        (3, "new town", make_feature_collection(feature(1, "cut off"))[:-1]),
        (4, "new town", make_feature_collection(feature(1, "trailing text")) + "}"),
        (
            5,
            "new town",
            json.dumps({"type": "Other", "features": [feature(1, "wrong type")]}),
        ),
        (6, "new town", None),
        (7, "new town", make_feature_collection()),
        (
            8,
            "islands",
            make_feature_collection(
                feature(2**40, "two parts", [[RING], [RING]], "MultiPolygon")
            ),
        ),
    ]
    target_table = SnapshotTable(spark, str(tmp_path), schemas.ZONES)
    target_table.replace(
        table(
            spark,
            schemas.ZONES,
            [(n, "old town", "stored", make_square_wkt(0, 0)) for n in (1, 2)],
        )
    )
    files_df = table(spark, schemas.ZONE_FILES, files)
    assert rows(upsert_boundaries(target_table, files_df).drop("geometry")) == bag(
        (1, "new town", None, "updated", 5),
        (2, "old town", "stored", "kept", 5),
        (2**40, "islands", "two parts", "inserted", 10),
    )
    rows_after_first_upsert = rows(target_table.read())
    upsert_boundaries(target_table, files_df)
    assert rows(target_table.read()) == rows_after_first_upsert


def test_boundary_upsert_preserves_source_ids_and_coordinates(spark, four_cities, sql):
    expected = {
        zone_id: (city, name, "kept", parse_wkt(wkt))
        for zone_id, city, name, wkt in sql.sql("FROM zones").fetchall()
    }
    source_rows = sql.sql(
        build_query(BOUNDARY_DELIVERY_CTE, "FROM delivered")
    ).fetchall()
    for zone_id, city, name, geometry in source_rows:
        expected[zone_id] = (
            city,
            name,
            "updated" if zone_id in expected else "inserted",
            geometry,
        )

    merged = geography.upsert_zone_boundaries(spark, four_cities).collect()
    assert len(merged) == len(expected)
    for zone in merged:
        geometry = parse_wkt(zone.geometry)
        assert (zone.city, zone.display_name, zone.change, geometry) == expected[
            zone.movement_id
        ]
        assert zone.n_points == sum(
            len(ring) for polygon in geometry for ring in polygon
        )

    features = sorted(conversions.project_zones(spark, four_cities).collect())
    latest_by_zone = {
        f.movement_id: (f.display_name, parse_wkt(f.geometry)) for f in features
    }
    assert latest_by_zone == {
        zone_id: (name, geometry) for zone_id, _, name, geometry in source_rows
    }


def test_travel_time_refresh_is_idempotent(spark, tmp_path):
    index = ZoneIndex.build(
        create_zones_df(
            spark, (1, "a", make_square_wkt(0, 0)), (2, "a", make_square_wkt(1, 0))
        )
    )
    trips = [
        (1, "07", 100),
        (1, "07", 100),
        (2, "07", 400),
        (3, "07", 0),
        (4, "08", 50),
    ]
    trips_df = table(
        spark,
        schemas.TAXI_TRIPS,
        [
            (trip_id, 0.5, 0.5, None, f"02/01/2024 {hour}:00", 0.5, 1.5, seconds)
            for trip_id, hour, seconds in trips
        ],
    )
    target_table = SnapshotTable(
        spark, str(tmp_path), schemas.TRAVEL_TIMES, partition_by="hod"
    )
    target_table.replace(
        table(
            spark, schemas.TRAVEL_TIMES, [(1, 2, hod, 9, None, 9, 9) for hod in (7, 8)]
        )
    )
    for _ in range(2):
        updated, unchanged = (
            refresh_travel_times(target_table, trips_df, index).sort("hod").collect()
        )
        assert updated[3:] == pytest.approx(
            (250, 45000**0.5, 200, 4 ** (0.5**0.5), 2, "updated")
        )
        assert unchanged == (1, 2, 8, 9, None, 9, 9, None, "kept")


def test_trip_schema_inference_is_opt_in(spark, tmp_path):
    path = f"{write_raw_folder(tmp_path)}/taxi_trips"
    raw_df, typed_df = (
        deliveries.read_taxi_trips(spark, path, infer_types=x) for x in (False, True)
    )
    assert {dtype for _, dtype in raw_df.dtypes} == {"string"}
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "double",
        "string",
        "double",
    ]
    assert rows(typed_df, "origin_block_latitude") == bag((1.5,), (1.5,), (0,), (None,))
