from collections import Counter

import pytest

from hailgrid import schemas
from hailgrid.operators import events, fleet, proposals
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.plans import conversions_sql, fleet_sql
from hailgrid.plans import fleet as queries
from tests.support import (
    NAN,
    at,
    bag,
    get_physical_plan,
    rows,
    make_square_wkt,
    table,
    create_zones_df,
)


def statuses(spark, *changes):
    return table(
        spark,
        schemas.DRIVER_STATUS,
        [(driver_id, at(second), active) for driver_id, second, active in changes],
    )


def create_plan_pairs_df(spark, *matches):
    pairs = [
        (1, second, at(second), rider_id, driver_id, True)
        for rider_id, driver_id, second in matches
    ]
    return table(spark, schemas.PLAN_PAIRS, pairs)


def test_latest_status_keeps_ties_and_active_takes_precedence(spark):
    status_df = statuses(
        spark,
        (1, 5, True),
        (1, 5, False),
        (1, 5, True),
        (1, 9, None),
        (2, 5, False),
        (2, 3, True),
    )
    assert rows(fleet.get_latest_status_events(status_df), "driverid", "active") == bag(
        (1, True), (1, True), (1, False), (2, False)
    )
    assert rows(fleet.get_active_drivers(status_df)) == bag((1, at(5)))


def test_latest_status_preserves_large_number_of_duplicates(spark):
    assert (
        fleet.get_latest_status_events(
            statuses(spark, *[(1, 5, True)] * 20_001)
        ).count()
        == 20_001
    )


def test_driver_id_filter_is_pushed_down_to_scan(spark, one_city):
    location_df = queries.driver_locations(spark, one_city, driverid=77)
    assert "EqualTo(driverid,77)" in get_physical_plan(location_df)
    assert "partial_max" in get_physical_plan(location_df)
    assert location_df.collect() == [
        r for r in queries.driver_locations(spark, one_city).collect() if r[0] == 77
    ]


@pytest.mark.usefixtures("many_partitions")
def test_builds_driver_sessions_from_status_events(spark):
    changes = [
        (0, False),
        (1, True),
        (2, True),
        (2, False),
        (3.5, False),
        (4, False),
        (6, True),
    ]
    status_df = statuses(
        spark, *((1, *change) for change in changes), (2, 1, False), (3, 1, True)
    )
    assert rows(fleet.build_driver_sessions(status_df)) == bag(
        (1, 1, at(1), at(3.5), 2, 2.5),
        (1, 2, at(6), None, 1, None),
        (3, 1, at(1), None, 1, None),
    )


@pytest.mark.usefixtures("many_partitions")
def test_audit_reports_first_rule_violation(spark):
    status_df = statuses(
        spark, (1, 120, True), (2, 0, False), (3, 0, True), (4, 0, True), (4, 240, True)
    )
    matches = [
        (1, 1, 120),
        (2, 2, 120),
        (3, 3, 120),
        (4, 3, 120),
        (5, 4, 120),
        (6, 4, 240),
        (7, 4, 360),
    ]
    findings = dict(
        proposals.audit_executed_matches(
            create_plan_pairs_df(spark, *matches * 2), status_df
        )
        .select("riderid", "finding")
        .collect()
    )
    assert findings == {
        1: "no_status",
        2: "inactive",
        3: "double_booked",
        4: "double_booked",
        5: "ok",
        6: "not_reactivated",
        7: "ok",
    }


def test_driver_activated_at_match_time_is_available(spark):
    status_df = statuses(spark, (1, 120, True), (2, 119, True), (3, 0, True))
    pings_df = table(
        spark,
        schemas.DRIVER_PINGS,
        [(1, at(0), 0, 0), (2, at(0), 0, 0), (3, at(0), NAN, 0)],
    )
    available_df = fleet.get_available_drivers(
        status_df, pings_df, create_plan_pairs_df(spark, (8, 1, 120), (9, 2, 120))
    )
    assert rows(available_df) == bag((1, at(120), 0, 0))


def test_quality_summary_counts_each_row_under_first_failed_check(spark):
    index = ZoneIndex.build(create_zones_df(spark, (1, "a", make_square_wkt(0, 0))))
    points = [(None, NAN), (NAN, 0), (95, 0), (5, 5), (0, 0), (0, 0), (1, 1)]
    pings_df = table(
        spark, schemas.DRIVER_PINGS, [(1, at(0), *point) for point in points]
    )
    assert rows(
        events.summarise_data_quality(pings_df, "driverid", "pingtime", index)
    ) == bag((7, 1, 2, 1, 3, 1, 1))
    assert rows(
        events.summarise_data_quality(pings_df.limit(0), "driverid", "pingtime", index)
    ) == bag((0,) * 7)


@pytest.mark.usefixtures("many_partitions")
def test_imputed_cells_are_uniform_and_deterministic(spark):
    drivers_df = spark.range(4000).toDF("driverid")
    empty_pings_df = table(spark, schemas.DRIVER_PINGS, [])
    cells = [(f"cell {n}", "weekday", 10**n, n, n) for n in range(4)] + [
        ("lost", "weekday", 1, None, None)
    ]
    cells = table(spark, schemas.CELLS, cells)
    imputed_rows = rows(
        fleet.impute_positions(drivers_df, empty_pings_df, cells), "driverid", "hexid"
    )
    counts = Counter(hexid for _, hexid in imputed_rows)
    assert len(counts) == 4 and all(900 < count < 1100 for count in counts.values())
    reordered_df = fleet.impute_positions(
        drivers_df.repartition(3), empty_pings_df, cells.sort(-cells.lat)
    )
    assert rows(reordered_df, "driverid", "hexid") == imputed_rows
    no_cells_df = fleet.impute_positions(
        drivers_df.limit(1), empty_pings_df, cells.limit(0)
    )
    assert rows(no_cells_df, "imputed", "hexid", "lat") == bag((True, None, None))


def test_active_drivers_get_known_position_or_imputed_cell_centre(
    spark, four_cities, sql
):
    known_positions = {
        driver_id: (lat, lon)
        for driver_id, _, lat, lon in sql.sql(fleet_sql.DRIVER_LOCATIONS).fetchall()
    }
    centres = {
        (cell[0], *cell[3:])
        for cell in sql.sql(conversions_sql.CELL_CENTRES).fetchall()
    }
    result = queries.impute_driver_positions(spark, four_cities).collect()
    assert sorted(r.driverid for r in result) == sorted(
        dict(sql.sql(fleet_sql.DRIVER_ROSTER).fetchall())
    )
    assert any(r.imputed for r in result)
    for r in result:
        assert (r.known_lat, r.known_lon) == known_positions.get(
            r.driverid, (None, None)
        )
        assert r.imputed == (r.driverid not in known_positions) and r.lat is not None
        assert (r.hexid, r.lat, r.lon) in (
            centres if r.imputed else {(None, *known_positions[r.driverid])}
        )
