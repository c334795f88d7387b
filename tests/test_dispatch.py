import math
import random
from datetime import UTC
from statistics import fmean
from unittest.mock import Mock
from zoneinfo import ZoneInfo, available_timezones

import numpy as np
import pytest

from hailgrid import schemas
from hailgrid.operators import batches, neighbours
from hailgrid.operators.routing import (
    PerPairRouteProvider,
    ProviderUnavailableError,
    RouteProvider,
    StreetGridProvider,
)
from hailgrid.operators.time_zones import resolve_city_time_zones
from hailgrid.plans import dispatch as queries
from hailgrid.plans import streams, travel
from tests.brute_force import check_outcomes, group_records
from tests.support import at, bag, records, rows, table


def test_bulk_call_failure_affects_only_bad_rows():
    class PartiallyFailingProvider(RouteProvider):
        def route(self, trips):
            if (trips[:, 0] == 3).any():
                raise ConnectionError("made up for the test")
            return trips[:, 0] * 10.4

    durations = PartiallyFailingProvider().answers(
        np.repeat(np.arange(6.0), 4).reshape(6, 4)
    )
    np.testing.assert_array_equal(durations, [0, 10, 21, np.nan, 42, 52])


@pytest.mark.parametrize(
    ("error", "most_calls"), [(ProviderUnavailableError, 8), (ConnectionError, 100)]
)
def test_stops_calling_unavailable_provider(error, most_calls):
    class BulkProvider(RouteProvider):
        route = Mock(side_effect=error)

    per_pair = PerPairRouteProvider(Mock(side_effect=error))
    for provider, route_mock in (
        (BulkProvider(), BulkProvider.route),
        (per_pair, per_pair.call),
    ):
        assert np.isnan(provider.answers(np.zeros((10_000, 4)))).all()
        assert 0 < route_mock.call_count <= most_calls


def test_street_grid_udf_matches_native_expression(spark, one_city):
    class UdfProvider(StreetGridProvider):
        seconds = RouteProvider.seconds

    udf_result_df = travel.enrich_route_times(
        spark, one_city, UdfProvider(max_degrees=0.0625)
    )
    assert rows(udf_result_df) == rows(travel.enrich_route_times(spark, one_city))


@pytest.mark.parametrize("tuning", [{"fanout": 3}, {"crowded_batch": 0}], ids=str)
def test_nearest_drivers_match_brute_force(spark, tuning):
    rng = random.Random(3)

    def sample_position():
        stddev = rng.choice([0, 0.001, 0.001, 1])
        return rng.gauss(0, stddev), rng.gauss(0, stddev)

    def generate_positions(id_col, city_counts):
        positions = [
            (city, *sample_position())
            for city, n in city_counts.items()
            for _ in range(n)
        ]
        input_rows = [
            (at(0), city, entity_id, 1, lat, lon)
            for entity_id, (city, lat, lon) in enumerate(positions)
        ]
        schema = (
            f"batch_time TIMESTAMP, city STRING, {id_col} BIGINT, movement_id BIGINT"
        )
        return input_rows, table(spark, f"{schema}, lat DOUBLE, lon DOUBLE", input_rows)

    riders, riders_df = generate_positions(
        "riderid", {"big": 150, "small": 5, "empty": 2}
    )
    drivers, drivers_df = generate_positions("driverid", {"big": 600, "small": 3})
    expected = []
    for _, city, rider_id, _, lat, lon in riders:
        distances = [
            (math.sqrt((lon - d[5]) ** 2 + (lat - d[4]) ** 2), d[2])
            for d in drivers
            if d[1] == city
        ]
        expected += [
            (rider_id, rank, d) for rank, (_, d) in enumerate(sorted(distances)[:5], 1)
        ]

    nearest_df = neighbours.find_nearest_drivers(riders_df, drivers_df, **tuning)
    assert rows(nearest_df, "riderid", "place", "driverid") == bag(*expected)


@pytest.mark.parametrize(
    ("k", "metric"),
    [
        (5, neighbours.DistanceMetric()),
        (1, neighbours.DistanceMetric(StreetGridProvider().unrounded_seconds, slack=1)),
    ],
    ids=["straight line", "street grid"],
)
def test_prunes_candidates_for_riders_far_from_dense_driver_cluster(spark, k, metric):
    def create_positions_df(n, *exprs):
        return spark.range(n).selectExpr(
            "timestamp_seconds(0) batch_time", "'a' city", "1L movement_id", *exprs
        )

    riders_df = create_positions_df(
        200, "id AS riderid", "sin(id) AS lat", "cos(id) AS lon"
    )
    driver_exprs = "id AS driverid", "rand(1) / 50 AS lat", "rand(2) / 50 AS lon"
    avg_candidates_small, avg_candidates_large = (
        neighbours.find_candidate_drivers(
            riders_df, create_positions_df(n, *driver_exprs), k, metric
        ).count()
        / 200
        for n in (2000, 8000)
    )
    assert avg_candidates_large < 1.4 * avg_candidates_small < 200


def test_small_pools_bypass_tree_without_changing_results(spark, monkeypatch):
    def create_positions_df(id_col, n, n_in_small_cities):
        return spark.range(n).selectExpr(
            "timestamp_seconds(0) AS batch_time",
            f"IF(id < {n_in_small_cities}, string(id % 7), 'capital') AS city",
            f"id AS {id_col}",
            "1L AS movement_id",
            f"round(sin(id * {n}), 1) AS lat",
            "round(cos(id * id), 1) AS lon",
        )

    input_dfs = create_positions_df("riderid", 40, 20), create_positions_df(
        "driverid", 632, 32
    )
    tree_only_rows = rows(neighbours.find_nearest_drivers(*input_dfs, small_pool=0))
    tree_spy = Mock(wraps=neighbours._tree)
    monkeypatch.setattr(neighbours, "_tree", tree_spy)
    assert rows(neighbours.find_nearest_drivers(*input_dfs)) == tree_only_rows
    assert rows(tree_spy.call_args.args[0].groupBy("city").count()) == bag(
        ("capital", 600)
    )


def test_logged_batches_are_dispatched_optimally(spark, four_cities, logged):
    outcomes = records(queries.dispatch_batch(spark, four_cities))
    check_outcomes(outcomes, *logged, "min cost", retire=False)
    for (_, city), batch in group_records(outcomes, "batch_time", "city").items():
        costs = [row["cost"] for row in batch if row["outcome"] == "matched"]
        totals = (len(costs), sum(costs)) if city else (None, None)
        assert {(row["batch_matches"], row["batch_cost"]) for row in batch} == {totals}


def test_time_zone_falls_back_to_utc_unless_latest_entry_is_valid(spark):
    tz_names = [
        "Asia/Tokyo",
        "asia/tokyo",
        "Asia/Kathmandu",
        " Asia/Tokyo",
        None,
        "EST",
        "Asia/Tokyo",
    ]
    entries_df = table(
        spark, schemas.CITY_TIME_ZONES, zip(range(7), "aabcdeF", tz_names)
    )
    time_zones_df = resolve_city_time_zones(
        entries_df, table(spark, "city STRING", zip("abbcdef"))
    )
    assert rows(time_zones_df, "city", "time_zone", "fell_back") == bag(
        ("b", "Asia/Kathmandu", False), *((city, "UTC", True) for city in "acdef")
    )


def test_logged_batches_are_dispatched_optimally_by_local_hour(
    spark, four_cities, sql, logged
):
    entries = sql.sql("SELECT city, time_zone FROM city_time_zones ORDER BY entry_id")
    tz_by_city = dict(entries.fetchall())
    valid_tz_names = {tz_name for tz_name in available_timezones() if "/" in tz_name}

    def add_local_time(row: dict) -> dict:
        tz_name = (
            tz_by_city[row["city"]]
            if tz_by_city.get(row["city"]) in valid_tz_names
            else "UTC"
        )
        hour = row["batch_time"].replace(tzinfo=UTC).astimezone(ZoneInfo(tz_name)).hour
        return row | {
            "time_zone": row["city"] and tz_name,
            "local_hod": row["city"] and hour,
        }

    outcomes, (riders, *rest) = (
        records(queries.dispatch_local_hours(spark, four_cities)),
        logged,
    )
    assert outcomes == [add_local_time(row) for row in outcomes]
    assert any(
        row["local_hod"] not in (None, row["batch_time"].hour) for row in outcomes
    )
    check_outcomes(
        outcomes,
        [add_local_time(row) for row in riders],
        *rest,
        "min cost",
        retire=False,
    )


def test_logged_batches_are_replayed_optimally(spark, four_cities, logged):
    outcomes = records(queries.replay_dispatch_min_cost(spark, four_cities))
    check_outcomes(outcomes, *logged, "min cost", retire=True)


def test_streaming_dispatch_and_service_levels_match_reference(
    spark, four_cities, logged
):
    outcomes = records(streams.stream_dispatch(spark, four_cities))
    check_outcomes(outcomes, *logged, "greedy", retire=True)

    outcomes_with_city = [
        row | {"hour": row["batch_time"].replace(minute=0)}
        for row in outcomes
        if row["city"]
    ]
    expected = {}
    for key, group in group_records(outcomes_with_city, "city", "hour").items():
        rides = [row for row in group if row["outcome"] == "matched"]
        wait_times = sorted(
            (ride["batch_time"] - ride["requesttime"]).total_seconds() + ride["cost"]
            for ride in rides
            if ride["cost"] < 99999
        )
        p90 = wait_times[math.ceil(9 * len(wait_times) / 10) - 1]
        expected[key] = pytest.approx(
            (
                len(group),
                len(rides),
                len(rides) - len(wait_times),
                fmean(wait_times),
                p90,
            )
        )
    service_levels = queries.dispatch_service_levels(spark, four_cities).collect()
    assert {tuple(row)[:2]: tuple(row)[2:] for row in service_levels} == expected
