"""Tests for idle driver rebalancing and daily minimum fleet planning."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from hailgrid.operators.rebalancing import solve_min_cost_flow, rebalance
from hailgrid.operators.tours import find_max_matching
from hailgrid.operators.travel_times import map_trips_to_zones
from hailgrid.plans import fleet, fleet_sql, geography_sql, travel_sql
from hailgrid.plans.inputs import Inputs
from tests import brute_force
from tests.support import bag, records, rows, table


def compute_max_matching_size(adjacency: dict[int, list[int]]) -> int:
    matches: dict[int, int] = {}

    def try_augment(node: int, visited: set[int]) -> bool:
        for neighbor in adjacency[node]:
            if neighbor not in visited:
                visited.add(neighbor)
                if neighbor not in matches or try_augment(matches[neighbor], visited):
                    matches[neighbor] = node
                    return True
        return False

    return sum(try_augment(node, set()) for node in adjacency)


@pytest.fixture(scope="module")
def drives(sql) -> dict[tuple, float]:
    legs = records(sql.sql(travel_sql.ZONE_COST_MATRIX))
    return {(leg["sourceid"], leg["destid"], leg["hod"]): leg["avg"] for leg in legs}


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_optimal_assignment_cost(seed):
    rng = np.random.default_rng(seed)
    costs, (origins, destinations) = rng.integers(-2, 30, (5, 5)) / 4, rng.integers(
        5, size=(2, 12)
    )
    supply, demand = (
        np.bincount(zones, minlength=5) for zones in (origins, destinations)
    )
    flows = solve_min_cost_flow(costs, supply, demand)
    assert (
        flows.min() >= 0
        and (flows.sum(1) == supply).all()
        and (flows.sum(0) == demand).all()
    )
    pair_costs = dict(np.ndenumerate(costs[np.ix_(origins, destinations)]))
    assert (12, (flows * costs).sum()) == brute_force.find_optimum(pair_costs)


def test_rebalance_breaks_ties_by_lowest_zone_id_and_skips_cities_without_pickups(
    spark,
):
    zones = table(spark, "movement_id BIGINT, city STRING", enumerate("aabb"))
    locations = [(1, "a")] * 3 + [(2, "b"), (3, "b")]
    schema = "driverid BIGINT, movement_id BIGINT, city STRING"
    drivers = table(
        spark, schema, [(n, *location) for n, location in enumerate(locations)]
    )
    pickups = table(spark, "movement_id BIGINT, n_pickups BIGINT", [(0, 7), (1, 7)])
    travel_times = {(0, 1): 9, (2, 3): -1}
    leg_rows = [
        (a, b, (a != b) * travel_times[city])
        for city in travel_times
        for a in city
        for b in city
    ]
    legs = table(spark, "sourceid BIGINT, destid BIGINT, avg DOUBLE", leg_rows)
    assert rows(rebalance(drivers, zones, pickups, legs).drop("driverid")) == bag(
        *[("a", 1, 0, 9, 18)] * 2,
        ("a", 1, 1, 0, 18),
        ("b", 2, 2, 0, 0),
        ("b", 3, 3, 0, 0)
    )


def test_idle_drivers_are_rebalanced_optimally(spark, four_cities, sql, drives):
    moves = records(fleet.rebalance_idle_drivers(spark, four_cities))
    hod = max(
        row["active_at"] for row in records(sql.sql(fleet_sql.AVAILABLE_DRIVERS))
    ).hour
    demand = brute_force.group_records(
        records(sql.sql(geography_sql.ZONE_HOURLY_PICKUPS)), "city", "hod"
    )
    assert len({move["driverid"] for move in moves}) == len(moves) > 0
    for key, city_moves in brute_force.group_records(moves, "city", "hod").items():
        assert key[1] == hod
        total = sum(zone["n_pickups"] for zone in demand[key])
        quotas = {
            z["movement_id"]: divmod(len(city_moves) * z["n_pickups"], total)
            for z in demand[key]
        }
        targets = Counter({zone: quotient for zone, (quotient, _) in quotas.items()})
        by_remainder = sorted(quotas, key=lambda zone: (-quotas[zone][1], zone))
        targets.update(by_remainder[: len(city_moves) - targets.total()])
        assert Counter(move["destid"] for move in city_moves) == targets

        def get_travel_time(source_move: dict, dest_move: dict) -> float:
            return drives[source_move["sourceid"], dest_move["destid"], hod]

        assert all(
            move["seconds"] == get_travel_time(move, move) for move in city_moves
        )
        assert city_moves[0]["city_seconds"] == pytest.approx(
            sum(move["seconds"] for move in city_moves)
        )
        # Floyd-Warshall negative-cycle check: no cyclic swap of destinations should save time.
        deltas = np.array(
            [
                [get_travel_time(a, b) - a["seconds"] for b in city_moves]
                for a in city_moves
            ]
        )
        for via in range(len(city_moves)):
            deltas = np.minimum(deltas, deltas[:, [via]] + deltas[via] + 1e-6)
        assert deltas.diagonal().min() > -1e-6


@pytest.mark.parametrize("seed", range(30))
def test_capacitated_matching_size_equals_per_trip_matching_size(seed):
    rng = np.random.default_rng(seed)
    arrivals = rng.integers(40, size=(4, 14))
    start_times = np.sort(rng.integers(15, size=12))
    zones = rng.integers(4, size=12)
    supply, demand = (rng.integers(1, 4, n) for n in (14, 12))
    links = find_max_matching(arrivals, zones, start_times, supply, demand)
    ends, starts, counts = np.array(links).T
    assert (
        counts.min() > 0
        and (arrivals[zones[starts], ends] <= start_times[starts]).all()
    )
    assert (np.bincount(ends, counts, 14) <= supply).all()
    assert (np.bincount(starts, counts, 12) <= demand).all()
    feasible = (
        (arrivals[zones].T <= start_times).repeat(supply, axis=0).repeat(demand, axis=1)
    )
    assert counts.sum() == compute_max_matching_size(
        dict(enumerate(map(np.flatnonzero, feasible)))
    )


def test_fleet_size_is_minimal_for_historical_trips(spark, four_cities, drives):
    def can_follow(first: dict, second: dict) -> bool:
        dropoff_time = first["pickup_time"] + timedelta(seconds=first["duration"])
        travel_time = drives.get(
            (first["destid"], second["sourceid"], dropoff_time.hour), -1
        )
        return (
            0 <= travel_time <= (second["pickup_time"] - dropoff_time).total_seconds()
        )

    tables = Inputs(spark, four_cities)
    trips = records(
        map_trips_to_zones(tables["taxi_trips"], tables.index).orderBy("pickup_time")
    )
    planned = {
        row["trip_id"]: row
        for row in records(fleet.plan_minimum_fleet(spark, four_cities))
    }
    assert len(planned) == len(trips)
    assigned_trips = [trip | planned[trip["trip_id"]] for trip in trips]
    assert all(
        trip["trip_date"] == trip["pickup_time"].date() for trip in assigned_trips
    )
    for day_trips in brute_force.group_records(
        assigned_trips, "city", "trip_date"
    ).values():
        tours = brute_force.group_records(day_trips, "vehicle")
        for (vehicle,), tour in tours.items():
            assert tour[0]["trip_id"] == vehicle and all(
                can_follow(*pair) for pair in pairwise(tour)
            )
        adjacency = {
            a["trip_id"]: [b["trip_id"] for b in day_trips if can_follow(a, b)]
            for a in day_trips
        }
        assert len(tours) == len(day_trips) - compute_max_matching_size(adjacency)
        assert {(trip["fleet_size"], trip["n_trips"]) for trip in day_trips} == {
            (len(tours), len(day_trips))
        }
