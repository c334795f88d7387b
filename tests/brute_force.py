"""Brute-force reference implementations that share no code with the library."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

Costs = dict[tuple[int, int], float]


def group_records(records: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[key] for key in keys)].append(record)
    return groups


def enumerate_matchings(costs: Costs) -> Iterator[list[tuple[int, int]]]:
    if not costs:
        yield []
        return
    rider = next(iter(costs))[0]
    remaining_costs = {pair: cost for pair, cost in costs.items() if pair[0] != rider}
    yield from enumerate_matchings(remaining_costs)
    for pair in costs.keys() - remaining_costs.keys():
        for rest in enumerate_matchings(
            {p: cost for p, cost in remaining_costs.items() if p[1] != pair[1]}
        ):
            yield [pair, *rest]


def get_size_and_cost(
    pairs: Iterable[tuple[int, int]], costs: Costs
) -> tuple[int, float]:
    """Return a matching's size and total cost, checking that its pairs are vertex-disjoint edges."""
    pairs = list(pairs)
    assert (
        len({rider for rider, _ in pairs})
        == len({driver for _, driver in pairs})
        == len(pairs)
    )
    return len(pairs), sum(costs[pair] for pair in pairs)


def find_optimum_by_enumeration(costs: Costs) -> tuple[int, float]:
    scores = (get_size_and_cost(pairs, costs) for pairs in enumerate_matchings(costs))
    return min(scores, key=lambda score: (-score[0], score[1]))


def find_optimum(costs: Costs) -> tuple[int, float]:
    """Return the size and cost of a min-cost maximum matching, using Bellman-Ford augmenting paths."""
    rider_by_driver: dict[int, int] = {}
    while True:
        driver_by_rider = {rider: driver for driver, rider in rider_by_driver.items()}
        rider_dist = {rider: 0 for rider, _ in costs if rider not in driver_by_rider}
        driver_dist, predecessor, changed = {}, {}, True
        while changed:
            changed = False
            for (rider, driver), cost in costs.items():
                distance = rider_dist.get(rider, math.inf) + cost
                if driver_by_rider.get(rider) != driver and distance < driver_dist.get(
                    driver, math.inf
                ):
                    driver_dist[driver], predecessor[driver], changed = (
                        distance,
                        rider,
                        True,
                    )
                    if driver in rider_by_driver:
                        rider_dist[rider_by_driver[driver]] = (
                            distance - costs[rider_by_driver[driver], driver]
                        )
        driver = min(
            driver_dist.keys() - rider_by_driver.keys(),
            key=driver_dist.get,
            default=None,
        )
        if driver is None:
            return get_size_and_cost(driver_by_rider.items(), costs)
        while driver is not None:
            rider_by_driver[driver] = predecessor[driver]
            driver = driver_by_rider.get(predecessor[driver])


def greedy(costs: Costs) -> set[tuple[int, int]]:
    driver_by_rider: dict[int, int] = {}
    for rider, driver in sorted(costs, key=lambda pair: (costs[pair], pair)):
        if rider not in driver_by_rider and driver not in driver_by_rider.values():
            driver_by_rider[rider] = driver
    return set(driver_by_rider.items())


def is_swap_stable(pairs: set[tuple[int, int]], costs: Costs) -> bool:
    driver_by_rider = dict(pairs)
    rider_by_driver = {driver: rider for rider, driver in pairs}
    for (rider, driver), cost in costs.items():
        if rider not in driver_by_rider:
            continue
        own_driver = driver_by_rider[rider]
        other_rider = rider_by_driver.get(driver)
        delta = (
            0
            if other_rider is None
            else costs.get((other_rider, own_driver), math.inf)
            - costs[other_rider, driver]
        )
        if cost + delta < costs[rider, own_driver]:
            return False
    return True


def compute_batch_costs(
    riders: list[dict], drivers: list[dict], travel_times: dict
) -> Costs:
    """Compute the cost of every rider-driver pair under the default rules and the street grid provider."""
    costs = {}
    for rider in riders:
        estimates = []
        for driver in drivers:
            hour = rider.get("local_hod", rider["batch_time"].hour)
            leg = driver["movement_id"], rider["movement_id"], hour
            leg_stats = (
                (0, 300) if leg[0] == leg[1] else travel_times.get(leg, (None, None))
            )
            estimates.append([99999 if value is None else value for value in leg_stats])
        ranking = sorted(avg for avg, _ in estimates)
        for driver, (avg, std) in zip(drivers, estimates):
            dx = rider["lon"] - driver["lon"]
            dy = rider["lat"] - driver["lat"]
            routed_eta = math.floor(60 + 8192 * (abs(dx) + abs(dy))) + 15 * (dx > 0)
            is_shortlisted = ranking.index(avg) < 2 * len(riders)
            costs[rider["riderid"], driver["driverid"]] = (
                routed_eta if is_shortlisted else avg + 3 * std
            )
    return costs


def check_outcomes(
    outcomes: list[dict],
    riders: list[dict],
    driver_pool: list[dict],
    travel_times: dict,
    method: str,
    retire: bool,
) -> None:
    """Validate each batch in time order, deriving driver availability from earlier matches in `outcomes`."""
    outcomes_by_key = {(row["batch_time"], row["riderid"]): row for row in outcomes}
    assert len(outcomes_by_key) == len(outcomes) == len(riders)
    drivers_by_batch = group_records(driver_pool, "batch_time", "city")
    dispatched_at = {}
    batches = group_records(
        sorted(riders, key=lambda rider: rider["batch_time"]), "batch_time", "city"
    )
    for (batch_time, city), batch_riders in batches.items():
        available_drivers = {
            driver["driverid"]: driver
            for driver in drivers_by_batch[batch_time, city]
            if dispatched_at.get(driver["driverid"], driver["active_at"])
            <= driver["active_at"]
        }
        unmatched_outcome = "outside_zones" if city is None else "no_driver"
        costs, matches = (
            compute_batch_costs(
                batch_riders, list(available_drivers.values()), travel_times
            ),
            set(),
        )
        for rider in batch_riders:
            row = outcomes_by_key[batch_time, rider["riderid"]]
            pair = rider["riderid"], row["driverid"]
            matched_driver = available_drivers.get(row["driverid"], {})
            expected = {
                "city": city,
                "requesttime": rider["requesttime"],
                "pickup_lat": rider["lat"],
                "pickup_lon": rider["lon"],
                "outcome": "matched" if matched_driver else unmatched_outcome,
                "driver_lat": matched_driver.get("lat"),
                "driver_lon": matched_driver.get("lon"),
                "cost": costs.get(pair),
            }
            assert all(
                row[name] == value for name, value in expected.items() if name in row
            ), row
            if row["driverid"] is not None:
                matches.add(pair)
        if method == "greedy":
            assert matches == greedy(costs)
        else:
            assert get_size_and_cost(matches, costs) == find_optimum(costs)
        if retire:
            dispatched_at.update({driver: batch_time for _, driver in matches})


def parse_wkt(wkt: str) -> list:
    """Parse WKT into a list of polygons, each a list of rings of [lon, lat] points."""
    body = re.sub(r"([^\s(),]+)\s+([^\s(),]+)", r"[\1,\2]", wkt[wkt.index("(") :])
    coordinates = json.loads(body.replace("(", "[").replace(")", "]"))
    return coordinates if wkt.startswith("MULTI") else [coordinates]


def covers(polygons: list, x: float, y: float) -> bool:
    """Return whether any polygon covers the point, casting a ray north in exact arithmetic."""
    x, y = Fraction(x), Fraction(y)
    for polygon in polygons:
        crossings = 0
        for ring in polygon:
            for a, b in pairwise(ring):
                (x1, y1), (x2, y2) = sorted(
                    [tuple(map(Fraction, a)), tuple(map(Fraction, b))]
                )
                if x1 == x2 == x and y1 <= y <= y2:
                    return True
                if x1 < x2 and x1 <= x <= x2:
                    edge_y = y1 + (y2 - y1) * (x - x1) / (x2 - x1)
                    if edge_y == y:
                        return True
                    crossings += edge_y > y and x < x2
        if crossings % 2:
            return True
    return False
