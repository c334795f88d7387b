import random

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from hailgrid.matching.components import describe_components
from hailgrid.matching.groups import TaskLimits
from hailgrid.matching.solve import solve_by_size
from hailgrid.matching.swaps import improve_by_swaps
from hailgrid.plans import assignment, assignment_sql
from hailgrid.plans.shared_sql import EDGES_CTE, build_query
from tests import brute_force
from tests.brute_force import Costs, group_records, get_size_and_cost
from tests.support import bag, records, rows, table

KEYS = ["batch_id"]
SINGLE_TASK_LIMITS = TaskLimits()
PER_COMPONENT_LIMITS = TaskLimits(problem_edges=5)
DISTRIBUTED_LIMITS = TaskLimits(problem_edges=5, task_edges=5)
PARAMETRIZE_TASK_LIMITS = pytest.mark.parametrize(
    "limits",
    [SINGLE_TASK_LIMITS, PER_COMPONENT_LIMITS, DISTRIBUTED_LIMITS],
    ids=["in tasks", "by component", "across tasks"],
)


def small_problems(cost_strategy):
    ids = st.sampled_from([-1, 0, 1, 2, 2**40])
    return st.dictionaries(st.tuples(ids, ids), cost_strategy, min_size=1, max_size=18)


ANY_PROBLEM = (
    small_problems(st.integers(0, 3))
    | small_problems(st.integers(0, 2**60))
    | small_problems(st.integers(-40, 1_600_000).map(lambda n: n / 4))
)


def run_local_solver(solver, costs: Costs) -> set:
    pairs = list(costs)
    riders, drivers = np.array(pairs).T
    return {
        pairs[edge] for edge in solver(riders, drivers, np.array(list(costs.values())))
    }


def make_random_problem(
    seed: int, n_riders: int, n_drivers: int, degree: int, top: int = 50
) -> Costs:
    rng = random.Random(seed)
    return {
        (rider, driver): rng.randrange(top)
        for rider in range(n_riders)
        for driver in rng.sample(range(n_drivers), degree)
    }


PROBLEMS = {
    1: {(0, 0): 1, (0, 1): 2, (1, 0): 2, (1, 1): 100},
    2: {(0, 0): 5, (1, 0): 3},
    3: make_random_problem(3, 12, 14, 3),
    4: make_random_problem(4, 14, 6, 2),
    5: make_random_problem(5, 6, 6, 6, top=2),
    # Matching every rider rules out all of the zero-cost edges.
    6: {(n, n): 1000 for n in range(5)} | {(n + 1, n): 0 for n in range(4)},
    7: make_random_problem(7, 30, 45, 1),
}


def create_edges_df(spark, problems: dict[int, Costs], cost_type: str = "BIGINT"):
    edges = [
        (batch, *pair, cost)
        for batch, costs in problems.items()
        for pair, cost in costs.items()
    ]
    return table(
        spark,
        f"batch_id BIGINT, riderid BIGINT, driverid BIGINT, cost {cost_type}",
        edges,
    )


def collect_matched_pairs(result, problems: dict[int, Costs]) -> dict[int, set]:
    """Return matched pairs by batch, asserting that each row's cost equals its input edge cost."""
    pairs = {batch: [] for batch in problems}
    for row in result if isinstance(result, list) else records(result):
        pair = row["riderid"], row["driverid"]
        assert row["cost"] == problems[row["batch_id"]].get(pair)
        if row["driverid"] is not None:
            pairs[row["batch_id"]].append(pair)
    assert all(
        len(set(batch_pairs)) == len(batch_pairs) for batch_pairs in pairs.values()
    )
    return {batch: set(batch_pairs) for batch, batch_pairs in pairs.items()}


@PARAMETRIZE_TASK_LIMITS
def test_swaps_converge_without_increasing_cost(spark, limits):
    initial_pairs = {
        batch: brute_force.greedy({pair: -cost for pair, cost in costs.items()})
        for batch, costs in PROBLEMS.items()
    }
    plan = create_edges_df(
        spark,
        {batch: dict.fromkeys(pairs, 0) for batch, pairs in initial_pairs.items()},
    )
    improved = collect_matched_pairs(
        improve_by_swaps(create_edges_df(spark, PROBLEMS), plan, KEYS, limits), PROBLEMS
    )
    for batch, costs in PROBLEMS.items():
        assert dict(improved[batch]).keys() == dict(initial_pairs[batch]).keys()
        assert get_size_and_cost(improved[batch], costs) <= get_size_and_cost(
            initial_pairs[batch], costs
        )
        assert brute_force.is_swap_stable(improved[batch], costs)


def test_solve_by_size_respects_task_edge_limit(spark):
    def solve_with_size_check(riders, _drivers, _costs):
        if len(riders) > 5:
            raise ValueError("too many edges for one task")
        return np.arange(len(riders))

    edges = create_edges_df(spark, PROBLEMS)
    result = solve_by_size(
        edges, KEYS, solve_with_size_check, lambda df, _keys: df, DISTRIBUTED_LIMITS
    )
    assert rows(result) == rows(edges)


@pytest.mark.parametrize(
    "limits", [SINGLE_TASK_LIMITS, DISTRIBUTED_LIMITS], ids=["in tasks", "across tasks"]
)
def test_connected_components_are_transitive_and_keep_batches_and_id_spaces_separate(
    spark, limits
):
    chain = {(n + step, n): 1 for n in range(100, 300) for step in (0, 1)}
    problems = {1: chain | {(1, 2): 1, (2, 1): 1, (3, 1): 1}, 2: {(1, 1): 1}}
    assert rows(
        describe_components(create_edges_df(spark, problems), KEYS, limits)
    ) == bag(
        *((1, rider, 100, 201, 200, 400) for rider in range(100, 301)),
        (1, 1, 1, 1, 1, 1),
        (1, 2, 2, 2, 1, 2),
        (1, 3, 2, 2, 1, 2),
        (2, 1, 1, 1, 1, 1),
    )


@pytest.fixture(scope="module")
def quoted(sql) -> dict[int, Costs]:
    batches = group_records(
        records(sql.sql(build_query(EDGES_CTE, "FROM edges"))), "batch_id"
    )
    return {
        batch: {(edge["riderid"], edge["driverid"]): edge["cost"] for edge in edges}
        for (batch,), edges in batches.items()
    }


@pytest.fixture(scope="module")
def optima(quoted) -> dict[int, tuple]:
    return {batch: brute_force.find_optimum(costs) for batch, costs in quoted.items()}


def assert_one_row_per_rider(result: list[dict], quoted: dict[int, Costs]) -> None:
    riders = {(batch, rider) for batch, costs in quoted.items() for rider, _ in costs}
    assert sorted((row["batch_id"], row["riderid"]) for row in result) == sorted(riders)


def test_min_cost_assignment_is_optimal(spark, four_cities, quoted, optima):
    result = records(assignment.assign_min_cost(spark, four_cities))
    assert_one_row_per_rider(result, quoted)
    assert all(
        (row["batch_matches"], row["batch_cost"]) == optima[row["batch_id"]]
        for row in result
    )
    for batch, pairs in collect_matched_pairs(result, quoted).items():
        assert get_size_and_cost(pairs, quoted[batch]) == optima[batch]


def test_near_optimal_assignment_is_within_tolerance(
    spark, four_cities, quoted, optima
):
    result = records(assignment.assign_near_optimal(spark, four_cities))
    assert_one_row_per_rider(result, quoted)
    for batch, pairs in collect_matched_pairs(result, quoted).items():
        size, cost = get_size_and_cost(pairs, quoted[batch])
        assert size >= 0.98 * optima[batch][0] and cost <= 1.05 * optima[batch][1]


def test_best_plans_are_improved_until_swap_stable(spark, four_cities, sql, quoted):
    result = records(assignment.improve_plan_by_swaps(spark, four_cities))
    initial_plan = sql.sql(
        f"SELECT batch_id, riderid, driverid, total_cost FROM ({assignment_sql.BEST_PLAN})"
    )
    assert bag(*(tuple(row.values())[:4] for row in result)) == bag(
        *initial_plan.fetchall()
    )
    final_pairs = collect_matched_pairs(result, quoted)
    for row in result:
        pairs = final_pairs[row["batch_id"]]
        costs = quoted[row["batch_id"]]
        assert (
            get_size_and_cost(pairs, costs)[1]
            == row["final_total"]
            <= row["start_total"]
        )
        assert brute_force.is_swap_stable(pairs, costs)


def test_compares_assignment_methods_per_batch(spark, four_cities, sql, quoted, optima):
    executed_pairs = set(
        sql.sql(
            "SELECT batch_id, riderid, driverid FROM plan_pairs WHERE executed"
        ).fetchall()
    )
    expected = []
    for batch, costs in quoted.items():
        executed_costs = [
            cost for pair, cost in costs.items() if (batch, *pair) in executed_pairs
        ]
        greedy = get_size_and_cost(brute_force.greedy(costs), costs)
        n_riders = len({rider for rider, _ in costs})
        expected.append(
            (
                batch,
                n_riders,
                *optima[batch],
                *greedy,
                len(executed_costs),
                sum(executed_costs),
            )
        )
    assert rows(assignment.compare_assignment_methods(spark, four_cities)) == bag(
        *expected
    )
