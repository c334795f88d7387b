"""Size-based solver dispatch shared by all matching methods."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailgrid.matching.components import find_rider_components
from hailgrid.matching.groups import TaskLimits, apply_per_group, split_by_size
from hailgrid.workspace import materialize

EDGE_COLUMNS = ("riderid", "driverid", "cost")

# Takes one problem's edge columns and returns the indices of the matched edges.
LocalSolver = Callable[..., np.ndarray]
# Takes the edges and key columns of oversized problems and returns the matched edges.
DistributedSolver = Callable[[DataFrame, list[str]], DataFrame]


def solve_by_size(
    edges: DataFrame,
    keys: Sequence[str],
    local_solver: LocalSolver,
    distributed_solver: DistributedSolver,
    limits: TaskLimits,
    columns: Sequence[str] = EDGE_COLUMNS,
) -> DataFrame:
    """Solve each problem with the local or distributed solver, depending on its size.

    Large problems are first split into connected components.
    """
    max_edges = min(limits.problem_edges, limits.task_edges)
    small, large = split_by_size(edges.select(*keys, *columns), keys, max_edges)
    matches = solve_in_tasks(small, keys, local_solver, columns)
    if large is None:
        return matches

    component_keys = [*keys, "component"]
    component_edges = large.join(
        find_rider_components(large, keys, limits), [*keys, "riderid"]
    )
    small, large = split_by_size(component_edges, component_keys, limits.task_edges)
    matches = matches.unionByName(
        solve_in_tasks(small, component_keys, local_solver, columns).drop("component")
    )
    if large is None:
        return matches
    return matches.unionByName(
        distributed_solver(large, component_keys).select(*keys, *EDGE_COLUMNS)
    )


def solve_in_tasks(
    edges: DataFrame,
    keys: Sequence[str],
    local_solver: LocalSolver,
    columns: Sequence[str] = EDGE_COLUMNS,
) -> DataFrame:
    """Run `local_solver` on every problem. The caller must ensure that each fits in one task."""
    output_columns = [*keys, *EDGE_COLUMNS]

    def solve_problem(problem: pa.Table) -> pa.Table:
        return problem.select(output_columns).take(
            local_solver(*(problem[name].to_numpy() for name in columns))
        )

    return apply_per_group(
        edges, keys, solve_problem, edges.select(*output_columns).schema
    )


def filter_to_problems(
    df: DataFrame, problems: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose keys occur in `problems`.

    The distinct keys are materialized first so that Spark sees how few there are and can
    broadcast them instead of shuffling `df`.
    """
    return df.join(
        materialize(problems.select(*keys).distinct()), list(keys), "left_semi"
    )


def filter_free_edges(
    edges: DataFrame, matches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the edges whose rider and driver are both still unmatched."""
    for id_column in ("riderid", "driverid"):
        edges = edges.join(
            matches.select(*keys, id_column), [*keys, id_column], "left_anti"
        )
    return edges


def dense_ids(ids: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the ids renumbered from 0 in ascending order, and the number of distinct ids."""
    unique_ids, indices = np.unique(ids, return_inverse=True)
    return indices, len(unique_ids)
