"""Connected components of verified matches, without materializing every edge of a dense cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hailgrid.matching.components import label_components, find_local_components
from hailgrid.workspace import materialize

# Graphs with more edges than this go through distributed contraction before reaching a single task.
MAX_EDGES_PER_TASK = 200_000


def build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per node while preserving connectivity.

    Each component becomes a star rooted at its largest node id. A node that appears in many tiles
    as the minimum of its group therefore gets one edge per tile and does not become a hot key.
    """
    nodes, roots = find_local_components(~left, ~right)
    return ~nodes[nodes != roots], ~roots[nodes != roots]


def find_connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return materialized `(node, component)` rows for all endpoints of `(node, other)` edges."""
    graph = edges.select(lit(0).alias("graph"), "node", "other")
    return materialize(
        label_components(graph, ["graph"], max_edges_per_task).drop("graph")
    )
