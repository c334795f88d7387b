"""Connected components: the sets of riders who compete for the same drivers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from hailgrid.matching.groups import TaskLimits, apply_per_group, split_by_size
from hailgrid.operators.skew import salted_join
from hailgrid.workspace import materialize


def find_rider_components(
    edges: DataFrame, keys: Sequence[str], limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Return `(<keys>, riderid, component)`, labelling each component with one of its rider ids.

    `edges` is read twice, so pass a materialized DataFrame.
    """
    min_rider_per_driver = materialize(
        edges.groupBy(*keys, "driverid").agg(F.min("riderid").alias("other"))
    )
    rider_edges = edges.join(min_rider_per_driver, [*keys, "driverid"]).selectExpr(
        *keys, "riderid AS node", "other"
    )
    labels = label_components(rider_edges.distinct(), keys, limits.task_edges)
    return materialize(labels.withColumnRenamed("node", "riderid"))


def describe_components(
    edges: DataFrame, keys: Sequence[str], limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Return one row per rider with the minimum rider id and size of their component."""
    edges = materialize(edges)
    rider_components = find_rider_components(edges, keys, limits)
    component_stats = (
        edges.join(rider_components, [*keys, "riderid"])
        .groupBy(*keys, "component")
        .agg(
            F.min("riderid").alias("lowest"),
            count_distinct("riderid").alias("n_riders"),
            count_distinct("driverid").alias("n_drivers"),
            count("*").alias("n_edges"),
        )
    )
    return salted_join(
        rider_components, component_stats, [*keys, "component"], spread_by=["riderid"]
    ).selectExpr(
        *keys, "riderid", "lowest AS component", "n_riders", "n_drivers", "n_edges"
    )


def label_components(
    edges: DataFrame, keys: Sequence[str], max_edges: int, depth: int = 0
) -> DataFrame:
    """Return `(<keys>, node, component)` for both endpoints of the `(<keys>, node, other)` edges.

    A graph too large for one task is contracted: each node merges into the node with the lowest
    hash among itself and its neighbours. This shrinks any graph by a constant factor in expectation
    (Bögeholz, Brand and Todor, 2020), so only a few rounds are needed.
    """

    def label_in_task(graph: pa.Table) -> pa.Table:
        nodes, labels = find_local_components(
            graph["node"].to_numpy(), graph["other"].to_numpy()
        )
        key_table = graph.select(keys).take(np.zeros(len(nodes), dtype=np.int64))
        return key_table.append_column("node", [nodes]).append_column(
            "component", [labels]
        )

    small_graphs, large_graphs = split_by_size(edges, keys, max_edges)
    schema = small_graphs.selectExpr(*keys, "node", "other AS component").schema
    labels = apply_per_group(small_graphs, keys, label_in_task, schema)
    if large_graphs is None:
        return labels

    def get_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(depth), node_col).alias("lot"), col(node_col).alias("leader")
        )

    leaders = materialize(
        large_graphs.withColumn(
            "choice", least(get_priority("node"), get_priority("other"))
        )
        .select(*keys, "choice", explode(array("node", "other")).alias("node"))
        .groupBy(*keys, "node")
        .agg(F.min("choice")["leader"].alias("leader"))
    )
    other_leaders = leaders.selectExpr(*keys, "node AS other", "leader AS other_leader")
    contracted_edges = (
        large_graphs.join(leaders, [*keys, "node"])
        .join(other_leaders, [*keys, "other"])
        .filter("leader != other_leader")
        .selectExpr(
            *keys,
            "greatest(leader, other_leader) AS node",
            "least(leader, other_leader) AS other",
        )
        .distinct()
    )
    leader_labels = materialize(
        label_components(contracted_edges, keys, max_edges, depth + 1)
    )
    return labels.unionByName(
        leaders.join(
            leader_labels.withColumnRenamed("node", "leader"), [*keys, "leader"], "left"
        ).select(*keys, "node", coalesce("component", "leader").alias("component"))
    )


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the minimum node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes, nodes[parent]
