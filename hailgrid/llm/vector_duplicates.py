"""Near-duplicate embedding detection with sorted random-projection LSH (Charikar, 2002).

Each pass hashes every vector to a key, the signs of its random projections, and sorts by that key.
Each vector is compared with a window of neighbours in sort order. If a bucket of vectors sharing a
key prefix is larger than the window, the window expands to cover it, so dense buckets lose no
edges. Edges are unioned across passes, and a pair is counted in the first pass that compares it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    unhex,
)

from hailgrid.llm.arrays import matrix_to_list_array, list_array_to_matrix
from hailgrid.llm.frames import ColumnArrays, map_tiles
from hailgrid.llm.linking import (
    MAX_EDGES_PER_TASK,
    find_connected_components,
    build_spanning_forest,
)
from hailgrid.llm.vectors import VectorSpace, pack_vectors, project
from hailgrid.operators.ordering import add_global_row_number
from hailgrid.operators.skew import join_skewed
from hailgrid.workspace import materialize, materialize_with_count

_KEY_BITS = 62


@dataclass(frozen=True)
class LshSettings:
    threshold: float = 0.95
    window: int = 64
    # Maximum false negative rate for a pair at the threshold. Determines the number of passes.
    miss_rate: float = 1e-4
    seed: int = 0
    # These two settings affect partitioning only, not the result.
    tile_rows: int = 512
    task_links: int = MAX_EDGES_PER_TASK

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must be between 0 and 1")

    def leading_bits(self, n_vectors: int) -> int:
        """Return the prefix length at which a bucket of unrelated vectors should fit one window."""
        return max(1, math.ceil(math.log2(1 + n_vectors / self.window)))

    def count(self, n_vectors: int) -> int:
        bit_collision_prob = 1 - math.acos(self.threshold) / math.pi
        prefix_collision_prob = bit_collision_prob ** self.leading_bits(n_vectors)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-prefix_collision_prob))


def find_near_duplicate_vectors(
    df: DataFrame,
    settings: LshSettings = LshSettings(),
    *,
    vector: str = "embedding",
    vec_id: str = "vec_id"
) -> DataFrame:
    """Return `(<vec_id>, n_links, component_id, kept)` for every row, ignoring other columns.

    Two rows are linked if their double-precision cosine similarity is at least the threshold. The
    component id is its minimum vector id, which is the one marked `kept`. Duplicate rows are all
    returned and link to each other. A row has no links if its id or vector is null, or its vector
    is zero, contains a null or non-finite value, or does not have the table's most common
    dimension. Empty input returns an empty DataFrame.
    """
    packed, space = pack_vectors(df, vec_id, vector)
    hashed = packed.withColumn("digest", unhex(md5("vector")))
    valid_rows = hashed.filter("vector IS NOT NULL")
    nodes, n_nodes = materialize_with_count(
        valid_rows.groupBy("digest", "vector")
        .agg(F.min("id").alias("lowest"), F.count("*").alias("n_copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    tile_assignments = _assign_tiles(
        nodes.select("node", "n_copies", "vector"), n_nodes, space, settings
    )
    tile_results = materialize(
        map_tiles(
            tile_assignments,
            ["pass", "row", "column"],
            lambda tile: _compare_tile(tile, space, settings),
            "node long, other long, n_links long",
        )
    )
    edges = tile_results.filter("node != other").select("node", "other").distinct()
    labels = find_connected_components(edges, settings.task_links)
    edge_counts = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled_nodes = materialize(
        nodes.join(edge_counts.join(labels, "node"), "node", "left")
        .selectExpr(
            "digest",
            "lowest",
            "n_copies",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
        .filter("n_links > 0")
    )
    components = labelled_nodes.groupBy("component").agg(
        F.min("lowest").alias("component_id"), F.count("*").alias("n_nodes")
    )
    duplicate_nodes = materialize(
        join_skewed(labelled_nodes, components, ["component"], "n_nodes")
    )
    all_rows = join_skewed(
        valid_rows, duplicate_nodes, ["digest"], "n_copies", "left"
    ).unionByName(hashed.filter("vector IS NULL"), allowMissingColumns=True)
    component_id = coalesce("component_id", "id")
    return all_rows.select(
        col("id").alias(vec_id),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _assign_tiles(
    nodes: DataFrame, n_nodes: int, space: VectorSpace, settings: LshSettings
) -> DataFrame:
    """Replicate each vector to the tiles that need it, with `ranks` and `reaches` for all passes.

    Each pass's sort order is split into blocks, and tile `(row, column)` covers the pairs between
    two blocks. A vector's `reach` is the highest rank in its comparison window.
    """
    shape = settings.count(n_nodes), _KEY_BITS, space.dimensions

    @arrow_udf("array<long>")
    def compute_lsh_keys(packed: pa.Array) -> pa.Array:
        unit_vectors = _l2_normalize(space.matrix(packed))
        bit_weights = 1 << np.arange(_KEY_BITS)
        directions = np.random.default_rng(settings.seed).standard_normal(shape)
        return matrix_to_list_array(
            np.column_stack(
                [
                    (project(unit_vectors, normals) > 0) @ bit_weights
                    for normals in directions
                ]
            )
        )

    lsh_keys = materialize(
        nodes.select("node", compute_lsh_keys("vector").alias("keys"))
    )
    lsh_keys = lsh_keys.select("node", posexplode("keys").alias("pass", "key"))
    ranked, _ = add_global_row_number(lsh_keys, ["pass", "key", "node"], "rank")
    prefix = shiftright("key", _KEY_BITS - settings.leading_bits(n_nodes))
    ranked = ranked.withColumn("lead", prefix)
    dense_buckets = materialize(
        ranked.groupBy("pass", "lead")
        .agg(
            F.min("rank").alias("first"),
            F.max("rank").alias("last"),
            F.count("*").alias("size"),
        )
        .filter(col("size") > settings.window)
    )
    rank = col("rank")
    pass_start = col("pass").cast("long") * n_nodes
    window_bounds = struct(
        "rank",
        greatest(least(rank - settings.window, "first"), pass_start + 1).alias("back"),
        least(greatest(rank + settings.window, "last"), pass_start + n_nodes).alias(
            "reach"
        ),
    )
    node_windows = (
        join_skewed(ranked, dense_buckets, ["pass", "lead"], "size", "left")
        .groupBy("node")
        .agg(sort_array(collect_list(window_bounds)).alias("places"))
    )

    def get_block_index(field: str) -> Column:
        return floor(col("place")[field] / settings.tile_rows)

    return (
        nodes.join(node_windows, "node")
        .select("*", posexplode("places").alias("pass", "place"))
        .withColumn(
            "partner",
            explode(sequence(get_block_index("back"), get_block_index("reach"))),
        )
        .select(
            *nodes.columns,
            "pass",
            least(get_block_index("rank"), "partner").alias("row"),
            greatest(get_block_index("rank"), "partner").alias("column"),
            col("places.rank").alias("ranks"),
            col("places.reach").alias("reaches"),
        )
    )


def _compare_tile(
    tile: pa.Table, space: VectorSpace, settings: LshSettings
) -> ColumnArrays:
    """Return `(node, other, n_links)`: counts and a spanning forest of the tile's new edges."""
    pass_index, row, column = (
        tile[name][0].as_py() for name in ("pass", "row", "column")
    )
    ranks = list_array_to_matrix(tile["ranks"]).T
    window_ends = list_array_to_matrix(tile["reaches"]).T
    unit_vectors = _l2_normalize(space.matrix(tile["vector"]))
    blocks = ranks[pass_index] // settings.tile_rows
    left_indices = np.flatnonzero(blocks == row)
    right_indices = np.flatnonzero(blocks == column)
    left, right = np.nonzero(
        unit_vectors[left_indices] @ unit_vectors[right_indices].T >= settings.threshold
    )
    left = left_indices[left]
    right = right_indices[right]

    rank = ranks[pass_index]
    window_end = window_ends[pass_index]
    is_new = (rank[left] < rank[right]) & (rank[right] <= window_end[left])
    left, right = left[is_new], right[is_new]
    for rank, window_end in zip(ranks[:pass_index], window_ends):
        is_new = (rank[right] > window_end[left]) | (rank[left] > window_end[right])
        left, right = left[is_new], right[is_new]

    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.zeros_like(nodes)
    np.add.at(
        n_links, np.concatenate([left, right]), n_copies[np.concatenate([right, left])]
    )
    linked_nodes = nodes[n_links > 0]
    members, roots = build_spanning_forest(nodes[left], nodes[right])
    return (
        np.concatenate([linked_nodes, members]),
        np.concatenate([linked_nodes, roots]),
        np.concatenate([n_links[n_links > 0], np.zeros_like(members)]),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
