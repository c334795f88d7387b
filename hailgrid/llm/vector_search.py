"""Approximate nearest neighbours using Gaussian projections (Sun, Wang, Qin, Zhang and Lin, 2014).

The Gaussian is 2-stable: a projected squared distance is the true squared distance times a
chi-square variable. The search traverses a kd-tree of the projections nearest-first, computing
exact distances for candidates. It stops once any vector as close as the current k-th neighbour
would have been visited with high probability.

The top levels of the tree partition the table into cells, and tasks build the subtrees. Each query
searches its own cell first, then only the cells that the chi-square test cannot prune.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from hailgrid.llm.arrays import lengths_to_offsets, pack_rows, concat_ranges
from hailgrid.llm.frames import ColumnArrays, map_tiles
from hailgrid.llm.kd_tree import KdTree
from hailgrid.llm.vectors import VectorSpace, pack_vectors, project
from hailgrid.workspace import materialize, materialize_with_count

_QUERIES_PER_DESCENT = 64
_VALUES_PER_STEP = 250_000


@dataclass(frozen=True)
class SearchSettings:
    k: int = 10
    # Number of projected dimensions. Must be even.
    projections: int = 16
    # Minimum probability of finding each true neighbour.
    confidence: float = 0.98
    seed: int = 0
    # The top-level tree is fitted on about this many vectors and has up to 2 ** max_depth cells.
    sample_rows: int = 65_536
    max_depth: int = 12
    # Approximate number of indexed vectors and queries per task, respectively.
    shard_rows: int = 8192
    block_queries: int = 256
    leaf_rows: int = 64

    def __post_init__(self) -> None:
        if self.k < 1 or self.projections < 2 or self.projections % 2:
            raise ValueError("k must be positive, and projections positive and even")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the quantile by bisecting the closed-form CDF. Requires even degrees of freedom."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(100):
        half_mid = (low + high) / 4
        tail_prob = math.exp(-half_mid) * sum(
            half_mid**n / math.factorial(n) for n in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high) if tail_prob > 1 - probability else (low, 2 * half_mid)
        )
    return high


@dataclass(frozen=True)
class _Projection:
    """The projection state sent to executor tasks."""

    space: VectorSpace
    directions: np.ndarray
    # The search stops at this multiple of the squared distance to the current k-th neighbour.
    stretch: float

    def both(self, packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.space.matrix(packed)
        return vectors, project(vectors, self.directions)


class VectorIndex:
    """An index over a table's valid rows, materialized for the lifetime of the application.

    An index or query row is excluded if its id or vector is null, or its vector is zero, contains a
    null or non-finite value, or does not have the index's most common dimension. Rows are
    deduplicated by id, keeping the smallest vector in byte order. Other columns are ignored.
    """

    def __init__(
        self,
        df: DataFrame,
        settings: SearchSettings = SearchSettings(),
        *,
        vector: str = "embedding",
        vec_id: str = "vec_id",
    ):
        self._search = settings
        self._columns = (vec_id, vector)
        vectors, space = self._distinct(df)
        rng = np.random.default_rng(settings.seed)
        self._projection = _Projection(
            space,
            rng.standard_normal((settings.projections, space.dimensions)),
            chi_square_quantile(settings.confidence, settings.projections),
        )
        self._tree = self._fit_tree(vectors)
        cell_assignments = materialize(self._in_cells(vectors))
        # Tree splits cannot separate identical vectors, so shard oversized cells by id hash.
        n_shards = ceil(count("*") / settings.shard_rows).alias("n_shards")
        self._shards = _broadcast_cell_table(
            cell_assignments.groupBy("cell").agg(n_shards)
        )
        self._indexed = self._in_shards(cell_assignments)

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return `(query_id, rank, vec_id, score)` for up to k nearest neighbours found per query.

        The score is the double-precision Euclidean distance, with ties broken by lowest id. A
        query never matches the row with its own id. The result is empty if there are no queries or
        the index is empty.
        """
        own = self._projection.space
        vectors, space = self._distinct(queries, own.dimensions)
        if space.n_vectors and space.dtype != own.dtype:
            raise ValueError(
                f"The queries are {space.dtype}, but the index is {own.dtype}"
            )
        sharded_queries = materialize(self._in_shards(self._in_cells(vectors)))
        local_candidates = materialize(
            self._visit(sharded_queries.withColumn("bound", lit(math.inf)))
        )
        bound = when(count("*") == self._search.k, F.max("distance"))
        bounds = local_candidates.groupBy(col("query_id").alias("id")).agg(
            bound.alias("bound")
        )
        extra_probes, n_probes = materialize_with_count(
            self._other_shards(
                sharded_queries.join(bounds, "id", "left").fillna(math.inf, "bound")
            )
        )
        candidates = (
            local_candidates.union(self._visit(extra_probes))
            if n_probes
            else local_candidates
        )
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            candidates.withColumn("score", sqrt("distance"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= self._search.k)
        )

    def _distinct(
        self, df: DataFrame, dimensions: int | None = None
    ) -> tuple[DataFrame, VectorSpace]:
        packed, space = pack_vectors(df, *self._columns, dimensions)
        return packed.dropna().groupBy("id").agg(F.min("vector").alias("vector")), space

    def _fit_tree(self, vectors: DataFrame) -> KdTree:
        settings = self._search
        projection = self._projection
        n_vectors = projection.space.n_vectors
        depth = min(_tree_depth(n_vectors, settings.shard_rows), settings.max_depth)
        if not depth:
            return KdTree.fit(np.empty((0, settings.projections)), 0)

        @arrow_udf("binary")
        def project_vectors(packed: pa.Array) -> pa.Array:
            return pack_rows(projection.both(packed)[1])

        sample = vectors.filter(
            pmod(xxhash64("id"), lit(n_vectors)) < settings.sample_rows
        )
        sample_bytes = b"".join(
            sorted(sample.select(project_vectors("vector")).toArrow()[0].to_pylist())
        )
        return KdTree.fit(
            np.frombuffer(sample_bytes).reshape(-1, settings.projections), depth
        )

    def _in_cells(self, vectors: DataFrame) -> DataFrame:
        projection, tree = self._projection, self._tree

        @arrow_udf("long")
        def assign_cell(packed: pa.Array) -> pa.Array:
            return pa.array(tree.leaves(projection.both(packed)[1]))

        return vectors.withColumn("cell", assign_cell("vector"))

    def _in_shards(self, cell_assignments: DataFrame) -> DataFrame:
        shard = pmod(xxhash64("id"), coalesce("n_shards", lit(1)))
        return (
            cell_assignments.join(self._shards, "cell", "left")
            .withColumn("shard", shard)
            .drop("n_shards")
        )

    def _other_shards(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every other shard that may contain a vector within its bound."""
        projection, tree = self._projection, self._tree

        @arrow_udf("array<long>")
        def find_candidate_cells(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for packed, bounds in batches:
                for start in range(0, len(packed), _QUERIES_PER_DESCENT):
                    chunk = slice(start, start + _QUERIES_PER_DESCENT)
                    radii = projection.stretch * bounds[chunk].to_numpy()
                    rows, leaves, _ = tree.leaves_within(
                        projection.both(packed[chunk])[1], radii
                    )
                    offsets = lengths_to_offsets(np.bincount(rows))
                    yield pa.ListArray.from_arrays(offsets, leaves[rows.argsort()])

        return (
            queries.withColumn("home", struct("cell", "shard"))
            .withColumn("cell", explode(find_candidate_cells("vector", "bound")))
            .join(self._shards, "cell")
            .withColumn("shard", expr("explode(sequence(0, n_shards - 1))"))
            .filter("home != struct(cell, shard)")
            .select(queries.columns)
        )

    def _visit(self, probes: DataFrame) -> DataFrame:
        """Run the materialized shard probes in tiles of one shard and one query block."""
        settings = self._search
        projection = self._projection
        probe_counts = probes.groupBy("cell").count().join(self._shards, "cell")
        n_blocks = ceil(col("count") / col("n_shards") / settings.block_queries)
        block_counts = _broadcast_cell_table(
            probe_counts.select("cell", n_blocks.alias("n_blocks"))
        )
        common_cols = "cell", "shard", "id", "vector"
        queries = probes.join(block_counts, "cell").selectExpr(
            *common_cols, "pmod(hash(id), n_blocks) AS block", "bound"
        )
        index_rows = self._indexed.join(block_counts, "cell").selectExpr(
            *common_cols, "explode(sequence(0, n_blocks - 1)) AS block", "NULL AS bound"
        )
        return map_tiles(
            queries.union(index_rows),
            ["cell", "shard", "block"],
            lambda tile: _search_tile(tile, projection, settings),
            "query_id long, vec_id long, distance double",
        )


def _tree_depth(n_rows: int, rows_per_leaf: int) -> int:
    return math.ceil(math.log2(max(1, n_rows / rows_per_leaf)))


def _broadcast_cell_table(df: DataFrame) -> DataFrame:
    """Broadcast a table with one row per cell. `max_depth` bounds the number of cells."""
    return broadcast(materialize(df))


def _search_tile(
    tile: pa.Table, projection: _Projection, settings: SearchSettings
) -> ColumnArrays:
    """Search a tile's kd-tree for all queries in lockstep, each visiting leaves nearest-first."""
    is_query = tile["bound"].is_valid()
    query_rows = tile.filter(is_query)
    index_rows = tile.filter(tile["bound"].is_null())
    top_k = _TopK(
        query_rows["id"].to_numpy(), query_rows["bound"].to_numpy(), settings.k
    )
    if not query_rows.num_rows or not index_rows.num_rows:
        return top_k.columns()
    queries, projected_queries = projection.both(query_rows["vector"])
    vectors, projected_vectors = projection.both(index_rows["vector"])
    tree = KdTree.fit(
        projected_vectors, _tree_depth(len(projected_vectors), settings.leaf_rows)
    )
    leaf_ids = tree.leaves(projected_vectors)
    ids = index_rows["id"].to_numpy()
    leaf_order = leaf_ids.argsort()
    leaf_sizes = np.bincount(leaf_ids, minlength=2**tree.depth)
    leaf_offsets = lengths_to_offsets(leaf_sizes)

    # Leaves outside the initial search radius stay NaN, so they fail every radius check.
    leaf_distances = np.full((len(queries), len(leaf_sizes)), np.nan)
    rows, leaves, distances = tree.leaves_within(
        projected_queries, projection.stretch * top_k.bounds
    )
    leaf_distances[rows, leaves] = distances
    active = np.arange(len(queries))
    for next_leaves in leaf_distances.argsort(axis=1).T:
        radii = projection.stretch * top_k.bounds
        active = active[leaf_distances[active, next_leaves[active]] <= radii[active]]
        if not len(active):
            break
        n_values = leaf_sizes[next_leaves[active]].sum() * vectors.shape[1]
        for chunk in np.array_split(
            active, min(len(active), 1 + n_values // _VALUES_PER_STEP)
        ):
            leaves = next_leaves[chunk]
            query_indices = np.repeat(chunk, leaf_sizes[leaves])
            candidates = leaf_order[
                concat_ranges(leaf_offsets[leaves], leaf_sizes[leaves])
            ]
            in_radius = (
                _squared_distances(
                    projected_queries, query_indices, projected_vectors, candidates
                )
                <= radii[query_indices]
            )
            query_indices = query_indices[in_radius]
            candidates = candidates[in_radius]
            top_k.offer(
                query_indices,
                ids[candidates],
                _squared_distances(queries, query_indices, vectors, candidates),
            )
    return top_k.columns()


def _squared_distances(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    differences = left.take(left_indices, axis=0)
    differences -= right.take(right_indices, axis=0)
    return np.einsum("pd,pd->p", differences, differences)


class _TopK:
    """Tracks each query's k nearest candidates and the maximum squared distance for new ones."""

    def __init__(self, query_ids: np.ndarray, bounds: np.ndarray, k: int):
        self._query_ids = query_ids
        self._k = k
        self.bounds = bounds.copy()
        self._found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        is_eligible = (distances <= self.bounds[query_indices]) & (
            ids != self._query_ids[query_indices]
        )
        if not is_eligible.any():
            return
        candidates = (
            query_indices[is_eligible],
            ids[is_eligible],
            distances[is_eligible],
        )
        query_indices, ids, distances = map(
            np.concatenate, zip(self._found, candidates)
        )
        order = np.lexsort((ids, distances, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_indices = order[ranks < self._k]
        kth_indices = order[ranks == self._k - 1]
        self._found = (
            query_indices[top_indices],
            ids[top_indices],
            distances[top_indices],
        )
        self.bounds[query_indices[kth_indices]] = distances[kth_indices]

    def columns(self) -> ColumnArrays:
        query_indices, ids, distances = self._found
        return self._query_ids[query_indices], ids, distances
