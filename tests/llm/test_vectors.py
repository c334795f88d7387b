import numpy as np
import pytest

from hailgrid.llm import queries
from hailgrid.llm.kd_tree import KdTree
from hailgrid.llm.vector_duplicates import LshSettings, find_near_duplicate_vectors
from hailgrid.llm.vector_search import SearchSettings, VectorIndex, chi_square_quantile
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    embeddings,
    find_connected_components,
    make_invalid_vectors,
)
from tests.support import bag, records, rows, table


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate random vectors, a dense cluster, a near-threshold cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((3, 16))
    matrix = np.vstack(
        [
            rng.standard_normal((400, 16)),
            centres[0] + 0.02 * rng.standard_normal((250, 16)),
            centres[1] + 0.3 * rng.standard_normal((120, 16)),
            np.tile(centres[2], (60, 1)),
            [3 * centres[2]],
        ]
    )
    return rng.permutation(matrix).astype(np.float32).astype(float)


def find_nearest_by_brute_force(
    vectors: np.ndarray, query_id: int
) -> list[tuple[float, int]]:
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return sorted(
        (distance, n) for n, distance in enumerate(distances) if n != query_id
    )[:10]


def test_edge_counts_and_components_match_brute_force(spark, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = find_connected_components(adjacency)
    invalid_rows = make_invalid_vectors(1000, 16)
    expected = [
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in enumerate(labels)
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows]
    settings = LshSettings(window=8, miss_rate=1e-7, tile_rows=50, task_links=500)
    assert rows(
        find_near_duplicate_vectors(embeddings(spark, vectors, *invalid_rows), settings)
    ) == bag(*expected)


def test_near_duplicate_detection_handles_duplicate_rows_and_null_ids(spark):
    input_rows = [
        *[(2, [1.0, 0.0])] * 2,
        (1, [1e300, 1e298]),
        (None, [1.0, 0.0]),
        (3, [0.0, 1.0]),
    ]
    embeddings_df = table(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", input_rows)
    result_df = find_near_duplicate_vectors(
        embeddings_df.selectExpr("*", "0 AS id", "0 AS vector", "0 AS kept")
    )
    assert rows(result_df) == bag(
        (1, 2, 1, True), *[(2, 2, 1, False)] * 2, (None, 0, None, True), (3, 0, 3, True)
    )


def test_lsh_pass_count_grows_sublinearly_with_row_count():
    assert [LshSettings().count(10**power) for power in (4, 7, 10)] == [17, 58, 178]


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 6) == pytest.approx(12.592, abs=1e-3)
    assert chi_square_quantile(0.99, 16) == pytest.approx(32.0, abs=1e-3)


def test_kd_tree_finds_leaves_of_all_points_within_radius():
    points = np.random.default_rng(1).standard_normal((500, 3))
    tree = KdTree.fit(points, 5)
    assert np.ptp(np.bincount(tree.leaves(points))) <= 1
    query_ids, leaves, _ = tree.leaves_within(points[:20], np.full(20, 0.3))
    assert len(leaves) < 20 * 16
    for query_id in range(20):
        within_radius = ((points - points[query_id]) ** 2).sum(axis=1) <= 0.3
        assert set(tree.leaves(points[within_radius])) <= set(
            leaves[query_ids == query_id]
        )


def test_high_confidence_sharded_search_matches_brute_force(spark, vectors):
    embeddings_df = embeddings(spark, vectors, *make_invalid_vectors(1000, 16))
    settings = SearchSettings(
        projections=6, confidence=1 - 1e-9, shard_rows=40, block_queries=9, leaf_rows=8
    )
    neighbours_df = VectorIndex(embeddings_df, settings).nearest(
        embeddings_df.filter("vec_id % 10 = 0 OR vec_id >= 1000")
    )
    expected = [
        (query_id, rank, vec_id, pytest.approx(distance, rel=1e-12))
        for query_id in range(0, len(vectors), 10)
        for rank, (distance, vec_id) in enumerate(
            find_nearest_by_brute_force(vectors, query_id), 1
        )
    ]
    assert sorted(map(tuple, neighbours_df.collect())) == expected


def test_recall_on_random_vectors(spark):
    random_vectors = (
        np.random.default_rng(2).standard_normal((3000, 64)).astype(np.float32)
    )
    embeddings_df = embeddings(spark, random_vectors)
    actual = rows(
        VectorIndex(embeddings_df).nearest(embeddings_df.filter("vec_id < 50")),
        "query_id",
        "vec_id",
    )
    ground_truth = {
        (query_id, n)
        for query_id in range(50)
        for _, n in find_nearest_by_brute_force(random_vectors, query_id)
    }
    assert len(actual) == 500
    assert len(ground_truth & set(actual)) >= 0.95 * 500


def test_search_with_fewer_than_k_candidates(spark):
    input_rows = [
        *[(1, [3.0, 4.0])] * 2,
        (2, [3.0, 5.0]),
        (None, [3.0, 4.0]),
        (0, [3.0, 3.0]),
    ]
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, input_rows).selectExpr(
        "*", "0 AS id", "0 AS cell", "0 AS score"
    )
    neighbours_df = VectorIndex(embeddings_df).nearest(
        embeddings_df.filter("vec_id = 1 OR vec_id IS NULL")
    )
    assert rows(neighbours_df) == bag((1, 1, 0, 1.0), (1, 2, 2, 1.0))


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert find_near_duplicate_vectors(empty_df).collect() == []
    assert (
        VectorIndex(empty_df)
        .nearest(table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])]))
        .collect()
        == []
    )


def test_recall_on_full_dataset(spark, one_city):
    input_rows = records(queries.read(spark, one_city, "embeddings").orderBy("vec_id"))
    matrix = np.array([row["embedding"] for row in input_rows])
    query_ids = range(0, len(matrix), 100)
    ground_truth = {
        (query_id, n)
        for query_id in query_ids
        for _, n in find_nearest_by_brute_force(matrix, query_id)
    }
    neighbours_df = queries.embedding_neighbours(spark, one_city)
    assert neighbours_df.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert len(
        ground_truth & set(rows(neighbours_df, "query_id", "vec_id"))
    ) >= 0.9 * len(ground_truth)
