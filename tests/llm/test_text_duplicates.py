import random
from collections import Counter

import numpy as np
import pytest

from hailgrid.llm import bag_minhash
from hailgrid.llm.bag_minhash import (
    WeightedSets,
    build_shingle_bags,
    compute_signatures,
)
from hailgrid.llm.text_duplicates import (
    DedupLimits,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    find_connected_components,
    prose,
    words,
)
from tests.support import bag, rows, table


def count_shingles(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def make_weighted_bags(*weights: list[int]) -> WeightedSets:
    matrix = np.array(weights)
    bag_indices, elements = np.nonzero(matrix)
    offsets = np.searchsorted(bag_indices, np.arange(len(matrix) + 1))
    return WeightedSets(
        elements.astype(np.uint64), matrix[bag_indices, elements], offsets
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [10]),
        ([3, 20, 0], [30, 7, 5]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1_000_000, 1], [800_000, 1]),
        ([1, 0], [0, 1]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(one, other):
    signature_a, signature_b = compute_signatures(make_weighted_bags(one, other), 4000)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.03)


def test_early_stopping_does_not_change_signatures(monkeypatch):
    rng = random.Random(0)
    bags = build_shingle_bags([prose(rng, n) * 3 for n in range(0, 200, 10)], 5)
    monkeypatch.setattr(bag_minhash, "_SPARE_TIME", -3.0)
    early_stop_signatures = compute_signatures(bags, 64)
    monkeypatch.setattr(bag_minhash, "_SPARE_TIME", 30.0)
    assert (early_stop_signatures == compute_signatures(bags, 64)).all()


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate near-threshold clusters, chained edits, overlapping texts and unrelated texts."""
    rng = random.Random(3)

    def replace_random_words(original: list[str], n_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(original)), n_edits))
        return [
            f"x{rng.random()}" if n in positions else word
            for n, word in enumerate(original)
        ]

    docs = [words(rng, 80) for _ in range(20)]
    for cluster_size in (2, 3, 8, 70):
        original = words(rng, 120)
        docs += [
            replace_random_words(original, rng.randint(0, 4))
            for _ in range(cluster_size)
        ]
    for _ in range(25):
        docs.append(replace_random_words(docs[-1], 2))
    shared_passage = words(rng, 100)
    docs += [shared_passage + words(rng, rng.randint(8, 40)) for _ in range(40)]
    docs += [["ha"] * count for count in (50, 55, 100)]
    rng.shuffle(docs)
    return [" ".join(tokens) for tokens in docs]


@pytest.mark.parametrize(
    "limits", [DedupLimits(), DedupLimits(36_000, 60, 0)], ids=["roomy", "tight"]
)
def test_clusters_match_brute_force(spark, texts, limits):
    bags = [count_shingles(text) for text in texts]
    adjacency = np.array(
        [[(a & b).total() >= 0.8 * (a | b).total() for a in bags] for b in bags]
    )
    labels = find_connected_components(adjacency)
    assert 10 < len(set(labels)) < len(texts) - 50
    expected = [
        (n, min_id, labels.count(min_id), n == min_id)
        for n, min_id in enumerate(labels)
    ]
    clusters_df = find_near_duplicate_clusters(
        documents(spark, texts).repartition(3), limits=limits
    )
    assert rows(clusters_df) == bag(*expected)


@pytest.fixture(scope="module")
def odd_rows(spark):
    long_text = prose(random.Random(1), 200_000)
    input_rows = [
        (1, None, None),
        (2, "", "s"),
        (3, " \n", "s"),
        *[(4, "Two words", "s")] * 2,
        (None, "two  WORDS", "s"),
        (None, "no id at all", "s"),
        (4, "the same id again", "s"),
        (5, long_text, "s"),
        (6, long_text + " more", "s"),
        (7, long_text[: len(long_text) // 2], "s"),
    ]
    return table(spark, DOCUMENTS_SCHEMA, input_rows).selectExpr(
        "*", "1 AS _digest", "2 AS row", "3 AS node"
    )


def test_clusters_edge_case_rows(odd_rows):
    assert rows(find_near_duplicate_clusters(odd_rows)) == bag(
        *((doc_id, 1, 3, doc_id == 1) for doc_id in (1, 2, 3)),
        *((doc_id, 4, 3, doc_id == 4) for doc_id in (4, 4, None)),
        (None, None, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
    )


def test_deduplication_keeps_one_row_per_cluster(odd_rows):
    deduplicated_df = drop_near_duplicates(
        odd_rows, limits=DedupLimits(broadcast_rows=0)
    )
    assert deduplicated_df.columns == odd_rows.columns
    expected = [(doc_id, 1, 2, 3) for doc_id in (1, 4, 4, None, 5, 7)]
    assert rows(deduplicated_df, "doc_id", "_digest", "row", "node") == bag(*expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).collect() == []
