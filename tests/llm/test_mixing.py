import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from hailgrid.llm.mixing import MixTarget, mix_sources, find_mixing_exponent
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import bag, get_physical_plan, records, rows, table

SIZES = {90_000: 1, 3000: 3, 1000: 1}


def compute_mixing_weights(exponent: float, sizes: list[int]) -> list[float]:
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def test_exponent_meets_target_entropy():
    exponent = find_mixing_exponent(SIZES, MixTarget(entropy=0.7, max_epochs=100))
    weights = compute_mixing_weights(exponent, list(Counter(SIZES).elements()))
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.7 * math.log(5))


def test_max_epochs_overrides_target_entropy():
    exponent = find_mixing_exponent(SIZES, MixTarget(entropy=1, max_epochs=3))
    min_weight = min(compute_mixing_weights(exponent, list(Counter(SIZES).elements())))
    assert min_weight * 100_000 / 1000 == pytest.approx(3)


def test_weights_are_unchanged_when_target_entropy_is_already_met():
    assert find_mixing_exponent(SIZES, MixTarget(entropy=0.1)) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(budget=5, max_epochs=4)


def test_each_source_fills_its_quota_to_within_one_document(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 9) AS text",
        "CASE WHEN id < 600 THEN NULL WHEN id < 2000 THEN 'small' ELSE 'hot' END AS source",
    )
    token_counts = Counter()
    for doc in records(docs):
        token_counts[doc["source"]] += len(doc["text"].split())
    target = MixTarget(entropy=0.9, budget=1.5, max_epochs=8)
    exponent = find_mixing_exponent(Counter(token_counts.values()), target)
    mixed_df = mix_sources(docs, target)
    plan = get_physical_plan(mixed_df)
    assert "Python" not in plan and "hashpartitioning" not in plan

    sampled_rows = records(mixed_df)
    for source, weight in zip(
        token_counts, compute_mixing_weights(exponent, list(token_counts.values()))
    ):
        source_rows = [row for row in sampled_rows if row["source"] == source]
        quota = round(weight * 1.5 * token_counts.total())
        assert quota - 9 < sum(len(row["text"].split()) for row in source_rows) <= quota
        assert source_rows[0]["source_weight"] == pytest.approx(weight)
        repeat_counts = set(Counter(row["doc_id"] for row in source_rows).values())
        assert repeat_counts <= {
            quota // token_counts[source],
            quota // token_counts[source] + 1,
        }
        prefix_count = sum(row["mix_position"] < 0.3 for row in source_rows)
        assert prefix_count / len(source_rows) == pytest.approx(0.3, abs=0.03)
    assert all(0 <= row["mix_position"] < 1 for row in sampled_rows)

    shuffle_join_df = mix_sources(docs.repartition(5), target, broadcast_sources=0)
    assert rows(shuffle_join_df) == bag(*(tuple(row.values()) for row in sampled_rows))


def test_handles_edge_case_rows(spark):
    base_rows = [
        (None, "a b", "x"),
        (1, None, "x"),
        (2, "", "x"),
        *[(3, "c", None)] * 2,
    ]
    input_rows = [*base_rows, (4, "w " * 500_000, "long"), (5, None, "wordless")]
    docs = table(spark, DOCUMENTS_SCHEMA, input_rows).selectExpr(
        "*", "1 AS _lot", "2 AS stop", "'x' AS epoch"
    )
    mixed_df = mix_sources(docs, MixTarget(entropy=0, budget=2))
    expected = [
        (doc_id, source, 1, 2, epoch)
        for doc_id, _, source in input_rows[:-1]
        for epoch in (0, 1)
    ]
    assert rows(mixed_df, "doc_id", "source", "_lot", "stop", "epoch") == bag(*expected)
    assert mix_sources(docs.limit(0)).collect() == []


def test_accepts_custom_token_counts(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "'' AS text", "'x' AS source")
    assert mix_sources(docs, MixTarget(budget=0.25), tokens=lit(4)).count() == 25
