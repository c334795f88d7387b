"""The junk and the insults here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit

from hailgrid.llm import queries
from hailgrid.llm.quality import fit_quality, fit_temperature
from hailgrid.llm.random_indexing import IndexSpace, learn_word_vectors
from hailgrid.llm.recurrent import PADDING, AttentiveGru
from hailgrid.llm.toxicity import ToxicitySettings, fit_toxicity, window_starts
from hailgrid.llm.training import sigmoid
from hailgrid.llm.words import split_words
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, prose, words
from tests.support import get_physical_plan, records, table

EDGE_CASE_LABELS = [(None, 1), (0, None), (10**6, 1), (1, 7), (2, 0), (2, 1)]


def score_texts(model, spark, texts: list[str | None]) -> list[float]:
    docs = table(spark, DOCUMENTS_SCHEMA, [(None, text, None) for text in texts])
    scored_df = model.score(docs.withColumn("score", lit("old")))
    assert scored_df.columns == [
        *docs.columns,
        "score",
    ] and "Exchange" not in get_physical_plan(scored_df)
    return [row["score"] for row in records(scored_df)]


def compute_holdout_positive_rates(
    spark, data_dir: str, query, label_col: str
) -> tuple[float, float]:
    """Return the false positive rate and true positive rate on held-out documents."""
    labels = queries.read(spark, data_dir, "labels")
    holdout_df = query(spark, data_dir).filter("held_out").join(labels, "doc_id")
    rates = dict(holdout_df.groupBy(label_col).agg(avg("predicted")).collect())
    return rates[0], rates[1]


def test_words_in_same_context_get_similar_vectors(spark):
    docs = documents(
        spark, ["the cat sat down", "the dog sat down", "stocks fell very fast"] * 4
    )
    model = learn_word_vectors(
        docs.repartition(5), IndexSpace(n_slots=4096, dimensions=256)
    )
    cat, dog, fell = model.vectors[model.space.slots(split_words(["cat dog fell"]))]
    assert cat @ dog > 0.35 > abs(cat @ fell)
    assert (
        learn_word_vectors(docs.coalesce(1), model.space).vectors == model.vectors
    ).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal(20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_quality_on_unseen_and_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        " ### ".join(words(rng, 60)) if n % 4 == 0 else prose(rng, 60)
        for n in range(200)
    ]
    label_rows = [*((n, int(n % 4 > 0)) for n in range(201)), *EDGE_CASE_LABELS]
    labels = table(spark, "doc_id BIGINT, quality INT", label_rows * 2).withColumn(
        "text", lit(1)
    )
    docs = documents(spark, [*texts, None]).selectExpr(
        "*", "0 AS quality", "0 AS lot", "0 AS id"
    )
    model = fit_quality(docs.union(docs), labels)
    good, junk = prose(rng, 80), " ### ".join(words(rng, 80))
    scores = score_texts(
        model, spark, [None, "", " \n", junk, good + f" {junk}" * 3000, good, good]
    )
    assert scores[:3] == [0, 0, 0]
    assert max(scores[3:5]) < 0.3 < scores[5] == pytest.approx(scores[6])


def test_quality_on_held_out_documents(spark, four_cities):
    fpr, tpr = compute_holdout_positive_rates(
        spark, four_cities, queries.quality_scores, "quality"
    )
    assert fpr <= 0.15 and tpr >= 0.98


@pytest.mark.parametrize(
    "fit, label, unlabelled", [(fit_quality, "quality", 1), (fit_toxicity, "toxic", 0)]
)
def test_too_few_labels_give_a_constant_score(spark, fit, label, unlabelled):
    labels = table(spark, f"doc_id BIGINT, {label} INT", [(0, 1 - unlabelled)])
    empty_corpus_model = fit(documents(spark, []), labels)
    assert score_texts(empty_corpus_model, spark, ["any text", None]) == [unlabelled, 0]
    assert score_texts(empty_corpus_model, spark, []) == []
    assert score_texts(fit(documents(spark, ["one"]), labels), spark, ["any"]) == [
        1 - unlabelled
    ]


@pytest.fixture
def network() -> AttentiveGru:
    rng = np.random.default_rng(0)
    model = AttentiveGru(3, 4, rng)
    model.weights = {
        name: rng.standard_normal(value.shape) for name, value in model.weights.items()
    }
    return model


def test_gradients_match_finite_differences(network):
    inputs = np.random.default_rng(1).standard_normal((5, 3))
    windows = np.array([[0, 4], [1, 2], [1, PADDING], [3, PADDING]])
    targets = np.array([1.0, 0.0])

    def compute_loss() -> float:
        logits = network.logits(network.project(inputs), windows)
        return (np.logaddexp(0, logits) - targets * logits).mean()

    weight_grads, input_grads = network.gradients(inputs, windows, targets)
    weights_and_grads = [
        (network.weights[name], grad) for name, grad in weight_grads.items()
    ]
    for values, grad in [(inputs, input_grads), *weights_and_grads]:
        for idx in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[idx], abs=1e-5
            )
            values[idx] -= 1e-7


def test_padding_does_not_change_logits(network):
    projected_inputs = network.project(np.random.default_rng(1).standard_normal((2, 3)))
    unpadded = np.array([[0], [1]])
    padded = np.array([[0], [1], [PADDING], [PADDING]])
    expected = network.logits(projected_inputs, unpadded)
    assert network.logits(projected_inputs, padded) == pytest.approx(expected)


def test_windows_overlap_and_cover_last_word():
    starts, doc_indices = window_starts(np.array([0, 2, 6, 17]), window=4, stride=3)
    assert list(zip(doc_indices, starts)) == [
        (0, 0),
        (1, 2),
        (2, 6),
        (2, 9),
        (2, 12),
        (2, 13),
    ]


def test_detects_single_toxic_word_at_any_position(spark):
    rng = random.Random(0)

    def insert_toxic_words(text: str) -> str:
        tokens = text.split()
        for _ in range(2):
            tokens.insert(
                rng.randrange(len(tokens)),
                "zorg" + rng.choice(["ly", "ish", "ful", "er"]),
            )
        return " ".join(tokens)

    texts = [
        prose(rng, 90) if n % 4 else insert_toxic_words(prose(rng, 90))
        for n in range(300)
    ]
    label_rows = [*((n, int(n % 4 == 0)) for n in range(301)), *EDGE_CASE_LABELS]
    labels = table(spark, "doc_id BIGINT, toxic INT", label_rows)
    docs = documents(spark, [*texts, None]).selectExpr("*", "1 AS toxic", "0 AS label")
    model = fit_toxicity(
        docs, labels, ToxicitySettings(steps=120, max_training_chars=160_000)
    )
    long_text = prose(rng, 100_000)
    toxic_texts = ["Zorgly!", f"{long_text} zorgness", f"zorgish {long_text}"]
    scores = score_texts(
        model, spark, [None, "", " ", "the", long_text, *toxic_texts, toxic_texts[0]]
    )
    assert scores[:3] == [0, 0, 0]
    assert max(scores[3:5]) < 0.3 < min(scores[5:])
    assert scores[5] == pytest.approx(scores[-1])


def test_toxicity_on_held_out_documents(spark, four_cities):
    fpr, tpr = compute_holdout_positive_rates(
        spark, four_cities, queries.toxicity_scores, "toxic"
    )
    assert fpr <= 0.05 and tpr >= 0.8
