"""Small corpora. All words, sites and documents are made up for the tests."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_STOP_WORDS = "the of and a to in".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(word + "." * (rng.random() < 0.1) for word in words(rng, num_words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    )


def embeddings(
    spark: SparkSession, vectors: np.ndarray, *extra_rows: tuple
) -> DataFrame:
    return table(
        spark, EMBEDDINGS_SCHEMA, [*enumerate(vectors.tolist()), *extra_rows]
    ).repartition(3)


def make_invalid_vectors(first_id: int, dimensions: int) -> list[tuple]:
    rest = [1.0] * (dimensions - 1)
    invalid_vectors = [
        None,
        [],
        [0.0] * dimensions,
        [None, *rest],
        [np.nan, *rest],
        [np.inf, *rest],
        rest,
    ]
    return list(enumerate(invalid_vectors, first_id))


def find_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (next_labels == labels).all():
            return labels.tolist()
        labels = next_labels
