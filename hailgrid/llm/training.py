"""Training utilities shared by both classifiers: labelled text sampling and an optimizer."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from hailgrid.workspace import materialize, get_shuffle_partitions

Weights = dict[str, np.ndarray]


def get_valid_labels(
    docs: DataFrame, labels: DataFrame, label: str, doc_id: str
) -> DataFrame:
    """Return materialized `(id, label)` rows for documents with a non-conflicting 0 or 1 label."""
    typed_labels = labels.select(
        col(doc_id).alias("id"), col(label).cast("int").alias("label")
    )
    consistent_labels = (
        typed_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    doc_ids = docs.select(col(doc_id).alias("id")).distinct()
    return materialize(consistent_labels.join(doc_ids, "id").select("id", "label"))


def sample_labels(valid_labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows from the output of `get_valid_labels`."""
    return (
        valid_labels.withColumn("lot", xxhash64("id"))
        .orderBy("lot", "id")
        .limit(max_rows)
    )


def join_texts(sample: DataFrame, docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Return `(lot, label, text)` for a bounded sample, deduplicating ids by minimum text."""
    return (
        docs.select(col(doc_id).alias("id"), col(text).alias("text"))
        .join(broadcast(sample), "id")
        .groupBy("lot", "label")
        .agg(F.min("text").alias("text"))
        .filter(col("text").rlike(r"(?U)\S"))
        .repartition(get_shuffle_partitions(docs), "lot")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialize Gaussian weights scaled by fan-in, the size of the second-to-last axis."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)


class Adam:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay. Updates weights in place."""

    def __init__(self, weights: Weights, weight_decay: float = 0.0):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            update = first_moment / (1 - 0.9**self._steps) / scale
            self._weights[name] -= learning_rate * (
                update + self._decay * self._weights[name]
            )
