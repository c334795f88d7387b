"""Text quality classifier: pooled word vectors, a two-layer network and a calibrated score."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hailgrid.llm.arrays import pack_rows, batch_texts, unpack_rows
from hailgrid.llm.frames import broadcast_model, as_nondeterministic
from hailgrid.llm.random_indexing import IndexSpace, WordVectors, learn_word_vectors
from hailgrid.llm.training import (
    Adam,
    Weights,
    random_weights,
    sample_labels,
    sigmoid,
    get_valid_labels,
    join_texts,
)
from hailgrid.llm.words import BATCH_BYTES

_CALIBRATE_EVERY = 5
_MAX_DEVIATIONS = 8
_TEMPERATURES = np.geomspace(0.1, 20, 200)


@dataclass(frozen=True)
class QualitySettings:
    space: IndexSpace = IndexSpace()
    # Maximum number of labelled documents used to fit the network, at about 500 bytes each.
    max_training_rows: int = 20_000
    hidden_units: int = 32
    steps: int = 2000
    batch_rows: int = 128
    learning_rate: float = 0.005
    weight_decay: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class MlpClassifier:
    """Binary classifier with scaled inputs, one ReLU hidden layer and temperature scaling."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return scaled inputs, hidden activations and uncalibrated logits."""
        inputs = np.clip(
            (features - self.centre) / self.scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        hidden = np.maximum(
            inputs @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return (
            inputs,
            hidden,
            hidden @ self.weights["output"] + self.weights["output_bias"],
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.layers(features.astype(np.float64))[-1] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. If `network` is None, every text with words scores `prior`."""

    words: WordVectors
    network: MlpClassifier | None
    prior: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        features = self.words.pool(texts)
        scores = self.network.probabilities(features) if self.network else self.prior
        return np.where(features[:, -1] > 0, scores, 0.0)

    def score(
        self, docs: DataFrame, *, text: str = "text", into: str = "score"
    ) -> DataFrame:
        """Add the probability that each row's full text is high quality, or 0 if null or blank.

        The score depends only on the text. Duplicate rows are all scored, and there is no shuffle.
        Other columns pass through, and empty input gives empty output.
        """
        model_broadcast = broadcast_model(docs.sparkSession, self)

        @arrow_udf("double")
        def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in batch_texts(batch, BATCH_BYTES):
                    yield pa.array(model_broadcast.value.probabilities(texts))

        return docs.withColumn(into, as_nondeterministic(predict_quality)(text))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    *,
    text: str = "text",
    label: str = "quality",
    doc_id: str = "doc_id",
) -> QualityModel:
    """Learn word vectors from all documents and train the network on a labelled sample.

    A label of 1 means high quality. Labels that are null, conflicting, or have no matching text are
    ignored. If only one class remains, its label is used as the score of every text. If no labels
    remain, the score is 1.
    """
    word_vectors = learn_word_vectors(docs, settings.space, text=text)
    vectors_broadcast = broadcast_model(docs.sparkSession, word_vectors)

    @arrow_udf("binary")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in batch_texts(batch, BATCH_BYTES):
                yield pack_rows(vectors_broadcast.value.pool(texts))

    sampled_labels = sample_labels(
        get_valid_labels(docs, labels, label, doc_id), settings.max_training_rows
    )
    examples = join_texts(sampled_labels, docs, text, doc_id).withColumn(
        "text", featurize("text")
    )
    sample = examples.toArrow().sort_by([("label", "ascending"), ("lot", "ascending")])
    vectors_broadcast.unpersist()
    targets = sample["label"].to_numpy().astype(np.float32)
    prior = float(targets.mean()) if len(targets) else 1.0
    if prior in (0, 1):
        return QualityModel(word_vectors, None, prior)
    features = unpack_rows(sample["text"], np.float32)

    # Hold out every fifth example of each class for temperature calibration.
    index_in_class = np.arange(len(targets)) - np.searchsorted(targets, targets)
    is_holdout = index_in_class % _CALIBRATE_EVERY == _CALIBRATE_EVERY - 1
    network = train_network(features[~is_holdout], targets[~is_holdout], settings)
    temperature = fit_temperature(
        network.layers(features[is_holdout])[-1], targets[is_holdout]
    )
    return QualityModel(word_vectors, replace(network, temperature=temperature), prior)


def train_network(
    features: np.ndarray, targets: np.ndarray, settings: QualitySettings
) -> MlpClassifier:
    rng = np.random.default_rng(settings.seed)
    weights = {
        "hidden": 0.1 * random_weights(rng, features.shape[1], settings.hidden_units),
        "hidden_bias": np.zeros(settings.hidden_units, np.float32),
        "output": random_weights(rng, settings.hidden_units, 1).ravel(),
        "output_bias": np.zeros(1, np.float32),
    }
    # Scale each pooled statistic to the same total spread so high-dimensional ones do not dominate.
    widths = settings.space.pooled_widths
    scale = (features.std(axis=0) + 1e-4) * np.repeat(widths, widths).astype(np.float32)
    network = MlpClassifier(features.mean(axis=0), scale, weights)
    optimizer = Adam(weights, settings.weight_decay)
    for step in range(settings.steps):
        batch_indices = rng.integers(len(targets), size=settings.batch_rows)
        inputs, hidden, logits = network.layers(features[batch_indices])
        logit_grad = (sigmoid(logits) - targets[batch_indices]) / len(batch_indices)
        hidden_grad = np.outer(logit_grad, weights["output"]) * (hidden > 0)
        gradients = {
            "hidden": inputs.T @ hidden_grad,
            "hidden_bias": hidden_grad.sum(axis=0),
            "output": logit_grad @ hidden,
            "output_bias": logit_grad.sum(keepdims=True),
        }
        optimizer.step(gradients, settings.learning_rate * (1 - step / settings.steps))
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples.

    Targets are smoothed as in Platt (1999); otherwise perfectly separated classes would drive the
    temperature to zero.
    """
    if not len(targets):
        return 1.0
    n_pos = targets.sum()
    smoothed = np.where(
        targets == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(targets) - n_pos + 2)
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (np.logaddexp(0, scaled) - smoothed * scaled).sum()

    return float(min(_TEMPERATURES, key=log_loss))
