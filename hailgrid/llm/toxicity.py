"""Toxicity classification with a recurrent network over sliding windows of each document."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, length

from hailgrid.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    batch_texts,
)
from hailgrid.llm.frames import broadcast_model, as_nondeterministic
from hailgrid.llm.lexicon import UNKNOWN, FeatureTable, Spelling
from hailgrid.llm.recurrent import PADDING, AttentiveGru
from hailgrid.llm.training import (
    Adam,
    sample_labels,
    sigmoid,
    get_valid_labels,
    join_texts,
)
from hailgrid.workspace import materialize

_BATCH_BYTES = 1_500_000
_WINDOWS_PER_PASS = 512
_FOLDS = 8


@dataclass(frozen=True)
class ToxicitySettings:
    # Row and character limits for the training sample. Each class gets up to half.
    max_training_rows: int = 6000
    max_training_chars: int = 20_000_000
    window: int = 64
    stride: int = 48
    embedding_width: int = 4
    hidden_units: int = 12
    steps: int = 240
    batch_rows: int = 24
    learning_rate: float = 0.02
    # Embedding learning rate. Much higher values overfit a small sample.
    embedding_rate: float = 0.1
    # Word dropout rate. Dropped words are treated as unknown but keep their character n-grams.
    unknown_words: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must be between 1 and window, or words would be skipped"
            )


class WindowScorer:
    """A GRU with word and character n-gram feature tables, trained on construction.

    Labels apply to whole texts, not windows. Each training step therefore scores every window in a
    batch of texts and backpropagates through the highest-scoring window of each text.
    """

    def __init__(
        self, tokens: Spelling, targets: np.ndarray, settings: ToxicitySettings
    ):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        n_words = np.diff(tokens.offsets)
        folds = np.arange(len(targets)) % _FOLDS
        counts = np.zeros((_FOLDS, 2, len(tokens.hashes)), np.int32)
        for fold, target, words in zip(
            folds, targets, np.split(tokens.sequence, tokens.offsets[1:])
        ):
            counts[fold, target, words] += 1
        embedding_dim = settings.embedding_width
        ngram_counts = np.diff(tokens.gram_offsets)
        self.words = FeatureTable(
            tokens.hashes, np.arange(len(ngram_counts)), counts, embedding_dim
        )
        self.grams = FeatureTable(
            tokens.grams, lengths_to_segment_ids(ngram_counts), counts, embedding_dim
        )
        self.network = AttentiveGru(2 * (embedding_dim + 1), settings.hidden_units, rng)

        optimizer = Adam(self.network.weights)
        word_rows = self.words.rows(tokens.hashes)
        ngram_rows = self.grams.rows(tokens.grams)
        sample_weights = (n_words > 0) / np.bincount(targets)[targets]
        for step in range(settings.steps):
            fold = folds[
                rng.choice(len(folds), p=sample_weights / sample_weights.sum())
            ]
            fold_weights = sample_weights * (folds == fold)
            batch = rng.choice(
                len(folds), settings.batch_rows, p=fold_weights / fold_weights.sum()
            )
            sequence = tokens.sequence[
                concat_ranges(tokens.offsets[batch], n_words[batch])
            ]
            word_ids, sequence = np.unique(sequence, return_inverse=True)
            ngrams = ngram_rows[
                concat_ranges(tokens.gram_offsets[word_ids], ngram_counts[word_ids])
            ]
            keep_mask = rng.random(len(word_ids)) >= settings.unknown_words
            features = [
                (
                    self.words,
                    np.where(keep_mask, word_rows[word_ids], UNKNOWN),
                    np.arange(len(word_ids) + 1),
                ),
                (self.grams, ngrams, lengths_to_offsets(ngram_counts[word_ids])),
            ]
            inputs = np.hstack([table.inputs(*rows, fold) for table, *rows in features])
            _, top_windows = self._worst_windows(
                inputs, sequence, lengths_to_offsets(n_words[batch])
            )
            labels = targets[batch].astype(np.float32)
            gradients, input_grads = self.network.gradients(inputs, top_windows, labels)
            lr_scale = 1 - step / settings.steps
            optimizer.step(gradients, settings.learning_rate * lr_scale)
            for (table, *rows), input_grad in zip(features, np.hsplit(input_grads, 2)):
                table.descend(*rows, settings.embedding_rate * lr_scale * input_grad)
        self.words.fold_evidence = self.grams.fold_evidence = []

    def logits(self, tokens: Spelling) -> np.ndarray:
        """Return the maximum window logit for each text that contains words."""
        words = self.words.rows(tokens.hashes), np.arange(len(tokens.hashes) + 1)
        ngrams = self.grams.rows(tokens.grams), tokens.gram_offsets
        inputs = np.hstack(
            [self.words.inputs(*words, None), self.grams.inputs(*ngrams, None)]
        )
        return self._worst_windows(inputs, tokens.sequence, np.unique(tokens.offsets))[
            0
        ]

    def _worst_windows(
        self, inputs: np.ndarray, sequence: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum logit and the corresponding window for each non-empty text."""
        starts, text_ids = window_starts(
            offsets, self.settings.window, self.settings.stride
        )
        projected = self.network.project(inputs)
        steps = np.arange(self.settings.window)[:, None]

        def gather_windows(indices: np.ndarray) -> np.ndarray:
            positions = starts[indices] + steps
            in_bounds = positions < offsets[text_ids[indices] + 1]
            return np.where(in_bounds, sequence.take(positions, mode="clip"), PADDING)

        batches = np.array_split(
            np.arange(len(starts)), -(-len(starts) // _WINDOWS_PER_PASS)
        )
        logits = np.concatenate(
            [self.network.logits(projected, gather_windows(batch)) for batch in batches]
        )
        top_indices = np.lexsort((logits, text_ids))[
            np.cumsum(np.bincount(text_ids)) - 1
        ]
        return logits[top_indices], gather_windows(top_indices)


def window_starts(
    offsets: np.ndarray, window: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and text index of each sliding window. Texts must be non-empty."""
    max_starts = np.maximum(np.diff(offsets) - window, 0)
    n_windows = 1 - (-max_starts // stride)
    text_ids = lengths_to_segment_ids(n_windows)
    window_indices = concat_ranges(np.zeros_like(max_starts), n_windows)
    return (
        offsets[text_ids] + np.minimum(window_indices * stride, max_starts[text_ids]),
        text_ids,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. With no scorer, non-blank texts score `prior`, the toxic label rate."""

    scorer: WindowScorer | None
    prior: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        tokens = Spelling.of(texts)
        has_words = np.diff(tokens.offsets) > 0
        scores = np.where(has_words, self.prior, 0.0)
        if self.scorer and has_words.any():
            # Correct for the class prior, since training used class-balanced sampling.
            log_odds = np.log(self.prior / (1 - self.prior))
            scores[has_words] = sigmoid(self.scorer.logits(tokens) + log_odds)
        return scores

    def score(
        self, docs: DataFrame, *, text: str = "text", into: str = "score"
    ) -> DataFrame:
        """Add a toxicity probability column. Null or blank text scores 0.

        The score is the maximum probability over overlapping windows covering the whole text. The
        text is the only model input. Duplicate rows are all scored, and no shuffle is needed. Other
        columns are preserved, and empty input returns an empty DataFrame.
        """
        model_broadcast = broadcast_model(docs.sparkSession, self)

        @arrow_udf("double")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in batch_texts(batch, _BATCH_BYTES):
                    yield pa.array(model_broadcast.value.probabilities(texts))

        return docs.withColumn(into, as_nondeterministic(predict_toxicity)(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    text: str = "text",
    label: str = "toxic",
    doc_id: str = "doc_id",
) -> ToxicityModel:
    """Train on a sample of untruncated labelled texts. The sample limits also bound model size.

    A label of 1 means toxic. Labels that are null, conflicting, or have no matching text are
    ignored. If only one class remains, every non-blank text scores that class's label; if none
    remains, every text scores 0.
    """
    valid_labels = get_valid_labels(docs, labels, label, doc_id)
    sample = _collect_training_sample(docs, valid_labels, settings, text, doc_id)
    batches = (
        batch
        for chunk in sample["text"].chunks
        for batch in batch_texts(chunk, _BATCH_BYTES)
    )
    tokens = reduce(Spelling.followed_by, map(Spelling.of, batches), Spelling.of([]))
    targets = sample["label"].to_numpy()
    classes = np.unique(targets[np.diff(tokens.offsets) > 0])
    if len(classes) < 2:
        return ToxicityModel(None, float(classes.sum()))
    prior = valid_labels.agg(avg("label")).first()[0]
    return ToxicityModel(WindowScorer(tokens, targets, settings), prior)


def _collect_training_sample(
    docs: DataFrame,
    valid_labels: DataFrame,
    settings: ToxicitySettings,
    text: str,
    doc_id: str,
) -> pa.Table:
    non_toxic, toxic = (
        sample_labels(
            valid_labels.filter(col("label") == target), settings.max_training_rows // 2
        )
        for target in (0, 1)
    )
    examples = materialize(join_texts(non_toxic.union(toxic), docs, text, doc_id))
    remaining_chars = [settings.max_training_chars // 2] * 2
    excluded_keys = []
    for sample_key, target, n_chars in sorted(
        examples.select("lot", "label", length("text")).collect()
    ):
        if n_chars <= remaining_chars[target]:
            remaining_chars[target] -= n_chars
        else:
            excluded_keys.append(str(sample_key))
    if excluded_keys:
        examples = examples.filter(f"lot NOT IN ({', '.join(excluded_keys)})")
    return examples.toArrow().sort_by([("label", "ascending"), ("lot", "ascending")])
