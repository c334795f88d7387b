"""Word and character n-gram features for the toxicity network."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from hailgrid.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from hailgrid.llm.words import split_words

UNKNOWN = -1

_NGRAM_LENGTHS = (3, 5)
_MIN_COUNT = 2
_WORD_BOUNDARY = ord(" ")


@dataclass(frozen=True)
class Spelling:
    """Texts encoded as word id sequences, with hashed character n-grams for each distinct word.

    Text `t` is `sequence[offsets[t]:offsets[t + 1]]`. Word `w` has the hash `hashes[w]` and the
    n-grams `grams[gram_offsets[w]:gram_offsets[w + 1]]`.
    """

    sequence: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Spelling":
        words = split_words([text.lower() for text in texts], split_symbols=True)
        word_ids, hashes = pd.factorize(words.hashes())
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))

        # N-grams start at a word's leading boundary or any character, and stop at the next boundary.
        lengths = words.ends[occurrence_idx] - words.starts[occurrence_idx] + 1
        char_offsets = lengths_to_offsets(lengths)
        codes = words.codes[concat_ranges(words.starts[occurrence_idx] - 1, lengths)]
        codes[char_offsets[:-1]] = _WORD_BOUNDARY
        padded = np.concatenate(
            [codes, np.full(max(_NGRAM_LENGTHS), _WORD_BOUNDARY, codes.dtype)]
        )
        ngram_hashes = codes.astype(np.uint64)
        in_word = np.ones(len(codes), bool)
        ngrams = []
        for length in range(2, max(_NGRAM_LENGTHS) + 1):
            next_codes = padded[length - 1 : length - 1 + len(codes)]
            ngram_hashes = ngram_hashes * GOLDEN_GAMMA + next_codes * in_word
            in_word &= next_codes != _WORD_BOUNDARY
            if length in _NGRAM_LENGTHS:
                ngrams.append(ngram_hashes)
        flat = np.column_stack(ngrams).ravel()
        return cls(
            word_ids.astype(np.int32),
            words.offsets,
            hashes,
            flat,
            char_offsets * len(ngrams),
        )

    def followed_by(self, other: "Spelling") -> "Spelling":
        """Concatenate both sets of texts, merging their vocabularies so each word has one id."""
        word_ids = pd.Index(self.hashes).get_indexer(other.hashes).astype(np.int32)
        unseen = np.flatnonzero(word_ids < 0)
        word_ids[unseen] = len(self.hashes) + np.arange(len(unseen))
        ngram_counts = np.diff(other.gram_offsets)[unseen]
        return Spelling(
            np.concatenate([self.sequence, word_ids[other.sequence]]),
            np.concatenate([self.offsets, self.offsets[-1] + other.offsets[1:]]),
            np.concatenate([self.hashes, other.hashes[unseen]]),
            np.concatenate(
                [
                    self.grams,
                    other.grams[
                        concat_ranges(other.gram_offsets[unseen], ngram_counts)
                    ],
                ]
            ),
            np.concatenate(
                [self.gram_offsets, self.gram_offsets[-1] + np.cumsum(ngram_counts)]
            ),
        )


class FeatureTable:
    """Embedding table for the words or n-grams seen more than once in training.

    Out-of-vocabulary features share the last row. Besides a learned embedding, each feature has an
    `evidence` value: its log-count ratio between the two classes (Wang and Manning, 2012), which
    lets the network learn from few examples. Training texts use the out-of-fold `fold_evidence` to
    avoid target leakage.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        word_ids: np.ndarray,
        counts: np.ndarray,
        embedding_dim: int,
    ):
        """Build the table from `counts`, which is indexed by fold, class and word.

        Feature `hashes[i]` belongs to word `word_ids[i]`.
        """
        feature_ids, unique_hashes = pd.factorize(hashes)
        totals = np.bincount(feature_ids, counts.sum(axis=(0, 1))[word_ids])
        frequent = np.flatnonzero(totals >= _MIN_COUNT)
        self._index = pd.Index(unique_hashes[frequent])
        feature_counts = np.zeros((*counts.shape[:2], len(frequent) + 1), np.float32)
        for fold, label in np.ndindex(counts.shape[:2]):
            feature_counts[fold, label, :-1] = np.bincount(
                feature_ids, counts[fold, label, word_ids]
            )[frequent]
        odds = counts[:, 1].sum() / counts[:, 0].sum()

        def log_count_ratio(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
            return np.log((toxic + 1) / (clean * odds + 1)).astype(np.float32)

        class_counts = feature_counts.sum(axis=0)
        self.evidence = log_count_ratio(*class_counts)
        self.fold_evidence = [
            log_count_ratio(*(class_counts - in_fold)) for in_fold in feature_counts
        ]
        self.embeddings = np.zeros((embedding_dim, len(frequent) + 1), np.float32)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(hashes)

    def inputs(
        self, rows: np.ndarray, offsets: np.ndarray, fold: int | None
    ) -> np.ndarray:
        """Return the mean embedding and the maximum log-count ratio of each segment of `rows`."""
        log_ratios = self.evidence if fold is None else self.fold_evidence[fold]
        starts = offsets[:-1]
        sizes = np.diff(offsets).astype(np.float32)
        means = [
            np.add.reduceat(weights.take(rows), starts) / sizes
            for weights in self.embeddings
        ]
        return np.column_stack(
            [*means, np.maximum.reduceat(log_ratios.take(rows), starts)]
        )

    def descend(
        self, rows: np.ndarray, offsets: np.ndarray, scaled_grads: np.ndarray
    ) -> None:
        """Update the embeddings, given scaled gradients with respect to the result of `inputs`."""
        sizes = np.diff(offsets)
        segment_ids = lengths_to_segment_ids(sizes)
        for weights, grad in zip(self.embeddings, scaled_grads.T):
            np.subtract.at(
                weights, rows, (grad / sizes).astype(np.float32)[segment_ids]
            )
