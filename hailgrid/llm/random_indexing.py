"""Word vectors learned by random indexing (Kanerva, Kristoferson and Holst, 2000).

Each word has a fixed, sparse index vector with a few +1 and -1 entries. Its context vector is the
sum of its neighbours' index vectors across the corpus, each rotated by the neighbour's offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailgrid.llm.arrays import mix64, pack_rows, batch_texts, unpack_rows
from hailgrid.llm.words import (
    DIGIT,
    LOWER,
    BATCH_BYTES,
    SYMBOL,
    UPPER,
    Words,
    split_words,
)

_SIGNS = (1, -1, 1, -1)
# Only words of the same shape can share a slot. Each shape's slot range, in sixteenths:
_WORD_SHAPE_RANGES = {
    LOWER: (0, 10),
    LOWER | UPPER: (10, 13),
    UPPER: (13, 14),
    DIGIT: (14, 15),
    DIGIT | LOWER: (14, 15),
    DIGIT | UPPER: (14, 15),
    DIGIT | LOWER | UPPER: (14, 15),
    SYMBOL: (15, 16),
}
_SLOTS_PER_BLOCK = 16
_WORDS_PER_STEP = 8192


@dataclass(frozen=True)
class IndexSpace:
    """Hashes words into `n_slots` slots so that model size is independent of the corpus."""

    n_slots: int = 2**15
    dimensions: int = 64
    window: int = 2

    def __post_init__(self) -> None:
        if self.n_slots < _SLOTS_PER_BLOCK or self.n_slots % _SLOTS_PER_BLOCK:
            raise ValueError(
                f"n_slots must be a positive multiple of {_SLOTS_PER_BLOCK}"
            )

    @property
    def pooled_widths(self) -> tuple[int, ...]:
        """The number of columns in each statistic returned by `WordVectors.pool`."""
        return self.dimensions, self.dimensions, 1, 1, 1

    def slots(self, words: Words) -> np.ndarray:
        ranges = np.zeros((SYMBOL + 1, 2), np.uint64)
        ranges[list(_WORD_SHAPE_RANGES)] = np.array(
            list(_WORD_SHAPE_RANGES.values())
        ) * (self.n_slots // 16)
        boundaries = np.column_stack([words.starts, words.ends]).ravel()
        start, end = ranges[np.bitwise_or.reduceat(words.kinds, boundaries)[::2]].T
        return (start + words.hashes() % (end - start)).astype(np.int64)

    def index_places(self, rotation: int = 0) -> np.ndarray:
        """Return the position of each sign in each slot's index vector, shaped `(signs, slots)`."""
        hashes = mix64(np.arange(len(_SIGNS) * self.n_slots, dtype=np.uint64)) >> 32
        return ((hashes.astype(np.int64) + rotation) % self.dimensions).reshape(
            len(_SIGNS), -1
        )


@dataclass(frozen=True)
class WordVectors:
    space: IndexSpace
    vectors: np.ndarray

    def pool(self, texts: list[str]) -> np.ndarray:
        """Pool word vectors into one feature row per text, all zeros for a text with no words.

        The features are the mean and standard deviation of the word vectors, the L2 norm of that
        mean, the mean cosine similarity of adjacent words, and `log1p` of the word count, in order.
        """
        words = split_words(texts, split_symbols=True)
        slots = self.space.slots(words)
        sums, sum_squares = np.zeros((2, len(texts), self.space.dimensions))
        cosine_sums = np.zeros(len(texts))
        for text_idx, (text_start, end) in enumerate(pairwise(words.offsets.tolist())):
            for start in range(text_start, end, _WORDS_PER_STEP):
                chunk_with_next = self.vectors.take(
                    slots[start : min(start + _WORDS_PER_STEP + 1, end)], 0
                )
                chunk = chunk_with_next[:_WORDS_PER_STEP]
                sums[text_idx] += np.ones(len(chunk), np.float32) @ chunk
                sum_squares[text_idx] += np.einsum("wd,wd->d", chunk, chunk)
                cosine_sums[text_idx] += np.vdot(
                    chunk_with_next[1:], chunk_with_next[:-1]
                )
        n_words = np.diff(words.offsets)
        means, mean_squares = (
            np.stack([sums, sum_squares]) / np.maximum(n_words, 1)[:, None]
        )
        stddevs = np.sqrt(np.maximum(mean_squares - means**2, 0))
        coherence = cosine_sums / np.maximum(n_words - 1, 1)
        pooled = (
            means,
            stddevs,
            np.linalg.norm(means, axis=1),
            coherence,
            np.log1p(n_words),
        )
        return np.column_stack(pooled).astype(np.float32)


def learn_word_vectors(
    docs: DataFrame, space: IndexSpace = IndexSpace(), *, text: str = "text"
) -> WordVectors:
    """Learn unit-length word vectors from the full corpus. Runs of punctuation count as words.

    Each vector weights the word's context and index vectors equally, so words with the same
    neighbours stay distinct. Each task pre-aggregates its sums, so no word can become a hot key.
    """

    def aggregate_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(space.n_slots * space.dimensions, np.int64)
        offsets = [*range(-space.window, 0), *range(1, space.window + 1)]
        dims_by_offset = {offset: space.index_places(offset) for offset in offsets}
        for batch in batches:
            for texts in batch_texts(batch[0], BATCH_BYTES):
                _accumulate_contexts(
                    sums, split_words(texts, split_symbols=True), space, dims_by_offset
                )
        blocks = sums.reshape(-1, _SLOTS_PER_BLOCK * space.dimensions)
        nonzero_blocks = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            {"block": nonzero_blocks, "sums": pack_rows(blocks[nonzero_blocks])}
        )

    schema = "block long, sums binary"
    partial_sums = docs.select(text).mapInArrow(aggregate_contexts, schema)
    totals = partial_sums.repartition("block").mapInArrow(_sum_blocks, schema).toArrow()
    contexts = np.zeros((space.n_slots, space.dimensions), np.float32)
    if totals.num_rows:
        blocks = contexts.reshape(-1, _SLOTS_PER_BLOCK * space.dimensions)
        blocks[totals["block"].to_numpy()] = unpack_rows(totals["sums"], np.int64)
    index_vectors = np.zeros_like(contexts)
    for sign, dims in zip(_SIGNS, space.index_places()):
        index_vectors[np.arange(space.n_slots), dims] += sign
    return WordVectors(
        space, _l2_normalize(_l2_normalize(contexts) + _l2_normalize(index_vectors))
    )


def _accumulate_contexts(
    sums: np.ndarray,
    words: Words,
    space: IndexSpace,
    dims_by_offset: dict[int, np.ndarray],
) -> None:
    slots = space.slots(words)
    n_words = np.diff(words.offsets)
    words_after = np.repeat(words.offsets[1:], n_words) - np.arange(len(slots)) - 1
    for distance in range(1, space.window + 1):
        left_indices = np.flatnonzero(words_after >= distance)
        left = slots[left_indices]
        right = slots[left_indices + distance]
        for targets, neighbours, offset in (
            (left, right, distance),
            (right, left, -distance),
        ):
            row_starts = targets * space.dimensions
            for sign, dims in zip(_SIGNS, dims_by_offset[offset]):
                np.add.at(sums, row_starts + dims.take(neighbours), sign)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block] = totals.get(block, 0) + np.frombuffer(sums.as_py(), np.int64)
    if totals:
        yield pa.record_batch(
            {"block": list(totals), "sums": pack_rows(list(totals.values()))}
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
