"""Byte-level byte-pair encoding and decoding with a published table of merge ranks."""

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from hailgrid.llm.arrays import lengths_to_offsets, concat_ranges, batch_texts
from hailgrid.llm.frames import broadcast_model, as_nondeterministic, temp_column_names
from hailgrid.llm.pre_tokens import split_text
from hailgrid.llm.rank_queue import RankQueue

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Approximate text size per batch. The distinct pre-tokens in a batch share one merge queue.
_BATCH_BYTES = 5_000_000
_PAIRS_PER_STEP = 250_000
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for every single byte"
            )
        self.ranks, self.pattern = ranks, pattern
        # The first unused id serves as a separator between pre-tokens and is never merged.
        self.gap = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in merges] + [2**63 - 1])
        self._pair_ranks = np.array(
            [rank for _, rank in merges] + [_NO_MERGE], np.int32
        )
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(self.gap + 1)], pa.binary()
        )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of token ids, or `_NO_MERGE` if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids, merging each distinct pre-token only once."""
        indices_by_text, pre_tokens = self._pre_tokens(texts)
        ids, offsets = _TokenLinkedList(self, pre_tokens).merge_all()
        lengths = np.diff(offsets)
        encoded = [
            ids[concat_ranges(offsets[idx], lengths[idx])] for idx in indices_by_text
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((flat >= 0) & (flat < self.gap), flat, self.gap)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        lists = pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null())
        return pc.binary_join(lists, b"")

    def _pre_tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[bytes]]:
        """Return each text's pre-token indices and the distinct pre-tokens they refer to."""
        split = partial(split_text, regex.compile(self.pattern))
        lookup = defaultdict(count().__next__)
        indices = [
            np.fromiter(map(lookup.__getitem__, split(text)), np.int32)
            for text in texts
        ]
        return indices, [pre_token.encode() for pre_token in lookup]


class _TokenLinkedList:
    """A doubly linked list of tokens, built by concatenating pre-tokens with separators.

    Each position identifies the pair that starts there. The queue pops all positions with the
    lowest rank at once, so runtime is linear in the number of bytes even for one very long
    pre-token.
    """

    def __init__(self, vocabulary: Vocabulary, pre_tokens: list[bytes]):
        self.vocabulary = vocabulary
        lengths = np.array([len(token) for token in pre_tokens], np.int64)
        self.gaps = lengths_to_offsets(lengths + 1)
        buffer = np.frombuffer(b" ".join([b"", *pre_tokens, b" "]), np.uint8)
        self.ids = vocabulary.byte_ids[buffer]
        self.ids[self.gaps] = self.ids[-1] = vocabulary.gap

        # Pre-tokens that are already in the vocabulary need no merging.
        vocab_ids = np.array(
            [vocabulary.ranks.get(token, -1) for token in pre_tokens], np.int32
        )
        starts = self.gaps[:-1][vocab_ids >= 0] + 1
        self.ids[concat_ranges(starts, lengths[vocab_ids >= 0])] = vocabulary.gap
        self.ids[starts] = vocab_ids[vocab_ids >= 0]

        positions = np.arange(len(self.ids), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.ranks = np.full(len(self.ids), _NO_MERGE, np.int32)
        self.queue = RankQueue(vocabulary.gap)
        token_positions = positions[self.ids != vocabulary.gap]
        for start in range(0, len(token_positions), _PAIRS_PER_STEP):
            self._enqueue(token_positions[start : start + _PAIRS_PER_STEP])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the token ids with each pre-token's offset into them."""
        while self.queue:
            rank, positions = self.queue.pop()
            valid_positions = positions[self.ranks[positions] == rank]
            if len(valid_positions):
                self._merge(rank, self._due(rank, np.sort(valid_positions)))
        token_positions = np.flatnonzero(self.ids != self.vocabulary.gap)
        return self.ids[token_positions], np.searchsorted(token_positions, self.gaps)

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Select the positions that sequential, leftmost-first BPE merges before another rank."""
        indices = np.arange(len(positions))
        overlaps = self._follow(positions, self.after[positions])
        if overlaps.any():
            run_starts = np.maximum.accumulate(np.where(overlaps, 0, indices))
            selected = positions[(indices - run_starts) % 2 == 0]
        else:
            selected = positions

        # A merge never creates a lower-ranked pair in a trained vocabulary, but it can in others.
        successors = self.after[self.after[selected]]
        merged_ids = np.full(len(selected), rank, np.int32)
        left = np.where(
            self._follow(selected, successors),
            merged_ids,
            self.ids[self.before[selected]],
        )
        new_ranks = self.vocabulary.merge_ranks(
            np.concatenate([left, merged_ids]),
            np.concatenate([merged_ids, self.ids[successors]]),
        )
        if new_ranks.min() > rank:
            return selected
        preempts = (new_ranks < rank).reshape(2, -1).any(axis=0)
        prior_preempts = np.cumsum(preempts) - preempts
        segments = np.searchsorted(self.gaps, selected)
        self.queue.push(np.full(len(positions), rank), positions)
        return selected[
            prior_preempts == prior_preempts[np.searchsorted(segments, segments)]
        ]

    @staticmethod
    def _follow(positions: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that equal the previous position's successor."""
        return np.concatenate([[False], positions[1:] == successors[:-1]])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.after[positions]
        successors = self.after[right_positions]
        self.ids[positions], self.ids[right_positions] = rank, self.vocabulary.gap
        self.ranks[right_positions] = _NO_MERGE
        self.after[positions], self.before[successors] = successors, positions
        unmerged_predecessors = self.before[
            positions[~self._follow(positions, successors)]
        ]
        self._enqueue(np.concatenate([unmerged_predecessors, positions]))

    def _enqueue(self, positions: np.ndarray) -> None:
        """Re-rank and enqueue the pairs at `positions`, invalidating their old queue entries."""
        ranks = self.vocabulary.merge_ranks(
            self.ids[positions], self.ids[self.after[positions]]
        )
        self.ranks[positions] = ranks
        mergeable = ranks != _NO_MERGE
        self.queue.push(ranks[mergeable], positions[mergeable])


def encode(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Tokenize each row's full text into a `token_ids` column, without special tokens.

    Null or empty text produces an empty array. Merges of equal rank are applied leftmost first.
    Rows are processed independently, so duplicates are preserved and there is no shuffle. Other
    columns pass through, and empty input produces empty output.
    """
    vocabulary_bc = broadcast_model(docs.sparkSession, vocabulary)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(vocabulary_bc.value.encode, batch_texts(batch, _BATCH_BYTES))

    return docs.withColumn("token_ids", as_nondeterministic(encode_udf)(text))


def decode(
    docs: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column; null if any id is null or unknown."""
    vocabulary_bc = broadcast_model(docs.sparkSession, vocabulary)

    @arrow_udf("binary")
    def decode_udf(batch: pa.Array) -> pa.Array:
        return vocabulary_bc.value.decode(batch)

    return docs.withColumn("decoded", as_nondeterministic(decode_udf)(ids))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Apply `encode` then `decode` in one UDF, using one Python worker per task instead of two."""
    vocabulary_bc = broadcast_model(docs.sparkSession, vocabulary)

    @arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for ids in map(
                vocabulary_bc.value.encode, batch_texts(batch, _BATCH_BYTES)
            ):
                columns = [ids, vocabulary_bc.value.decode(ids)]
                yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    (temp_col,) = temp_column_names(docs, "round_trip")
    results = {name: col(temp_col)[name] for name in ("token_ids", "decoded")}
    return (
        docs.withColumn(temp_col, as_nondeterministic(round_trip_udf)(text))
        .withColumns(results)
        .drop(temp_col)
    )
