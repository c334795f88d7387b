"""Vectorized tokenization and word hashing for batches of texts."""

import unicodedata
from dataclasses import dataclass

import numpy as np

from hailgrid.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

BATCH_BYTES = 500_000

# Character class bit flags. Letters from caseless scripts are treated as lowercase.
SPACE, LOWER, UPPER, DIGIT, SYMBOL = 0, 1, 2, 4, 8
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


@dataclass(frozen=True)
class Words:
    """Word `i` is `codes[starts[i]:ends[i]]`; text `t` has words `offsets[t]:offsets[t + 1]`."""

    codes: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word."""
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            _powers(GOLDEN_GAMMA, len(self.codes)) * (self.codes + 1),
            out=prefix_sums[1:],
        )
        inverse_powers = _powers(_GOLDEN_GAMMA_INVERSE, len(self.codes))[self.starts]
        return mix64(
            (prefix_sums[self.ends] - prefix_sums[self.starts]) * inverse_powers
        )


def split_words(texts: list[str], split_symbols: bool = False) -> Words:
    """Tokenize on whitespace. With `split_symbols`, each run of punctuation is its own token."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    char_classes = _classify_code_points(code_points)
    token_types = (char_classes != SPACE).view(np.int8)
    if split_symbols:
        token_types = token_types + (char_classes == SYMBOL)
    boundaries = np.flatnonzero(token_types[1:] != token_types[:-1]) + 1
    starts = boundaries[token_types[boundaries] > 0]
    ends = boundaries[token_types[boundaries - 1] > 0]
    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    return Words(
        code_points, char_classes, starts, ends, np.searchsorted(starts, text_starts)
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    unique_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), np.uint8)
    lookup[unique_codes] = [
        _classify_character(chr(code)) for code in unique_codes.tolist()
    ]
    return lookup.take(code_points)


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isupper():
        return UPPER
    return {"L": LOWER, "M": LOWER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, count))
