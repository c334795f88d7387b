"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    bits = values + GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= _MIX_MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _MIX_MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_texts(texts: pa.Array, max_bytes: int) -> Iterator[list[str]]:
    """Yield whole texts in order, in batches of about `max_bytes`. Nulls become empty strings."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        # Spark strings can contain invalid UTF-8.
        encoded = texts[start:stop].cast(pa.large_binary()).to_pylist()
        yield [text.decode(errors="replace") if text else "" for text in encoded]
        start = stop


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as a binary value, which Spark transfers much faster than an array."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def unpack_rows(packed: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a matrix. Requires at least one row."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(len(packed), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix. Requires at least one list."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)
