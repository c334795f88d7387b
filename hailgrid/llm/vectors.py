"""One-time validation and binary packing of embeddings for downstream shuffles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, length, when
from pyspark.sql.types import FloatType

from hailgrid.llm.arrays import lengths_to_offsets, unpack_rows
from hailgrid.workspace import materialize


@dataclass(frozen=True)
class VectorSpace:
    """The dimension, count and dtype of a table's valid vectors."""

    dimensions: int
    n_vectors: int
    dtype: str

    def matrix(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return unpack_rows(packed, self.dtype).astype(np.float64)


def pack_vectors(
    df: DataFrame, vec_id: str, vector: str, dimensions: int | None = None
) -> tuple[DataFrame, VectorSpace]:
    """Return `(id, vector)` for every row, with the vector serialized to bytes or null if invalid.

    A valid row has a non-null id and a finite, non-zero vector of length `dimensions`, which
    defaults to the most common length.
    """
    is_float32 = df.select(vector).schema[0].dataType.elementType == FloatType()
    dtype, sql_type = (
        ("float32", "array<float>") if is_float32 else ("float64", "array<double>")
    )

    @arrow_udf("binary")
    def serialize_vectors(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(vectors.value_lengths().fill_null(0).to_numpy())
        masks = ~np.isfinite(values), values != 0
        n_nonfinite, n_nonzero = (
            np.diff(lengths_to_offsets(mask)[offsets]) for mask in masks
        )
        rows = zip(
            np.split(values, offsets[1:-1]), (n_nonfinite == 0) & (n_nonzero > 0)
        )
        return pa.array(
            [row.tobytes() if is_valid else None for row, is_valid in rows], pa.binary()
        )

    masked_vector = when(col(vec_id).isNotNull(), col(vector).cast(sql_type))
    packed = materialize(
        df.select(col(vec_id).cast("long"), serialize_vectors(masked_vector)).toDF(
            "id", "vector"
        )
    )
    length_counts = packed.dropna().groupBy(length("vector").alias("n_bytes")).count()
    if dimensions is not None:
        length_counts = length_counts.filter(
            col("n_bytes") == dimensions * np.dtype(dtype).itemsize
        )
    n_bytes, n_vectors = length_counts.orderBy(
        desc("count"), desc("n_bytes")
    ).first() or (0, 0)
    validated = packed.withColumn(
        "vector", when(length("vector") == n_bytes, col("vector"))
    )
    return validated, VectorSpace(n_bytes // np.dtype(dtype).itemsize, n_vectors, dtype)


def project(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Project the vectors onto each direction.

    Uses einsum because matrix multiplication rounds differently depending on a row's batch position.
    """
    return np.einsum("vd,pd->vp", vectors, directions)
