"""Utilities for identifying and processing groups of rows that fit in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailgrid.workspace import materialize_with_count, get_shuffle_partitions


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. They affect how work is partitioned, not the result."""

    # Problems with more edges are split into connected components for parallelism.
    problem_edges: int = 100_000
    # Components with more edges are never sent to a single task (about 150 bytes per edge).
    task_edges: int = 2_000_000
    # For those components, each optimal matching pass sends a task twice this many edges per rider.
    edges_per_pass: int = 8
    # Fall back to the auction algorithm after this many passes.
    max_passes: int = 40


def split_by_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize `df` and return the groups of up to `max_rows` rows and the rest (or None)."""
    df, n_rows = materialize_with_count(df)
    if n_rows <= max_rows:
        return df, None
    group_sizes = df.groupBy(*keys).count()
    oversized_keys, n_oversized = materialize_with_count(
        group_sizes.where(col("count") > max_rows).select(*keys)
    )
    if n_oversized == 0:
        return df, None
    small_groups, large_groups = (
        df.join(oversized_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return small_groups, large_groups


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to each group. Assumes it costs far more per row than the shuffle."""
    # Timestamps are passed to `func` in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    groups = df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)
    return groups.applyInArrow(lambda group: func(group).cast(arrow_schema), schema)
