"""Skew-resistant window operations over groups of any size.

A window function sends each group to one task. These operators instead range-partition the table
evenly, scan each partition (slice) independently, and then correct the few groups that cross a
partition boundary. Only a partition's first and last group can do so. There are thus at most two
correction rows per shuffle partition, regardless of data size, so they are safe to broadcast.

Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hailgrid.workspace import (
    materialize,
    materialize_with_count,
    get_shuffle_partitions,
)

_SLICE_COLUMN = "_slice"


def in_slices(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add a partition id, which later operators in this module reuse.

    Range partitioning reads its input twice, once for sampling, so call this before any expensive
    transformations.
    """
    if _SLICE_COLUMN in rows.columns:
        return rows
    partitioned = rows.repartitionByRange(get_shuffle_partitions(rows), *keys, *order)
    return partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())


def add_global_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Number all rows consecutively from 1 by `order`, and return them with the row count."""
    # The generated ids are consecutive within a partition, but each partition has its own offset.
    partitioned, n_rows = materialize_with_count(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    sizes = partitioned.groupBy(_SLICE_COLUMN).agg(
        count("*").alias("_size"), F.max(output_col).alias("_last")
    )
    offsets = sizes.select(
        _SLICE_COLUMN,
        (F.sum("_size").over(Window.orderBy(_SLICE_COLUMN)) - col("_last")).alias(
            "_shift"
        ),
    )
    numbered = partitioned.join(broadcast(offsets), _SLICE_COLUMN)
    return (
        numbered.select(
            *rows.columns, (col(output_col) + col("_shift")).alias(output_col)
        ),
        n_rows,
    )


def zip_by_position(
    left: DataFrame,
    left_order: Sequence[str],
    right: DataFrame,
    right_order: Sequence[str],
    position_col: str = "position",
) -> DataFrame:
    """Join two DataFrames by row position. Both must have the same row count."""
    left, n_left = add_global_row_number(left, left_order, position_col)
    right, n_right = add_global_row_number(right, right_order, position_col)
    if n_left != n_right:
        raise ValueError(f"Cannot pair {n_left} rows with {n_right} rows by position")
    return left.join(right, position_col)


def add_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1 by `order`; `total` names an optional group size column."""
    partitioned = _materialize_range_partitions(rows, keys, order)
    sizes = partitioned.groupBy(_SLICE_COLUMN, *keys).agg(count("*").alias("_size"))
    corrections = sizes.select(
        _SLICE_COLUMN,
        *keys,
        F.sum("_size").over(_preceding_partitions_window(keys)).alias("_before"),
        (F.sum("_size").over(Window.partitionBy(*keys)) - col("_size")).alias(
            "_elsewhere"
        ),
    ).filter(col("_elsewhere") > 0)

    local_window = Window.partitionBy(_SLICE_COLUMN, *keys)
    new_cols = [
        (row_number().over(local_window.orderBy(*order)) + zeroifnull("_before")).alias(
            output_col
        )
    ]
    if total:
        new_cols.append(
            (count("*").over(local_window) + zeroifnull("_elsewhere")).alias(total)
        )
    return _join_corrections(partitioned, corrections, keys).select(
        *rows.columns, *new_cols
    )


def add_run_number(
    rows: DataFrame, keys: Sequence[str], order: str, value_col: str, output_col: str
) -> DataFrame:
    """Number each group's runs of consecutive equal `value_col` from 1, using null-safe equality.

    `order` must be unique within a group.
    """
    local_window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(order)
    is_run_start = (row_number().over(local_window) == 1) | ~lag(value_col).over(
        local_window
    ).eqNullSafe(col(value_col))
    partitioned = materialize(
        in_slices(rows, keys, [order])
        .withColumn("_starts", is_run_start.cast("bigint"))
        .withColumn(output_col, F.sum("_starts").over(_cumulative_window(local_window)))
    )
    boundaries = partitioned.groupBy(_SLICE_COLUMN, *keys).agg(
        min_by(value_col, order).alias("_first"),
        max_by(value_col, order).alias("_last"),
        F.max(output_col).alias("_runs"),
    )
    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    continues_run = lag("_last").over(group_window).eqNullSafe(col("_first"))
    corrections = (
        boundaries.withColumn(
            "_step", lag("_runs").over(group_window) - continues_run.cast("bigint")
        )
        .select(
            _SLICE_COLUMN,
            *keys,
            F.sum("_step").over(_cumulative_window(group_window)).alias("_before"),
        )
        .filter(col("_before").isNotNull())
    )
    run_no = col(output_col) + zeroifnull("_before")
    return _join_corrections(partitioned, corrections, keys).select(
        *rows.columns, run_no.alias(output_col)
    )


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Fill nulls in `value_cols` with the last preceding non-null value in the group."""
    partitioned = _materialize_range_partitions(rows, keys, order)
    last_values = partitioned.groupBy(_SLICE_COLUMN, *keys).agg(
        *(
            max_by(c, when(col(c).isNotNull(), struct(*order))).alias(c)
            for c in value_cols
        )
    )
    preceding_window = _preceding_partitions_window(keys)
    corrections = last_values.select(
        _SLICE_COLUMN,
        *keys,
        count("*").over(preceding_window).alias("_earlier"),
        *(
            last(c, ignorenulls=True).over(preceding_window).alias(f"_carried_{c}")
            for c in value_cols
        ),
    ).filter(col("_earlier") > 0)

    fill_window = _cumulative_window(
        Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order)
    )
    filled_cols = {
        c: coalesce(last(c, ignorenulls=True).over(fill_window), f"_carried_{c}")
        for c in value_cols
    }
    return (
        _join_corrections(partitioned, corrections, keys)
        .withColumns(filled_cols)
        .select(*rows.columns)
    )


def asof_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to the latest `history` values for its key strictly before its `time_col`.

    Both inputs must have the `keys` and `time_col` columns. Every other column of `history` is
    added, each from the latest row where it is not null; ties are broken by greatest value. The
    inputs are unioned and scanned in order, so a hot key costs a sort, not a Cartesian product.
    """
    value_cols = [
        column for column in history.columns if column not in (*keys, time_col)
    ]
    timeline = rows.withColumn("_is_history", lit(False)).unionByName(
        history.withColumn("_is_history", lit(True)), allowMissingColumns=True
    )
    # Salt the sort key so that rows with the same key and time, even duplicates, can span partitions.
    timeline = timeline.withColumn(
        "_spread", xxhash64(*timeline.columns, spark_partition_id())
    )
    filled = forward_fill(
        timeline, keys, [time_col, "_is_history", *value_cols, "_spread"], value_cols
    )
    return filled.filter(~col("_is_history")).select(*rows.columns, *value_cols)


def _materialize_range_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition and materialize the rows, so the sampled boundaries are stable across reads."""
    return materialize(in_slices(rows, keys, order))


def _join_corrections(
    partitioned: DataFrame, corrections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return partitioned.join(broadcast(corrections), [_SLICE_COLUMN, *keys], "left")


def _preceding_partitions_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
