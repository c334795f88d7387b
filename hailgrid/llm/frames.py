"""Spark helpers for temporary columns, size-aware broadcasts, and processing many small groups."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Broadcast row limit for tables with a few fixed-width columns: about 60 MB as a hash table.
MAX_BROADCAST_ROWS = 500_000
_ROWS_PER_OUTPUT_BATCH = 20_000

ColumnArrays = tuple[np.ndarray, ...]


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of `df`."""
    existing = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with cloudpickle, as executors may not have its classes."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def as_nondeterministic(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Stop the optimizer from copying a UDF into a later filter, adding a second Python worker."""
    return udf.asNondeterministic()


def broadcast_if_small(
    df: DataFrame, n_rows: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is at most `max_rows`."""
    return broadcast(df) if n_rows <= max_rows else df


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnArrays],
    schema: str,
) -> DataFrame:
    """Group by the integer `keys` and apply `func` to each group. Callers must bound group sizes.

    Groups are read from sorted partitions and their results are batched, which avoids a JVM round
    trip for each of potentially millions of tiny groups.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(results: list[ColumnArrays]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(chunks) for chunks in zip(*results)], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for tile in _iter_groups(batches, keys):
            results.append(func(tile))
            n_rows += 1 + len(results[-1][0])
            if n_rows >= _ROWS_PER_OUTPUT_BATCH:
                yield to_record_batch(results)
                results, n_rows = [], 0
        if results:
            yield to_record_batch(results)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    slices, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if slices and key != current_key:
                yield pa.Table.from_batches(slices)
                slices = []
            slices.append(batch.slice(start, stop - start))
            current_key = key
    if slices:
        yield pa.Table.from_batches(slices)
