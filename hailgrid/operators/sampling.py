"""Deterministic sampling: results depend on the seed and the data, not on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from hailgrid.functions.randomness import (
    DEFAULT_SEED,
    random_bits,
    random_uniform,
    random_index,
)
from hailgrid.operators.ordering import add_global_row_number


def sample(
    rows: DataFrame,
    key: Sequence[str],
    fraction: Column | float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each key independently with probability `fraction`, keeping all of its rows."""
    return rows.filter(random_uniform(seed, *key) < fraction)


def pick(
    rows: DataFrame, key: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `n` rows uniformly without replacement, numbered by `pick_no`.

    A smaller `n` returns a prefix of the same sample.
    """
    sort_keys = ["_lot", *key]
    random_key = random_bits(seed, lit("pick"), *key)
    sampled = rows.withColumn("_lot", random_key).orderBy(*sort_keys).limit(n)
    pick_no = row_number().over(Window.orderBy(*sort_keys))
    return sampled.select(pick_no.alias("pick_no"), *rows.columns)


def resample(
    rows: DataFrame, key: Sequence[str], n: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `n` rows (default: the row count) with replacement, numbered from 0 by `draw_no`."""
    numbered, n_rows = add_global_row_number(rows, key, "_position")
    draws = rows.sparkSession.range(n_rows if n is None else n).select(
        col("id").alias("draw_no"), random_index(n_rows, seed, "id").alias("_position")
    )
    return draws.join(numbered, "_position").drop("_position")
