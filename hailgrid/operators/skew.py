"""Join strategies that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, lit, pmod

from hailgrid.workspace import get_shuffle_partitions

NUM_SALT_BUCKETS = 8
TILE_ROWS = 512
MAX_HOT_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a per-key `lookup`, salting on `spread_by` columns that vary within each key.

    A plain join to an aggregate reuses the aggregate's partitioning, which puts a hot key in one
    task and prevents adaptive query execution (AQE) from splitting it. Salting distributes every
    key up front and lets AQE split any partitions that are still too large.
    """
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(NUM_SALT_BUCKETS)))
    replicated = lookup.withColumn("_salt", explode(lit(list(range(NUM_SALT_BUCKETS)))))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
    busiest: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner, left or semi join `df` to a materialized per-key `lookup`, broadcasting hot keys.

    `count_col` is the `lookup` column holding each key's row count. Lookup rows for the top
    `busiest` keys are broadcast to avoid shuffling their rows in `df`. Each remaining key holds at
    most `1 / busiest` of the rows and uses a regular join.
    """
    keys = list(keys)
    hot_lookup = broadcast(lookup.orderBy(desc(count_col), *keys).limit(busiest))
    cold_joined = df.join(hot_lookup, keys, "left_anti").join(lookup, keys, how)
    return df.join(hot_lookup, keys, "inner" if how == "left" else how).unionByName(
        cold_joined
    )


class JoinSide(NamedTuple):
    """One input of `tiled_join`.

    `member` names the column that identifies a row within its group. `size` names a column,
    present in both inputs, holding this side's row count per group (an upper bound is enough).
    """

    rows: DataFrame
    member: str
    size: str


def tiled_join(
    left: JoinSide, right: JoinSide, keys: Sequence[str], tile: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, for results that need each group's full Cartesian product.

    Each group's product is split into tiles of about `tile` by `tile` rows, which are distributed
    across the cluster. A group that fits in one tile is not replicated.
    """

    def tile_count_sql(side: JoinSide) -> str:
        return f"greatest(ceil({side.size} / {tile}), 1)"

    def partition_by_tile(
        side: JoinSide, axis: str, other: JoinSide, other_axis: str
    ) -> DataFrame:
        return side.rows.selectExpr(
            "*",
            f"pmod(xxhash64({side.member}), {tile_count_sql(side)}) AS {axis}",
            f"explode(sequence(0, {tile_count_sql(other)} - 1)) AS {other_axis}",
        ).repartition(get_shuffle_partitions(side.rows), *keys, "_row", "_column")

    left_df = partition_by_tile(left, "_row", right, "_column")
    right_df = partition_by_tile(right, "_column", left, "_row").drop(
        left.size, right.size
    )
    return left_df.join(right_df.hint("merge"), [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )
