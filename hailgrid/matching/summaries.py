"""Per-rider and per-problem summaries of matching results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, zeroifnull

from hailgrid.operators.skew import salted_join
from hailgrid.workspace import materialize


def summarise_riders(
    edges: DataFrame, matches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each rider's `n_edges` with their matched driver and cost, or nulls if unmatched."""
    riders = edges.groupBy(*keys, "riderid").agg(count("*").alias("n_edges"))
    return riders.join(matches, [*keys, "riderid"], "left")


def compute_match_totals(
    df: DataFrame, keys: Sequence[str], prefix: str = "batch"
) -> DataFrame:
    """Compute `<prefix>_matches` and `<prefix>_cost` over each problem's matched rows."""
    return df.groupBy(*keys).agg(
        count("driverid").alias(f"{prefix}_matches"),
        zeroifnull(F.sum("cost")).alias(f"{prefix}_cost"),
    )


def with_match_totals(
    df: DataFrame, keys: Sequence[str], is_materialized: bool = False
) -> DataFrame:
    """Add each problem's match totals to its rows, materializing `df` unless `is_materialized`."""
    df = df if is_materialized else materialize(df)
    return salted_join(
        df, compute_match_totals(df, keys), keys, spread_by=["riderid"], how="left"
    ).select(*df.columns, "batch_matches", "batch_cost")


def compare_methods(
    edges: DataFrame, methods: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return `n_riders` and each method's match count and total cost, per problem."""
    comparison = edges.groupBy(*keys).agg(count_distinct("riderid").alias("n_riders"))
    for name, matches in methods.items():
        comparison = comparison.join(
            compute_match_totals(matches, keys, name), list(keys), "left"
        )
    return comparison.fillna(0)
