"""Per-zone statistics from mergeable sketches, whose size does not grow with the row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
)

from hailgrid.functions.times import HOUR_SECONDS, floor_time
from hailgrid.operators.quotes import filter_successful_quotes
from hailgrid.operators.zone_index import ZoneIndex


def approx_distinct_drivers(
    pings: DataFrame, index: ZoneIndex, precision: int = 14
) -> DataFrame:
    """Count pings and estimate distinct drivers per zone and hour using HyperLogLog.

    The standard error is about `1.04 / sqrt(2 ** precision)`: 0.8% by default.
    """
    approx_drivers = hll_sketch_estimate(hll_sketch_agg("driverid", precision))
    return (
        index.inside_zones(pings)
        .groupBy(
            "movement_id", floor_time("pingtime", HOUR_SECONDS).alias("hour_start")
        )
        .agg(count("*").alias("n_pings"), approx_drivers.alias("approx_drivers"))
    )


def estimate_route_time_quantiles(
    quotes: DataFrame, index: ZoneIndex, accuracy: int = 2000
) -> DataFrame:
    """Estimate route time quantiles per pickup zone, with rank error at most `1 / accuracy`."""
    quantiles = percentile_approx("actualtime", [0.5, 0.9, 0.99], accuracy)
    return (
        index.inside_zones(filter_successful_quotes(quotes), "pickup_lat", "pickup_lon")
        .groupBy("movement_id")
        .agg(count("*").alias("n_quotes"), quantiles.alias("q"))
        .selectExpr(
            "movement_id", "n_quotes", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
