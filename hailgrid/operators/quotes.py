"""Derive matching costs and evaluate travel time estimates from the routing service's quote log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    expr,
    max_by,
    sort_array,
    struct,
)

from hailgrid.functions.times import hour_of_day
from hailgrid.operators.estimates import EstimateRules, estimate_travel_times, history
from hailgrid.operators.ordering import add_group_row_number
from hailgrid.operators.routing import ENDPOINT_COLUMNS
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.workspace import materialize

PAIR_KEYS = ("batch_id", "riderid", "driverid")


def filter_successful_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter("actualtime >= 0")


def build_cost_edges(quotes: DataFrame) -> DataFrame:
    """Return each successfully quoted pair, with its minimum quoted time as `cost`."""
    return (
        filter_successful_quotes(quotes)
        .groupBy(*PAIR_KEYS)
        .agg(F.min("actualtime").alias("cost"))
    )


def last_quotes(quotes: DataFrame) -> DataFrame:
    """Return the batch time and endpoints of each pair's latest quote.

    `cost` is the minimum time over the pair's successful quotes, or null if there are none.
    """
    return quotes.groupBy(*PAIR_KEYS).agg(
        *(
            max_by(name, "quote_id").alias(name)
            for name in ("batch_time", *ENDPOINT_COLUMNS)
        ),
        expr("min(actualtime) FILTER (WHERE actualtime >= 0) AS cost"),
    )


def with_legs(
    quotes: DataFrame, zone_index: ZoneIndex, time_zone: str = "UTC"
) -> DataFrame:
    """Add the leg keys (driver zone, pickup zone and batch hour) and the pickup city."""
    zoned_quotes = zone_index.with_zone(
        quotes, "driver_lat", "driver_lon", zone="sourceid", city=None
    )
    zoned_quotes = zone_index.with_zone(
        zoned_quotes, "pickup_lat", "pickup_lon", zone="destid"
    )
    return zoned_quotes.withColumn("hod", hour_of_day("batch_time", time_zone))


def with_estimates(
    quotes: DataFrame,
    zone_index: ZoneIndex,
    travel_times: DataFrame,
    rules: EstimateRules = EstimateRules(),
) -> DataFrame:
    return estimate_travel_times(
        with_legs(quotes, zone_index, rules.time_zone), history(travel_times), rules
    )


def impute_unrouted_costs(
    quotes: DataFrame,
    zone_index: ZoneIndex,
    travel_times: DataFrame,
    rules: EstimateRules = EstimateRules(),
) -> DataFrame:
    """Return each pair's cost: its minimum quoted time if `routed`, else the pessimistic estimate."""
    pairs = materialize(last_quotes(quotes))
    unrouted = with_estimates(
        pairs.filter("cost IS NULL"), zone_index, travel_times, rules
    )
    return (
        pairs.filter("cost IS NOT NULL")
        .selectExpr(*PAIR_KEYS, "true AS routed", "double(cost) AS cost")
        .union(unrouted.selectExpr(*PAIR_KEYS, "false", "fallback"))
    )


def compute_estimate_accuracy(
    quotes: DataFrame,
    zone_index: ZoneIndex,
    travel_times: DataFrame,
    rules: EstimateRules = EstimateRules(),
) -> DataFrame:
    """Compute estimate error and the number of quotes exceeding the fallback, per city and basis."""
    has_known_basis = "basis IN ('same_zone', 'history')"
    return (
        with_estimates(
            filter_successful_quotes(quotes), zone_index, travel_times, rules
        )
        .filter("sourceid IS NOT NULL AND destid IS NOT NULL")
        .selectExpr(
            "city",
            "actualtime",
            f"IF({has_known_basis}, basis, 'unknown') AS basis",
            f"IF({has_known_basis}, avg, NULL) AS expected",
            f"IF({has_known_basis}, int(actualtime > fallback), NULL) AS over",
        )
        .groupBy("city", "basis")
        .agg(
            count("*").alias("n_quotes"),
            avg("actualtime").alias("mean_actual"),
            avg("expected").alias("mean_estimate"),
            expr("avg(abs(actualtime - expected)) AS mean_abs_error"),
            F.sum("over").alias("n_over"),
        )
    )


def build_sparse_cost_matrix(quotes: DataFrame) -> DataFrame:
    """Build a sparse rider-by-driver cost matrix for each batch, with one row per rider.

    Each cell is the sum of the pair's quoted times. Rows and columns are numbered from 1 by id.
    """
    quotes = quotes.filter("actualtime IS NOT NULL")
    axis_ids = quotes.selectExpr(
        "batch_id", "stack(2, true, riderid, false, driverid) AS (is_row, id)"
    )
    axes = materialize(
        add_group_row_number(
            axis_ids.distinct(), ["batch_id", "is_row"], ["id"], "no", "total"
        )
    )
    column_index = axes.filter("NOT is_row").selectExpr(
        "batch_id", "id AS driverid", "no AS column_no", "total AS n_columns"
    )
    row_index = axes.filter("is_row").selectExpr(
        "batch_id", "id AS riderid", "no AS row_no"
    )
    return (
        quotes.groupBy(*PAIR_KEYS)
        .agg(F.sum("actualtime").alias("cost"))
        .join(column_index, ["batch_id", "driverid"])
        .groupBy("batch_id", "riderid")
        .agg(
            F.max("n_columns").alias("n_columns"),
            sort_array(collect_list(struct("column_no", "driverid", "cost"))).alias(
                "cells"
            ),
        )
        .join(row_index, ["batch_id", "riderid"])
        .selectExpr(
            "batch_id",
            "riderid",
            "row_no",
            "n_columns",
            "cells.column_no AS column_nos",
            "cells.driverid AS driverids",
            "cells.cost AS costs",
        )
    )
