"""Validation and data quality checks for rider, status and position events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from hailgrid.functions.columns import all_present
from hailgrid.functions.geometry import on_globe
from hailgrid.operators.zone_index import ZoneIndex


def is_usable(events: DataFrame) -> Column:
    """Check that a row has no nulls and that any coordinates are in range. Never returns null."""
    is_complete = all_present(*events.columns)
    return is_complete & on_globe() if "lat" in events.columns else is_complete


def usable(events: DataFrame) -> DataFrame:
    return events.filter(is_usable(events))


def flag_events(
    requests: DataFrame, statuses: DataFrame, pings: DataFrame
) -> DataFrame:
    """Union the three event logs, tagging each row with its `kind` and a `usable` flag."""
    requests, statuses, pings = (
        events.withColumns({"kind": lit(event_type), "usable": is_usable(events)})
        for event_type, events in (
            ("request", requests),
            ("status", statuses),
            ("ping", pings),
        )
    )
    return requests.unionByName(statuses, True).unionByName(pings, True)


def summarise_data_quality(
    events: DataFrame, id_column: str, time_column: str, index: ZoneIndex
) -> DataFrame:
    """Return one row counting incomplete, invalid-coordinate, out-of-zone and valid events.

    Among the valid events, also counts duplicates and conflicts (timestamps at which one id
    reported different values).
    """
    distinct_events = events.groupBy(*events.columns).agg(count("*").alias("copies"))
    category = when(~all_present(*events.columns), "missing")
    if "lat" in events.columns:
        distinct_events = index.with_zone(distinct_events, city=None)
        category = category.when(~on_globe(), "bad_point").when(
            isnull("movement_id"), "outside"
        )
    distinct_events = distinct_events.withColumn("verdict", category.otherwise("good"))

    categories = ["missing", "bad_point", "outside", "good"]
    counts_by_key = distinct_events.groupBy(id_column, time_column).agg(
        F.sum("copies").alias("rows"),
        *(
            F.sum(when(col("verdict") == name, col("copies"))).alias(name)
            for name in categories
        ),
        count_if(col("verdict") == "good").alias("versions"),
    )
    return counts_by_key.agg(
        *(zeroifnull(F.sum(name)).alias(f"n_{name}") for name in ["rows", *categories]),
        zeroifnull(F.sum("good") - F.sum("versions")).alias("n_repeats"),
        count_if(col("versions") > 1).alias("n_conflicts"),
    )
