"""Build and maintain the table of hourly zone-to-zone travel times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    stddev_samp,
)

from hailgrid.functions.times import hour_of_day
from hailgrid.operators.activity import DESTINATION_COLUMNS, locate_trips
from hailgrid.operators.estimates import (
    LEG_KEYS,
    EstimateRules,
    estimate_travel_times,
    history,
)
from hailgrid.operators.skew import JoinSide, salted_join, tiled_join
from hailgrid.operators.zone_index import ZoneIndex

ALL_HOURS = tuple(range(24))

# Keep tiles small because each zone pair is exploded into one row per hour.
_ZONE_TILE_SIZE = 128


def count_zones_per_city(zones: DataFrame) -> DataFrame:
    return zones.groupBy("city").agg(count("*").alias("n_zones"))


def explode_hours(df: DataFrame, hours: Sequence[int] = ALL_HOURS) -> DataFrame:
    return df.withColumn("hod", explode(lit(list(hours))))


def zone_pairs(zones: DataFrame) -> DataFrame:
    """Return `(city, sourceid, destid)` for all ordered zone pairs per city, including self-pairs."""
    with_counts = salted_join(
        zones, count_zones_per_city(zones), ["city"], spread_by=["movement_id"]
    )
    sources, destinations = (
        JoinSide(
            with_counts.selectExpr("city", "n_zones", f"movement_id AS {id_col}"),
            id_col,
            "n_zones",
        )
        for id_col in ("sourceid", "destid")
    )
    return tiled_join(sources, destinations, ["city"], _ZONE_TILE_SIZE).drop("n_zones")


def get_city_legs(zones: DataFrame, travel_times: DataFrame) -> DataFrame:
    """Return `(city, sourceid, destid, hod, avg)` for known means between a city's distinct zones."""
    legs = history(travel_times).filter("sourceid != destid AND avg IS NOT NULL")
    return (
        legs.join(zones.selectExpr("movement_id AS sourceid", "city"), "sourceid")
        .join(
            zones.selectExpr("movement_id AS destid", "city"),
            ["destid", "city"],
            "left_semi",
        )
        .select("city", *LEG_KEYS, "avg")
    )


def build_cost_matrix(
    zones: DataFrame,
    travel_times: DataFrame,
    hour: int | None = None,
    rules: EstimateRules = EstimateRules(),
) -> DataFrame:
    """Estimate the travel time for every zone pair in a city, for all hours or the given `hour`."""
    hours = list(ALL_HOURS) if hour is None else [hour]
    hourly_pairs = explode_hours(zone_pairs(zones), hours)
    return estimate_travel_times(
        hourly_pairs, history(travel_times, hours), rules
    ).selectExpr("hod", "sourceid", "destid", "basis", "avg", "std", "fallback AS cost")


def compute_coverage(zones: DataFrame, travel_times: DataFrame) -> DataFrame:
    """Count zone pairs with a known mean per city and hour, without enumerating missing pairs."""
    legs = get_city_legs(zones, travel_times)
    undirected_keys = [
        "city",
        "hod",
        least("sourceid", "destid"),
        greatest("sourceid", "destid"),
    ]
    pair_stats = (
        legs.groupBy(*undirected_keys)
        .agg(count("*").alias("directions"), F.sum("avg").alias("seconds"))
        .groupBy("city", "hod")
        .agg(
            F.sum("directions").alias("n_known"),
            expr("count_if(directions = 1) AS n_reverse_only"),
            expr("sum(seconds) / sum(directions) AS mean_seconds"),
        )
    )
    source_counts = legs.groupBy("city", "hod").agg(
        count_distinct("sourceid").alias("n_sources")
    )
    return (
        explode_hours(count_zones_per_city(zones))
        .join(pair_stats.join(source_counts, ["city", "hod"]), ["city", "hod"], "left")
        .selectExpr(
            "city",
            "hod",
            "n_zones * (n_zones - 1) AS n_pairs",
            "coalesce(n_known, 0) AS n_known",
            "coalesce(n_reverse_only, 0) AS n_reverse_only",
            "n_zones - coalesce(n_sources, 0) AS n_cut_off",
            "mean_seconds",
        )
    )


def map_trips_to_zones(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return one row per trip with its `sourceid` and `destid` zones.

    Drops trips with an invalid time or duration, or with an endpoint outside every zone.
    """
    with_source = locate_trips(
        trips.filter("duration > 0"), index, *DESTINATION_COLUMNS, "duration"
    )
    with_dest = index.with_zone(
        with_source, *DESTINATION_COLUMNS, zone="destid", city=None
    )
    return with_dest.filter("destid IS NOT NULL").withColumnRenamed(
        "movement_id", "sourceid"
    )


def aggregate_trip_times(
    trips: DataFrame, index: ZoneIndex, min_trips: int = 2
) -> DataFrame:
    """Compute travel time statistics and `n_trips` for each leg with at least `min_trips` trips."""
    log_duration = ln("duration")
    return (
        map_trips_to_zones(trips, index)
        .withColumn("hod", hour_of_day("pickup_time"))
        .groupBy(*LEG_KEYS)
        .agg(
            avg("duration").alias("mean_travel_time"),
            stddev_samp("duration").alias("standard_deviation_travel_time"),
            exp(avg(log_duration)).alias("geometric_mean_travel_time"),
            exp(stddev_samp(log_duration)).alias(
                "geometric_standard_deviation_travel_time"
            ),
            count("*").alias("n_trips"),
        )
        .filter(col("n_trips") >= min_trips)
    )
