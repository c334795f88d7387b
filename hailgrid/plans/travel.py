"""Queries on historical travel times and routing service quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailgrid.operators import paths, quotes, travel_times
from hailgrid.operators.routing import RouteProvider, StreetGridProvider
from hailgrid.plans.inputs import Inputs
from hailgrid.schemas import TRAVEL_TIMES
from hailgrid.sources import base_tables
from hailgrid.sources.stores import SnapshotTable
from hailgrid.sources.tables import read_table
from hailgrid.workspace import make_scratch_path

SHORT_TRIPS_ONLY = StreetGridProvider(max_degrees=0.0625)


def zone_cost_matrix(
    spark: SparkSession, folder: str, hour: int | None = None
) -> DataFrame:
    """Return the dispatch estimate for each zone pair in a city, for one hour or all hours."""
    tables = Inputs(spark, folder)
    return travel_times.build_cost_matrix(tables["zones"], tables["travel_times"], hour)


def travel_time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count zone pairs with a known travel time per city and hour."""
    tables = Inputs(spark, folder)
    return travel_times.compute_coverage(tables["zones"], tables["travel_times"])


def complete_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing zone-to-zone times from the shortest path over that hour's known legs."""
    tables = Inputs(spark, folder)
    return paths.complete_travel_times(tables["zones"], tables["travel_times"])


def refresh_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert travel times aggregated from historical trips and return the updated table."""
    tables = Inputs(spark, folder)
    target = SnapshotTable(
        spark, make_scratch_path(spark, "travel_times"), TRAVEL_TIMES
    )
    target.replace(tables["travel_times"].distinct())
    return base_tables.refresh_travel_times(
        target, tables.spread("taxi_trips"), tables.index
    )


def enrich_route_times(
    spark: SparkSession, folder: str, provider: RouteProvider = SHORT_TRIPS_ONLY
) -> DataFrame:
    """Recompute each quote's route time with `provider` and report drift from the logged time."""
    route_quotes = read_table(spark, folder, "route_quotes")
    requoted = route_quotes.withColumn("route_seconds", provider.seconds())
    drift = col("route_seconds") - col("actualtime")
    return requoted.select(
        "quote_id", *quotes.PAIR_KEYS, "route_seconds", drift.alias("drift")
    )


def fill_unrouted_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quoted pair's cost, using the historical estimate if all routing calls failed."""
    tables = Inputs(spark, folder)
    return quotes.impute_unrouted_costs(
        tables["route_quotes"], tables.index, tables["travel_times"]
    )


def estimate_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate historical estimates and their pessimistic margin against actual route times."""
    tables = Inputs(spark, folder)
    route_quotes = tables.spread("route_quotes")
    return quotes.compute_estimate_accuracy(
        route_quotes, tables.index, tables["travel_times"]
    )
