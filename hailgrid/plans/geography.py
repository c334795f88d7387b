"""Queries that spatially join events to zones and profile the zone map."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import activity, borders, boundaries, sketches
from hailgrid.operators.events import usable
from hailgrid.plans.inputs import Inputs
from hailgrid.schemas import ZONES
from hailgrid.sources.base_tables import upsert_boundaries
from hailgrid.sources.stores import SnapshotTable
from hailgrid.sources.tables import read_table
from hailgrid.workspace import make_scratch_path


def locate_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Join each valid request to every zone that covers it, including boundary points."""
    tables = Inputs(spark, folder)
    requests = usable(tables["rider_requests"]).select(
        "riderid", "requesttime", "lat", "lon"
    )
    return tables.index.with_every_zone(requests)


def locate_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Join each valid ping to every zone that covers it, including boundary points."""
    tables = Inputs(spark, folder)
    return tables.index.with_every_zone(usable(tables.spread("driver_pings"))).drop(
        "city"
    )


def zone_geometry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's polygon, hole and point counts, bounding box and area."""
    return borders.profile_geometries(read_table(spark, folder, "zones"))


def uncovered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find requests outside all zones, with the distance to the nearest zone if one is in range."""
    tables = Inputs(spark, folder)
    return activity.find_uncovered_requests(tables["rider_requests"], tables["zones"])


def upsert_zone_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming boundaries into the zone table and return it with change types."""
    tables = Inputs(spark, folder)
    zone_table = SnapshotTable(spark, make_scratch_path(spark, "zones"), ZONES)
    zone_table.replace(tables["zones"])
    return upsert_boundaries(zone_table, tables["zone_files"]).select(
        "movement_id", "city", "display_name", "change", "n_points", "geometry"
    )


def rezoning_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how upserting the incoming boundaries would change each zone's request counts."""
    tables = Inputs(spark, folder)
    updated_zones = boundaries.upsert_zones(tables["zones"], tables["zone_files"])
    return activity.compute_rezoning_impact(
        tables["rider_requests"], tables["zones"], updated_zones
    )


def zone_traversal_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cell activity by zone and day type."""
    tables = Inputs(spark, folder)
    return activity.summarise_zone_activity(
        activity.cell_centres(tables.spread("traversals")), tables.index
    )


def zone_hourly_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Count historical pickups by zone and hour of day."""
    tables = Inputs(spark, folder)
    return activity.count_hourly_pickups(tables.spread("taxi_trips"), tables.index)


def approx_zone_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate distinct driver count per zone and hour."""
    tables = Inputs(spark, folder)
    return sketches.approx_distinct_drivers(tables.spread("driver_pings"), tables.index)


def approx_route_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of quoted pickup times per zone."""
    tables = Inputs(spark, folder)
    return sketches.estimate_route_time_quantiles(
        tables.spread("route_quotes"), tables.index
    )


def approx_busiest_pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the street blocks with over 1% of their city's pickups.

    Block cardinality is low enough that exact counting is cheapest, so the error is zero.
    """
    tables = Inputs(spark, folder)
    busiest_points = activity.find_busiest_points(tables["taxi_trips"], tables.index)
    return busiest_points.withColumnRenamed("pickups", "approx_pickups")
