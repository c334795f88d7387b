"""Queries on driver status, positions and activity history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hailgrid.functions.times import hour_of_day
from hailgrid.operators import activity, dashboard, events, fleet, proposals
from hailgrid.operators.rebalancing import rebalance
from hailgrid.operators.tours import assign_minimum_fleet
from hailgrid.operators.travel_times import build_cost_matrix, map_trips_to_zones
from hailgrid.plans.inputs import Inputs
from hailgrid.sources.fleet_tables import PositionTable, StatusTable
from hailgrid.sources.tables import read_table
from hailgrid.workspace import materialize_with_metrics, make_scratch_path


def latest_driver_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's latest status events, including ties and duplicates."""
    return fleet.get_latest_status_events(read_table(spark, folder, "driver_status"))


def driver_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per currently active driver. Timestamp ties resolve to active."""
    return fleet.get_active_drivers(read_table(spark, folder, "driver_status"))


def driver_locations(
    spark: SparkSession, folder: str, driverid: int | None = None
) -> DataFrame:
    """Return each driver's latest position, active or not, optionally filtered by `driverid`."""
    return fleet.get_latest_positions(
        read_table(spark, folder, "driver_pings"), driverid
    )


def available_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return active drivers not dispatched since their last activation, with their positions."""
    tables = Inputs(spark, folder)
    matches = proposals.executed(tables["plan_pairs"])
    return fleet.get_available_drivers(
        tables["driver_status"], tables["driver_pings"], matches
    )


def rebalance_idle_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each idle driver a target zone so that supply follows historical pickup demand."""
    tables = Inputs(spark, folder)
    zones, index = tables["zones"], tables.index
    idle_drivers, metrics = materialize_with_metrics(
        index.with_zone(available_drivers(spark, folder)),
        hod=hour_of_day(F.max("active_at")),
    )
    hod = metrics["hod"] or 0
    pickups = activity.count_hourly_pickups(tables.spread("taxi_trips"), index).filter(
        col("hod") == hod
    )
    cost_matrix = build_cost_matrix(zones, tables["travel_times"], hod)
    moves = rebalance(
        idle_drivers.filter("city IS NOT NULL"), zones, pickups, cost_matrix
    )
    return moves.select("driverid", "city", lit(hod).alias("hod"), *moves.columns[2:])


def plan_minimum_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Chain historical trips into tours that minimise the fleet size per city and day."""
    tables = Inputs(spark, folder)
    trips = map_trips_to_zones(tables.spread("taxi_trips"), tables.index)
    return assign_minimum_fleet(
        trips, build_cost_matrix(tables["zones"], tables["travel_times"])
    )


def impute_driver_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active driver's position, imputing a random cell centre if none was reported."""
    tables = Inputs(spark, folder)
    return fleet.impute_positions(
        fleet.get_active_drivers(tables["driver_status"]),
        fleet.get_latest_positions(tables["driver_pings"]),
        activity.cell_centres(tables.spread("traversals")),
    )


def evict_driver_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position table as of the latest dispatch, after evicting matched drivers."""
    tables = Inputs(spark, folder)
    positions = PositionTable(spark, make_scratch_path(spark, "positions"))
    positions.apply_dispatch(
        tables["driver_pings"], proposals.executed(tables["plan_pairs"])
    )
    return positions.read()


def merge_driver_status(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the DRIVER topic into the compacted status log and return it with change types."""
    tables = Inputs(spark, folder)
    status_table = StatusTable(spark, make_scratch_path(spark, "status"))
    status_table.merge(tables["driver_status"])
    previous_snapshot = status_table.read()
    status_table.merge_messages(0, tables.spread("topic_messages"))
    return status_table.changes_since(previous_snapshot)


def driver_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each driver's status events into active sessions."""
    return fleet.build_driver_sessions(read_table(spark, folder, "driver_status"))


def driver_zone_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each driver's pings into a sequence of zone visits."""
    tables = Inputs(spark, folder)
    return fleet.build_zone_visits(tables["driver_pings"], tables.index)


def audit_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Check every executed match for an inactive or already booked driver."""
    tables = Inputs(spark, folder)
    return proposals.audit_executed_matches(
        tables["plan_pairs"], tables["driver_status"]
    )


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build map markers for idle drivers, waiting riders and last-dispatch drivers and pickups."""
    tables = Inputs(spark, folder)
    requests, statuses, pings = tables.event_logs()
    return dashboard.map_layers(
        statuses, pings, requests, tables["plan_pairs"], tables["route_quotes"]
    )


def event_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality per event log, counting rows unusable for dispatch by reason."""
    tables = Inputs(spark, folder)
    log_specs = [
        ("rider_requests", "riderid", "requesttime"),
        ("driver_status", "driverid", "requesttime"),
        ("driver_pings", "driverid", "pingtime"),
    ]
    summaries = [
        events.summarise_data_quality(
            tables[name], id_column, time_column, tables.index
        ).select(lit(name).alias("source"), "*")
        for name, id_column, time_column in log_specs
    ]
    return reduce(DataFrame.union, summaries)
