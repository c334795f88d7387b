"""Queries that fit a model and return its predictions, with a holdout set for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailgrid.learning import durations, forecast, hotspots
from hailgrid.operators import activity
from hailgrid.plans.inputs import Inputs
from hailgrid.sources.tables import read_table


def learn_route_times(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the route time for every routing call, holding out every fifth rider's quotes."""
    is_holdout = col("riderid") % 5 == 0
    return durations.predict_route_times(
        read_table(spark, folder, "route_quotes"), is_holdout
    )


def learn_missing_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the travel time for every zone pair and hour, holding out 10% of known values."""
    tables = Inputs(spark, folder)
    is_holdout = (col("sourceid") % 10 + col("destid") % 10 + col("hod")) % 10 == 0
    return durations.predict_travel_times(
        tables["zones"], tables["travel_times"], is_holdout
    )


def forecast_zone_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last week's hourly pickups per zone from earlier weeks, alongside actuals."""
    tables = Inputs(spark, folder)
    pickups = activity.locate_trips(tables.spread("taxi_trips"), tables.index)
    return forecast.forecast_last_week(pickups, tables["zones"])


def cluster_pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster historical pickups into eight hotspots per city where drivers can wait."""
    tables = Inputs(spark, folder)
    trips = tables["taxi_trips"].select("trip_id", *activity.ORIGIN_COLUMNS).distinct()
    return hotspots.find_hotspots(activity.count_pickups_by_point(trips, tables.index))
