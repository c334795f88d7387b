"""Queries that apply a single timestamp, message or geometry conversion to a whole table.

The larger jobs use the same conversions. These run each in isolation to help validate new data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from hailgrid.functions import geometry, times
from hailgrid.operators import activity, borders, boundaries, messages
from hailgrid.operators.batches import with_batch_time
from hailgrid.operators.events import usable
from hailgrid.sources.base_tables import BaseTables
from hailgrid.sources.tables import read_table, register_view
from hailgrid.workspace import make_scratch_path


def write_base_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated travel times to a base table partitioned by hour and read it back."""
    table = BaseTables(spark, make_scratch_path(spark, "base")).travel_times
    table.replace(read_table(spark, folder, "travel_times").distinct())
    return table.read()


def scan_parquet_view(spark: SparkSession, folder: str) -> DataFrame:
    """Count destinations with a travel time from each zone, using SQL views over Parquet files."""
    for name in ("zones", "travel_times"):
        register_view(spark, f"{folder}/{name}.parquet", f"stored_{name}")
    return spark.sql(
        """SELECT movement_id, display_name, coalesce(n_destinations, 0) AS n_destinations
           FROM stored_zones
           LEFT JOIN (SELECT sourceid, count(DISTINCT destid) AS n_destinations
                      FROM stored_travel_times GROUP BY sourceid) ON sourceid = movement_id"""
    )


def filter_located_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips with a non-null pickup latitude; the longitude may still be null."""
    return activity.trips_with_latitude(read_table(spark, folder, "taxi_trips"))


def project_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Select the pickup coordinates and time of each trip with a non-null pickup latitude."""
    return activity.as_pickups(filter_located_trips(spark, folder))


def parse_pickup_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's raw and parsed pickup time."""
    parsed = times.parse_time("origindatetime_tr", times.PICKUP_TIME_FORMAT).alias(
        "pickup_time"
    )
    return read_table(spark, folder, "taxi_trips").select(
        "trip_id", "origindatetime_tr", parsed
    )


def batch_hour_of_day(
    spark: SparkSession, folder: str, time_zone: str = "UTC"
) -> DataFrame:
    """Return each valid request's batch time and the hour used for its travel time lookup."""
    requests = with_batch_time(
        read_table(spark, folder, "rider_requests"), "requesttime"
    )
    hour = times.hour_of_day("batch_time", time_zone).alias("hod")
    return requests.select("riderid", "requesttime", "batch_time", hour)


def format_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Format each valid request's timestamp for use in messages and file names."""
    return usable(read_table(spark, folder, "rider_requests")).select(
        "riderid",
        "requesttime",
        times.iso_text("requesttime").alias("iso_time"),
        times.time_label("requesttime").alias("label"),
    )


def decode_json_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every message, returning a validity flag and, if valid, its parsed fields."""
    return messages.decode(read_table(spark, folder, "topic_messages")).drop("payload")


def encode_json_events(spark: SparkSession, folder: str) -> DataFrame:
    """Add the serialised JSON payload to each valid status event."""
    payload = messages.encode_status(col("driverid"), col("active"), "requesttime")
    statuses = usable(read_table(spark, folder, "driver_status"))
    return statuses.withColumn("payload", payload.cast("string"))


def make_points(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each valid request's pickup coordinates to a point."""
    requests = usable(read_table(spark, folder, "rider_requests"))
    return requests.select(
        "riderid", "requesttime", geometry.point("lon", "lat").alias("point")
    )


def load_wkt_geometries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each zone's WKT into nested arrays of polygons, rings and points."""
    return borders.with_shape(read_table(spark, folder, "zones")).select(
        "movement_id", "shape"
    )


def point_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each zone into its vertex coordinates, numbered from 1 in stored order."""
    return (
        load_wkt_geometries(spark, folder)
        .select("movement_id", posexplode(geometry.shape_points("shape")))
        .selectExpr(
            "movement_id", "pos + 1 AS point_no", "col.y AS lat", "col.x AS lon"
        )
    )


def export_wkt_geometries(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise each zone's geometry back to WKT, using the library's whitespace format."""
    wkt = geometry.shape_to_wkt("shape", geometry.wkt_type("geometry")).alias(
        "geometry"
    )
    return borders.with_shape(read_table(spark, folder, "zones")).select(
        "movement_id", wkt
    )


def point_intersects_polygon(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each zone covers its bounding box centre, where a map label would be placed."""
    bbox = geometry.bounding_box(geometry.shape_points("shape"))
    return (
        load_wkt_geometries(spark, folder)
        .withColumn("lat", (bbox.min_lat + bbox.max_lat) / 2)
        .withColumn("lon", (bbox.min_lon + bbox.max_lon) / 2)
        .withColumn(
            "covered", geometry.shape_covers("shape", geometry.point("lon", "lat"))
        )
        .drop("shape")
    )


def cell_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each activity cell's polygon with its centre coordinates."""
    return activity.cell_centres(read_table(spark, folder, "traversals"))


def project_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the integer ID, name and WKT of each valid feature, including superseded ones."""
    features = boundaries.explode_features(read_table(spark, folder, "zone_files"))
    valid_features = boundaries.validate_features(features).filter("problem IS NULL")
    return valid_features.select(
        "file_id", "feature_no", "movement_id", "display_name", "geometry"
    )
