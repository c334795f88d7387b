"""Zone-level demand aggregations over activity cells, historical trips and requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    min_by,
    size,
    struct,
    when,
)

from hailgrid.functions import geometry
from hailgrid.functions.columns import prevent_inlining
from hailgrid.functions.times import (
    DAY_SECONDS,
    PICKUP_TIME_FORMAT,
    floor_time,
    hour_of_day,
    parse_time,
)
from hailgrid.operators.borders import find_nearest_borders
from hailgrid.operators.events import usable
from hailgrid.operators.skew import salted_join
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.workspace import materialize

ORIGIN_COLUMNS = ("origin_block_latitude", "origin_block_longitude")
DESTINATION_COLUMNS = ("destination_block_latitude", "destination_block_longitude")


def cell_centres(traversals: DataFrame) -> DataFrame:
    """Return deduplicated cells with their geometry replaced by its centre.

    The centre is null unless the geometry is a valid single-ring polygon.
    """
    parsed = traversals.withColumn(
        "shape", prevent_inlining(geometry.shape_from_wkt("wktgeometry"))
    )
    is_valid_single_ring = (
        (geometry.wkt_type("wktgeometry") == "POLYGON")
        & (size(geometry.shape_rings("shape")) == 1)
        & geometry.is_valid_shape("shape")
    )
    centre = when(is_valid_single_ring, geometry.vertex_mean(expr("shape[0][0]")))
    return (
        parsed.withColumn("centre", prevent_inlining(centre))
        .selectExpr(
            "hexid", "daytype", "traversals", "centre.y AS lat", "centre.x AS lon"
        )
        .distinct()
    )


def summarise_zone_activity(cells: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return the cell count, total traversals and busiest cell per zone and day type."""
    busiest_first = when(
        isnotnull("traversals"), struct(-col("traversals").cast("bigint"), "hexid")
    )
    return (
        index.inside_zones(cells)
        .groupBy("movement_id", "daytype")
        .agg(
            count("*").alias("n_cells"),
            F.sum("traversals").alias("total_traversals"),
            min_by("hexid", busiest_first).alias("busiest_hexid"),
        )
    )


def trips_with_latitude(trips: DataFrame) -> DataFrame:
    return trips.filter("origin_block_latitude IS NOT NULL")


def as_pickups(
    trips: DataFrame, time_format: tuple[str, str] = PICKUP_TIME_FORMAT
) -> DataFrame:
    """Return `(lat, lon, date)` per trip; `date` is null if it does not match `time_format`."""
    lat, lon = (col(name).try_cast("double") for name in ORIGIN_COLUMNS)
    date = parse_time("origindatetime_tr", time_format)
    return trips.select(lat.alias("lat"), lon.alias("lon"), date.alias("date"))


def locate_trips(trips: DataFrame, index: ZoneIndex, *extra_columns: str) -> DataFrame:
    """Deduplicate trips with a valid `pickup_time` and add their origin zone and city."""
    pickup_time = prevent_inlining(parse_time("origindatetime_tr", PICKUP_TIME_FORMAT))
    parsed = trips.select(
        "trip_id", *ORIGIN_COLUMNS, *extra_columns, pickup_time.alias("pickup_time")
    )
    return index.inside_zones(
        parsed.filter("pickup_time IS NOT NULL").distinct(), *ORIGIN_COLUMNS
    )


def count_hourly_pickups(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return pickups, days with a pickup and share of city pickups per zone and hour of day."""
    zone_counts = materialize(
        locate_trips(trips, index)
        .groupBy("movement_id", hour_of_day("pickup_time").alias("hod"), "city")
        .agg(
            count("*").alias("n_pickups"),
            count_distinct(floor_time("pickup_time", DAY_SECONDS)).alias("n_days"),
        )
    )
    city_totals = zone_counts.groupBy("city", "hod").agg(
        F.sum("n_pickups").alias("in_city")
    )
    return salted_join(
        zone_counts, city_totals, ["city", "hod"], spread_by=["movement_id"]
    ).selectExpr(*zone_counts.columns, "n_pickups / in_city AS city_share")


def count_pickups_by_point(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return `(lat, lon, city, pickups)` per distinct origin.

    Aggregates before the zone lookup so that each point is looked up only once.
    """
    lat, lon = (col(name) for name in ORIGIN_COLUMNS)
    counts = trips.groupBy(lat.alias("lat"), lon.alias("lon")).agg(
        count("*").alias("pickups")
    )
    return index.inside_zones(counts).select("lat", "lon", "city", "pickups")


def find_busiest_points(
    trips: DataFrame, index: ZoneIndex, share_threshold: float = 0.01
) -> DataFrame:
    """Return the pickup points with more than `share_threshold` of their city's pickups."""
    points = materialize(count_pickups_by_point(trips, index))
    city_totals = points.groupBy("city").agg(F.sum("pickups").alias("city_pickups"))
    return (
        salted_join(points, city_totals, ["city"], spread_by=["lat", "lon"])
        .filter(col("pickups") > share_threshold * col("city_pickups"))
        .select(*points.columns)
    )


def find_uncovered_requests(
    requests: DataFrame, zones: DataFrame, radius: float = 0.05
) -> DataFrame:
    """Return distinct requests outside all zones, with the nearest city within `radius`, if any."""
    located = ZoneIndex.build(zones).with_zone(usable(requests))
    uncovered = materialize(
        located.filter("movement_id IS NULL").select(*requests.columns).distinct()
    )
    nearest_borders = find_nearest_borders(uncovered, zones, radius)
    return salted_join(
        uncovered,
        nearest_borders,
        ["lat", "lon"],
        spread_by=["riderid", "requesttime"],
        how="left",
    ).selectExpr(
        "riderid", "requesttime", "lat", "lon", "city AS nearest_city", "distance"
    )


def compute_rezoning_impact(
    requests: DataFrame, old_zones: DataFrame, new_zones: DataFrame
) -> DataFrame:
    """Count distinct requests before and after rezoning for each zone in `new_zones`.

    Also counts the requests that stay in the zone, lose coverage and gain coverage.
    """
    points = (
        usable(requests).distinct().groupBy("lat", "lon").agg(count("*").alias("n"))
    )
    for zones, name in ((old_zones, "before"), (new_zones, "after")):
        points = ZoneIndex.build(zones).with_zone(points, zone=name, city=None)
    conditions = {
        "n_before": "before = movement_id",
        "n_after": "after = movement_id",
        "n_stayed": "before = after",
        "n_lost": "after IS NULL",
        "n_won": "before IS NULL",
    }
    agg_exprs = [
        f"sum(n) FILTER (WHERE {condition}) AS {name}"
        for name, condition in conditions.items()
    ]
    counts = (
        points.withColumn(
            "movement_id", expr("explode(array_distinct(array(before, after)))")
        )
        .groupBy("movement_id")
        .agg(*map(expr, agg_exprs))
    )
    return new_zones.select("movement_id").join(counts, "movement_id", "left").fillna(0)
