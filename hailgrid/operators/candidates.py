"""Travel time estimates, shortlists and costs for each rider's candidate drivers.

An estimate depends only on the two zones, so estimates, ranks and shortlists are computed on
*lanes*: one row per batch, driver zone and rider zone. The number of lanes does not grow with
traffic. Only the lanes that a caller keeps are expanded to rider-driver pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    struct,
)

from hailgrid.functions.times import HOUR_SECONDS, floor_time, hour_of_day
from hailgrid.operators import estimates
from hailgrid.operators.batches import BATCH_KEYS, count_by_zone
from hailgrid.operators.estimates import EstimateRules
from hailgrid.operators.routing import RouteProvider
from hailgrid.operators.skew import JoinSide, salted_join, tiled_join
from hailgrid.workspace import materialize_with_metrics

LANE_KEYS = ("sourceid", "destid", "avg", "fallback")


class Candidates:
    """Generates candidate rider-driver pairs for multiple batches.

    `riders` and `drivers` are the outputs of `riders_per_batch` and `drivers_per_batch`. They are
    read more than once, so pass materialized DataFrames. `zones` holds rider and driver counts per
    batch and zone, and `most_pairs` is the pair count of the largest batch. `time_zones` provides
    per-city time zone overrides.
    """

    def __init__(
        self,
        riders: DataFrame,
        drivers: DataFrame,
        travel_times: DataFrame,
        rules: EstimateRules = EstimateRules(),
        time_zones: DataFrame | None = None,
    ):
        self.riders = riders
        self.drivers = drivers
        self.rules = rules
        counts = count_by_zone(riders, drivers)
        time_zone = rules.time_zone
        if time_zones is not None:
            counts = salted_join(
                counts, time_zones, ["city"], spread_by=["batch_time"], how="left"
            )
            time_zone = coalesce("time_zone", lit(time_zone))
        batch_window = Window.partitionBy(*BATCH_KEYS)
        self.zones, metrics = materialize_with_metrics(
            counts.select(
                *BATCH_KEYS,
                "movement_id",
                hour_of_day("batch_time", time_zone).alias("hod"),
                col("n_riders").alias("zone_riders"),
                col("n_drivers").alias("zone_drivers"),
                F.sum("n_riders").over(batch_window).alias("n_riders"),
                (
                    F.sum("n_riders").over(batch_window)
                    * F.sum("n_drivers").over(batch_window)
                ).alias("n_pairs"),
                count("*").over(batch_window).alias("n_zones"),
            ),
            hours=collect_set("hod"),
            most_pairs=F.max("n_pairs"),
        )
        self.most_pairs: int = metrics["most_pairs"] or 0
        self._history = estimates.history(travel_times, list(metrics["hours"]))

    def lanes(self) -> DataFrame:
        """Return each lane with its estimate, `candidate_rank` and `shortlisted` flag."""
        rank = (1 + _count_drivers_ahead(col("zone_drivers"), "avg")).cast("int")
        return (
            self._estimated_lanes(self.zones, "n_riders", "n_pairs")
            .withColumn("candidate_rank", rank)
            .withColumn("shortlisted", is_shortlisted(self.rules.shortlist_factor))
        )

    def shared_lanes(self, max_lanes: int) -> DataFrame:
        """Collect the estimated `lanes` into each zone, for batches from `batch_time` to `until`.

        Estimates change hourly, so a city's batches within one hour share their lanes. If that
        could produce more than `max_lanes`, lanes are built per batch instead.
        """
        hour_keys = ["city", "hod", "hour"]
        zones = self.zones.filter("n_pairs > 0")
        zones = zones.withColumn("hour", floor_time("batch_time", HOUR_SECONDS))
        hourly_stats = zones.groupBy(*hour_keys).agg(
            F.min("batch_time").alias("opens"),
            F.max("batch_time").alias("closes"),
            count_distinct("movement_id").alias("hour_zones"),
        )
        periods = (
            zones.join(
                hourly_stats.filter(f"hour_zones * hour_zones <= {max_lanes}"),
                hour_keys,
                "left",
            )
            .groupBy(
                coalesce("opens", "batch_time").alias("batch_time"),
                coalesce("closes", "batch_time").alias("until"),
                coalesce("hour_zones", "n_zones").alias("n_zones"),
                *("city", "hod", "movement_id"),
            )
            .agg(*(F.max(name).alias(name) for name in ("zone_riders", "zone_drivers")))
        )
        by_destination = self._estimated_lanes(periods, "until").groupBy(
            *BATCH_KEYS, "until", "destid"
        )
        return by_destination.agg(collect_list(struct(*LANE_KEYS)).alias("lanes"))

    def _estimated_lanes(self, zones: DataFrame, *batch_columns: str) -> DataFrame:
        destinations = zones.filter("zone_riders > 0").selectExpr(
            *BATCH_KEYS,
            "hod",
            *batch_columns,
            "n_zones",
            "movement_id AS destid",
            "zone_riders",
        )
        sources = zones.filter("zone_drivers > 0").selectExpr(
            *BATCH_KEYS, "n_zones", "movement_id AS sourceid", "zone_drivers"
        )
        lanes = tiled_join(
            JoinSide(destinations, "destid", "n_zones"),
            JoinSide(sources, "sourceid", "n_zones"),
            BATCH_KEYS,
        )
        return estimates.estimate_travel_times(lanes, self._history, self.rules)

    def contending_lanes(self) -> DataFrame:
        """Return the lanes that a minimum-cost or greedy assignment may need.

        In a batch of n riders, the other riders take at most n - 1 drivers. A lane whose riders
        are guaranteed n cheaper drivers elsewhere is therefore never used and can be safely pruned.
        """
        unrouted_drivers = expr("IF(shortlisted, 0, zone_drivers)")
        return (
            self.lanes()
            .withColumn("_cheaper", _count_drivers_ahead(unrouted_drivers, "fallback"))
            .filter("shortlisted OR _cheaper < n_riders")
            .drop("_cheaper")
        )

    def pairs(self, lanes: DataFrame | None = None) -> DataFrame:
        """Expand `lanes` (all lanes by default) to rider-driver pairs with both positions."""
        zone_keys = [*BATCH_KEYS, "movement_id"]
        riders = self.riders.join(self.zones, zone_keys).selectExpr(
            *BATCH_KEYS,
            "movement_id AS destid",
            "zone_riders",
            "n_zones",
            "riderid",
            "lat AS pickup_lat",
            "lon AS pickup_lon",
        )
        drivers = self.drivers.join(self.zones, zone_keys).selectExpr(
            *BATCH_KEYS,
            "movement_id AS sourceid",
            "zone_drivers",
            "n_riders",
            "driverid",
            "lat AS driver_lat",
            "lon AS driver_lon",
        )
        rider_lanes = tiled_join(
            JoinSide(riders, "riderid", "zone_riders"),
            JoinSide(self.lanes() if lanes is None else lanes, "sourceid", "n_zones"),
            [*BATCH_KEYS, "destid"],
        )
        return tiled_join(
            JoinSide(rider_lanes, "riderid", "n_riders"),
            JoinSide(drivers, "driverid", "zone_drivers"),
            [*BATCH_KEYS, "sourceid"],
        )

    def shortlist(self) -> DataFrame:
        """Return the pairs shortlisted for a routing call."""
        return self.pairs(self.lanes().filter("shortlisted"))


def is_shortlisted(factor: Column | int) -> Column:
    return col("candidate_rank") <= col("n_riders") * factor


def price_pairs(pairs: DataFrame, provider: RouteProvider) -> DataFrame:
    """Add `route_seconds` for shortlisted pairs and `cost` (route time or fallback) for all."""
    return with_cost(
        pairs.withColumn("route_seconds", provider.seconds(col("shortlisted")))
    )


def with_cost(pairs: DataFrame) -> DataFrame:
    """Add `cost`, preferring the route time even when it exceeds the fallback estimate."""
    return pairs.withColumn("cost", coalesce("route_seconds", "fallback"))


def _count_drivers_ahead(driver_count: Column, order_by: str) -> Column:
    """Sum `driver_count` over the lanes into the same zone with a strictly smaller `order_by`."""
    destination_window = Window.partitionBy(*BATCH_KEYS, "destid").orderBy(order_by)
    ties_window = destination_window.rangeBetween(Window.currentRow, Window.currentRow)
    return F.sum(driver_count).over(destination_window) - F.sum(driver_count).over(
        ties_window
    )
