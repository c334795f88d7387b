"""Waiting riders and available drivers for each dispatch batch.

A batch is one city at one `batch_time`, the end of a two-minute window. It includes events from
strictly before that time. Events are assigned by event time, unless they already have a
`batch_time` column giving their first batch, as in a service that batches by arrival time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lead,
    least,
    struct,
    timestamp_seconds,
)

from hailgrid.functions.times import (
    DAY_SECONDS,
    WINDOW_SECONDS,
    batch_time_of,
    timestamp_literal,
)
from hailgrid.operators.events import usable
from hailgrid.operators.fleet import PING_COLUMNS, STATUS_COLUMNS
from hailgrid.operators.ordering import add_group_row_number
from hailgrid.operators.skew import JoinSide, join_skewed, tiled_join
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
    run_concurrently,
)

BATCH_KEYS = ("batch_time", "city")


def with_batch_time(events: DataFrame, time_column: str) -> DataFrame:
    """Return the usable events, each with the time of the first batch that includes it."""
    events = usable(events)
    if "batch_time" in events.columns:
        return events
    return events.withColumn("batch_time", batch_time_of(time_column))


def riders_per_batch(requests: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return each rider's latest request per batch time, with its zone and city, if any."""
    latest_requests = (
        with_batch_time(requests, "requesttime")
        .groupBy("batch_time", "riderid")
        .agg(F.max(struct("requesttime", "lat", "lon")).alias("request"))
    )
    return index.with_zone(latest_requests.select("batch_time", "riderid", "request.*"))


def drivers_per_batch(
    requests: DataFrame,
    statuses: DataFrame,
    pings: DataFrame,
    index: ZoneIndex,
    everyone: bool = False,
) -> DataFrame:
    """Return the drivers who were active and inside a zone at each batch time with a request.

    If `everyone` is set, also include active drivers outside all zones or without a position.

    To limit skew, the logs are pre-aggregated to one row per driver and batch window before the
    window functions run. The zone lookup runs once per interval of unchanged driver state rather
    than once per batch.
    """
    schedule = _BatchSchedule(with_batch_time(requests, "requesttime"))
    status_events = with_batch_time(statuses, "requesttime").select(
        "driverid", "batch_time", struct(*STATUS_COLUMNS).alias("status")
    )
    pings_in_range = pings.filter(col("pingtime") < timestamp_literal(schedule.last))
    ping_events = with_batch_time(pings_in_range, "pingtime").select(
        "driverid", "batch_time", struct(*PING_COLUMNS).alias("ping")
    )
    changes = (
        status_events.unionByName(ping_events, allowMissingColumns=True)
        .withColumn(
            "since", expr(f"greatest(unix_seconds(batch_time), {schedule.first})")
        )
        .filter(f"since <= {schedule.last}")
        .groupBy("driverid", "since")
        .agg(F.max("status").alias("status"), F.max("ping").alias("ping"))
        .repartition(get_shuffle_partitions(pings), "driverid")
    )

    driver_window = Window.partitionBy("driverid").orderBy("since")
    cumulative_window = driver_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_change = lead("since", default=schedule.last + WINDOW_SECONDS).over(
        driver_window
    )
    intervals = changes.select(
        "driverid",
        "since",
        (next_change - WINDOW_SECONDS).alias("until"),
        F.max("status").over(cumulative_window).alias("status"),
        F.max("ping").over(cumulative_window).alias("ping"),
    )
    active_intervals = intervals.filter("status.active").selectExpr(
        "driverid",
        "since",
        "until",
        "status.requesttime AS active_at",
        "ping.lat",
        "ping.lon",
    )
    located = (
        index.with_zone(active_intervals)
        if everyone
        else index.inside_zones(active_intervals)
    )
    return schedule.expand(located).select(
        "batch_time", "driverid", "active_at", "lat", "lon", "movement_id", "city"
    )


def materialize_batches(
    requests: DataFrame,
    statuses: DataFrame,
    pings: DataFrame,
    index: ZoneIndex,
    everyone: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Materialize the riders and drivers of all batches for steps that read them repeatedly."""
    riders, drivers = run_concurrently(
        requests.sparkSession,
        lambda: materialize(riders_per_batch(requests, index)),
        lambda: materialize(
            drivers_per_batch(requests, statuses, pings, index, everyone)
        ),
    )
    return riders, drivers


def count_by_zone(riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return `n_riders` and `n_drivers` for each batch and zone with a rider or driver."""
    return _count_riders_and_drivers(riders, drivers, [*BATCH_KEYS, "movement_id"])


def count_by_batch(riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return each batch's rider, driver and pair counts, and its driver shortage."""
    return _count_riders_and_drivers(riders, drivers, list(BATCH_KEYS)).selectExpr(
        "*",
        "n_riders * n_drivers AS n_pairs",
        "greatest(n_riders - n_drivers, 0) AS shortage",
    )


def build_all_pairs(riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Build each batch's rider-driver pairs with a tiled join, keeping both zones and positions."""
    batch_sizes = materialize(
        count_by_batch(riders, drivers).select(*BATCH_KEYS, "n_riders", "n_drivers")
    )
    riders = riders.selectExpr(
        *BATCH_KEYS,
        "riderid",
        "movement_id AS destid",
        "lat AS pickup_lat",
        "lon AS pickup_lon",
    )
    drivers = drivers.selectExpr(
        *BATCH_KEYS,
        "driverid",
        "movement_id AS sourceid",
        "lat AS driver_lat",
        "lon AS driver_lon",
    )
    return tiled_join(
        JoinSide(
            join_skewed(riders, batch_sizes, BATCH_KEYS, "n_riders"),
            "riderid",
            "n_riders",
        ),
        JoinSide(
            join_skewed(drivers, batch_sizes, BATCH_KEYS, "n_drivers"),
            "driverid",
            "n_drivers",
        ),
        BATCH_KEYS,
    )


def pair_fifo(riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Match the n-th rider to request with the n-th driver to become available, if any."""
    queues = (
        riders.filter("city IS NOT NULL")
        .selectExpr(
            *BATCH_KEYS, "true AS is_rider", "requesttime AS since", "riderid AS id"
        )
        .union(drivers.selectExpr(*BATCH_KEYS, "false", "active_at", "driverid"))
    )
    return (
        add_group_row_number(
            queues, [*BATCH_KEYS, "is_rider"], ["since", "id"], "queue_no"
        )
        .groupBy(*BATCH_KEYS, "queue_no")
        .agg(
            expr("max(id) FILTER (WHERE is_rider) AS riderid"),
            expr("max(id) FILTER (WHERE NOT is_rider) AS driverid"),
        )
        .filter("riderid IS NOT NULL")
        .select("batch_time", "riderid", "city", "queue_no", "driverid")
    )


def _count_riders_and_drivers(
    riders: DataFrame, drivers: DataFrame, keys: list[str]
) -> DataFrame:
    participants = (
        riders.filter("city IS NOT NULL")
        .selectExpr(*keys, "true AS is_rider")
        .union(drivers.selectExpr(*keys, "false"))
    )
    return participants.groupBy(*keys).agg(
        expr("count_if(is_rider) AS n_riders"),
        expr("count_if(NOT is_rider) AS n_drivers"),
    )


class _BatchSchedule:
    """The batch times that have a request, as seconds since the epoch."""

    def __init__(self, requests: DataFrame):
        self._ticks, metrics = materialize_with_metrics(
            requests.selectExpr("unix_seconds(batch_time) AS tick").distinct(),
            first=F.min("tick"),
            last=F.max("tick"),
            n_ticks=count("*"),
        )
        self.first = metrics["first"] or 0
        self.last = metrics["last"] or 0
        self._has_gaps = (
            metrics["n_ticks"] <= (self.last - self.first) // WINDOW_SECONDS
        )

    def expand(self, intervals: DataFrame) -> DataFrame:
        """Explode each interval into one row per batch time from `since` to `until`, inclusive."""
        if self._has_gaps:
            intervals = self._on_days_with_batches(intervals)
        exploded = intervals.selectExpr(
            "*", f"explode(sequence(since, until, {WINDOW_SECONDS})) AS tick"
        )
        if self._has_gaps:
            exploded = exploded.join(self._ticks, "tick", "left_semi")
        return exploded.withColumn("batch_time", timestamp_seconds("tick"))

    def _on_days_with_batches(self, intervals: DataFrame) -> DataFrame:
        """Split intervals at midnight and clip them to each day's range of batch times.

        This prevents a single outlier date from generating years of windows.
        """
        day_bounds = self._ticks.groupBy(
            expr(f"floor(tick / {DAY_SECONDS}) AS day")
        ).agg(F.min("tick").alias("opens"), F.max("tick").alias("closes"))
        explode_days_sql = f"explode(sequence(floor(since / {DAY_SECONDS}), floor(until / {DAY_SECONDS})))"
        return (
            intervals.withColumn("day", expr(explode_days_sql))
            .join(day_bounds, "day")
            .withColumn("since", greatest("since", "opens"))
            .withColumn("until", least("until", "closes"))
            .filter("since <= until")
        )
