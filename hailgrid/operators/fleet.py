"""Derive driver state from the status and position logs.

The latest record is always selected as the maximum of a struct whose first field is the timestamp.
This breaks ties deterministically (active over inactive; then the greatest latitude and longitude),
allows partial aggregation before the shuffle even for skewed ids, is idempotent, and can be
applied incrementally.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lead,
    struct,
    unix_micros,
    when,
)

from hailgrid.functions.columns import all_present
from hailgrid.functions.randomness import DEFAULT_SEED, random_index
from hailgrid.functions.times import add_seconds, floor_time, seconds_between
from hailgrid.operators.events import usable
from hailgrid.operators.ordering import (
    in_slices,
    asof_join,
    add_run_number,
    add_global_row_number,
)
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.workspace import materialize

STATUS_COLUMNS = ("requesttime", "active")
PING_COLUMNS = ("pingtime", "lat", "lon")
STALE_SECONDS = 600


def get_latest_event_times(statuses: DataFrame) -> DataFrame:
    return (
        usable(statuses)
        .groupBy("driverid")
        .agg(F.max("requesttime").alias("requesttime"))
    )


def get_latest_status_events(statuses: DataFrame) -> DataFrame:
    """Return all events at each driver's latest timestamp, including ties and duplicates."""
    # Materialize so that adaptive execution can split partitions skewed by heavily duplicated rows.
    latest_times = materialize(get_latest_event_times(statuses))
    return usable(statuses).join(latest_times, ["driverid", "requesttime"], "left_semi")


def append_status_events(pool: DataFrame, events: DataFrame) -> DataFrame:
    """Append new status events to the pool without deduplicating."""
    return pool.unionByName(events)


def current_status(statuses: DataFrame) -> DataFrame:
    """Return the latest status of each driver, active or not.

    To merge two results, apply this function to their union.
    """
    latest = (
        usable(statuses)
        .groupBy("driverid")
        .agg(F.max(struct(*STATUS_COLUMNS)).alias("status"))
    )
    return latest.select("driverid", "status.*")


def get_active_drivers(statuses: DataFrame) -> DataFrame:
    """Return `(driverid, active_at)` for drivers whose current status is active."""
    active_drivers = current_status(statuses).filter("active")
    return active_drivers.select("driverid", col("requesttime").alias("active_at"))


def get_latest_positions(pings: DataFrame, driverid: int | None = None) -> DataFrame:
    """Return the latest usable ping per driver, optionally filtered to one `driverid`."""
    if driverid is not None:
        pings = pings.filter(col("driverid") == driverid)
    latest = (
        usable(pings)
        .groupBy("driverid")
        .agg(F.max(struct(*PING_COLUMNS)).alias("ping"))
    )
    return latest.select("driverid", "ping.*")


def get_latest_matches(matches: DataFrame) -> DataFrame:
    """Return `(driverid, matched_at)` with the `batch_time` of each driver's latest match."""
    return matches.groupBy("driverid").agg(F.max("batch_time").alias("matched_at"))


def exclude_matched_since(
    df: DataFrame, time_col: str, latest_matches: DataFrame
) -> DataFrame:
    """Drop rows whose driver was matched after `time_col`, according to `get_latest_matches`.

    For activations, this excludes drivers until they reactivate. For pings, it drops positions
    that a ride has made stale.
    """
    dispatches = latest_matches.withColumnRenamed("driverid", "_sent")
    matched_later = (col("driverid") == col("_sent")) & (
        col("matched_at") > col(time_col)
    )
    return df.join(dispatches, matched_later, "left_anti")


def get_available_drivers(
    statuses: DataFrame, pings: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return active drivers with a known position who have not been matched since activating."""
    unmatched = exclude_matched_since(
        get_active_drivers(statuses), "active_at", get_latest_matches(matches)
    )
    return unmatched.join(get_latest_positions(pings), "driverid").drop("pingtime")


def impute_positions(
    drivers: DataFrame, positions: DataFrame, cells: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add driver positions, imputing missing ones with the centre of a uniformly sampled cell."""
    centres, n_centres = add_global_row_number(
        cells.filter(all_present("lat", "lon")), ["hexid", "daytype"], "draw"
    )
    known_positions = positions.selectExpr(
        "driverid", "lat AS known_lat", "lon AS known_lon"
    )
    is_imputed = isnull("known_lat")
    # Sample a cell for every driver, so that those with a known position do not skew the join key.
    return (
        drivers.join(known_positions, "driverid", "left")
        .withColumn("draw", random_index(n_centres, seed, "driverid"))
        .join(centres, "draw", "left")
        .select(
            "driverid",
            "known_lat",
            "known_lon",
            is_imputed.alias("imputed"),
            when(is_imputed, col("hexid")).alias("hexid"),
            coalesce("known_lat", "lat").alias("lat"),
            coalesce("known_lon", "lon").alias("lon"),
        )
    )


def build_driver_sessions(statuses: DataFrame) -> DataFrame:
    """Sessionize each driver's status events, from an activation to the next deactivation."""
    by_driver_time = usable(statuses).groupBy("driverid", "requesttime")
    events = by_driver_time.agg(F.max("active").alias("active"))
    runs = add_run_number(events, ["driverid"], "requesttime", "active", "run_no")
    is_active = col("active")
    event_time = col("requesttime")
    # Runs alternate, so halving the run number pairs each active run with the next inactive run.
    session_no = floor((col("run_no") + is_active.cast("int")) / 2)
    return (
        runs.groupBy("driverid", session_no.alias("session_no"))
        .agg(
            F.min(when(is_active, event_time)).alias("started_at"),
            F.min(when(~is_active, event_time)).alias("ended_at"),
            count_if(is_active).alias("n_activations"),
        )
        .filter(col("n_activations") > 0)
        .withColumn("seconds", seconds_between("started_at", "ended_at"))
    )


def build_zone_visits(pings: DataFrame, zone_index: ZoneIndex) -> DataFrame:
    """Group each driver's consecutive pings in the same zone, or outside all zones, into visits."""
    deduplicated_pings = (
        usable(pings)
        .groupBy("driverid", "pingtime")
        .agg(F.max(struct("lat", "lon")).alias("position"))
        .select("driverid", "pingtime", "position.*")
        .transform(in_slices, ["driverid"], ["pingtime"])
    )
    zoned_pings = zone_index.with_zone(deduplicated_pings, city=None).drop("lat", "lon")
    return (
        add_run_number(zoned_pings, ["driverid"], "pingtime", "movement_id", "visit_no")
        .groupBy("driverid", "visit_no", "movement_id")
        .agg(
            F.min("pingtime").alias("first_ping"),
            F.max("pingtime").alias("last_ping"),
            count("*").alias("n_pings"),
        )
    )


def join_first_ping_after(
    activations: DataFrame, pings: DataFrame, within_seconds: int
) -> DataFrame:
    """Join each `(driverid, active_at)` to its first ping at or after `active_at`.

    The ping columns are null unless the delay is less than `within_seconds`.
    """
    # The as-of join finds the latest row strictly before. Negating the timestamps, with an offset
    # of one microsecond, makes it find the earliest ping at or after instead.
    reversed_activations = activations.withColumn(
        "backwards", 1 - unix_micros("active_at")
    )
    reversed_pings = pings.select(
        "driverid",
        (-unix_micros("pingtime")).alias("backwards"),
        struct(*PING_COLUMNS).alias("ping"),
    )
    is_within_limit = col("ping.pingtime") < add_seconds("active_at", within_seconds)
    return (
        asof_join(reversed_activations, reversed_pings, ["driverid"], "backwards")
        .withColumn("ping", when(is_within_limit, col("ping")))
        .select("driverid", "active_at", "ping.*")
    )


def aggregate_ping_spans(
    pings: DataFrame, stale_seconds: int = STALE_SECONDS
) -> DataFrame:
    """Return each driver's first and last ping per tumbling window of `stale_seconds`.

    A gap longer than the window cannot fall within one, so these bounds are sufficient for
    `find_ping_gaps`. Also supports streaming DataFrames.
    """
    return (
        usable(pings)
        .groupBy("driverid", floor_time("pingtime", stale_seconds).alias("period"))
        .agg(
            F.min("pingtime").alias("first_ping"), F.max("pingtime").alias("last_ping")
        )
    )


def find_ping_gaps(spans: DataFrame, stale_seconds: int = STALE_SECONDS) -> DataFrame:
    """Find gaps longer than `stale_seconds` in the output of `aggregate_ping_spans`.

    Open-ended gaps are measured up to the latest ping across all drivers.
    """
    max_ping_time = spans.agg(F.max("last_ping")).scalar()
    driver_window = Window.partitionBy("driverid").orderBy("period")
    gaps = spans.select(
        "driverid",
        "last_ping",
        lead("first_ping").over(driver_window).alias("next_ping"),
    )
    return gaps.filter(
        coalesce("next_ping", max_ping_time) > add_seconds("last_ping", stale_seconds)
    )
