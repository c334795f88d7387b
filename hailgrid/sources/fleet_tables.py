"""Persisted event logs and the per-driver tables maintained from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from hailgrid import schemas
from hailgrid.functions.times import time_label
from hailgrid.operators import fleet, messages
from hailgrid.operators.events import is_usable
from hailgrid.sources.stores import Journal, MergingTable, SnapshotTable
from hailgrid.workspace import materialize, run_concurrently


class EventLog:
    """A durable log for one event type, with invalid rows quarantined in a separate journal."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.events = Journal(spark, f"{folder}/events", schema)
        self.unusable = Journal(spark, f"{folder}/unusable", schema)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it already exists. Raise `TypeError` on a column type mismatch."""
        df = df.select(*self.events.schema.names)
        run_concurrently(
            df.sparkSession,
            lambda: self.events.append(batch_id, df.filter(is_usable(df))),
            lambda: self.unusable.append(batch_id, df.filter(~is_usable(df))),
        )


class EventLogs:
    """The rider and driver event logs, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.riders = EventLog(spark, f"{folder}/riders", schemas.RIDER_REQUESTS)
        self.drivers = EventLog(spark, f"{folder}/drivers", schemas.DRIVER_STATUS)

    def append(self, batch_id: int, requests: DataFrame, statuses: DataFrame) -> None:
        run_concurrently(
            requests.sparkSession,
            lambda: self.riders.append(batch_id, requests),
            lambda: self.drivers.append(batch_id, statuses),
        )

    def read(self) -> DataFrame:
        """Return the union of both logs, labelling each event with its time and id."""
        requests = self.riders.events.read().selectExpr(
            "'riders' AS log_name", "riderid AS id", "requesttime", "lat", "lon"
        )
        statuses = self.drivers.events.read().selectExpr(
            "'drivers' AS log_name", "driverid AS id", "requesttime", "active"
        )
        return requests.unionByName(statuses, allowMissingColumns=True).withColumn(
            "event_label", concat_ws("-", time_label("requesttime"), "id")
        )


class StatusTable:
    """The current status of each driver. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, folder: str):
        self._pool = MergingTable(
            spark, f"{folder}/pool", schemas.DRIVER_STATUS, fleet.current_status
        )
        self.rejected = Journal(spark, f"{folder}/rejected", schemas.TOPIC_MESSAGES)

    def read(self) -> DataFrame:
        return self._pool.read()

    def merge(self, statuses: DataFrame) -> None:
        self._pool.add(self._pool.next_revision(), fleet.current_status(statuses))

    def merge_messages(self, batch_id: int, topic_messages: DataFrame) -> None:
        """Merge valid DRIVER messages and quarantine invalid ones with their raw payload."""
        driver_messages = messages.filter_by_topic(
            topic_messages, messages.DRIVER_TOPIC
        )
        decoded = materialize(messages.decode(driver_messages))
        run_concurrently(
            decoded.sparkSession,
            lambda: self.rejected.append(batch_id, decoded.filter("NOT valid")),
            lambda: self.merge(messages.filter_valid_statuses(decoded)),
        )

    def changes_since(self, snapshot: DataFrame) -> DataFrame:
        """Return the table with each row's `change` relative to `snapshot`, an earlier `read`."""
        old = snapshot.select("driverid", struct(*fleet.STATUS_COLUMNS).alias("old"))
        change = (
            when(isnull("old"), "inserted")
            .when(col("old") == struct(*fleet.STATUS_COLUMNS), "kept")
            .otherwise("updated")
        )
        return (
            self.read()
            .join(old, "driverid", "left")
            .withColumn("change", change)
            .drop("old")
        )


class PositionTable:
    """The latest position of each driver who has not been dispatched since reporting it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._positions = SnapshotTable(spark, folder, schemas.DRIVER_PINGS)

    def read(self) -> DataFrame:
        return self._positions.read()

    def apply_dispatch(self, pings: DataFrame, matches: DataFrame) -> None:
        """Merge pings preceding the latest match and drop drivers matched since their last ping."""
        cutoff_micros = matches.agg(unix_micros(F.max("batch_time"))).first()[0]
        if cutoff_micros is not None:
            pings = pings.filter(col("pingtime") < timestamp_micros(lit(cutoff_micros)))
        latest = fleet.get_latest_positions(self.read().unionByName(pings))
        self._positions.replace(
            fleet.exclude_matched_since(
                latest, "pingtime", fleet.get_latest_matches(matches)
            )
        )
