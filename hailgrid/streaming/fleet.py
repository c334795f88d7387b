"""Streaming views of drivers. Late-arriving data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from hailgrid.functions.times import WINDOW_SECONDS
from hailgrid.operators import fleet
from hailgrid.operators.events import usable
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.sources.stores import Changelog, MergingTable, PartitionedJournal
from hailgrid.streaming.job import MicroBatchJob, RunningAggregate

_POSITION_SCHEMA = "pingtime TIMESTAMP, lat DOUBLE, lon DOUBLE"
_DRIVER_SCHEMA = f"driverid BIGINT, status_time TIMESTAMP, active BOOLEAN, {_POSITION_SCHEMA}, movement_id BIGINT"


class FleetMap(MicroBatchJob):
    """Maintains one row per driver with their latest status, position and zone.

    The table is the job's only state. Each micro-batch appends one zone-enriched row per driver
    in the batch, without looking up existing rows.
    """

    def __init__(
        self, statuses: DataFrame, pings: DataFrame, index: ZoneIndex, folder: str
    ):
        statuses = usable(statuses).withColumnRenamed("requesttime", "status_time")
        super().__init__(
            statuses.unionByName(usable(pings), allowMissingColumns=True), folder
        )
        self._index = index
        self.table = MergingTable(
            self.spark, f"{folder}/table", _DRIVER_SCHEMA, _get_latest_per_driver
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _process(self, events: DataFrame, batch_id: int) -> None:
        self.table.add(
            batch_id, self._index.with_zone(_get_latest_per_driver(events), city=None)
        )


def _get_latest_per_driver(events: DataFrame) -> DataFrame:
    """Return the latest status and position for each driver.

    Rows from the other stream produce all-null structs, which sort below any populated struct.
    """
    ping_columns = [
        name for name in (*fleet.PING_COLUMNS, "movement_id") if name in events.columns
    ]
    return (
        events.groupBy("driverid")
        .agg(
            F.max(struct("status_time", "active")).alias("status"),
            F.max(struct(*ping_columns)).alias("ping"),
        )
        .select("driverid", "status.*", "ping.*")
    )


class ActivationPositions(MicroBatchJob):
    """Joins each activation to the first position reported within one dispatch interval after it.

    A stream-stream join would keep every ping in state and fan out a busy driver's activations
    by their pings. Instead, events are logged by dispatch window, and each micro-batch recomputes
    only the activations in the windows that its events can affect.
    """

    def __init__(self, statuses: DataFrame, pings: DataFrame, folder: str):
        active = usable(statuses).filter("active")
        activations = active.selectExpr("driverid", "requesttime AS active_at")
        events = activations.unionByName(
            usable(pings), allowMissingColumns=True
        ).selectExpr(
            "*",
            "pingtime IS NOT NULL AS is_ping",
            f"floor(unix_seconds(coalesce(active_at, pingtime)) / {WINDOW_SECONDS}) AS window_no",
        )
        super().__init__(events, folder)
        self._log = PartitionedJournal(
            self.spark, f"{folder}/events", events.schema, "window_no"
        )
        schema = StructType.fromDDL(
            f"driverid BIGINT, active_at TIMESTAMP, {_POSITION_SCHEMA}"
        )
        self.table = Changelog(
            self.spark, f"{folder}/table", schema, ["driverid", "active_at"]
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        windows = self._log.append(batch_id, batch_df)
        adjacent_windows = {
            window + offset for window in windows for offset in (-1, 0, 1)
        }
        events = self._log.read(windows, lambda part: part == batch_id)
        prior_events = self._log.read(adjacent_windows, lambda part: part < batch_id)
        events = events.unionByName(
            _get_affected_activations_and_pings(prior_events, events)
        )
        activations = (
            events.filter("NOT is_ping").select("driverid", "active_at").distinct()
        )
        pings = events.filter("is_ping").select("driverid", *fleet.PING_COLUMNS)
        self.table.update(
            batch_id, fleet.join_first_ping_after(activations, pings, WINDOW_SECONDS)
        )


def _get_affected_activations_and_pings(
    prior_events: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return prior activations that `batch_df` can affect, plus all candidate prior pings."""
    join_keys = (
        batch_df.select("driverid", "window_no")
        .distinct()
        .selectExpr(
            "driverid",
            """stack(5, false, window_no - 1, false, window_no,
                    true, window_no - 1, true, window_no, true, window_no + 1)
           AS (is_ping, window_no)""",
        )
    )
    return prior_events.join(
        join_keys, ["driverid", "is_ping", "window_no"], "left_semi"
    )


class StalePositions(RunningAggregate):
    """Detects gaps in each driver's pings. A gap is removed if a late ping closes it."""

    def __init__(
        self, pings: DataFrame, folder: str, stale_seconds: int = fleet.STALE_SECONDS
    ):
        super().__init__(
            fleet.aggregate_ping_spans(pings, stale_seconds),
            folder,
            ["driverid", "period"],
        )
        self._stale_seconds = stale_seconds

    def result(self) -> DataFrame:
        return fleet.find_ping_gaps(self.table.read(), self._stale_seconds)
