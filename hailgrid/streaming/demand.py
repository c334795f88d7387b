"""Streaming views of ride requests. Each distinct valid request is counted once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, sort_array

from hailgrid.functions.times import WINDOW_SECONDS
from hailgrid.operators.batches import with_batch_time
from hailgrid.operators.events import usable
from hailgrid.operators.proposals import executed
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.sources.stores import Journal, MergingTable
from hailgrid.streaming.job import MicroBatchJob, RunningAggregate
from hailgrid.workspace import materialize

_WINDOW = f"{WINDOW_SECONDS} seconds"


class RequestBatches(MicroBatchJob):
    """Passes valid requests from newly landed files, with their `batch_time`, to a callback.

    Each micro-batch is persisted first, so a callback replayed after a restart sees the same rows.
    """

    def __init__(
        self,
        requests: DataFrame,
        folder: str,
        on_batch: Callable[[DataFrame, int], None] | None = None,
    ):
        super().__init__(with_batch_time(requests, "requesttime"), folder)
        self._batches = Journal(self.spark, f"{folder}/batches", self.stream.schema)
        self._on_batch = on_batch

    def result(self) -> DataFrame:
        return self._batches.read()

    def _process(self, requests: DataFrame, batch_id: int) -> None:
        self._batches.append(batch_id, requests)
        if self._on_batch:
            self._on_batch(self._batches.read([batch_id]), batch_id)


class DispatchWindows(RunningAggregate):
    """Groups requests into dispatch windows.

    State is one count per window and rider, which keeps the current window from becoming a hot
    key. A window's riders are collected into a list only when the result is read.
    """

    def __init__(self, requests: DataFrame, folder: str):
        counts = (
            usable(requests)
            .dropDuplicates()
            .groupBy(F.window("requesttime", _WINDOW), "riderid")
            .agg(count("*").alias("n_requests"))
        )
        super().__init__(counts, folder, ["window", "riderid"])

    def result(self) -> DataFrame:
        window = col("window")
        return (
            self.table.read()
            .groupBy(
                window["start"].alias("window_start"), window["end"].alias("window_end")
            )
            .agg(
                F.sum("n_requests").alias("n_requests"),
                count("*").alias("n_riders"),
                sort_array(collect_list("riderid")).alias("riders"),
            )
        )


class WaitingRiders(MicroBatchJob):
    """Tracks requests made since the start of the last executed dispatch in `plan_pairs`.

    The table is the job's only state. Requests consumed by a dispatch are evicted from it.
    """

    def __init__(self, requests: DataFrame, plan_pairs: DataFrame, folder: str):
        requests = usable(requests).select("riderid", "requesttime", "lat", "lon")
        dispatches = executed(plan_pairs).selectExpr("batch_time AS requesttime")
        super().__init__(
            requests.unionByName(dispatches, allowMissingColumns=True), folder
        )
        self.table = MergingTable(
            self.spark, f"{folder}/table", requests.schema, _filter_since_last_dispatch
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("riderid IS NOT NULL")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(
            batch_id, _filter_since_last_dispatch(materialize(batch_df.distinct()))
        )


def _filter_since_last_dispatch(rows: DataFrame) -> DataFrame:
    """Keep the latest dispatch marker (null `riderid`) and the distinct requests at or after it."""
    cutoff_time = rows.filter("riderid IS NULL").agg(F.max("requesttime")).scalar()
    return rows.filter(
        col("requesttime") >= coalesce(cutoff_time, "requesttime")
    ).distinct()


class ZoneDemand(RunningAggregate):
    """Counts requests per zone over a sliding window that advances by one dispatch interval."""

    def __init__(
        self,
        requests: DataFrame,
        index: ZoneIndex,
        folder: str,
        window_duration: str = "10 minutes",
    ):
        demand = (
            index.inside_zones(usable(requests).dropDuplicates())
            .groupBy(F.window("requesttime", window_duration, _WINDOW), "movement_id")
            .agg(
                count("*").alias("n_requests"),
                F.max("requesttime").alias("last_request"),
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )
        super().__init__(demand, folder, ["window_start", "movement_id"])
