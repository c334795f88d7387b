"""Access to a folder's input tables and the derived datasets shared across queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hailgrid.dispatch.drawn import SampledPositions
from hailgrid.operators.activity import cell_centres
from hailgrid.operators.batches import materialize_batches
from hailgrid.operators.candidates import Candidates
from hailgrid.operators.proposals import build_executed_rides
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.sources.tables import read_table, stream_table
from hailgrid.workspace import ensure_min_partitions

EVENT_LOGS = ("rider_requests", "driver_status", "driver_pings")


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions to parallelise per-row parsing or zone lookups."""
        return ensure_min_partitions(self[name])

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.folder, name)

    def whole_deliveries(self, name: str) -> DataFrame:
        """Stream all available files in one micro-batch, as they are not ordered by event time."""
        return stream_table(self.spark, self.folder, name, files_per_trigger=None)

    def event_logs(self) -> list[DataFrame]:
        """Return the request, status and ping logs, in that order."""
        return [self[name] for name in EVENT_LOGS]

    @cached_property
    def index(self) -> ZoneIndex:
        return ZoneIndex.build(self["zones"])

    @cached_property
    def drawn_positions(self) -> SampledPositions:
        return SampledPositions(cell_centres(self.spread("traversals")), self.index)

    @cached_property
    def batches(self) -> tuple[DataFrame, DataFrame]:
        """The riders and the drivers of every batch."""
        return materialize_batches(*self.event_logs(), self.index)

    @cached_property
    def candidates(self) -> Candidates:
        return Candidates(*self.batches, self["travel_times"])

    @cached_property
    def rides(self) -> DataFrame:
        return build_executed_rides(
            self["plan_pairs"], self["route_quotes"], self["rider_requests"]
        )
