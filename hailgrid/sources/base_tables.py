"""The four base tables, and the jobs that load and maintain them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit

from hailgrid import schemas
from hailgrid.functions import geometry
from hailgrid.functions.columns import all_present
from hailgrid.operators import activity, boundaries
from hailgrid.operators.estimates import LEG_KEYS
from hailgrid.operators.travel_times import aggregate_trip_times
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.sources import deliveries
from hailgrid.sources.stores import SnapshotTable
from hailgrid.workspace import materialize, observed, run_concurrently

# Source subfolder for each base table, relative to the raw data folder.
RAW_SUBFOLDERS = {
    "travel_times": "travel_times",
    "cells": "traversals",
    "zones": "zone_files",
    "pickups": "taxi_trips",
}


@dataclass(frozen=True)
class LoadResult:
    """A load's output table and input row count. Recomputed rows are counted again."""

    name: str
    rows_read: int
    stored: DataFrame

    def account(self) -> DataFrame:
        """Return a one-row summary counting rows read, rows stored and stored rows with nulls."""
        return self.stored.select(
            lit(self.name).alias("base_table"),
            lit(self.rows_read).cast("long").alias("rows_read"),
            count("*").alias("rows_stored"),
            count_if(~all_present(*self.stored.columns)).alias("rows_with_null"),
        )


class BaseTables:
    """The base tables stored under one folder.

    Each load publishes a new version of its own table only, so it is safe to rerun or interrupt
    at any point. It also registers the table as the temp view `base_<name>`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.travel_times = SnapshotTable(
            spark, f"{folder}/travel_times", schemas.TRAVEL_TIMES, partition_by="hod"
        )
        self.cells = SnapshotTable(spark, f"{folder}/cells", schemas.CELLS)
        self.zones = SnapshotTable(spark, f"{folder}/zones", schemas.ZONE_BOUNDARIES)
        self.pickups = SnapshotTable(spark, f"{folder}/pickups", schemas.PICKUPS)
        self.rejected_features = SnapshotTable(
            spark,
            f"{folder}/zones/_rejected",
            "file_id BIGINT, feature_no INT, problem STRING",
        )

    def load_all(self, raw_folder: str, multiline: bool = False) -> DataFrame:
        """Load all four tables from their `RAW_SUBFOLDERS` and return their load summaries."""
        paths = {
            name: f"{raw_folder}/{subfolder}"
            for name, subfolder in RAW_SUBFOLDERS.items()
        }
        results = run_concurrently(
            self.spark,
            partial(self.load_travel_times, paths["travel_times"]),
            partial(self.load_cells, paths["cells"], multiline),
            partial(self.load_zones, paths["zones"]),
            partial(self.load_pickups, paths["pickups"], multiline),
        )
        return reduce(DataFrame.union, (result.account() for result in results))

    def load_travel_times(self, path: str) -> LoadResult:
        raw_df = deliveries.read_travel_times(self.spark, path)
        return self._store("travel_times", raw_df, DataFrame.distinct)

    def load_cells(self, path: str, multiline: bool = False) -> LoadResult:
        raw_df = deliveries.read_traversals(self.spark, path, multiline)
        return self._store("cells", raw_df, activity.cell_centres)

    def load_zones(self, path: str) -> LoadResult:
        files = deliveries.read_boundary_files(self.spark, path)
        validated = materialize(
            boundaries.validate_features(boundaries.explode_features(files))
        )
        self.rejected_features.replace(validated.filter("problem IS NOT NULL"))
        features = validated.filter("feature_no IS NOT NULL")
        return self._store("zones", features, boundaries.newest_zones)

    def load_pickups(self, path: str, multiline: bool = False) -> LoadResult:
        raw_df = deliveries.read_taxi_trips(self.spark, path, multiline)
        return self._store(
            "pickups",
            raw_df,
            lambda trips: activity.as_pickups(activity.trips_with_latitude(trips)),
        )

    def _store(
        self, name: str, raw_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> LoadResult:
        table: SnapshotTable = getattr(self, name)
        observation = Observation()
        table.replace(
            transform(raw_df.observe(observation, count("*").alias("n_rows")))
        )
        stored_df = table.read()
        stored_df.createOrReplaceTempView(f"base_{name}")
        return LoadResult(name, observed(observation).get("n_rows", 0), stored_df)


def upsert_boundaries(zone_table: SnapshotTable, files: DataFrame) -> DataFrame:
    """Upsert the valid zones from `files` and return the table with each zone's `change`."""
    updates = materialize(
        boundaries.parse_zone_files(files).select(*zone_table.schema.names)
    )
    merged = zone_table.upsert_and_report(updates, ["movement_id"])
    return merged.withColumn("n_points", geometry.wkt_point_count("geometry"))


def refresh_travel_times(
    table: SnapshotTable, trips: DataFrame, index: ZoneIndex
) -> DataFrame:
    """Upsert travel times aggregated from `trips`; return the table with `n_trips` and `change`."""
    return table.upsert_and_report(
        materialize(aggregate_trip_times(trips, index)), LEG_KEYS
    )
