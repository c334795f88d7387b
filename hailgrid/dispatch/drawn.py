"""Impute positions for drivers who never reported one, so they can still be dispatched."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnotnull, lit, struct, when

from hailgrid.functions.columns import all_present
from hailgrid.functions.randomness import DEFAULT_SEED, random_index
from hailgrid.operators.batches import BATCH_KEYS
from hailgrid.operators.ordering import add_global_row_number
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.workspace import materialize

_LOCATION_COLUMNS = ("lat", "lon", "movement_id", "city")


class SampledPositions:
    """Assigns a driver without a ping the centre of a uniformly sampled activity cell, in any city.

    Sampling is deterministic given the driver id and last match time. A position is therefore
    stable until the next match without being stored, and is independent of row order,
    partitioning and restarts.
    """

    def __init__(
        self, cells: DataFrame, zone_index: ZoneIndex, seed: int = DEFAULT_SEED
    ):
        valid_cells = materialize(cells.filter(all_present("lat", "lon")))
        centres, self._n_centres = add_global_row_number(
            valid_cells, ["hexid", "daytype"], "draw"
        )
        self._centres = materialize(
            zone_index.with_zone(centres.select("draw", "hexid", "lat", "lon"))
        )
        self._seed = seed

    def possible_draws(self, pool: DataFrame, prior_matches: DataFrame) -> DataFrame:
        """Precompute candidate positions (`draws`) for each driver without a ping.

        There is one per possible last match time: the driver's entry in `prior_matches` (null if
        absent), and each of their batch times in the pool.
        """
        unlocated = pool.filter("lat IS NULL").selectExpr(
            "driverid", "batch_time AS matched_at"
        )
        last_matches = (
            unlocated.select("driverid")
            .distinct()
            .join(prior_matches, "driverid", "left")
        )
        samples_by_driver = self._with_centre(
            unlocated.unionByName(last_matches)
        ).groupBy("driverid")
        return samples_by_driver.agg(
            collect_list(struct("matched_at", "centre")).alias("draws")
        )

    def free_in_zones(
        self, pool: DataFrame, prior_matches: DataFrame, draws: DataFrame
    ) -> DataFrame:
        """Return the pool's drivers who are inside a zone and available given `prior_matches`.

        `draws` is precomputed by `possible_draws` to avoid scanning all cells for each batch time.
        """
        last_matches = prior_matches.groupBy("driverid").agg(
            F.max("matched_at").alias("matched_at")
        )
        available = pool.join(last_matches, "driverid", "left").filter(
            "(matched_at > active_at) IS NOT TRUE"
        )
        centre = expr(
            "get(filter(draws, draw -> draw.matched_at <=> matched_at), 0).centre"
        )
        imputed = _fill_missing_positions(
            available.join(draws, "driverid", "left").withColumn("centre", centre)
        )
        return imputed.filter("city IS NOT NULL").select(pool.columns)

    def possible_pool(self, riders: DataFrame, pool: DataFrame) -> DataFrame:
        """Return the expected driver pool, plus one driver in every zone that can be sampled."""
        expected = self._place(
            pool.withColumn("matched_at", lit(None).cast("timestamp"))
        )
        zones = self._centres.select("city", "movement_id").distinct()
        batch_zones = riders.select(*BATCH_KEYS).distinct().join(zones, "city")
        return batch_zones.unionByName(
            expected.filter("city IS NOT NULL").select(batch_zones.columns)
        )

    def driver_outcomes(self, pool: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Label active drivers per batch time: 'retired', 'outside_zones', 'matched' or 'idle'."""
        matched = outcomes.filter("outcome = 'matched'")
        rides = matched.select("batch_time", "driverid", "riderid", "cost")
        driver_window = Window.partitionBy("driverid").orderBy("batch_time")
        preceding_window = driver_window.rowsBetween(Window.unboundedPreceding, -1)
        match_time = when(isnotnull("riderid"), col("batch_time"))
        history = pool.join(rides, ["batch_time", "driverid"], "left").withColumns(
            {
                "matched_at": F.max(match_time).over(preceding_window),
                "has_ping": isnotnull("lat"),
            }
        )
        return self._place(history).selectExpr(
            "batch_time",
            "driverid",
            "has_ping",
            """CASE WHEN matched_at > active_at THEN 'retired'
                    WHEN city IS NULL THEN 'outside_zones'
                    WHEN riderid IS NULL THEN 'idle'
                    ELSE 'matched' END AS outcome""",
            *(
                f"IF(matched_at > active_at, NULL, {name}) AS {name}"
                for name in ("hexid", "lat", "lon", "city")
            ),
            "riderid",
            "cost",
        )

    def _place(self, pool: DataFrame) -> DataFrame:
        # Sample for every driver, so those who need no imputation do not skew onto one join key.
        return _fill_missing_positions(self._with_centre(pool))

    def _with_centre(self, drivers: DataFrame) -> DataFrame:
        sample_index = random_index(
            self._n_centres, self._seed, "driverid", "matched_at"
        )
        centres = self._centres.select(
            "draw", struct("hexid", *_LOCATION_COLUMNS).alias("centre")
        )
        return drivers.withColumn("draw", sample_index).join(centres, "draw", "left")


def _fill_missing_positions(pool: DataFrame) -> DataFrame:
    imputed_columns = {
        name: expr(f"IF(lat IS NULL, centre.{name}, {name})")
        for name in _LOCATION_COLUMNS
    }
    return pool.withColumns(
        imputed_columns | {"hexid": expr("IF(lat IS NULL, centre.hexid, NULL)")}
    )
