"""Reproducible random samples of activity cells and historical pickups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from hailgrid.operators import sampling
from hailgrid.operators.activity import trips_with_latitude
from hailgrid.sources.tables import read_table

CELL = ("hexid", "daytype")
FRACTIONS = (0.0001, 0.1)


def _read_cells(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_table(spark, folder, "traversals").select(*CELL, "traversals").distinct()
    )


def sample_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Take an unweighted Bernoulli sample of cells for each fraction in `FRACTIONS`."""
    cells = _read_cells(spark, folder).select(
        explode(lit(list(FRACTIONS))).alias("fraction"), "*"
    )
    return sampling.sample(cells, [*CELL, "fraction"], col("fraction"))


def pick_cells(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Sample `n` cells uniformly without replacement, in random order."""
    return sampling.pick(_read_cells(spark, folder), CELL, n)


def first_of_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one cell uniformly at random. Always returns a row for non-empty input."""
    return pick_cells(spark, folder, n=1).drop("pick_no")


def resample_pickups(
    spark: SparkSession, folder: str, n: int | None = None
) -> DataFrame:
    """Generate `n` synthetic riders by sampling historical pickups with replacement.

    `n` defaults to the number of pickups.
    """
    pickups = trips_with_latitude(read_table(spark, folder, "taxi_trips")).selectExpr(
        "trip_id", "origin_block_latitude AS lat", "origin_block_longitude AS lon"
    )
    samples = sampling.resample(pickups.distinct(), ["trip_id"], n)
    return samples.withColumnRenamed("draw_no", "riderid")
