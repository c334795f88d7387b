"""Log of independent dispatch runs. A rerun overwrites only the batches it covers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hailgrid.operators.batches import BATCH_KEYS
from hailgrid.operators.skew import join_skewed
from hailgrid.schemas import OUTCOMES
from hailgrid.sources.rides import clear_rides, write_rides
from hailgrid.sources.stores import Journal
from hailgrid.workspace import materialize


class RunLog:
    """Stores the outcomes of every run.

    Ride files are derived from this log, so an interrupted rerun loses no rides.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.rides_path = f"{output_dir}/rides"
        self._runs = Journal(spark, f"{output_dir}/runs", f"{OUTCOMES}, run INT")

    def record(
        self, outcomes: DataFrame, covered_batches: DataFrame | None = None
    ) -> DataFrame:
        """Append a run, refresh the ride files for its batch times, and return its stored outcomes.

        The run covers every batch with a rider in `outcomes`, plus any `covered_batches`.
        """
        run_id = len(self._runs.numbers())
        if covered_batches is not None:
            outcomes = outcomes.unionByName(
                covered_batches.select(*BATCH_KEYS), allowMissingColumns=True
            )
        self._runs.append(run_id, outcomes.withColumn("run", lit(run_id)))
        stored_run = self._runs.read([run_id])
        if run_id == 0:
            write_rides(stored_run.filter("outcome = 'matched'"), self.rides_path)
        else:
            batch_times = materialize(stored_run.select("batch_time").distinct())
            all_runs = self._runs.read().join(batch_times, "batch_time", "left_semi")
            rides = materialize(_get_current_rides(all_runs))
            write_rides(rides, self.rides_path)
            clear_rides(
                batch_times.subtract(rides.select("batch_time").distinct()),
                self.rides_path,
            )
        return stored_run.filter("outcome IS NOT NULL").drop("run")


def _get_current_rides(runs: DataFrame) -> DataFrame:
    """Return the rides not superseded by a later run covering the same batch or rider."""
    rider_keys = ["batch_time", "riderid"]
    latest_by_rider = (
        runs.filter("outcome IS NOT NULL")
        .groupBy(*rider_keys)
        .agg(F.max("run").alias("run"))
    )
    latest_by_batch = runs.groupBy(*BATCH_KEYS).agg(
        F.max("run").alias("run"), count("*").alias("n_rows")
    )
    rides = runs.filter("outcome = 'matched'").join(
        latest_by_rider, [*rider_keys, "run"], "left_semi"
    )
    return join_skewed(
        rides, materialize(latest_by_batch), [*BATCH_KEYS, "run"], "n_rows", "left_semi"
    )
