"""Pickup time estimates from historical zone-to-zone travel times."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

LEG_KEYS = ("sourceid", "destid", "hod")


@dataclass(frozen=True)
class EstimateRules:
    """Settings for deriving costs and shortlists from travel time history. Times are in seconds."""

    same_zone_avg: float = 0.0
    same_zone_std: float = 300.0
    # Sentinel for a missing mean or standard deviation, so that unknown routes rank last.
    unknown: float = 99999.0
    # A pair without a route time costs its mean plus this many standard deviations.
    deviations: float = 3.0
    # A rider's shortlist holds this many drivers per rider in the batch, plus ties.
    shortlist_factor: int = 2
    # Time zone of the hour of day used to look up travel times.
    time_zone: str = "UTC"


def history(travel_times: DataFrame, hours: list[int] | None = None) -> DataFrame:
    """Return distinct `(sourceid, destid, hod, avg, std)` rows, optionally filtered to `hours`."""
    if hours is not None:
        travel_times = travel_times.filter(col("hod").isin(hours))
    return travel_times.selectExpr(
        *LEG_KEYS, "mean_travel_time AS avg", "standard_deviation_travel_time AS std"
    ).distinct()


def attach_history(trips: DataFrame, travel_history: DataFrame) -> DataFrame:
    """Add `avg` and `std` from `travel_history`, null if unmatched. The lookup is directional."""
    return trips.join(travel_history, list(LEG_KEYS), "left")


def override_same_zone(
    trips: DataFrame, rules: EstimateRules = EstimateRules()
) -> DataFrame:
    """Use the fixed estimate for same-zone trips, regardless of history."""
    is_same_zone = expr("sourceid = destid")
    return trips.withColumns(
        {
            "avg": when(is_same_zone, rules.same_zone_avg).otherwise(col("avg")),
            "std": when(is_same_zone, rules.same_zone_std).otherwise(col("std")),
        }
    )


def fill_unknown(trips: DataFrame, rules: EstimateRules = EstimateRules()) -> DataFrame:
    sentinel = lit(rules.unknown)
    return trips.withColumns(
        {name: coalesce(name, sentinel) for name in ("avg", "std")}
    )


def estimate_travel_times(
    trips: DataFrame, travel_history: DataFrame, rules: EstimateRules = EstimateRules()
) -> DataFrame:
    """Add `avg`, `std`, their `basis` and a pessimistic `fallback` cost to rows with `LEG_KEYS`."""
    basis = expr("""CASE WHEN sourceid = destid THEN 'same_zone'
                WHEN avg IS NULL AND std IS NULL THEN 'unknown'
                WHEN avg IS NULL OR std IS NULL THEN 'partial'
                ELSE 'history' END""")
    return (
        attach_history(trips, travel_history)
        .withColumn("basis", basis)
        .transform(override_same_zone, rules)
        .transform(fill_unknown, rules)
        .withColumn("fallback", col("avg") + rules.deviations * col("std"))
    )
