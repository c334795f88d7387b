"""A week-ahead forecast of each zone's hourly pickups.

The forecast is a zone's expected pickups for the day of the week, multiplied by the hour's share of
daily pickups. Per-zone counts are sparse, so each seasonal profile uses hierarchical shrinkage:
zone profiles are shrunk towards the city profile, and city profiles towards the global profile.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    lit,
    unix_seconds,
    zeroifnull,
    zip_with,
)

from hailgrid.functions.times import HOUR_SECONDS
from hailgrid.operators.skew import salted_join
from hailgrid.workspace import materialize, materialize_with_metrics

TEST_DAYS = 7

# Prior strengths: the pickup count at which a profile's own data weighs as much as its prior.
OVERALL_PRIOR = 50
CITY_PRIOR = 1000
ZONE_PRIOR = 1000


class _Seasonality(NamedTuple):
    """A seasonal cycle of `length` slots. `slot` is SQL that maps an epoch `hour` to its slot."""

    name: str
    length: int
    slot: str

    def tally(self, expr_template: str) -> Column:
        """Build an array column with the sum of `expr_template` for each `{slot}` value."""
        sums = ", ".join(
            f"sum({expr_template.format(slot=slot)})" for slot in range(self.length)
        )
        return expr(f"array({sums})").alias(self.name)


_DAILY = _Seasonality("hours", 24, "int(pmod(hour, 24))")
_WEEKLY = _Seasonality("weekdays", 7, "int(pmod(floor(hour / 24), 7))")
_SEASONALITIES = (_DAILY, _WEEKLY)


def forecast_last_week(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Return hourly `actual` and `forecast` pickups per zone for the last seven dates.

    `pickups` must have `movement_id` and `pickup_time`. Only earlier dates are used for training.
    """
    hour = floor(unix_seconds("pickup_time") / HOUR_SECONDS).alias("hour")
    counts, metrics = materialize_with_metrics(
        pickups.groupBy("movement_id", hour).agg(F.count("*").alias("actual")),
        days=collect_set(floor(col("hour") / 24)),
    )
    if not metrics["days"]:
        zones = zones.limit(0)
    cutoff_hour = (max(metrics["days"], default=0) - TEST_DAYS + 1) * 24
    # A date with no trips in any city is treated as missing data and excluded from training.
    weekdays = [day % 7 for day in metrics["days"] if day * 24 < cutoff_hour]
    weekday_counts = [weekdays.count(weekday) for weekday in range(7)]

    test_hours_sql = (
        f"explode(sequence({cutoff_hour}L, {cutoff_hour + TEST_DAYS * 24 - 1}L))"
    )
    daily_sql = (
        f"total * weekdays[{_WEEKLY.slot}] / greatest(occurrences[{_WEEKLY.slot}], 1)"
    )
    return (
        _build_zone_profiles(counts.filter(col("hour") < cutoff_hour), zones)
        .withColumns({"occurrences": lit(weekday_counts), "hour": expr(test_hours_sql)})
        .selectExpr(
            "movement_id", "hour", f"{daily_sql} * hours[{_DAILY.slot}] AS forecast"
        )
        .join(
            counts.filter(col("hour") >= cutoff_hour), ["movement_id", "hour"], "left"
        )
        .selectExpr(
            "movement_id",
            f"timestamp_seconds(hour * {HOUR_SECONDS}) AS hour_start",
            "coalesce(actual, 0) AS actual",
            "forecast",
        )
    )


def _build_zone_profiles(training: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's `total` pickups and, per seasonality, an array of shares summing to 1."""
    hourly_aggs = [
        cycle.tally(f"IF({cycle.slot} = {{slot}}, actual, 0)")
        for cycle in _SEASONALITIES
    ]
    rollup_aggs = [cycle.tally(f"{cycle.name}[{{slot}}]") for cycle in _SEASONALITIES]
    by_zone = materialize(
        zones.select("movement_id", "city")
        .join(training, "movement_id", "left")
        .groupBy("movement_id", "city")
        .agg(zeroifnull(F.sum("actual")).alias("total"), *hourly_aggs)
    )
    overall = by_zone.agg(*rollup_aggs).first()

    city_shares, zone_shares = [], []
    for name, length, _ in _SEASONALITIES:
        smoothed = [(count or 0) + OVERALL_PRIOR / length for count in overall[name]]
        shares = lit([count / sum(smoothed) for count in smoothed])
        city_shares.append(
            _smooth_shares(name, shares, CITY_PRIOR).alias(f"city_{name}")
        )
        zone_shares.append(
            _smooth_shares(name, col(f"city_{name}"), ZONE_PRIOR).alias(name)
        )

    by_city = by_zone.groupBy("city").agg(F.sum("total").alias("total"), *rollup_aggs)
    return salted_join(
        by_zone,
        by_city.select("city", *city_shares),
        ["city"],
        spread_by=["movement_id"],
    ).select("movement_id", "total", *zone_shares)


def _smooth_shares(counts: str, prior: Column, strength: int) -> Column:
    weight = col("total") + strength
    return zip_with(
        counts, prior, lambda count, share: (count + strength * share) / weight
    )
