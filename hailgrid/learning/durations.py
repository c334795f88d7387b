"""Models that approximate the routing service and impute missing travel times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor

from hailgrid.functions.times import hour_of_day
from hailgrid.learning.duration_model import DurationModel, FactorGrouping
from hailgrid.operators.borders import compute_zone_centres
from hailgrid.operators.estimates import LEG_KEYS, history
from hailgrid.operators.quotes import filter_successful_quotes
from hailgrid.operators.travel_times import explode_hours, zone_pairs
from hailgrid.workspace import materialize

# Grid cell size in degrees. Traffic is assumed to be uniform within a cell.
REGION_DEGREES = 0.25

_ROUTE_GROUPINGS = (
    FactorGrouping(("hod", "eastbound", "northbound"), prior=10),
    FactorGrouping(("region_x", "region_y"), prior=5),
)
_LEG_GROUPINGS = (
    FactorGrouping(("city", "hod"), prior=0.5),
    FactorGrouping(("sourceid", "destid"), prior=0.2),
    FactorGrouping(("city", "hod"), prior=2),
)


def predict_route_times(quotes: DataFrame, is_holdout: Column) -> DataFrame:
    """Predict the duration of every quote, training on successful quotes outside the holdout."""
    trips = quotes.withColumns(
        {
            "held_out": is_holdout,
            "distance": expr(
                "abs(pickup_lon - driver_lon) + abs(pickup_lat - driver_lat)"
            ),
            "hod": hour_of_day("batch_time"),
            "eastbound": expr("pickup_lon > driver_lon"),
            "northbound": expr("pickup_lat > driver_lat"),
            "region_x": floor(col("pickup_lon") / REGION_DEGREES),
            "region_y": floor(col("pickup_lat") / REGION_DEGREES),
        }
    )
    model = DurationModel.fit(
        filter_successful_quotes(trips).filter("NOT held_out"),
        "actualtime",
        _ROUTE_GROUPINGS,
    )
    return model.predict(trips).select(
        "quote_id", "held_out", "actualtime", "predicted_seconds"
    )


def predict_travel_times(
    zones: DataFrame, travel_times: DataFrame, is_holdout: Column
) -> DataFrame:
    """Predict the travel time for every hour and pair of distinct zones within a city.

    The model is trained on observed means outside the holdout. Pairs with history get their own
    factor, and the rest fall back to the distance baseline. Both use their city's hourly factors.
    """
    centres = materialize(compute_zone_centres(zones))
    pairs = (
        zone_pairs(zones)
        .filter("sourceid != destid")
        .join(
            centres.selectExpr("movement_id AS sourceid", "centre AS source"),
            "sourceid",
        )
        .join(centres.selectExpr("movement_id AS destid", "centre AS dest"), "destid")
        .withColumn("distance", expr("abs(source.x - dest.x) + abs(source.y - dest.y)"))
    )
    observed = (
        history(travel_times).filter("avg > 0").selectExpr(*LEG_KEYS, "avg AS observed")
    )
    legs = materialize(
        explode_hours(pairs.drop("source", "dest"))
        .join(observed, list(LEG_KEYS), "left")
        .withColumn("held_out", is_holdout)
    )
    model = DurationModel.fit(
        legs.filter("observed > 0 AND NOT held_out"), "observed", _LEG_GROUPINGS
    )
    return model.predict(legs).select(
        *LEG_KEYS, "held_out", "observed", "predicted_seconds"
    )
