"""Trip duration model: a linear function of distance, multiplied by one factor per grouping."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    ln,
    percentile,
    rint,
)

from hailgrid.workspace import materialize

MIN_SECONDS = 1.0

# Quantiles are computed exactly over log-scale bins of this width. This keeps the histogram small
# regardless of group size, and makes the fit independent of partitioning.
_LOG_BIN_WIDTH = 0.005
_EPSILON = 1e-9


@dataclass(frozen=True)
class FactorGrouping:
    """Trips with equal `keys` share a factor, shrunk towards 1 with a pseudo-count of `prior`."""

    keys: tuple[str, ...]
    prior: float


@dataclass(frozen=True)
class DurationModel:
    """Predicts trip duration from a linear baseline and per-group multiplicative factors.

    Factors are stored as tables, so their number is not limited by memory. Each is based on the
    median residual ratio after applying the earlier factors. The baseline is also fitted to
    quantiles, so the model is robust to outliers.
    """

    intercept: float
    slope: float
    factors: tuple[tuple[FactorGrouping, DataFrame], ...] = ()

    @classmethod
    def fit(
        cls, trips: DataFrame, label_col: str, groupings: Sequence[FactorGrouping]
    ) -> "DurationModel":
        """Fit `label_col` on `distance` and the keys of each grouping, in one pass each."""
        model = cls(*_fit_quartile_line(trips, label_col))
        residual_ratio = greatest(label_col, lit(MIN_SECONDS)) / col(
            "predicted_seconds"
        )
        for grouping in groupings:
            weight = count("*") / (count("*") + grouping.prior)
            factor = F.pow(_approx_quantile(residual_ratio, 0.5), weight)
            factor_table = (
                model.predict(trips)
                .groupBy(*grouping.keys)
                .agg(factor.alias("_factor"))
            )
            model = replace(
                model, factors=(*model.factors, (grouping, materialize(factor_table)))
            )
        return model

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add a positive `predicted_seconds` column. Unseen groups default to a factor of 1."""
        baseline = self.intercept + self.slope * col("distance")
        trips = trips.withColumn("predicted_seconds", baseline)
        for grouping, factor_table in self.factors:
            trips = (
                trips.join(factor_table, list(grouping.keys), "left")
                .withColumn(
                    "predicted_seconds",
                    expr("predicted_seconds * coalesce(_factor, 1)"),
                )
                .drop("_factor")
            )
        return trips


def _fit_quartile_line(trips: DataFrame, label_col: str) -> tuple[float, float]:
    """Return the intercept and slope that map the quartiles of distance to those of `label_col`."""
    distance_q1, distance_q3, duration_q1, duration_q3 = trips.agg(
        *(
            _approx_quantile(col(name), q)
            for name in ("distance", label_col)
            for q in (0.25, 0.75)
        )
    ).first()
    if distance_q1 is None:
        return MIN_SECONDS, 0.0
    slope = (
        (duration_q3 - duration_q1) / (distance_q3 - distance_q1)
        if distance_q3 > distance_q1
        else 0.0
    )
    return max(duration_q1 - slope * distance_q1, MIN_SECONDS), slope


def _approx_quantile(value: Column, probability: float) -> Column:
    log_bin = rint(ln(greatest(value, lit(_EPSILON))) / _LOG_BIN_WIDTH).cast("int")
    return exp(percentile(log_bin, probability) * _LOG_BIN_WIDTH)
