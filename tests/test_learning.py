"""Tests for model accuracy on held-out data and for data leakage into training."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from hailgrid.learning import durations, forecast, hotspots
from hailgrid.plans import learning
from hailgrid.plans.shared_sql import (
    ZONE_MAP_CTE,
    TRIPS_CTE,
    build_query,
    build_zone_lookup_cte,
)
from hailgrid.plans.travel_sql import ZONE_PAIRS_CTE
from hailgrid.sources.tables import read_table
from tests.support import at, bag, rows, make_square_wkt, table, create_zones_df

PICKUPS_SCHEMA = "movement_id BIGINT, pickup_time TIMESTAMP"


@pytest.fixture(scope="module")
def trips(sql):
    trips_query = """SELECT * REPLACE (pickup_time::TIMESTAMP AS pickup_time)
                 FROM trips JOIN zone_of USING (lat, lon)"""
    return sql.sql(
        build_query(
            ZONE_MAP_CTE,
            TRIPS_CTE,
            build_zone_lookup_cte("SELECT lat, lon FROM trips"),
            trips_query,
        )
    ).df()


def collect_predictions(result, *keys: str) -> np.ndarray:
    return result.toPandas().sort_values(list(keys))["predicted_seconds"].to_numpy()


def test_route_time_mae_is_below_half_of_median_baseline(spark, four_cities):
    result = learning.learn_route_times(spark, four_cities).toPandas()
    assert (
        result.quote_id.is_unique
        and len(result) == read_table(spark, four_cities, "route_quotes").count()
    )
    assert result.predicted_seconds.between(0, 1e6).all()
    labeled = result[result.actualtime >= 0]
    test = labeled[labeled.held_out]
    median = labeled[~labeled.held_out].actualtime.median()
    assert (test.actualtime - test.predicted_seconds).abs().mean() < (
        test.actualtime - median
    ).abs().mean() / 2


def test_held_out_labels_do_not_leak_into_route_model(spark, one_city):
    quotes = read_table(spark, one_city, "route_quotes")
    held_out = expr("riderid % 5 = 0")
    perturbed = quotes.withColumn(
        "actualtime", when(held_out, 10**6).otherwise(col("actualtime"))
    )
    baseline_preds, perturbed_preds = (
        collect_predictions(durations.predict_route_times(df, held_out), "quote_id")
        for df in (quotes, perturbed)
    )
    np.testing.assert_allclose(baseline_preds, perturbed_preds)
    assert (
        collect_predictions(
            durations.predict_route_times(quotes, lit(True)), "quote_id"
        )
        > 0
    ).all()


def test_route_model_is_robust_to_outliers_and_independent_of_partitioning(
    spark, one_city
):
    quotes = read_table(spark, one_city, "route_quotes")
    with_outliers = quotes.withColumn(
        "actualtime", expr("IF(quote_id % 100 = 0, 1e15, actualtime)")
    )
    baseline_preds, repartitioned_preds, outlier_preds = (
        collect_predictions(durations.predict_route_times(df, lit(False)), "quote_id")
        for df in (quotes, quotes.repartition(5), with_outliers)
    )
    np.testing.assert_array_equal(baseline_preds, repartitioned_preds)
    np.testing.assert_allclose(baseline_preds, outlier_preds, rtol=0.1)


def test_travel_time_model_imputes_all_missing_values_with_low_error(
    spark, four_cities, sql
):
    result = learning.learn_missing_travel_times(spark, four_cities)
    expected_query = """SELECT sourceid, destid, hod, (sourceid + destid + hod) % 10 = 0,
      IF(mean > 0, mean, NULL)
              FROM zone_pairs WHERE sourceid != destid"""
    assert rows(result.drop("predicted_seconds")) == bag(
        *sql.sql(build_query(ZONE_PAIRS_CTE, expected_query)).fetchall()
    )
    result = result.toPandas()
    assert result.predicted_seconds.between(1, 1e6).all()
    test = result[result.held_out].dropna()
    assert (test.predicted_seconds / test.observed - 1).abs().median() < 0.06


def test_held_out_means_do_not_leak_into_travel_time_model(spark, one_city):
    zones, times = (
        read_table(spark, one_city, name) for name in ("zones", "travel_times")
    )
    perturbed = times.withColumn(
        "mean_travel_time", expr("IF(hod = 7, 1e6, mean_travel_time)")
    )
    baseline_preds, perturbed_preds = (
        collect_predictions(
            durations.predict_travel_times(zones, df, expr("hod = 7")),
            "sourceid",
            "destid",
            "hod",
        )
        for df in (times, perturbed)
    )
    np.testing.assert_allclose(baseline_preds, perturbed_preds)


def test_forecast_outperforms_zone_mean_baseline(spark, four_cities, sql, trips):
    result = learning.forecast_zone_pickups(spark, four_cities)
    trips = trips.dropna(subset="pickup_time")
    first_day = trips.pickup_time.min().floor("D")
    last_day = trips.pickup_time.max().floor("D")
    test_start = last_day - timedelta(days=6)
    test = trips[trips.pickup_time >= test_start]
    training = trips[trips.pickup_time < test_start]
    hourly_counts = test.groupby(["movement_id", test.pickup_time.dt.floor("h")]).size()
    assert rows(result.where("actual > 0").drop("forecast")) == bag(
        *((*k, n) for k, n in hourly_counts.items())
    )

    result = result.toPandas()
    assert (
        len(result) == 168 * len(sql.sql("FROM zones")) and (result.forecast >= 0).all()
    )
    rates = training.groupby("movement_id").size() / (
        24 * (test_start - first_day).days
    )
    baseline_preds = result.movement_id.map(rates).fillna(0)
    assert ((result.actual - result.forecast) ** 2).sum() < 0.95 * (
        (result.actual - baseline_preds) ** 2
    ).sum()


def test_forecast_ignores_test_week_and_handles_partial_training_week(spark):
    zones = create_zones_df(
        spark, (1, "a", make_square_wkt(0, 0)), (2, "b", make_square_wkt(1, 0))
    )
    history = [(1, at(day * 86400)) for day in range(10)] * 500

    def run_forecast(n_test_pickups):
        pickups = table(
            spark, PICKUPS_SCHEMA, history + [(2, at(16 * 86400))] * n_test_pickups
        )
        return rows(forecast.forecast_last_week(pickups, zones).drop("actual"))

    baseline_preds = run_forecast(1)
    assert baseline_preds == run_forecast(900)
    for zone, hour, predicted in baseline_preds:
        assert predicted == pytest.approx(
            500 if (zone, hour.hour) == (1, 7) else 0, abs=1
        )


def test_forecast_without_history(spark):
    zones = create_zones_df(spark, (1, "a", make_square_wkt(0, 0)))
    assert (
        forecast.forecast_last_week(table(spark, PICKUPS_SCHEMA, []), zones).count()
        == 0
    )
    single_trip_forecast = forecast.forecast_last_week(
        table(spark, PICKUPS_SCHEMA, [(1, at(0))]), zones
    )
    assert rows(single_trip_forecast, "actual", "forecast") == bag(
        (1, 0), *[(0, 0)] * 167
    )


def test_hotspots_explain_most_pickup_location_variance(spark, four_cities, trips):
    clusters = learning.cluster_pickup_hotspots(spark, four_cities).toPandas()
    assert set(clusters.city) == set(trips.city)
    for city, pickups in trips.groupby("city"):
        city_clusters = clusters[clusters.city == city].sort_values(["lat", "lon"])
        points = pickups[["lat", "lon"]].to_numpy()
        centroids = city_clusters[["lat", "lon"]].to_numpy()
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert list(city_clusters.spot_no) == list(range(1, 9)) and set(
            city_clusters.city_pickups
        ) == {len(pickups)}
        assert list(city_clusters.n_pickups) == list(
            np.bincount(sq_distances.argmin(axis=1))
        )
        assert (
            sq_distances.min(axis=1).sum()
            < 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
        )


def test_hotspots_handle_cities_with_few_or_skewed_points(spark):
    points = [
        ("one", 1, 1, 5),
        ("two", 2, 0, 1),
        ("two", 1, 9, 3),
        ("uneven", 50, 50, 1),
    ]
    points += [("uneven", n * 1e-7, 0, 1) for n in range(20)]
    clusters = hotspots.find_hotspots(
        table(spark, "city STRING, lat DOUBLE, lon DOUBLE, pickups BIGINT", points)
    )
    assert rows(clusters.where("city != 'uneven'")) == bag(
        ("one", 1, 1, 1, 5, 5), ("two", 1, 1, 9, 3, 4), ("two", 2, 2, 0, 1, 4)
    )
    assert rows(clusters.where("city = 'uneven'"), "spot_no") == bag(
        *((n,) for n in range(1, 9))
    )
