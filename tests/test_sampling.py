"""Tests that samples and sketches stay within their statistical or algorithmic error bounds."""

from math import sqrt

import pytest

from hailgrid.operators import sampling
from hailgrid.plans import geography
from hailgrid.plans import sampling as queries
from hailgrid.plans.shared_sql import ZONE_MAP_CTE, build_query, build_zone_lookup_cte
from tests.support import records, rows


@pytest.fixture(scope="module")
def cells(sql) -> list[tuple]:
    return sql.sql(
        "SELECT DISTINCT hexid, daytype, traversals FROM traversals ORDER BY ALL"
    ).fetchall()


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("draw", "size"),
    [(sampling.sample, 0.2), (sampling.pick, 50), (sampling.resample, 700)],
)
def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, draw, size):
    baseline = rows(draw(spark.range(500, numPartitions=1), ["id"], size))
    assert (
        rows(draw(spark.range(499, -1, -1, numPartitions=6), ["id"], size)) == baseline
    )
    assert rows(draw(spark.range(500), ["id"], size, seed=1)) != baseline
    assert draw(spark.range(0), ["id"], size).count() == 0


def test_sample_sizes_approximate_requested_fractions(spark, four_cities, cells):
    sampled = rows(queries.sample_cells(spark, four_cities))
    assert set(sampled.values()) == {1} and {row[1:] for row in sampled} <= set(cells)
    for fraction in queries.FRACTIONS:
        expected = len(cells) * fraction
        assert (
            abs(sum(row[0] == fraction for row in sampled) - expected)
            <= 4 * sqrt(expected) + 1
        )


def test_fixed_size_sample_is_distinct_uniform_and_prefix_stable(
    spark, four_cities, cells
):
    sampled = sorted(queries.pick_cells(spark, four_cities).collect())
    indices = {cells.index(row[1:]) for row in sampled}
    assert [row.pick_no for row in sampled] == list(range(1, 101)) and len(
        indices
    ) == 100
    assert 30 <= sum(index < len(cells) / 2 for index in indices) <= 70
    assert sorted(queries.pick_cells(spark, four_cities, 10).collect()) == sampled[:10]
    assert queries.first_of_sample(spark, four_cities).collect() == [sampled[0][1:]]


def test_resampling_is_uniform_with_replacement(spark, four_cities, sql):
    pickups = sql.sql(
        """SELECT DISTINCT trip_id, origin_block_latitude, origin_block_longitude FROM taxi_trips
           WHERE origin_block_latitude IS NOT NULL ORDER BY trip_id"""
    ).fetchall()
    sampled = sorted(queries.resample_pickups(spark, four_cities).collect())
    n = len(pickups)
    assert [row.riderid for row in sampled] == list(range(n))
    distinct = {row[1:] for row in sampled}
    assert distinct <= set(pickups) and abs(len(distinct) - 0.632 * n) <= 2 * sqrt(n)
    assert abs(
        sum(row.trip_id < pickups[n // 2][0] for row in sampled) - n / 2
    ) <= 2 * sqrt(n)


def test_approx_distinct_driver_counts_are_within_tolerance(spark, four_cities, sql):
    counts_query = build_query(
        ZONE_MAP_CTE,
        build_zone_lookup_cte("SELECT lat, lon FROM driver_pings"),
        """SELECT movement_id, date_trunc('hour', pingtime), count(*), count(DISTINCT driverid)
           FROM driver_pings JOIN zone_of USING (lat, lon) GROUP BY ALL""",
    )
    exact = sorted(tuple(row.values()) for row in records(sql.sql(counts_query)))
    estimated = sorted(geography.approx_zone_drivers(spark, four_cities).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_approx_quantiles_are_observed_values_within_rank_error(
    spark, four_cities, sql
):
    route_times_query = build_query(
        ZONE_MAP_CTE,
        build_zone_lookup_cte("SELECT pickup_lat, pickup_lon FROM route_quotes"),
        """SELECT movement_id, list(actualtime ORDER BY actualtime)
           FROM route_quotes JOIN zone_of ON lat = pickup_lat AND lon = pickup_lon
           WHERE actualtime >= 0 GROUP BY ALL""",
    )
    times_by_zone = dict(sql.sql(route_times_query).fetchall())
    estimated = geography.approx_route_time_quantiles(spark, four_cities).collect()
    assert sorted(row[:2] for row in estimated) == sorted(
        (zone, len(times)) for zone, times in times_by_zone.items()
    )
    for zone, n, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, observed in enumerate(times_by_zone[zone], 1)
                if observed == value
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.001 * n + 1
