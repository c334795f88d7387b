import pytest

from hailgrid import schemas
from hailgrid.operators import paths, travel_times
from hailgrid.plans import travel
from tests.support import bag, rows, make_square_wkt, table, create_zones_df


@pytest.fixture
def network(spark):
    """Return zones and travel times (hour 7 only) for a five-zone city and a single-zone city."""
    zones = create_zones_df(
        spark,
        *((n, "a", make_square_wkt(n, 0)) for n in range(1, 6)),
        (9, "b", make_square_wkt(9, 0))
    )
    mean_times = {
        (1, 2): 10,
        (2, 3): 10,
        (3, 4): 10,
        (1, 3): 20,
        (4, 1): 5,
        (4, 3): 100,
        (2, 1): 0,
        (5, 1): None,
    }
    mean_times |= {(1, 1): 1, (1, 9): 1, (9, 5): 1, (1, 404): 1}
    edges = [(*edge, 7, mean, None, None, None) for edge, mean in mean_times.items()]
    return zones, table(spark, schemas.TRAVEL_TIMES, edges * 2)


@pytest.mark.parametrize("task_zones", [600, 2], ids=["in tasks", "across tasks"])
def test_missing_pairs_use_shortest_path_with_fewest_hops(network, task_zones):
    completed = rows(paths.complete_travel_times(*network, task_zones))
    assert completed.total() == 24 * 20 - 6
    assert bag(*(row for row in completed if row[3] is not None)) == bag(
        (7, 1, 4, 30, 2),
        (7, 2, 4, 20, 2),
        (7, 2, 1, 25, 3),
        (7, 3, 1, 15, 2),
        (7, 3, 2, 25, 3),
        (7, 4, 2, 15, 2),
    )


def test_coverage_counts_only_intra_city_pairs(network):
    assert rows(travel_times.compute_coverage(*network).filter("hod IN (7, 8)")) == bag(
        ("a", 7, 20, 7, 3, 1, 155 / 7),
        ("a", 8, 20, 0, 0, 5, None),
        ("b", 7, 0, 0, 0, 1, None),
        ("b", 8, 0, 0, 0, 1, None),
    )


def test_single_hour_cost_matrix_matches_filtered_full_matrix(spark, one_city):
    full_matrix = travel.zone_cost_matrix(spark, one_city)
    assert rows(travel.zone_cost_matrix(spark, one_city, hour=0)) == rows(
        full_matrix.filter("hod = 0")
    )
