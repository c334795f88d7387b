"""Tests for physical plan properties that only affect performance at scale."""

import re

from hailgrid.operators import estimates
from hailgrid.plans import dispatch, geography, steps
from hailgrid.sources.base_tables import BaseTables
from hailgrid.sources.tables import read_table
from tests.support import get_physical_plan


def test_single_hour_travel_time_scan_prunes_partitions_and_columns(
    spark, one_city, tmp_path
):
    travel_times_table = BaseTables(spark, str(tmp_path)).travel_times
    travel_times_table.replace(read_table(spark, one_city, "travel_times"))
    plan = get_physical_plan(estimates.history(travel_times_table.read(), [7]))
    assert re.search(r"PartitionFilters: .*hod#\d+ = 7", plan)
    assert "geometric" not in plan


def test_batch_riders_pushes_down_filters_and_shuffles_once(spark, one_city):
    plan = get_physical_plan(dispatch.batch_riders(spark, one_city))
    assert "LessThanOrEqual(lat,90.0)" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_zone_lookup_and_pricing_use_no_python_udfs(spark, one_city):
    for query in (geography.locate_drivers, dispatch.price_candidate_pairs):
        assert not re.search(
            "Python|Pandas|InArrow", get_physical_plan(query(spark, one_city))
        )


def test_candidate_pairs_do_not_scan_travel_times(spark, one_city):
    assert "travel_time" not in get_physical_plan(
        steps.candidate_pairs(spark, one_city)
    )
