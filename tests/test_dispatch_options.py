"""Tests for retrying unmatched riders and dispatching drivers with no reported position."""

from collections import Counter
from datetime import timedelta

import pytest
from hailgrid.operators import batches
from hailgrid.plans import streams
from tests.brute_force import compute_batch_costs, greedy, group_records
from tests.support import at, rows, table


def test_rider_retries_match_sequential_dispatch(spark, four_cities, logged):
    riders, pool, travel_times = logged
    pools = group_records(pool, "batch_time", "city")
    dispatched_at = {}
    retry_queue = []
    expected = {}
    for (batch_time,), new_requests in sorted(
        group_records(riders, "batch_time").items()
    ):
        pending = [
            row | {"key": (batch_time, row["riderid"]), "attempts": 0}
            for row in new_requests
        ]
        for row in retry_queue:
            if batch_time - row["requesttime"] > timedelta(seconds=600):
                continue
            if any(request["riderid"] == row["riderid"] for request in new_requests):
                expected[row["key"]] = "replaced", row["attempts"], None, None, None
            else:
                pending.append(row | {"batch_time": batch_time})
        retry_queue = []
        for (city,), batch in group_records(pending, "city").items():
            available_drivers = [
                row
                for row in pools[batch_time, city]
                if dispatched_at.get(row["driverid"], row["active_at"])
                <= row["active_at"]
            ]
            costs = compute_batch_costs(batch, available_drivers, travel_times)
            assignments = dict(greedy(costs))
            dispatched_at.update(dict.fromkeys(assignments.values(), batch_time))
            for row in batch:
                pair = (row["riderid"], assignments.get(row["riderid"]))
                attempts = row["attempts"] + 1
                if city is None:
                    expected[row["key"]] = "outside_zones", 0, None, None, None
                elif pair in costs:
                    expected[row["key"]] = (
                        "matched",
                        attempts,
                        batch_time,
                        pair[1],
                        costs[pair],
                    )
                else:
                    expected[row["key"]] = "no_driver", attempts, None, None, None
                    retry_queue.append(row | {"attempts": attempts})

    result = streams.retry_unmatched_riders(spark, four_cities).collect()
    assert (
        len(result) == len(expected)
        and {row[:2]: row[4:9] for row in result} == expected
    )
    retry_match_counts = Counter(
        row.city for row in result if row.matched_at and row.attempts > 1
    )
    assert retry_match_counts and all(
        row.served_by_retry == (row.city and retry_match_counts[row.city])
        for row in result
    )
