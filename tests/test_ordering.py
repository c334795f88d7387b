"""Tests for ordered scans and skew-resistant joins on input dominated by one hot key."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from hailgrid.operators import ordering
from hailgrid.operators.skew import JoinSide, salted_join, tiled_join
from tests.support import bag, rows, table

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "key INT, time INT, value INT"


@pytest.fixture(params=[0.5, 0.004], ids=["short runs", "runs longer than a slice"])
def events(request) -> list[tuple]:
    rng = random.Random(7)
    value = None
    event_rows = []
    for time in range(600):
        if rng.random() < request.param:
            value = rng.choice([None, 1, 2])
        event_rows.append((5 if rng.random() < 0.7 else rng.randrange(10), time, value))
    return sorted(event_rows)


def create_shuffled_df(spark, events):
    return table(spark, SCHEMA, random.Random(0).sample(events, len(events)))


def group_by_key(events):
    return [list(group) for _, group in groupby(events, lambda event: event[0])]


def test_rows_are_numbered_within_groups(spark, events):
    numbered = ordering.add_group_row_number(
        create_shuffled_df(spark, events), ["key"], ["time"], "no", "total"
    )
    assert rows(numbered) == bag(
        *(
            (*event, row_number, len(group))
            for group in group_by_key(events)
            for row_number, event in enumerate(group, 1)
        )
    )


def test_run_numbers_continue_across_partitions(spark, events):
    numbered = ordering.add_run_number(
        create_shuffled_df(spark, events), ["key"], "time", "value", "run"
    )
    assert rows(numbered) == Counter(
        (*event, run_number)
        for group in group_by_key(events)
        for run_number, (_, run) in enumerate(groupby(group, lambda event: event[2]), 1)
        for event in run
    )


def test_asof_join_returns_latest_strictly_earlier_value(spark, events):
    lookups = [(key, time) for key in (3, 5, 11) for time in range(0, 620, 9)] + [
        (5, 300)
    ] * 200
    joined = ordering.asof_join(
        table(spark, "key INT, time INT", lookups),
        create_shuffled_df(spark, events),
        ["key"],
        "time",
    )

    def get_latest_value(key, time):
        earlier = [v for k, t, v in events if k == key and t < time and v is not None]
        return earlier[-1] if earlier else None

    assert rows(joined) == Counter(
        (*lookup, get_latest_value(*lookup)) for lookup in lookups
    )


def test_global_row_numbers_are_consecutive(spark, events):
    numbered, n_rows = ordering.add_global_row_number(
        create_shuffled_df(spark, events), ["key", "time"], "no"
    )
    assert n_rows == len(events)
    assert rows(numbered) == Counter(
        (*event, row_number) for row_number, event in enumerate(events, 1)
    )


def test_zip_by_position_is_independent_of_partitioning(spark):
    calls = spark.range(100, numPartitions=1)
    replies = spark.range(100, numPartitions=9).selectExpr(
        "id * 7 + 3 AS arrival", "nullif(id, 4) AS reply"
    )
    zipped = ordering.zip_by_position(calls, ["id"], replies, ["arrival"])
    assert rows(zipped, "position", "id", "reply") == Counter(
        (n + 1, n, None if n == 4 else n) for n in range(100)
    )
    with pytest.raises(ValueError, match="99 rows with 100"):
        ordering.zip_by_position(calls.filter("id > 0"), ["id"], replies, ["arrival"])


def test_tiled_join_splits_hot_key_across_partitions_and_preserves_all_pairs(spark):
    sizes = {1: (120, 90), 2: (1, 3), 3: (2, 0)}
    left, right = (
        table(
            spark,
            f"key INT, {id_col} INT, n_left INT, n_right INT",
            [(key, n, *size) for key, size in sizes.items() for n in range(size[side])],
        )
        for side, id_col in enumerate("ab")
    )
    joined = tiled_join(
        JoinSide(left, "a", "n_left"), JoinSide(right, "b", "n_right"), ["key"], tile=10
    )
    assert rows(joined, "key", "a", "b") == Counter(
        (key, a, b) for key, (n, m) in sizes.items() for a in range(n) for b in range(m)
    )
    assert max(rows(joined.select(spark_partition_id())).values()) < 120 * 90 / 3


def test_salted_join_matches_regular_join(spark, events):
    lookup_df = table(
        spark, "key INT, fact STRING", [(5, "hot"), (1, "cold"), (99, "unused")]
    )
    joined = salted_join(
        create_shuffled_df(spark, events),
        lookup_df,
        ["key"],
        spread_by=["time"],
        how="left",
    )
    assert rows(joined) == Counter(
        (*e, {5: "hot", 1: "cold"}.get(e[0])) for e in events
    )
