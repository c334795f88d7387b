import pytest

from hailgrid.operators.skew import join_skewed
from tests.support import rows, table


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join_matches_regular_join(spark, how):
    skewed_df = table(
        spark,
        "key INT, n INT",
        [(key, n) for n, key in enumerate([1, 1, 1, 2, 3, None])],
    )
    lookup_df = table(spark, "key INT, load INT", [(1, 3), (2, 1), (4, 1)])
    joined = join_skewed(skewed_df, lookup_df, ["key"], "load", how, busiest=1)
    assert rows(joined) == rows(skewed_df.join(lookup_df, "key", how))
