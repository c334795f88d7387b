"""Tests that each Spark query with a reference SQL statement matches its DuckDB result."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from hailgrid.plans.catalog import all_queries
from tests.support import assert_same_table, get_physical_plan

QUERIES = all_queries()


def _get_sql_statement(name: str) -> str | None:
    sql_module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), name.upper(), None)


STATEMENTS = {name: text for name in QUERIES if (text := _get_sql_statement(name))}


@pytest.fixture(scope="module")
def runs(request, spark, four_cities):
    """Yield a future of (physical plan, Arrow table) for each selected query.

    Queries run concurrently because they spend most of their time waiting.
    """

    def run_query(name: str):
        result = QUERIES[name](spark, four_cities)
        return get_physical_plan(result), result.toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, runs, sql):
    _, actual = runs[name].result()
    assert actual.num_rows > 0
    assert_same_table(actual, sql.sql(STATEMENTS[name]).to_arrow_table())


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_has_no_keyless_joins_or_row_wise_python_udfs(name, runs):
    plan, _ = runs[name].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
