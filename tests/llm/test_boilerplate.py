import duckdb
import pytest

from hailgrid.llm import queries, queries_sql
from hailgrid.llm.boilerplate import (
    BoilerplateRule,
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from hailgrid.workspace import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import assert_same_table, bag, get_physical_plan, rows, table

MIN_THREE_SITES_RULE = BoilerplateRule(min_sites=3)


@pytest.mark.parametrize("broadcast_lines", [0, 100], ids=["joined", "broadcast"])
def test_removes_only_lines_meeting_min_sites(spark, broadcast_lines):
    long_text = "\n".join(f"line {n}\nnotice" for n in range(30_000))
    cases = [
        (1, "notice\nown\n\nnotice", "a", "own\n", 2),
        (2, "  notice\r\nmotto\npair", "b", "motto\npair", 1),
        (2, "motto\npair", "b", "motto\npair", 0),
        (None, "notice", None, "", 1),
        (None, "motto\n\nnotice", "b", "motto\n", 1),
        *[(3, "pair\n\nnotice", None, "pair\n", 1)] * 2,
        (4, None, "c", None, 0),
        (5, "", "c", "", 0),
        (6, long_text, "a", long_text.replace("\nnotice", ""), 30_000),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, [case[:3] for case in cases])
    docs = docs.selectExpr("*", "7 AS _cuts", "8 AS line", "'old' AS n_lines_removed")
    cleaned_df = remove_boilerplate(
        docs, MIN_THREE_SITES_RULE, broadcast_lines=broadcast_lines
    )
    assert cleaned_df.columns == docs.columns
    assert rows(cleaned_df) == bag(
        *((doc_id, text, site, 7, 8, n) for doc_id, _, site, text, n in cases)
    )
    assert ("Exchange" in get_physical_plan(cleaned_df)) == (broadcast_lines == 0)
    assert (
        get_physical_plan(cleaned_df.filter("text != ''")).count(") ArrowEvalPython")
        <= 1
    )


def test_threshold_is_exact_with_low_precision_sketches(spark):
    docs = spark.range(300).selectExpr(
        "id AS doc_id",
        "string(id) AS source",
        "array_join(transform(sequence(id + 1, 300), n -> concat('on ', n)), '\n') AS text",
    )
    lines_df = materialize(extract_line_occurrences(docs, "text", "source", "doc_id"))
    boilerplate = find_boilerplate_lines(
        lines_df, BoilerplateRule(min_sites=100, precision=7)
    ).collect()
    assert sorted(line.n_occurrences for line in boilerplate) == list(range(100, 301))
    assert all(line.n_sites == line.n_occurrences for line in boilerplate if line.exact)
    assert any(
        line.n_sites != line.n_occurrences for line in boilerplate if not line.exact
    )


def test_handles_empty_input(spark):
    assert remove_boilerplate(table(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_full_table_matches_reference_sql(spark, four_cities):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{four_cities}/documents.parquet").to_view("documents")
        expected = connection.sql(
            queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE
        ).to_arrow_table()
    assert any(expected["n_lines_removed"].to_pylist())
    assert_same_table(
        queries.documents_without_boilerplate(spark, four_cities).toArrow(), expected
    )
