from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from hailgrid.llm import queries
from hailgrid.workspace import materialize
from tests.support import records


@pytest.fixture(scope="module")
def stages(spark, four_cities) -> dict[str, list[dict]]:
    """Return each stage's output, with edge-case rows and conflicting column names added to the input."""
    docs = queries.read(spark, four_cities, "documents")
    edge_case_df = docs.filter("doc_id < 30").selectExpr(
        "IF(doc_id < 10, NULL, doc_id)",
        "CASE WHEN doc_id % 5 = 1 THEN '' WHEN doc_id % 5 > 1 THEN text END",
        "NULL",
        "NULL",
        "NULL",
    )
    docs = docs.union(edge_case_df).selectExpr(
        "*", "'mine' AS score", "'mine' AS epoch", "'mine' AS row"
    )
    results = {"input": records(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, four_cities))
        results[name] = records(docs)
    return results


def test_intermediate_stages_preserve_input_columns(stages):
    for result in list(stages.values())[:-1]:
        assert list(result[0]) == list(stages["input"][0])
        assert {(doc["score"], doc["epoch"], doc["row"]) for doc in result} == {
            ("mine",) * 3
        }


def test_quality_stage_drops_junk_and_retains_good_documents(
    spark, four_cities, stages
):
    retained_ids = {doc["doc_id"] for doc in stages["quality"]}
    labels = records(queries.read(spark, four_cities, "labels"))
    confusion = Counter(
        (label["quality"], label["doc_id"] in retained_ids) for label in labels
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )
    assert all(doc["text"] for doc in stages["quality"])


def test_line_dedup_removes_boilerplate(stages):
    def get_max_sources_per_line(docs: list[dict]) -> int:
        line_sources = {
            (line, doc["source"])
            for doc in docs
            for line in doc["text"].splitlines()
            if line
        }
        return max(Counter(line for line, _ in line_sources).values())

    assert (
        get_max_sources_per_line(stages["line_dedup"])
        < 10
        <= get_max_sources_per_line(stages["quality"])
    )
    assert all(doc["n_chars"] == len(doc["text"]) > 0 for doc in stages["line_dedup"])


def test_near_dedup_removes_duplicates(stages):
    texts = [doc["text"] for doc in stages["near_dedup"]]
    assert (
        len(texts)
        == len(set(texts))
        < len({doc["text"] for doc in stages["line_dedup"]})
    )


def test_mixing_respects_token_budget_and_downsamples_largest_source(stages):
    before, after = Counter(), Counter()
    for token_counts, stage_name in ((before, "near_dedup"), (after, "mixing")):
        for doc in stages[stage_name]:
            token_counts[doc["source"]] += len(doc["text"].split())
    assert 0.9 * before.total() < after.total() <= before.total() + len(before)
    assert max(after.values()) <= max(before.values())


def test_token_ids_decode_to_mixing_output(stages):
    token_ids = pa.array([doc["token_ids"] for doc in stages["tokenize"]])
    decoded = queries.default_vocabulary().decode(token_ids).to_pylist()
    assert Counter(decoded) == Counter(doc["text"].encode() for doc in stages["mixing"])
    assert all(doc["lossless"] for doc in stages["tokenize"])


def test_handles_empty_input(spark, one_city, tmp_path):
    for table_name in ("documents", "labels"):
        queries.read(spark, one_city, table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
