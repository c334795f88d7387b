import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hailgrid.llm import queries
from hailgrid.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode, round_trip
from hailgrid.llm.rank_queue import RankQueue
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import get_physical_plan, records, table


def published(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return published(vocabulary).encode_ordinary


@given(st.lists(st.integers(0, 299_999), min_size=1))
def test_rank_queue_pops_in_ascending_order(ranks):
    queue = RankQueue(300_000)
    queue.push(np.array(ranks), np.arange(len(ranks)))
    for expected_rank in sorted(set(ranks)):
        popped_rank, positions = queue.pop()
        assert popped_rank == expected_rank
        assert sorted(positions) == [
            i for i, rank in enumerate(ranks) if rank == expected_rank
        ]
    assert not queue


@settings(deadline=None)
@given(
    st.lists(st.text(st.sampled_from("aabestion'' \n\t\x1c\x85 .,019éß中ق\U0001f600")))
)
def test_encode_matches_tiktoken(vocabulary, expected_ids, texts):
    assert vocabulary.encode(texts).to_pylist() == [
        expected_ids(text) for text in texts
    ]


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_unicode_character_classes_match_tiktoken(vocabulary, expected_ids, plane):
    code_points = range(plane << 16, plane + 1 << 16)
    # An apostrophe shares a pre-token with a preceding symbol, but not with a letter or a number.
    samples = [
        f"{chr(code_point)}'s"
        for code_point in code_points
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "\n".join(samples[start : start + 256]) for start in range(0, len(samples), 256)
    ]
    for text, token_ids in zip(
        texts, vocabulary.encode(texts).to_pylist(), strict=True
    ):
        assert token_ids == expected_ids(text)


@pytest.mark.parametrize("seed", range(25))
def test_shuffled_vocabulary_merges_lowest_rank_then_leftmost(seed):
    rng = random.Random(seed)
    merges = {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)}
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(merges), len(merges)
    )
    shuffled_vocab = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(60)] + [
        "a" * 33
    ]
    assert shuffled_vocab.encode(texts).to_pylist() == published(
        shuffled_vocab
    ).encode_ordinary_batch(texts)


def test_encodes_very_long_pre_tokens(vocabulary, expected_ids):
    texts = [
        "a" * 20_001,
        "".join(random.Random(1).choices("ACGT", k=20_000)),
        " " * 5000 + "x",
    ]
    assert vocabulary.encode(texts).to_pylist() == [
        expected_ids(text) for text in texts
    ]
    long_text = "xyz" * 500_000
    assert (
        vocabulary.decode(vocabulary.encode([long_text]))[0].as_py()
        == long_text.encode()
    )


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_round_trip_handles_edge_case_rows(spark, vocabulary, expected_ids):
    input_rows = [
        (None, "one", None),
        (1, None, "s"),
        (2, "", "s"),
        *[(3, "né 中", "s")] * 2,
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, input_rows).selectExpr(
        "*", "1 AS token_ids", "2 AS _round_trip"
    )
    for decoded_df in (
        round_trip(docs, vocabulary),
        decode(encode(docs, vocabulary), vocabulary),
    ):
        assert "Exchange" not in get_physical_plan(decoded_df)
        result = records(decoded_df)
        assert len(result) == len(input_rows)
        for row in result:
            text = row["text"] or ""
            assert (row["token_ids"], row["decoded"]) == (
                expected_ids(text),
                text.encode(),
            )
            assert row["_round_trip"] == 2
    assert round_trip(docs.limit(0), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    input_rows = [([64],), (None,), ([64, None],), ([-1],), ([10**6],), ([],)]
    decoded_df = decode(table(spark, "token_ids ARRAY<INT>", input_rows), vocabulary)
    assert [row["decoded"] for row in records(decoded_df)] == [
        b"a",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_full_table_digests_match_tiktoken(spark, one_city, expected_ids):
    def compute_digests(doc: dict) -> dict:
        token_ids = expected_ids(doc["text"])
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                ",".join(map(str, token_ids)).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }

    docs = records(queries.read(spark, one_city, "documents").orderBy("doc_id"))
    result = records(queries.token_digests(spark, one_city))
    assert sorted(result, key=lambda row: row["doc_id"]) == [
        compute_digests(doc) for doc in docs
    ]
