import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hailgrid.llm.arrays import batch_texts
from hailgrid.llm.frames import map_tiles, temp_column_names
from hailgrid.llm.words import split_words
from tests.support import bag, rows, settings


def test_map_tiles_reassembles_tiles_spanning_arrow_batches(spark):
    def count_rows(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return tile["tile"].to_numpy()[:1], np.array([tile.num_rows])

    df = spark.range(50).selectExpr("id % 3 AS tile")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        tile_sizes = rows(map_tiles(df, ["tile"], count_rows, "tile long, size long"))
    assert tile_sizes == bag((0, 17), (1, 17), (2, 16))


def test_temp_column_names_avoid_case_insensitive_collisions(spark):
    assert temp_column_names(spark.range(1).toDF("_KEY"), "key", "salt") == [
        "__key",
        "__salt",
    ]


def test_batch_texts_never_splits_a_text():
    texts = pa.array([b"ab", None, b"too long for a slice", b"c", b"\xff"]).view(
        pa.string()
    )
    expected = [["ab", ""], ["too long for a slice"], ["c", "�"]]
    assert list(batch_texts(texts, 4)) == expected


@given(
    st.lists(st.text(st.sampled_from("ab \n .é\0\U0001f600"), max_size=12), max_size=5)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = split_words(texts)
    assert np.diff(tokenized.offsets).tolist() == [len(text.split()) for text in texts]
    words = " ".join(texts).split()
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
