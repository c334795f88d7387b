"""Pipeline that turns raw documents into a tokenized training mixture.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the session, the previous stage's output, and the input table directory. Its
result is checkpointed to Parquet, so losing an executor recomputes at most one stage. All stages
except the last preserve their input columns, and an empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from hailgrid.llm.boilerplate import remove_boilerplate
from hailgrid.llm.bpe import round_trip
from hailgrid.llm.frames import temp_column_names
from hailgrid.llm.mixing import mix_sources
from hailgrid.llm.quality import fit_quality
from hailgrid.llm.queries import (
    DECISION_THRESHOLD,
    default_vocabulary,
    is_quality_holdout,
    read,
)
from hailgrid.llm.text_duplicates import drop_near_duplicates
from hailgrid.session import build_session
from hailgrid.workspace import (
    IterationCheckpoint,
    ensure_min_partitions,
    short_lived_tables,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and blank texts."""
    docs, (score_col,) = ensure_min_partitions(docs), temp_column_names(docs, "score")
    model = fit_quality(
        docs, read(spark, sf_dir, "labels").filter(~is_quality_holdout())
    )
    return (
        model.score(docs, into=score_col)
        .filter(col(score_col) >= DECISION_THRESHOLD)
        .drop(score_col)
    )


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents left blank as a result."""
    cleaned = remove_boilerplate(_pack_input_columns(docs))
    is_all_boilerplate = (col("n_lines_removed") > 0) & ~col("text").rlike(r"\S")
    n_chars = length("text").cast("long")
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return cleaned.filter(~is_all_boilerplate).select(row.alias("row")).select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the lowest id."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones; a document sampled twice gives two rows."""
    return mix_sources(_pack_input_columns(docs)).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `lossless` flag.

    `lossless` is true if the tokens decode to the original text. A null text has no tokens.
    """
    encoded = round_trip(ensure_min_partitions(docs), default_vocabulary())
    output_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "lossless": col("decoded") == coalesce("text", lit("")).cast("binary"),
    }
    return encoded.withColumns(output_columns).drop("text", "decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", keep_one_of_each_class),
    ("mixing", mix_to_target_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, keeping only the latest checkpoint on disk."""
    docs = read(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        with short_lived_tables(spark):
            docs, _ = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Copy the input columns into a `row` struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", "source", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize documents."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
