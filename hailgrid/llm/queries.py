"""Table-level queries for each operator, taking a SparkSession and the input data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from hailgrid.llm.boilerplate import remove_boilerplate
from hailgrid.llm.bpe import Vocabulary, round_trip
from hailgrid.llm.mixing import mix_sources, word_count
from hailgrid.llm.pseudonyms import pseudonymize
from hailgrid.llm.quality import fit_quality
from hailgrid.llm.site_templates import extract_articles
from hailgrid.llm.text_duplicates import find_near_duplicate_clusters
from hailgrid.llm.toxicity import fit_toxicity
from hailgrid.llm.vector_duplicates import find_near_duplicate_vectors
from hailgrid.llm.vector_search import VectorIndex
from hailgrid.workspace import ensure_min_partitions

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SECRET_CONFIG_KEY = "spark.hailgrid.pseudonyms.secret"
_PUBLIC_SECRET = "for trials only"
_QUERY_ID_MODULUS = 100
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from `folder`, setting a small Arrow batch size if none is configured.

    Spark's default is 64 MB, and each task holds several times that outside the JVM heap.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, "4m")
    return spark.read.parquet(f"{folder}/{table}.parquet")


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from `folder`, falling back to `$TOKENIZER_DIR`."""
    return Vocabulary.read(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_quality_holdout() -> Column:
    return _in_fold(0, of=5)


def is_toxicity_holdout() -> Column:
    return _in_fold(2, of=4)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = ensure_min_partitions(read(spark, folder, "documents"))
    is_holdout = is_quality_holdout()
    model = fit_quality(docs, read(spark, folder, "labels").filter(~is_holdout))
    return _select_predictions(model.score(docs), is_holdout)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized source mixture, returning one row each time a document is sampled."""
    return mix_sources(read(spark, folder, "documents")).select(
        "doc_id",
        "source",
        word_count().alias("n_tokens"),
        "source_weight",
        "epoch",
        "block",
        "mix_position",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = round_trip(
        ensure_min_partitions(read(spark, folder, "documents")), default_vocabulary()
    )
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by many sources from each document."""
    cleaned = remove_boilerplate(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_lines_removed")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component."""
    return find_near_duplicate_vectors(read(spark, folder, "embeddings"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's article as plain text."""
    articles = extract_articles(ensure_min_partitions(read(spark, folder, "pages")))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training."""
    docs = read(spark, folder, "documents")
    is_holdout = is_toxicity_holdout()
    model = fit_toxicity(docs, read(spark, folder, "labels").filter(~is_holdout))
    return _select_predictions(model.score(ensure_min_partitions(docs)), is_holdout)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicate_clusters(
        ensure_min_partitions(read(spark, folder, "documents"))
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the personal data in each document with pseudonyms.

    Unless the session sets `SECRET_CONFIG_KEY`, the secret is public and anyone can reverse them.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, _PUBLIC_SECRET)
    return pseudonymize(read(spark, folder, "documents"), secret).select(
        "doc_id", "text", size("pseudonyms").alias("n_pseudonyms")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each whose id is divisible by 100."""
    embeddings = read(spark, folder, "embeddings")
    return VectorIndex(embeddings).nearest(
        embeddings.filter(col("vec_id") % _QUERY_ID_MODULUS == 0)
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
