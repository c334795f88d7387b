"""Readers for the input tables, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.filesystem import Folder
from hailgrid.schemas import INPUT_TABLES

# Maximum files per micro-batch, which bounds batch size when processing a backlog.
FILES_PER_TRIGGER = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{folder}/{name}.parquet")


def register_view(
    spark: SparkSession, path: str, name: str, cache: bool = False
) -> None:
    """Register a Parquet path as a temporary view, cached on first use if `cache` is set."""
    spark.read.parquet(path).createOrReplaceTempView(name)
    if cache:
        spark.catalog.cacheTable(name)


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> DataFrame:
    """Read a table as a stream that picks up newly added files."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{folder}/{name}.parquet"
    # The file stream source requires a directory or glob, so pass a single file as a glob.
    return reader.parquet(
        path if Folder(spark, path).exists() else f"{folder}/{{{name}}}.parquet"
    )
