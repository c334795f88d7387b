"""Readers for the four raw source datasets.

Delimited files are split across tasks at line boundaries. Pass `multiline=True` if quoted fields
may contain line breaks; each file is then read by a single task, so use many files for parallelism.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from hailgrid import schemas
from hailgrid.filesystem import Folder
from hailgrid.sources.stores import create_empty_df
from hailgrid.workspace import get_shuffle_partitions

# Quotes inside a quoted field are doubled, as in RFC 4180.
CSV_OPTIONS = {"header": True, "escape": '"'}
TRIP_DELIMITER = "|"

# Spark reads a quoted empty field as null unless the null marker is set to another string.
_NO_NULL_MARKER = "\u0000"


def read_travel_times(spark: SparkSession, path: str) -> DataFrame:
    """Read the travel times CSV, mapping columns by position and ignoring header names."""
    return _build_csv_reader(spark).schema(schemas.TRAVEL_TIMES).csv(path)


def read_traversals(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the traversals CSV, mapping columns by position. The last is a quoted WKT geometry."""
    reader = _build_csv_reader(spark, multiline).schema(schemas.TRAVERSALS)
    return reader.csv(path, nullValue=_NO_NULL_MARKER)


def read_taxi_trips(
    spark: SparkSession, path: str, multiline: bool = False, infer_types: bool = False
) -> DataFrame:
    """Read pipe-delimited taxi trips, using the lowercased header as column names.

    Columns are strings unless `infer_types` is set, which requires a second pass over the files.
    Mismatched headers across files raise an error.
    """
    trips = _build_csv_reader(spark, multiline).csv(
        path, sep=TRIP_DELIMITER, inferSchema=infer_types, enforceSchema=False
    )
    return trips.toDF(*(name.lower() for name in trips.columns))


def read_boundary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `<path>/city=<name>/file_id=<number>/` as `(file_id, city, geojson)`."""
    if not any(
        name.startswith("city=") for name in Folder(spark, path).names(must_exist=True)
    ):
        return create_empty_df(spark, StructType.fromDDL(schemas.ZONE_FILES))
    reader = spark.read.schema("geojson STRING, city STRING, file_id BIGINT")
    # Spark's file open cost is several megabytes, so coalesce to avoid many tiny tasks.
    files = reader.text(path, wholetext=True)
    files = files.coalesce(
        max(get_shuffle_partitions(files), spark.sparkContext.defaultParallelism)
    )
    return files.select("file_id", "city", "geojson").fillna("", "city")


def _build_csv_reader(spark: SparkSession, multiline: bool = False) -> DataFrameReader:
    return spark.read.options(**CSV_OPTIONS, multiLine=multiline)
