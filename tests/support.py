"""Helpers for building small test inputs and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailgrid import schemas

NAN = float("nan")
START = datetime(2024, 3, 1, 7, 0)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`, which is a dispatch window boundary."""
    return START + timedelta(seconds=seconds)


def make_square_wkt(west: float, south: float, side: float = 1) -> str:
    east, north = west + side, south + side
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return f"POLYGON (({', '.join(f'{x} {y}' for x, y in corners)}))"


def _to_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, r, strict=True)) for r in records], arrow_schema
    )


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, records))


def create_zones_df(spark: SparkSession, *zones: tuple[int, str, str]) -> DataFrame:
    return table(
        spark,
        schemas.ZONES,
        [(zone_id, city, None, wkt) for zone_id, city, wkt in zones],
    )


def write_input_file(
    folder: Path, table_name: str, records: Iterable[tuple] | pa.Table
) -> None:
    """Append one Parquet file to an input table under `folder`."""
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    if not isinstance(records, pa.Table):
        records = _to_arrow_table(schemas.INPUT_TABLES[table_name], records)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    # Set increasing modification times because the stream processes files in that order.
    file_index = len(list(path.iterdir()))
    temp_path = path / ".draft"
    pq.write_table(records, temp_path)
    os.utime(temp_path, (0, START.timestamp() + file_index))
    temp_path.rename(path / f"{file_index}.parquet")


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the DataFrame as a multiset of tuples, selecting only `columns` if given."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def bag(*records: tuple) -> Counter:
    return Counter(records)


def records(result: DataFrame | duckdb.DuckDBPyRelation) -> list[dict]:
    arrow_table = (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )
    return _to_naive_utc(arrow_table).to_pylist()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def create_duckdb_views(folder: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table_name in schemas.INPUT_TABLES:
        path = Path(folder, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table_name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = _to_naive_utc(actual), _to_naive_utc(expected)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        else:
            assert actual[name].cast(expected[name].type).equals(expected[name]), name


def _to_naive_utc(arrow_table: pa.Table) -> pa.Table:
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in arrow_table.schema
    ]
    return arrow_table.cast(pa.schema(naive_fields))
