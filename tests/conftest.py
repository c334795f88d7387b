import os
import time
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.plans import dispatch_sql
from hailgrid.session import build_session
from tests.support import create_duckdb_views, records, settings, create_zones_df
from tests.town import ZONES

# Collected timestamps are naive local datetimes, so the tests need a fixed local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Hadoop's local file system spawns a process per file; vfork is the fastest launch mechanism.
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing so that small inputs span several partitions, as large ones would."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with settings(spark, conf_overrides):
        yield


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def one_city() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def four_cities() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def sql(four_cities: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with create_duckdb_views(four_cities) as connection:
        yield connection


@pytest.fixture(scope="session")
def logged(sql: duckdb.DuckDBPyConnection) -> tuple:
    """Return the riders, driver pools and travel times that DuckDB computes from the logs."""
    travel_times = {
        row[:3]: row[3:5] for row in sql.sql("FROM travel_times").fetchall()
    }
    batch_queries = (dispatch_sql.BATCH_RIDERS, dispatch_sql.BATCH_DRIVER_POOL)
    return *(records(sql.sql(query)) for query in batch_queries), travel_times


@pytest.fixture(scope="session")
def index(spark: SparkSession) -> ZoneIndex:
    return ZoneIndex.build(create_zones_df(spark, *ZONES))
