"""Tests for table stores and temporary storage: atomicity, idempotency and scoped cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from hailgrid import schemas, workspace
from hailgrid.sources.fleet_tables import EventLogs, PositionTable, StatusTable
from hailgrid.sources.stores import Changelog, Journal, SnapshotTable
from tests.support import NAN, at, bag, rows, table

SCHEMA = "id BIGINT, name STRING"


def test_journal_append_is_idempotent_and_enforces_schema(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), SCHEMA)
    assert journal.read().count() == 0
    for part_id, name in [(0, "first"), (1, "second"), (0, "retried")]:
        journal.append(part_id, table(spark, SCHEMA, [(part_id, name)]))
    assert rows(journal.read()) == bag((0, "first"), (1, "second"))
    with pytest.raises(TypeError):
        journal.append(2, table(spark, "id STRING, name STRING", [("2", "third")]))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    snapshot_table.replace(table(spark, SCHEMA, [(1, "old")]))
    failing_col = when(col("id") < 7, "new").otherwise(raise_error("stopped midway"))
    with pytest.raises(PySparkException, match="stopped midway"):
        snapshot_table.replace(
            spark.range(8, numPartitions=4).withColumn("name", failing_col)
        )
    assert rows(snapshot_table.read()) == bag((1, "old"))
    snapshot_table.upsert(table(spark, SCHEMA, [(2, "new")]), ["id"])
    assert rows(snapshot_table.read()) == bag((1, "old"), (2, "new"))


def test_snapshot_table_expires_only_versions_it_wrote(spark, tmp_path, monkeypatch):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        table(spark, SCHEMA, [(0, "earlier run")])
    )
    clock = SimpleNamespace(monotonic=iter([0, 1, 2, 62]).__next__)
    monkeypatch.setattr("hailgrid.sources.stores.time", clock)
    snapshot_table = SnapshotTable(spark, str(tmp_path), SCHEMA, retain_seconds=60)
    for version in range(1, 5):
        assert snapshot_table.numbers() == list(range(version))
        snapshot_table.upsert(
            table(spark, SCHEMA, [(version % 2, str(version))]), ["id"]
        )
    assert snapshot_table.numbers() == [0, 3, 4]
    assert rows(snapshot_table.read()) == bag((0, "4"), (1, "3"))


def test_iteration_checkpoint_keeps_only_latest_table(spark):
    checkpoint = workspace.IterationCheckpoint(spark)
    first_df, _ = checkpoint.advance(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    second_df, metrics = checkpoint.advance(
        first_df.filter("id > 0"), total=F.sum("id")
    )
    assert (second_df.count(), metrics, first_file.exists()) == (2, {"total": 3}, False)


def test_changelog_compaction_preserves_contents(spark, tmp_path):
    log = Changelog(
        spark, str(tmp_path), table(spark, SCHEMA, []).schema, ["id"], compact_every=2
    )
    expected = {}
    for revision, (key, name) in enumerate(
        [(1, "a"), (2, "b"), (1, None), (3, "c"), (2, "d")]
    ):
        log.update(revision, table(spark, SCHEMA, [(key, name)]))
        expected[key] = name
        assert rows(log.read()) == bag(*expected.items())
    assert (tmp_path / "snapshot" / "version=3").exists()


def test_event_logs_keep_duplicates_and_quarantine_invalid_rows(spark, tmp_path):
    logs = EventLogs(spark, str(tmp_path))
    requests = table(
        spark, schemas.RIDER_REQUESTS, [(1, 2, 3, at(0.5))] * 2 + [(2, NAN, 0, at(0))]
    )
    statuses = table(spark, schemas.DRIVER_STATUS, [(4, at(1), False), (5, None, True)])
    logs.append(0, requests, statuses)
    logs.append(0, requests, statuses)
    assert rows(logs.read()) == bag(
        *[("riders", 1, at(0.5), 2, 3, None, "20240301-070000-500000-1")] * 2,
        ("drivers", 4, at(1), None, None, False, "20240301-070001-000000-4"),
    )
    assert rows(logs.riders.unusable.read(), "riderid") == bag((2,))
    assert rows(logs.drivers.unusable.read(), "driverid") == bag((5,))


def test_older_status_does_not_overwrite_newer_status(spark, tmp_path):
    status_table = StatusTable(spark, str(tmp_path))
    status_table.merge(
        table(spark, schemas.DRIVER_STATUS, [(1, at(5), False), (2, at(5), False)])
    )
    before_df = status_table.read()
    for _ in range(2):
        status_table.merge(
            table(
                spark,
                schemas.DRIVER_STATUS,
                [(1, at(3), True), (2, at(5), True), (3, at(0), False)],
            )
        )
        assert rows(status_table.changes_since(before_df)) == bag(
            (1, at(5), False, "kept"),
            (2, at(5), True, "updated"),
            (3, at(0), False, "inserted"),
        )


def test_apply_dispatch_clears_positions_and_is_idempotent(spark, tmp_path):
    positions = PositionTable(spark, str(tmp_path))
    ping_times = [(1, 100), (2, 120), (3, 100), (3, 240)]
    pings = table(
        spark,
        schemas.DRIVER_PINGS,
        [(driver_id, at(second), 0, 0) for driver_id, second in ping_times],
    )
    matches = table(
        spark, "driverid BIGINT, batch_time TIMESTAMP", [(1, at(240)), (2, at(120))]
    )
    positions.apply_dispatch(pings.filter("driverid = 1"), matches.limit(0))
    assert rows(positions.read(), "driverid") == bag((1,))
    for _ in range(2):
        positions.apply_dispatch(pings, matches)
        assert rows(positions.read(), "driverid", "pingtime") == bag(
            (2, at(120)), (3, at(100))
        )


def test_temp_tables_use_shared_folder_and_cleanup_is_scoped(spark):
    def create_temp_file() -> Path:
        return Path(
            urlparse(workspace.materialize(spark.range(3)).inputFiles()[0]).path
        )

    unscoped_file = create_temp_file()
    with workspace.short_lived_tables(spark):
        (scoped_file,) = workspace.run_concurrently(spark, create_temp_file)
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    shared_dir = urlparse(workspace.get_shared_folder(spark)).path
    assert unscoped_file.is_relative_to(shared_dir) and scoped_file.is_relative_to(
        shared_dir
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
