"""Tests for streaming jobs with late data, arbitrary micro-batch splits, failures and restarts."""

import json
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from hailgrid import schemas
from hailgrid.operators.messages import (
    decode,
    filter_valid_requests,
    filter_valid_statuses,
)
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.plans import streams_sql
from hailgrid.plans.inputs import EVENT_LOGS, Inputs
from hailgrid.sources.stores import Changelog, Journal
from hailgrid.sources.tables import read_table, stream_table
from hailgrid.streaming import demand, fleet, topics
from hailgrid.streaming.service import DispatchService, FormService, Maps
from tests.raw_files import write_raw_folder
from tests.support import (
    assert_same_table,
    at,
    bag,
    write_input_file,
    create_duckdb_views,
    rows,
    settings,
    make_square_wkt,
    table,
    create_zones_df,
)

# Each entry: (job class, streaming input tables, static input tables, SQL for the expected result).
JOBS = [
    (topics.RequestLanding, ["topic_messages"], [], streams_sql.STREAM_LAND_REQUESTS),
    (topics.DriverPool, ["topic_messages"], [], streams_sql.STREAM_DRIVER_POOL),
    (topics.TopicHealth, ["topic_messages"], [], streams_sql.STREAM_TOPIC_HEALTH),
    (demand.RequestBatches, ["rider_requests"], [], streams_sql.STREAM_REQUEST_BATCHES),
    (
        demand.DispatchWindows,
        ["rider_requests"],
        [],
        streams_sql.STREAM_DISPATCH_WINDOWS,
    ),
    (
        demand.WaitingRiders,
        ["rider_requests", "plan_pairs"],
        [],
        streams_sql.STREAM_WAITING_RIDERS,
    ),
    (demand.ZoneDemand, ["rider_requests"], ["zones"], streams_sql.STREAM_ZONE_DEMAND),
    (fleet.FleetMap, EVENT_LOGS[1:], ["zones"], streams_sql.STREAM_FLEET_MAP),
    (
        fleet.ActivationPositions,
        EVENT_LOGS[1:],
        [],
        streams_sql.STREAM_ACTIVATION_POSITIONS,
    ),
    (fleet.StalePositions, ["driver_pings"], [], streams_sql.STREAM_STALE_POSITIONS),
]


@pytest.mark.parametrize(
    ("job", "streamed", "needs", "final"), JOBS, ids=[j[0].__name__ for j in JOBS]
)
def test_out_of_order_input_and_restarts_do_not_change_result(
    spark, one_city, tmp_path, job, streamed, needs, final
):
    static_inputs = [read_table(spark, one_city, name) for name in needs]
    if needs == ["zones"]:
        static_inputs = [ZoneIndex.build(*static_inputs, broadcast_bytes=0)]
    for split_index in range(3):
        for name in streamed:
            full_table = pq.read_table(Path(one_city, f"{name}.parquet"))
            write_input_file(
                tmp_path,
                name,
                full_table.take(
                    np.random.default_rng(0).permutation(len(full_table))[
                        split_index::3
                    ]
                ),
            )
        streams = [Inputs(spark, str(tmp_path)).stream(name) for name in streamed]
        result = (
            job(*streams, *static_inputs, str(tmp_path / "job")).catch_up().result()
        )
    expected = create_duckdb_views(one_city).sql(final).to_arrow_table()
    assert_same_table(result.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("checkpoint_format", ["1", "2"])
def test_state_recovers_from_failure_between_write_and_commit(
    spark, tmp_path, monkeypatch, checkpoint_format
):
    def run_dispatch_windows(second):
        write_input_file(
            tmp_path, "rider_requests", [(1, 0, 0, at(0)), (1, 0, 0, at(second))]
        )
        requests = Inputs(spark, str(tmp_path)).stream("rider_requests")
        return (
            demand.DispatchWindows(requests, str(tmp_path / "job")).catch_up().result()
        )

    def update_then_fail(*args, original_update=Changelog.update):
        original_update(*args)
        raise SystemError("power cut")

    with settings(
        spark,
        {"spark.sql.streaming.stateStore.checkpointFormatVersion": checkpoint_format},
    ):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Changelog, "update", update_then_fail)
            run_dispatch_windows(1)
        assert rows(run_dispatch_windows(2), "n_requests") == bag((3,))


def test_dispatch_removes_waiting_riders_while_query_is_running(spark, tmp_path):
    write_input_file(
        tmp_path, "rider_requests", [(1, 0, 0, at(10)), (2, 0, 0, at(120))]
    )
    write_input_file(tmp_path, "plan_pairs", [(1, 1, at(240), 1, 1, False)])
    streams = [
        Inputs(spark, str(tmp_path)).stream(n) for n in ("rider_requests", "plan_pairs")
    ]
    job = demand.WaitingRiders(*streams, str(tmp_path / "job"))
    query = job.start()
    try:
        query.processAllAvailable()
        assert rows(job.result(), "riderid") == bag((1,), (2,))
        write_input_file(tmp_path, "plan_pairs", [(2, 1, at(120), 1, 1, True)])
        query.processAllAvailable()
        assert rows(job.result(), "riderid") == bag((2,))
    finally:
        query.stop()


@pytest.mark.parametrize(
    "job", [topics.DriverPool, fleet.FleetMap, fleet.ActivationPositions]
)
def test_io_per_trigger_is_proportional_to_new_input(
    spark, index, tmp_path, monkeypatch, job
):
    n_triggers = 30
    for n in range(n_triggers):
        status = {"driverid": n, "requestTime": at(120 * n).isoformat(), "active": True}
        write_input_file(
            tmp_path,
            "topic_messages",
            [(n, "DRIVER", at(0), json.dumps(status).encode())],
        )
        write_input_file(tmp_path, "driver_status", [(n, at(120 * n), True)])
        write_input_file(tmp_path, "driver_pings", [(n, at(120 * n), 0.5, 1.5)])
    messages, statuses, pings = (
        stream_table(spark, str(tmp_path), name, files_per_trigger=1)
        for name in ("topic_messages", *EVENT_LOGS[1:])
    )
    inputs = {topics.DriverPool: [messages], fleet.FleetMap: [statuses, pings, index]}
    path_counts = [0]
    original_read = DataFrameReader.parquet

    def read_parquet_spy(reader, *paths):
        path_counts.append(len(paths))
        return original_read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", read_parquet_spy)
    finished_job = job(
        *inputs.get(job, [statuses, pings]), str(tmp_path / "job")
    ).catch_up()
    assert max(path_counts) <= 3
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("job/**/*.parquet")
    )
    assert finished_job.result().count() == n_triggers <= rows_written <= 3 * n_triggers


def test_ping_gap_must_exceed_ten_minutes_and_late_ping_removes_it(spark, tmp_path):
    def run_stale_positions(*pings):
        write_input_file(
            tmp_path,
            "driver_pings",
            [(driver_id, at(second), 0, 0) for driver_id, second in pings],
        )
        ping_stream = Inputs(spark, str(tmp_path)).stream("driver_pings")
        return rows(
            fleet.StalePositions(ping_stream, str(tmp_path / "job")).catch_up().result()
        )

    assert run_stale_positions(
        (1, 0), (1, 600), (1, 1200.5), (2, 600.5), (3, 600)
    ) == bag((1, at(600), at(1200.5)), (3, at(600), None))
    assert run_stale_positions((1, 900)) == bag((3, at(600), None))


def test_publisher_does_not_duplicate_messages_after_broker_failure(spark, tmp_path):
    posts = [
        (1, at(0), "/driver/activate", None, "5", None, None),
        (2, at(1), "/driver/pause", *[None] * 4),
    ]
    write_input_file(tmp_path, "form_posts", posts)

    def create_publisher(broker):
        post_stream = Inputs(spark, str(tmp_path)).stream("form_posts")
        return topics.Publisher(post_stream, str(tmp_path / "job"), broker)

    class FailingBroker:
        def append(self, *_):
            raise ConnectionError("broker away")

    with pytest.raises(Exception, match="broker away"):
        create_publisher(FailingBroker()).catch_up()
    write_input_file(
        tmp_path,
        "form_posts",
        [(3, at(2), "/driver/deactivate", None, "5", None, None)],
    )
    broker = Journal(spark, str(tmp_path / "broker"), schemas.TOPIC_MESSAGES)
    job = create_publisher(broker).catch_up()
    assert (
        rows(job.result(), "message_id")
        == rows(broker.read(), "message_id")
        == bag((1,), (3,))
    )
    assert rows(job.refused.read()) == bag(posts[1])


def make_message(
    message_id: int, arrival_seconds: float, event_seconds: float, **event
) -> tuple:
    payload = json.dumps(
        event | {"requestTime": at(event_seconds).isoformat()}
    ).encode()
    return (
        message_id,
        "RIDER" if "riderid" in event else "DRIVER",
        at(arrival_seconds),
        payload,
    )


def test_form_service_produces_matches_and_map_layers(spark, tmp_path):
    def run_service(*posts) -> FormService:
        write_input_file(
            tmp_path,
            "form_posts",
            [(second, at(second), *form) for second, *form in posts],
        )
        sources = [
            Inputs(spark, str(tmp_path)).stream(n)
            for n in ("form_posts", "driver_pings")
        ]
        return FormService(
            maps, *sources, str(tmp_path / "data"), impute=True
        ).catch_up()

    def list_stored_files() -> set[Path]:
        return set((tmp_path / "data").rglob("*"))

    cells = table(spark, schemas.CELLS, [("only", "weekday", 1, 0.5, 0.25)])
    zones = create_zones_df(spark, (1, "a", make_square_wkt(0, 0)))
    maps = Maps(zones, table(spark, schemas.TRAVEL_TIMES, []), cells)
    write_input_file(
        tmp_path,
        "driver_pings",
        [(2, at(0), 0.5, 1), (2, at(135), 7, 7), (2, at(136), 8, 8)],
    )
    service = run_service(
        *((n, "/driver/activate", None, str(n), None, None) for n in (1, 2)),
        (3, "/driver/pause", None, "1", None, None),
        (4, "/rider/request", "7", None, "0.5", "1"),
        (5, "/rider/request", "7", None, "0.5", "0.5"),
        (130, "/rider/request", "8", None, "0.25", "0.5"),
        (135, "/rider/request", "9", None, "95", "0.5"),
    )
    files_before = list_stored_files()
    views = service.views()
    assert rows(views.map_layers()) == bag(
        ("free_driver", 2, 7, 7),
        ("waiting_rider", 8, 0.25, 0.5),
        ("matched_driver", 1, 0.5, 0.25),
        ("pickup", 7, 0.5, 0.5),
    )
    assert (
        rows(views.roster()) == bag((2, at(2))) and list_stored_files() == files_before
    )

    service = run_service((140, "/rider/request", "9", None, "5", "5")).finish()
    assert rows(service.views().map_layers()) == bag(("free_driver", 2, 8, 8))
    assert rows(
        service.account(), "post_id", "outcome", "batch_time", "city", "driverid"
    ) == bag(
        *((n, "status", None, None, None) for n in (1, 2)),
        (3, "refused", None, None, None),
        (4, "superseded", at(120), None, None),
        (5, "matched", at(120), "a", 1),
        (130, "no_driver", at(240), "a", None),
        (135, "rejected", None, None, None),
        (140, "outside_zones", at(240), None, None),
    )


def test_dispatch_service_batches_by_arrival_time_and_survives_restart(spark, tmp_path):
    def run_service(*messages) -> DispatchService:
        write_input_file(tmp_path, "topic_messages", messages)
        sources = [
            Inputs(spark, str(tmp_path)).stream(n)
            for n in ("topic_messages", "driver_pings")
        ]
        return DispatchService(raw_dir, *sources, str(tmp_path / "data")).catch_up()

    raw_dir = write_raw_folder(tmp_path / "raw")
    write_input_file(
        tmp_path, "driver_pings", [(1, at(0), 0.5, 0.5), (2, at(0), 0.5, 1.5)]
    )
    write_input_file(tmp_path, "driver_pings", [(3, at(125), 0.5, 0.5)])
    first_request = make_message(2, 20, 19, riderid=1, lat=0.5, lon=1.5)
    service = run_service(
        make_message(1, 10, 5, driverid=1, active=True),
        first_request,
        first_request,
        make_message(3, 125, 6, driverid=2, active=True),
        (4, "RIDER", at(126), b"{made up and cut off"),
    )
    assert rows(service.result(), "riderid", "driverid") == bag((1, 1))

    service = run_service(
        make_message(5, 130, 100, driverid=1, active=True),
        make_message(6, 140, 30, riderid=2, lat=0.5, lon=0.5),
        make_message(7, 150, 150, riderid=3, lat=5, lon=5),
    ).finish()
    columns = "batch_time", "riderid", "requesttime", "outcome", "driverid"
    assert rows(service.result(), *columns) == bag(
        (at(120), 1, at(19), "matched", 1),
        (at(240), 2, at(30), "matched", 2),
        (at(240), 3, at(150), "outside_zones", None),
    )
    assert rows(service.intake.rejected(), "payload") == bag((b"{made up and cut off",))
