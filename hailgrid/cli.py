"""Command-line interface: `python -m hailgrid <command> ...`."""

import argparse
from collections.abc import Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from hailgrid.dispatch.batch import dispatch
from hailgrid.dispatch.ledger import RideLedger
from hailgrid.dispatch.policy import GREEDY, MIN_COST, DispatchPolicy
from hailgrid.dispatch.replay import replay
from hailgrid.operators.routing import StreetGridProvider
from hailgrid.operators.time_zones import resolve_city_time_zones
from hailgrid.plans.catalog import all_queries
from hailgrid.plans.inputs import Inputs
from hailgrid.session import build_session
from hailgrid.sources.base_tables import BaseTables
from hailgrid.sources.kafka import KafkaTopics
from hailgrid.streaming.service import DispatchService, FormService
from hailgrid.streaming.topics import Publisher
from hailgrid.workspace import materialize

METHODS = {"min-cost": MIN_COST, "greedy": GREEDY}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
    else:
        options.run(SparkSession.getActiveSession() or build_session(), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    BaseTables(spark, options.output).load_all(options.raw, options.multiline).show()


def _run_dispatch(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = Inputs(spark, options.tables)
    base_tables = tables["zones"], tables["travel_times"]
    _show_outcome_counts(
        dispatch(
            *tables.event_logs(),
            *base_tables,
            options.output,
            _build_policy(tables, options),
        )
    )


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = Inputs(spark, options.tables)
    ledger = RideLedger(spark, options.output)
    policy = _build_policy(tables, options)
    sampled_positions = tables.drawn_positions if options.impute else None
    replay(
        *tables.event_logs(),
        tables.index,
        tables["travel_times"],
        ledger,
        policy,
        sampled_positions,
    )
    late_outcomes = ledger.late_requests.read().selectExpr("'too_late' AS outcome")
    _show_outcome_counts(ledger.outcomes().select("outcome").union(late_outcomes))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    broker = KafkaTopics(spark, options.kafka) if options.kafka else None
    posts = Inputs(spark, options.tables).stream("form_posts")
    publisher = Publisher(posts, options.output, broker)
    if options.to_end:
        publisher.catch_up().result().groupBy("topic").count().orderBy("topic").show()
    else:
        publisher.start().awaitTermination()


def _run_serve(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = Inputs(spark, options.tables)
    if options.kafka:
        input_stream = KafkaTopics(spark, options.kafka).stream()
    else:
        input_stream = tables.whole_deliveries(
            "form_posts" if options.posts else "topic_messages"
        )
    service = (FormService if options.posts else DispatchService)(
        options.raw,
        input_stream,
        tables.whole_deliveries("driver_pings"),
        options.output,
        policy=_build_policy(tables, options),
        lateness_seconds=options.lateness,
        multiline=options.multiline,
        wall_clock=not options.to_end,
        impute=options.impute,
    )
    if options.to_end:
        _show_outcome_counts(service.catch_up().finish().result())
    else:
        service.start()
        spark.streams.awaitAnyTermination()


def _build_policy(tables: Inputs, options: argparse.Namespace) -> DispatchPolicy:
    time_zones = None
    if options.local_hours:
        time_zones = materialize(
            resolve_city_time_zones(tables["city_time_zones"], tables["zones"])
        )
    return DispatchPolicy(
        METHODS[options.method],
        resolve_name(options.provider) if options.provider else StreetGridProvider(),
        max_wait_seconds=getattr(options, "max_wait", 0),
        time_zones=time_zones,
    )


def _show_outcome_counts(outcomes: DataFrame) -> None:
    outcomes.groupBy("outcome").count().orderBy("outcome").show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hailgrid", description="Taxi dispatch on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    query_cmd = subparsers.add_parser("query", help="run a ready-made query")
    query_cmd.add_argument("name", choices=all_queries(), metavar="name")
    query_cmd.add_argument(
        "--output", help="a new folder for the result; without it, print some rows"
    )
    load_cmd = subparsers.add_parser(
        "load", help="load the raw deliveries into base tables"
    )
    dispatch_cmd = subparsers.add_parser(
        "dispatch", help="dispatch every logged batch on its own"
    )
    replay_cmd = subparsers.add_parser(
        "replay", help="dispatch the logged batches one after another"
    )
    serve_cmd = subparsers.add_parser(
        "serve", help="load the base tables and dispatch continuously"
    )
    serve_cmd.add_argument(
        "--lateness", type=int, default=10, help="seconds to wait for stragglers"
    )
    source_group = serve_cmd.add_mutually_exclusive_group()
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="read the topics from this broker"
    )
    source_group.add_argument(
        "--posts", action="store_true", help="start from the web form posts"
    )
    publish_cmd = subparsers.add_parser(
        "publish", help="turn web form posts into topic messages"
    )
    publish_cmd.add_argument(
        "--kafka", metavar="SERVERS", help="also send them to this broker"
    )

    for command in (load_cmd, serve_cmd):
        command.add_argument("raw", help="the folder of raw deliveries")
        command.add_argument(
            "--multiline", action="store_true", help="fields may span lines"
        )
    for command in (query_cmd, dispatch_cmd, replay_cmd, serve_cmd, publish_cmd):
        command.add_argument("tables", help="the folder of input tables")
    for command in (load_cmd, dispatch_cmd, replay_cmd, serve_cmd, publish_cmd):
        command.add_argument("output", help="the folder to write to")
    for command in (serve_cmd, publish_cmd):
        command.add_argument(
            "--to-end", action="store_true", help="stop at the end of the input"
        )
    for command in (replay_cmd, serve_cmd):
        command.add_argument(
            "--impute", action="store_true", help="also use drivers without pings"
        )
        command.add_argument(
            "--max-wait", type=int, default=0, help="seconds to retry a rider for"
        )
    for command, method in (
        (dispatch_cmd, "min-cost"),
        (replay_cmd, "min-cost"),
        (serve_cmd, "greedy"),
    ):
        command.add_argument("--method", choices=METHODS, default=method)
        command.add_argument(
            "--provider", metavar="MODULE:NAME", help="a RouteProvider to import"
        )
        command.add_argument(
            "--local-hours", action="store_true", help="go by each city's clock"
        )
    handlers = {
        query_cmd: _run_query,
        load_cmd: _run_load,
        dispatch_cmd: _run_dispatch,
        replay_cmd: _run_replay,
        serve_cmd: _run_serve,
        publish_cmd: _publish,
    }
    for command, handler in handlers.items():
        command.set_defaults(run=handler)
    return parser
