"""Queries that run a streaming job over all available input and return its result."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from hailgrid.dispatch.policy import GREEDY, DispatchPolicy
from hailgrid.dispatch.retries import request_histories
from hailgrid.operators import messages
from hailgrid.operators.batches import drivers_per_batch
from hailgrid.plans.inputs import EVENT_LOGS, Inputs
from hailgrid.sources.tables import stream_table
from hailgrid.streaming import demand, fleet, topics
from hailgrid.streaming.dispatcher import Dispatcher
from hailgrid.streaming.service import FormService, Maps
from hailgrid.workspace import make_scratch_path


def publish_rider_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid ride request posts to the RIDER topic and return the messages."""
    return _publish_posts(spark, folder, messages.RIDER_TOPIC, "riderid", "lat", "lon")


def publish_driver_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid activate and deactivate posts to the DRIVER topic and return the messages."""
    return _publish_posts(spark, folder, messages.DRIVER_TOPIC, "driverid", "active")


def stream_rider_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decoded request for each valid message delivery on the RIDER topic."""
    return messages.filter_valid_requests(
        _ingest_topic(spark, folder, messages.RIDER_TOPIC), "message_id"
    )


def stream_driver_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decoded status for each valid message delivery on the DRIVER topic."""
    return messages.filter_valid_statuses(
        _ingest_topic(spark, folder, messages.DRIVER_TOPIC), "message_id"
    )


def stream_request_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid landed requests with their dispatch batch time."""
    requests = stream_table(spark, folder, "rider_requests")
    return (
        demand.RequestBatches(requests, make_scratch_path(spark, "batches"))
        .catch_up()
        .result()
    )


def stream_land_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated RIDER messages, each landed with its decoded request or rejected."""
    message_stream = stream_table(spark, folder, "topic_messages")
    job = topics.RequestLanding(message_stream, make_scratch_path(spark, "landing"))
    return (
        job.catch_up()
        .result()
        .select("message_id", "outcome", *messages.REQUEST_COLUMNS)
    )


def stream_driver_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's latest status from the DRIVER topic."""
    message_stream = stream_table(spark, folder, "topic_messages")
    return (
        topics.DriverPool(message_stream, make_scratch_path(spark, "pool"))
        .catch_up()
        .result()
    )


def stream_topic_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report redeliveries, invalid payloads and late events per topic and window."""
    message_stream = stream_table(spark, folder, "topic_messages")
    return (
        topics.TopicHealth(message_stream, make_scratch_path(spark, "health"))
        .catch_up()
        .result()
    )


def stream_dispatch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate requests and riders per two-minute dispatch window."""
    requests = stream_table(spark, folder, "rider_requests")
    return (
        demand.DispatchWindows(requests, make_scratch_path(spark, "windows"))
        .catch_up()
        .result()
    )


def stream_waiting_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests received since the latest dispatch started."""
    tables = Inputs(spark, folder)
    requests = tables.stream("rider_requests")
    plans = tables.stream("plan_pairs")
    job = demand.WaitingRiders(requests, plans, make_scratch_path(spark, "waiting"))
    return job.catch_up().result()


def stream_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per zone over a ten-minute window that slides every two minutes."""
    tables = Inputs(spark, folder)
    requests = tables.stream("rider_requests")
    job = demand.ZoneDemand(requests, tables.index, make_scratch_path(spark, "demand"))
    return job.catch_up().result()


def stream_fleet_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per driver with their latest status, position and zone."""
    tables = Inputs(spark, folder)
    statuses = tables.stream("driver_status")
    pings = tables.stream("driver_pings")
    job = fleet.FleetMap(
        statuses, pings, tables.index, make_scratch_path(spark, "fleet")
    )
    return job.catch_up().result()


def stream_activation_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Join each activation to the first position reported in the following two minutes."""
    tables = Inputs(spark, folder)
    statuses = tables.stream("driver_status")
    pings = tables.stream("driver_pings")
    job = fleet.ActivationPositions(
        statuses, pings, make_scratch_path(spark, "activations")
    )
    return job.catch_up().result()


def stream_stale_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps of more than ten minutes in each driver's position pings."""
    pings = stream_table(spark, folder, "driver_pings")
    return (
        fleet.StalePositions(pings, make_scratch_path(spark, "stale"))
        .catch_up()
        .result()
    )


def stream_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming greedy dispatch (cheapest pair first) and return each rider's outcome."""
    return _run_dispatch(Inputs(spark, folder))


def retry_unmatched_riders(
    spark: SparkSession, folder: str, max_wait_seconds: int = 600
) -> DataFrame:
    """Return each request's outcome, retrying unmatched riders for up to `max_wait_seconds`."""
    policy = DispatchPolicy(GREEDY, max_wait_seconds=max_wait_seconds)
    return request_histories(
        _run_dispatch(Inputs(spark, folder), policy=policy), max_wait_seconds
    )


def dispatch_imputed_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active driver's outcome, imputing missing positions from sampled cells."""
    tables = Inputs(spark, folder)
    outcomes = _run_dispatch(tables, drawn=tables.drawn_positions)
    driver_pool = drivers_per_batch(*tables.event_logs(), tables.index, everyone=True)
    return tables.drawn_positions.driver_outcomes(driver_pool, outcomes)


def posts_to_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Run form posts through both topics and dispatch, and return each post's outcome."""
    tables = Inputs(spark, folder)
    service = FormService(
        Maps(tables["zones"], tables["travel_times"]),
        tables.whole_deliveries("form_posts"),
        tables.whole_deliveries("driver_pings"),
        make_scratch_path(spark, "service"),
    )
    return service.catch_up().finish().account()


def _run_dispatch(tables: Inputs, **options: Any) -> DataFrame:
    """Run the dispatcher over all landed events.

    The input arrives as a single delivery, so no row is late and no lateness bound is needed.
    """
    event_streams = [tables.whole_deliveries(name) for name in EVENT_LOGS]
    folder = make_scratch_path(tables.spark, "dispatch")
    job = Dispatcher(
        *event_streams, tables.index, tables["travel_times"], folder, **options
    )
    return job.catch_up().finish().result()


def _ingest_topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    message_stream = messages.filter_by_topic(
        stream_table(spark, folder, "topic_messages"), topic
    )
    return (
        topics.Intake(message_stream, make_scratch_path(spark, "intake"))
        .catch_up()
        .result()
    )


def _publish_posts(
    spark: SparkSession, folder: str, topic: str, *fields: str
) -> DataFrame:
    """Publish one topic's posts and return the messages with their parsed payload fields."""
    posts = stream_table(spark, folder, "form_posts").filter(
        messages.is_post_for_topic(topic)
    )
    published = (
        topics.Publisher(posts, make_scratch_path(spark, "publisher"))
        .catch_up()
        .result()
    )
    payload_json = col("payload").cast("string")
    return published.withColumn(
        "event", from_json(payload_json, messages.PAYLOAD_FIELDS[topic])
    ).select(
        col("message_id").alias("post_id"),
        "topic",
        *(f"event.{name}" for name in fields),
        col("event.requestTime").alias("request_time"),
        payload_json.alias("payload"),
    )
