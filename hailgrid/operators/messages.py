"""Encode form posts as JSON events for the RIDER and DRIVER topics, and decode those events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from hailgrid.functions.columns import all_present, prevent_inlining
from hailgrid.functions.geometry import on_globe
from hailgrid.functions.parsing import parse_decimal, parse_integer, parse_json_object
from hailgrid.functions.times import EVENT_TIME_FORMAT, iso_text, parse_time

RIDER_TOPIC = "RIDER"
DRIVER_TOPIC = "DRIVER"

# Each topic's JSON payload schema, and the web endpoints that publish to it.
PAYLOAD_FIELDS = {
    RIDER_TOPIC: "riderid BIGINT, lat DOUBLE, lon DOUBLE, requestTime STRING",
    DRIVER_TOPIC: "driverid BIGINT, requestTime STRING, active BOOLEAN",
}
ACTIVATE_ENDPOINT = "/driver/activate"
TOPIC_ENDPOINTS = {
    RIDER_TOPIC: ("/rider/request",),
    DRIVER_TOPIC: (ACTIVATE_ENDPOINT, "/driver/deactivate"),
}

REQUEST_COLUMNS = ("riderid", "lat", "lon", "requesttime")
STATUS_EVENT_COLUMNS = ("driverid", "requesttime", "active")


def is_post_for_topic(topic: str) -> Column:
    """Return whether a form post's endpoint maps to `topic`."""
    return col("endpoint").isin(*TOPIC_ENDPOINTS[topic])


def encode_request(riderid: Column, lat: Column, lon: Column, time_col: str) -> Column:
    return _encode_json_payload(
        riderid=riderid, lat=lat, lon=lon, requestTime=iso_text(time_col)
    )


def encode_status(driverid: Column, active: Column, time_col: str) -> Column:
    return _encode_json_payload(
        driverid=driverid, requestTime=iso_text(time_col), active=active
    )


def encode_posts(posts: DataFrame) -> DataFrame:
    """Add each post's `topic` and `payload`. The payload is null if the post is invalid."""
    parsed_posts = posts.withColumns(
        {
            "_riderid": parse_integer("riderid"),
            "_driverid": parse_integer("driverid"),
            "_lat": parse_decimal("lat"),
            "_lon": parse_decimal("lon"),
        }
    )
    request = encode_request(col("_riderid"), col("_lat"), col("_lon"), "received_at")
    is_active = col("endpoint") == ACTIVATE_ENDPOINT
    status = encode_status(col("_driverid"), is_active, "received_at")
    is_rider_post = is_post_for_topic(RIDER_TOPIC)
    is_driver_post = is_post_for_topic(DRIVER_TOPIC)
    return parsed_posts.select(
        *posts.columns,
        when(is_rider_post, RIDER_TOPIC)
        .when(is_driver_post, DRIVER_TOPIC)
        .alias("topic"),
        prevent_inlining(
            when(is_rider_post, request).when(is_driver_post, status)
        ).alias("payload"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse payloads into a `valid` flag and the fields of both event types (null if invalid).

    A valid payload is one complete UTF-8 JSON object with every key in its topic's schema, correct
    JSON types, a valid timestamp and coordinates in range. Messages on other topics are always
    invalid. Only invalid messages keep their `payload`.
    """
    request, status = (
        when(col("topic") == topic, parse_json_object("_text", PAYLOAD_FIELDS[topic]))
        for topic in (RIDER_TOPIC, DRIVER_TOPIC)
    )
    parsed = struct(request.alias("request"), status.alias("status"))
    time_text = coalesce("_json.request.requestTime", "_json.status.requestTime")
    is_request = all_present(
        *(f"_json.request.{name}" for name in REQUEST_COLUMNS)
    ) & on_globe("_json.request.lat", "_json.request.lon")
    is_status = all_present(*(f"_json.status.{name}" for name in STATUS_EVENT_COLUMNS))
    field_paths = {
        "riderid": "_json.request.riderid",
        "lat": "_json.request.lat",
        "lon": "_json.request.lon",
        "driverid": "_json.status.driverid",
        "active": "_json.status.active",
        "requesttime": "_time",
    }
    return (
        messages.withColumn("_text", try_validate_utf8(col("payload").cast("string")))
        .withColumn("_json", prevent_inlining(parsed))
        .withColumn("_time", prevent_inlining(parse_time(time_text, EVENT_TIME_FORMAT)))
        .withColumn("valid", isnotnull("_time") & (is_request | is_status))
        .select(
            *messages.columns,
            "valid",
            *(
                expr(f"IF(valid, {path}, NULL) AS {name}")
                for name, path in field_paths.items()
            ),
        )
        .withColumn("payload", expr("IF(valid, NULL, payload)"))
    )


def filter_valid_requests(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    return decoded.filter("riderid IS NOT NULL").select(*REQUEST_COLUMNS, *extra_cols)


def filter_valid_statuses(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    return decoded.filter("driverid IS NOT NULL").select(
        *STATUS_EVENT_COLUMNS, *extra_cols
    )


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(col("topic") == topic)


def _encode_json_payload(**fields: Column) -> Column:
    """Serialize `fields` as a UTF-8 JSON object, or return null if any value is missing."""
    event = struct(*(value.alias(key) for key, value in fields.items()))
    return when(all_present(*fields.values()), to_json(event).cast("binary"))
