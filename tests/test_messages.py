"""Form posts, payloads and time texts. All are made up for the tests, many broken on purpose."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from hailgrid import schemas
from hailgrid.functions import parsing, times
from hailgrid.operators import messages
from hailgrid.plans import streams
from hailgrid.sources import kafka
from tests.support import at, bag, records, rows, table

REQUEST = (
    '{"riderid": 7, "lat": 38.5, "lon": -77, "requestTime": "2024-03-01T07:00:01.25"}'
)
STATUS = '{"driverid": 3, "requestTime": "2024-03-01T07:00:00", "active": true}'


def apply_and_collect(spark, function, texts):
    result = table(spark, "text STRING", [(text,) for text in texts]).select(
        "text", function("text")
    )
    return dict(result.collect())


def decoded(spark, topic, payloads):
    raw_messages = [
        (n, topic, at(0), payload.encode() if isinstance(payload, str) else payload)
        for n, payload in enumerate(payloads)
    ]
    return messages.decode(table(spark, schemas.TOPIC_MESSAGES, raw_messages))


def test_parse_integer(spark):
    valid = {
        " +12 ": 12,
        "-0": 0,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(
        [str(2**63), "1.0", "1e3", "", " ", None, "1\n", "\t1", "١٢", "1 2", "+"]
    )
    assert (
        apply_and_collect(spark, parsing.parse_integer, valid | invalid)
        == valid | invalid
    )


def test_parse_decimal(spark):
    valid = {" -1.5 ": -1.5, "3.": 3, ".5": 0.5, "+3.4e+01": 34, "500": 500}
    invalid = dict.fromkeys(
        ["1,5", "nan", "inf", "Infinity", "1e999", "35°", "1d", "0x1p3", ".", "", None]
    )
    assert (
        apply_and_collect(spark, parsing.parse_decimal, valid | invalid)
        == valid | invalid
    )


def test_parse_pickup_time(spark):
    valid = {
        "02/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "03/10/2024 02:30": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "02/30/2024 07:00",
        "02/01/2024 24:00",
        "2/5/2024 7:00",
        " 02/20/2024 13:05",
        "",
        None,
    ]
    invalid += [
        "02/14/2024 09:15:30",
        "02/14/2024 09:15\n",
        "13/01/2024 00:00",
        "01/01/0000 00:00",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        apply_and_collect(
            spark,
            lambda text: times.parse_time(text, times.PICKUP_TIME_FORMAT),
            expected,
        )
        == expected
    )


def test_parse_time_accepts_custom_format(spark):
    unpadded_format = ("M/d/yyyy H:mm", r"[\d/]+ [\d:]+")
    parsed = apply_and_collect(
        spark, lambda text: times.parse_time(text, unpadded_format), ["1/5/2019 7:00"]
    )
    assert parsed == {"1/5/2019 7:00": datetime(2019, 1, 5, 7)}


def test_timestamp_formatting_batch_windows_and_hour_of_day(spark):
    # The second timestamp is in the session time zone's DST gap; the third is before the epoch.
    timestamps = [
        at(120),
        datetime(2024, 3, 10, 2, 30, 0, 50),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    result = table(spark, "t TIMESTAMP", [(t,) for t in timestamps]).select(
        times.iso_text("t"),
        times.time_label("t"),
        times.batch_time_of("t"),
        times.hour_of_day("t"),
        times.hour_of_day("t", "Asia/Tokyo"),
    )
    window_ends = [at(240), datetime(2024, 3, 10, 2, 32), datetime(1970, 1, 1)]
    assert rows(result) == bag(
        *(
            (t.isoformat(), f"{t:%Y%m%d-%H%M%S-%f}", end, t.hour, (t.hour + 9) % 24)
            for t, end in zip(timestamps, window_ends)
        )
    )


def test_decode_ignores_key_order_whitespace_and_extra_keys(spark):
    reordered = json.dumps(dict(reversed(json.loads(REQUEST).items())), indent=2)
    with_extra_keys = REQUEST.replace("{", '{"active": "é", "client": {"lat": [1]}, ')
    result = decoded(spark, "RIDER", [REQUEST, f" {reordered}\n", with_extra_keys])
    assert rows(result, "valid", *messages.REQUEST_COLUMNS) == bag(
        *[(True, 7, 38.5, -77, at(1.25))] * 3
    )


def test_malformed_requests_are_marked_invalid(spark):
    replacements = [
        ("7,", '"7",'),
        ("7,", "7.0,"),
        ("7,", "null,"),
        ("7,", f"{2**63},"),
        ("38.5", '"38.5"'),
        ("38.5", '"NaN"'),
        ("38.5", "NaN"),
        ("38.5", "90.01"),
        ("-77", "-181"),
        ("riderid", "RiderId"),
        ("03-01", "02-30"),
        ("T07", "T24"),
        ("T07", " 07"),
        (".25", ".2500000"),
        (".25", ".25Z"),
        (".25", "."),
        ('"', "'"),
    ]
    payloads = [REQUEST.replace(*replacement) for replacement in replacements]
    payloads += [
        REQUEST + suffix
        for suffix in ("x", "]", ",", REQUEST, f",{REQUEST}", ',{"_seal":0}]')
    ]
    payloads += [
        None,
        "",
        "null",
        "7",
        f"[{REQUEST}]",
        REQUEST[:-1],
        STATUS,
        REQUEST.encode("utf-16"),
    ]
    payloads.append(REQUEST.encode().replace(b"{", b'{"note": "\xff", '))
    result = decoded(spark, "RIDER", payloads)
    assert rows(result, "valid", *messages.REQUEST_COLUMNS) == bag(
        *[(False, None, None, None, None)] * len(payloads)
    )


@pytest.mark.parametrize(
    ("topic", "n_valid"), [("DRIVER", 1), ("driver", 0), ("RIDER", 0)]
)
def test_statuses_require_driver_topic_and_json_boolean(spark, topic, n_valid):
    payloads = [STATUS, STATUS.replace("true", '"true"'), STATUS.replace("true", "1")]
    assert rows(messages.filter_valid_statuses(decoded(spark, topic, payloads))) == bag(
        *[(3, at(0), True)] * n_valid
    )


def test_form_posts_round_trip_through_kafka_records(spark):
    posts = [
        (
            1,
            at(0.000001),
            "/rider/request",
            " +5000000001",
            "x",
            "0.1",
            "-1.2345678901234567e2",
        ),
        (2, at(1), "/driver/activate", None, "9", None, None),
        (3, at(2), "/driver/deactivate", "junk", "9", None, None),
        (4, at(3), "/Driver/Activate", None, "9", None, None),
        (5, at(4), "/rider/request", "5", None, "1,5", "2"),
    ]
    encoded = messages.encode_posts(table(spark, schemas.FORM_POSTS, posts))
    assert rows(encoded.filter("payload IS NULL"), "post_id") == bag((4,), (5,))

    producer_records = kafka.to_kafka_records(
        encoded.filter("payload IS NOT NULL").withColumnRenamed("post_id", "message_id")
    )
    consumer_records = producer_records.withColumns(
        {
            "partition": lit(1),
            "offset": col("key").cast("bigint"),
            "timestamp": lit(at(9)),
        }
    )
    received = messages.decode(kafka.from_kafka_records(consumer_records))
    assert rows(messages.filter_valid_requests(received, "message_id")) == bag(
        (5000000001, 0.1, -123.45678901234567, at(0.000001), 2**48 + 1)
    )
    assert rows(messages.filter_valid_statuses(received)) == bag(
        (9, at(1), True), (9, at(2), False)
    )


def test_published_rider_events_match_valid_posts(spark, four_cities, sql):
    expected = {}
    for post in records(sql.sql("FROM form_posts WHERE endpoint = '/rider/request'")):
        try:
            event = {
                "riderid": int(post["riderid"]),
                "lat": float(post["lat"]),
                "lon": float(post["lon"]),
            }
            json.dumps(event, allow_nan=False)
        except (TypeError, ValueError):
            continue
        if -(2**63) <= event["riderid"] < 2**63:
            expected[post["post_id"]] = event | {
                "requestTime": post["received_at"].isoformat()
            }

    published = streams.publish_rider_events(spark, four_cities).collect()
    assert len(published) == len(expected)
    for row in published:
        assert json.loads(row.payload) == expected[row.post_id]
        assert tuple(row)[1:-1] == ("RIDER", *expected[row.post_id].values())
