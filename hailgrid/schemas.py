"""Table schemas. Timestamps are instants, coordinates are in degrees and durations in seconds."""

ZONES = "movement_id BIGINT, city STRING, display_name STRING, geometry STRING"
ZONE_FILES = "file_id BIGINT, city STRING, geojson STRING"
TRAVEL_TIMES = (
    "sourceid BIGINT, destid BIGINT, hod INT, "
    "mean_travel_time DOUBLE, standard_deviation_travel_time DOUBLE, "
    "geometric_mean_travel_time DOUBLE, geometric_standard_deviation_travel_time DOUBLE"
)
TRAVERSALS = "hexid STRING, daytype STRING, traversals INT, wktgeometry STRING"
TAXI_TRIPS = (
    "trip_id BIGINT, origin_block_latitude DOUBLE, origin_block_longitude DOUBLE, "
    "origin_blockname STRING, origindatetime_tr STRING, "
    "destination_block_latitude DOUBLE, destination_block_longitude DOUBLE, duration INT"
)
RIDER_REQUESTS = "riderid BIGINT, lat DOUBLE, lon DOUBLE, requesttime TIMESTAMP"
DRIVER_STATUS = "driverid BIGINT, requesttime TIMESTAMP, active BOOLEAN"
DRIVER_PINGS = "driverid BIGINT, pingtime TIMESTAMP, lat DOUBLE, lon DOUBLE"
TOPIC_MESSAGES = (
    "message_id BIGINT, topic STRING, broker_time TIMESTAMP, payload BINARY"
)
FORM_POSTS = (
    "post_id BIGINT, received_at TIMESTAMP, endpoint STRING, "
    "riderid STRING, driverid STRING, lat STRING, lon STRING"
)
ROUTE_QUOTES = (
    "quote_id BIGINT, batch_id BIGINT, batch_time TIMESTAMP, riderid BIGINT, driverid BIGINT, "
    "pickup_lat DOUBLE, pickup_lon DOUBLE, driver_lat DOUBLE, driver_lon DOUBLE, actualtime BIGINT"
)
PLAN_PAIRS = (
    "plan_id BIGINT, batch_id BIGINT, batch_time TIMESTAMP, "
    "riderid BIGINT, driverid BIGINT, executed BOOLEAN"
)
CITY_TIME_ZONES = "entry_id BIGINT, city STRING, time_zone STRING"

INPUT_TABLES = {
    "zones": ZONES,
    "zone_files": ZONE_FILES,
    "travel_times": TRAVEL_TIMES,
    "traversals": TRAVERSALS,
    "taxi_trips": TAXI_TRIPS,
    "rider_requests": RIDER_REQUESTS,
    "driver_status": DRIVER_STATUS,
    "driver_pings": DRIVER_PINGS,
    "topic_messages": TOPIC_MESSAGES,
    "form_posts": FORM_POSTS,
    "route_quotes": ROUTE_QUOTES,
    "plan_pairs": PLAN_PAIRS,
    "city_time_zones": CITY_TIME_ZONES,
}

# Base tables whose schemas differ from their raw source files.
CELLS = "hexid STRING, daytype STRING, traversals INT, lat DOUBLE, lon DOUBLE"
PICKUPS = "lat DOUBLE, lon DOUBLE, date TIMESTAMP"
ZONE_BOUNDARIES = (
    "movement_id BIGINT, city STRING, display_name STRING, "
    "geometry_type STRING, n_rings INT, n_points INT, geometry STRING"
)

# Dispatch outcomes: one row per rider per batch.
OUTCOMES = (
    "batch_time TIMESTAMP, riderid BIGINT, city STRING, requesttime TIMESTAMP, "
    "pickup_lat DOUBLE, pickup_lon DOUBLE, outcome STRING, "
    "driverid BIGINT, driver_lat DOUBLE, driver_lon DOUBLE, cost DOUBLE"
)
