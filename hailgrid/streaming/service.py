"""End-to-end service: base tables, topic ingestion and continuous dispatch in one data folder."""

from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from hailgrid.dispatch.drawn import SampledPositions
from hailgrid.dispatch.policy import GREEDY, DispatchPolicy
from hailgrid.functions.times import batch_time_of
from hailgrid.operators import messages
from hailgrid.operators.dashboard import ServiceViews
from hailgrid.operators.zone_index import ZoneIndex
from hailgrid.sources.base_tables import BaseTables
from hailgrid.streaming.dispatcher import Dispatcher
from hailgrid.streaming.topics import Intake, Publisher


class Maps(NamedTuple):
    """Preloaded base tables. The activity cells are required only for position imputation."""

    zones: DataFrame
    travel_times: DataFrame
    cells: DataFrame | None = None


class DispatchService:
    """Dispatches rides from topic messages, using preloaded `Maps` or a raw data folder.

    Events are assigned to batches by broker arrival time. A service recreated with the same
    `data_folder` resumes from its checkpoints. `lateness_seconds` must cover how far out of
    `broker_time` order messages can arrive. With `wall_clock`, which a live service requires,
    windows also close as processing time advances; the lateness must then cover ingestion lag too.
    With `impute`, drivers who never sent a position are dispatched from a sampled activity cell.
    """

    def __init__(
        self,
        maps: Maps | str,
        topic_messages: DataFrame,
        pings: DataFrame,
        data_folder: str,
        policy: DispatchPolicy = DispatchPolicy(GREEDY),
        lateness_seconds: int = 0,
        multiline: bool = False,
        wall_clock: bool = False,
        impute: bool = False,
    ):
        spark = topic_messages.sparkSession
        if isinstance(maps, str):
            tables = BaseTables(spark, f"{data_folder}/base")
            tables.load_all(maps, multiline)
            maps = Maps(
                tables.zones.read(), tables.travel_times.read(), tables.cells.read()
            )
        self.intake = Intake(topic_messages, f"{data_folder}/intake")
        ingested = self.intake.landed.stream()
        index = ZoneIndex.build(maps.zones)
        # Invalid messages have null fields and are unusable, but still advance broker time.
        requests, statuses = (
            messages.filter_by_topic(ingested, topic).select(*fields, "broker_time")
            for topic, fields in (
                (messages.RIDER_TOPIC, messages.REQUEST_COLUMNS),
                (messages.DRIVER_TOPIC, messages.STATUS_EVENT_COLUMNS),
            )
        )
        self.dispatcher = Dispatcher(
            requests,
            statuses,
            pings,
            index,
            maps.travel_times,
            f"{data_folder}/dispatch",
            policy,
            lateness_seconds,
            clock=spark.readStream.format("rate").load() if wall_clock else None,
            drawn=SampledPositions(maps.cells, index) if impute else None,
        )

    def start(self, trigger_interval: str = "10 seconds") -> list[StreamingQuery]:
        """Run until the returned queries are stopped, checking for closed windows each trigger."""
        return [self.intake.start("1 second"), self.dispatcher.start(trigger_interval)]

    def catch_up(self) -> Self:
        """Process all available messages, then stop."""
        self.intake.catch_up()
        self.dispatcher.catch_up()
        return self

    def finish(self, keep_newest_open: bool = False) -> Self:
        """Dispatch open windows immediately, optionally leaving the broker's current one open."""
        self.dispatcher.finish(keep_newest_open)
        return self

    def result(self) -> DataFrame:
        return self.dispatcher.result()

    def views(self) -> ServiceViews:
        """Return the current roster, positions, waiting riders and map layers, even mid-run."""
        return self.dispatcher.views()


class FormService(DispatchService):
    """A `DispatchService` that accepts web form posts through an upstream `Publisher`."""

    def __init__(
        self,
        maps: Maps | str,
        posts: DataFrame,
        pings: DataFrame,
        data_folder: str,
        **options: Any,
    ):
        self.publisher = Publisher(posts, f"{data_folder}/publisher")
        super().__init__(
            maps, self.publisher.published.stream(), pings, data_folder, **options
        )

    def start(self, trigger_interval: str = "10 seconds") -> list[StreamingQuery]:
        return [self.publisher.start("1 second"), *super().start(trigger_interval)]

    def catch_up(self) -> Self:
        self.publisher.catch_up()
        return super().catch_up()

    def account(self) -> DataFrame:
        """Return the outcome of every post.

        The outcome is 'refused' by the publisher, 'rejected' during ingestion, 'status' for a
        driver status update, 'superseded' by the rider's later request in the same window,
        'waiting' if not yet dispatched, or otherwise the dispatch outcome.
        """
        ingested = self.intake.result().select(
            col("message_id").alias("post_id"),
            "valid",
            *messages.REQUEST_COLUMNS,
            when(isnotnull("riderid"), batch_time_of("broker_time")).alias(
                "batch_time"
            ),
        )
        request_outcomes = (
            ingested.filter("riderid IS NOT NULL")
            .groupBy("batch_time", "riderid")
            .agg(expr("max(struct(requesttime, lat, lon, post_id)).post_id AS post_id"))
            .join(self.result(), ["batch_time", "riderid"], "left")
            .selectExpr(
                "post_id",
                "ifnull(outcome, 'waiting') AS fate",
                "city",
                "driverid",
                "cost",
            )
        )
        published = ingested.join(request_outcomes, "post_id", "left").selectExpr(
            "post_id",
            """CASE WHEN NOT valid THEN 'rejected'
                    WHEN riderid IS NULL THEN 'status'
                    ELSE coalesce(fate, 'superseded') END AS outcome""",
            *("batch_time", "riderid", "city", "driverid", "cost"),
        )
        refused = self.publisher.refused.read().selectExpr(
            "post_id", "'refused' AS outcome"
        )
        return published.unionByName(refused, allowMissingColumns=True)
