"""Jobs that produce to, consume from and monitor the RIDER and DRIVER topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window

from hailgrid import schemas
from hailgrid.functions.times import WINDOW_SECONDS, floor_time, seconds_between
from hailgrid.operators import messages
from hailgrid.sources.fleet_tables import StatusTable
from hailgrid.sources.kafka import KafkaTopics
from hailgrid.sources.stores import Journal
from hailgrid.streaming.job import ParquetSink, MicroBatchJob, RunningAggregate
from hailgrid.workspace import ensure_min_partitions, run_concurrently


class Publisher(MicroBatchJob):
    """Encodes form posts as topic messages and quarantines invalid posts in `refused`.

    Messages go to the `published` journal, a file-based substitute for the topics that never
    stores a post twice. If a `broker` is given, they are also sent to Kafka.
    """

    def __init__(
        self, posts: DataFrame, folder: str, broker: KafkaTopics | None = None
    ):
        super().__init__(messages.encode_posts(posts), folder)
        self.published = Journal(
            self.spark, f"{folder}/topic_messages", schemas.TOPIC_MESSAGES
        )
        self.refused = Journal(self.spark, f"{folder}/refused", schemas.FORM_POSTS)
        self._broker = broker

    def result(self) -> DataFrame:
        return self.published.read()

    def _process(self, posts: DataFrame, batch_id: int) -> None:
        accepted = posts.filter("payload IS NOT NULL").selectExpr(
            "post_id AS message_id", "topic", "received_at AS broker_time", "payload"
        )
        run_concurrently(
            self.spark,
            lambda: self.published.append(batch_id, accepted),
            lambda: self.refused.append(batch_id, posts.filter("payload IS NULL")),
        )
        if self._broker:
            self._broker.append(batch_id, self.published.read([batch_id]))


class Intake(MicroBatchJob):
    """Decodes both topics into one Parquet journal, preserving the payload of invalid messages.

    Requests and statuses are committed atomically, so a reader never sees one ahead of the other.
    """

    def __init__(self, topic_messages: DataFrame, folder: str):
        subscribed = topic_messages.filter(col("topic").isin(*messages.PAYLOAD_FIELDS))
        super().__init__(subscribed, folder)
        self.landed = Journal(
            self.spark, f"{folder}/landed", messages.decode(subscribed).schema
        )

    def result(self) -> DataFrame:
        return self.landed.read()

    def rejected(self) -> DataFrame:
        return self.result().filter("NOT valid").select(self.stream.columns)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.landed.append(batch_id, messages.decode(ensure_min_partitions(batch_df)))


class RequestLanding(ParquetSink):
    """Writes deduplicated RIDER messages to `outcome=landed` or, with their payload, `rejected`."""

    def __init__(self, topic_messages: DataFrame, folder: str):
        requests = messages.filter_by_topic(topic_messages, messages.RIDER_TOPIC)
        classified = messages.decode(_deduplicate_messages(requests)).selectExpr(
            "message_id",
            "IF(valid, 'landed', 'rejected') AS outcome",
            *messages.REQUEST_COLUMNS,
            "broker_time",
            "payload",
        )
        super().__init__(classified, folder, partition_by=["outcome"])


class DriverPool(MicroBatchJob):
    """Maintains a `StatusTable` from the DRIVER topic. The table is the job's only state."""

    def __init__(self, topic_messages: DataFrame, folder: str):
        super().__init__(topic_messages, folder)
        self.table = StatusTable(self.spark, folder)

    def result(self) -> DataFrame:
        return self.table.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge_messages(batch_id, ensure_min_partitions(batch_df))


class TopicHealth(RunningAggregate):
    """Counts redelivered, invalid and late messages per topic and two-minute arrival window."""

    def __init__(self, topic_messages: DataFrame, folder: str):
        # Union deduplicated, validated messages with all deliveries so one aggregation counts both.
        decoded = messages.decode(_deduplicate_messages(topic_messages))
        events = decoded.select(
            "broker_time", "topic", "valid", "requesttime"
        ).unionByName(
            topic_messages.select("broker_time", "topic"), allowMissingColumns=True
        )
        is_late = col("requesttime") < floor_time("broker_time", WINDOW_SECONDS)
        metrics = events.groupBy(
            window("broker_time", f"{WINDOW_SECONDS} seconds"), "topic"
        ).agg(
            expr("count_if(valid IS NULL) AS n_deliveries"),
            count("valid").alias("n_messages"),
            expr("count_if(NOT valid) AS n_invalid"),
            count_if(is_late).alias("n_late"),
            F.max(seconds_between("requesttime", "broker_time")).alias("max_lag"),
        )
        flattened = metrics.selectExpr(
            "window.start AS window_start", "* EXCEPT (window)"
        )
        super().__init__(flattened, folder, ["window_start", "topic"])


def _deduplicate_messages(topic_messages: DataFrame) -> DataFrame:
    return topic_messages.dropDuplicates(["message_id", "topic"])
