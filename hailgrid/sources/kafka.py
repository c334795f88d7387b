"""Kafka alternative to file-based topics. Requires the `spark-sql-kafka-0-10` package."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators.messages import DRIVER_TOPIC, RIDER_TOPIC


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Ids pack partition and offset and are unique per topic."""
    return records.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS message_id",
        "topic",
        "timestamp AS broker_time",
        "value AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by id so consumers can detect redeliveries."""
    return messages.selectExpr("topic", "string(message_id) AS key", "payload AS value")


class KafkaTopics:
    """The RIDER and DRIVER Kafka topics, with the `stream` and `append` interface of a `Journal`.

    Spark's Kafka sink provides at-least-once delivery. Duplicate events do not affect dispatch.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str):
        self._spark = spark
        self._options = {"kafka.bootstrap.servers": bootstrap_servers}

    def stream(self, messages_per_trigger: int = 10_000_000) -> DataFrame:
        reader = self._spark.readStream.format("kafka").options(**self._options)
        reader = reader.option("maxOffsetsPerTrigger", messages_per_trigger)
        topics = f"{RIDER_TOPIC},{DRIVER_TOPIC}"
        return from_kafka_records(
            reader.load(subscribe=topics, startingOffsets="earliest")
        )

    def append(self, _part: int, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(**self._options).save()
