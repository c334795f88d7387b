"""Base classes for starting and resuming streaming jobs and reading their output."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hailgrid.sources.stores import Changelog
from hailgrid.workspace import pinned_shuffle_width, short_lived_tables


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when recreated with the same folder."""

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    def start(self, trigger_interval: str = "1 second") -> StreamingQuery:
        """Run in the background until the returned query is stopped."""
        return self._start(processingTime=trigger_interval)

    def catch_up(self) -> Self:
        """Process all available input, then stop."""
        self._start(availableNow=True).awaitTermination()
        return self

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the input processed so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the writer for `stream`. The sink must be idempotent on micro-batch replay."""

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # The state partition count is fixed at first start, and AQE never coalesces the partitions.
        with pinned_shuffle_width(self.stream):
            return writer.trigger(**trigger).start()


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch with batch operators via `foreachBatch`."""

    output_mode = "append"

    @abstractmethod
    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Temporary tables created here are removed afterwards."""

    def _writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_tables(self.spark):
                self._process(batch_df, batch_id)

        return self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )


class ParquetSink(StreamJob):
    """Appends a stream to a Parquet folder with exactly-once semantics."""

    def __init__(
        self, stream: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(stream, folder)
        self.path = f"{folder}/table"
        self._partition_by = partition_by

    def result(self) -> DataFrame:
        output_df = self.spark.read.schema(self.stream.schema).parquet(self.path)
        return output_df.select(self.stream.columns)

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy(*self._partition_by)


class RunningAggregate(MicroBatchJob):
    """Persists a streaming aggregation incrementally, writing only the changed rows."""

    output_mode = "update"

    def __init__(self, aggregated: DataFrame, folder: str, keys: Sequence[str]):
        super().__init__(aggregated, folder)
        self.table = Changelog(self.spark, f"{folder}/table", aggregated.schema, keys)

    def result(self) -> DataFrame:
        return self.table.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Already written before a restart, but Spark must run the batch to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.update(batch_id, batch_df)
