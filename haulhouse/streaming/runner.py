"""Streaming query helpers and the base class for jobs that incrementally update tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulhouse.storage.scratch import scratch_scope, new_work_location
from haulhouse.storage.tables import Table, build_trip_block_expression


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    `every` is the trigger interval, such as "5 minutes". If set, the query runs until stopped;
    otherwise it processes the available input and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `handler` on each micro-batch, then releases its scratch data.

    The last batch may be replayed after a restart, so `handler` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


class TopicJob(ABC):
    """Base class for jobs that maintain tables under one location from the change topic.

    Changes can arrive days late and must not be dropped, so no watermark could safely evict
    per-trip state. State is therefore kept in tables, where old trips add no processing cost,
    rather than in Spark's state store. Results do not depend on batch boundaries, batch order or
    restarts.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_work_location(spark, type(self).__name__)
        self._tables: dict[str, Table] = {}

    @abstractmethod
    def prepare(self, records_df: DataFrame) -> DataFrame:
        """Transform the stream of topic records into the input for `update`."""

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Apply one prepared micro-batch to the tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result. Safe to call while the query is running."""

    def start(
        self,
        records_df: DataFrame,
        every: str | None = None,
        cache_batches: bool = False,
    ) -> StreamingQuery:
        """Start or resume the job on a stream of topic records.

        A merge scans its batch several times. Rereading files is faster than caching them; set
        `cache_batches` for sources that are expensive to reread, such as a message broker.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            try:
                self.update(batch_df.persist() if cache_batches else batch_df)
            finally:
                batch_df.unpersist()

        writer = for_each_batch(self.prepare(records_df), process_batch)
        return start(
            writer.outputMode(self.output_mode), f"{self.location}/checkpoint", every
        )

    def catch_up(self, records_df: DataFrame) -> DataFrame:
        """Process all currently available records and return the result."""
        self.start(records_df).awaitTermination()
        return self.read()

    def table(self, name: str, block_by: str | None = None) -> Table:
        """Return the named table under the job's location."""
        if name not in self._tables:
            self._tables[name] = Table(self.spark, f"{self.location}/{name}", block_by)
        return self._tables[name]

    def trip_table(self, name: str) -> Table:
        """Return the named job table, partitioned by trip ID range."""
        return self.table(name, build_trip_block_expression(self.spark))
