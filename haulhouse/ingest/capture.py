"""Flatten change data capture (CDC) envelopes into topic records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, timestamp_millis, when
from pyspark.sql.streaming import StreamingQuery

from haulhouse import domain
from haulhouse.sources import inputs, schemas
from haulhouse.storage.scratch import new_work_location
from haulhouse.streaming import runner

_FLAT_RECORD = (
    f"log_position bigint, key_trip_id bigint, {schemas.CHANGE}, {schemas.UNDECLARED} string, "
    "topic string"
)


@dataclass(frozen=True)
class Capture:
    """CDC configuration: the tables to capture, as "schema.table", and their topic prefix."""

    tables: Sequence[str] = (domain.CAPTURED_TABLE,)
    topic_prefix: str = domain.TOPIC_PREFIX

    def selects(self) -> Column:
        """Return a predicate that matches envelopes from the captured tables."""
        predicate = lit(False)
        for name in self.tables:
            schema, _, table = name.partition(".")
            predicate |= (col("source_schema") == schema) & (
                col("source_table") == table
            )
        return predicate

    def changes(self, envelopes_df: DataFrame) -> DataFrame:
        """Return the envelopes from the captured tables, excluding tombstones."""
        return envelopes_df.filter(self.selects() & col("op").isNotNull())

    def unwrap(self, envelopes_df: DataFrame) -> DataFrame:
        """Flatten each captured envelope into one record. Supports batch and streaming input.

        A delete emits the row's before image, flagged as deleted. The tombstone that follows is
        kept, with its key but no row data. All row fields pass through, including undeclared ones.
        """
        is_delete = col("op") == "d"
        row_image = when(is_delete, col("before")).when(~is_delete, col("after"))
        topic = concat_ws(".", lit(self.topic_prefix), "source_schema", "source_table")
        return (
            envelopes_df.filter(self.selects())
            .withColumn("state", row_image)
            .select(
                topic.alias("topic"),
                "log_position",
                col("trip_id").alias("key_trip_id"),
                "state.*",
                is_delete.cast("string").alias("__deleted"),
                "ts_ms",
            )
        )

    def topic_records(self, envelopes_df: DataFrame) -> DataFrame:
        """Convert envelopes to single-partition topic records, for landing without a broker."""
        topic_metadata = {
            "record_offset": col("log_position"),
            "topic_partition": lit(0).cast("bigint"),
            "arrived_at": timestamp_millis("ts_ms"),
        }
        records_df = self.unwrap(envelopes_df).withColumns(topic_metadata)
        return records_df.drop("log_position", "key_trip_id", "ts_ms")

    def start(
        self, stream_df: DataFrame, location: str, every: str | None = None
    ) -> StreamingQuery:
        """Stream flattened envelopes to `location` exactly once, partitioned by topic."""
        writer = (
            self.unwrap(stream_df).writeStream.format("parquet").partitionBy("topic")
        )
        writer = writer.option("path", f"{location}/topics")
        return runner.start(writer, f"{location}/checkpoint", every)


def read_captured(
    spark: SparkSession, location: str, include_undeclared: bool = False
) -> DataFrame:
    """Read the flattened records that `Capture.start` wrote under `location`."""
    captured_df = spark.read.schema(_FLAT_RECORD).parquet(f"{location}/topics")
    extra_cols = [schemas.UNDECLARED] if include_undeclared else []
    return captured_df.select(
        "topic", "log_position", "key_trip_id", *schemas.CHANGE_FIELDS, *extra_cols
    )


def read_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trip inserts, updates, deletes and snapshot reads from the change log in `data_dir`."""
    return Capture().changes(inputs.CHANGE_LOG.read(spark, data_dir))


def capture_unwrap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return the captured table's flattened records."""
    location = new_work_location(spark, "capture")
    Capture().start(
        inputs.CHANGE_LOG.feed(data_dir).envelopes(spark), location
    ).awaitTermination()
    return read_captured(spark, location)
