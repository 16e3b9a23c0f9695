"""Append-only outputs that deduplicate records with no time limit on late duplicates."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.functions.trips import is_live, is_long_cycle
from haulhouse.operators.merge import append_new_rows
from haulhouse.sources.inputs import read_topic_stream
from haulhouse.sources.schemas import CHANGE_FIELDS, TIME_FIELDS
from haulhouse.sources.trips import completed, standardise, with_timestamps
from haulhouse.streaming.runner import TopicJob


class FirstSeenWriter(TopicJob):
    """Appends each prepared row to an output table, skipping duplicates."""

    def update(self, batch_df: DataFrame) -> None:
        append_new_rows(self.trip_table("output"), batch_df)

    def read(self) -> DataFrame:
        return self.trip_table("output").read()


class DistinctChanges(FirstSeenWriter):
    """Deduplicates redelivered and re-sent changes. Deletes and tombstones count as changes."""

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return records_df.select(*CHANGE_FIELDS)


class LongCycleAlerts(FirstSeenWriter):
    """Emits one alert per abnormally long cycle.

    A corrected timestamp or truck ID emits a new alert. Alerts are never retracted.
    """

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return (
            standardise(with_timestamps(completed(records_df.filter(is_live()))))
            .filter(is_long_cycle())
            .select("trip_id", "truck_id", *TIME_FIELDS, "cycle_time_minutes")
        )


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and return its deduplicated changes."""
    return DistinctChanges(spark).catch_up(read_topic_stream(spark, data_dir))


def stream_long_cycle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and return alerts for cycles longer than two hours."""
    return LongCycleAlerts(spark).catch_up(read_topic_stream(spark, data_dir))
