"""Incremental sessionisation of truck loads from the change topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, timestamp_micros

from haulhouse.functions.times import HOUR, WEEK, period_number, seconds_between
from haulhouse.functions.trips import clean_code, is_live
from haulhouse.operators.following import Backlog
from haulhouse.operators.merge import append_new_rows
from haulhouse.sources.inputs import read_topic_stream
from haulhouse.storage.scratch import materialize
from haulhouse.storage.tables import Snapshot
from haulhouse.streaming.runner import TopicJob

SESSION_GAP_SECONDS = 2 * HOUR

# Partition each session by the first and last week in which a new load could be merged into it.
_WEEK_RANGE_PARTITION_EXPR = (
    f"concat(floor((unix_seconds(first_load) - {SESSION_GAP_SECONDS}) / {WEEK}), '_', "
    f"floor((unix_seconds(last_load) + {SESSION_GAP_SECONDS}) / {WEEK}))"
)


class WorkSessions(TopicJob):
    """Groups each truck's loads into sessions separated by gaps of more than two hours.

    A late-arriving load that bridges two existing sessions merges them.
    """

    def prepare(self, records_df: DataFrame) -> DataFrame:
        loads_df = records_df.filter(is_live()).select(
            "trip_id",
            clean_code("equipment_id").alias("truck_id"),
            timestamp_micros("load_timestamp").alias("loaded_at"),
        )
        return loads_df.dropna()

    def update(self, batch_df: DataFrame) -> None:
        loads = self.trip_table("loads")
        sessions = self.table("sessions", _WEEK_RANGE_PARTITION_EXPR)
        append_new_rows(loads, batch_df)
        base = sessions.snapshot()
        backlog = Backlog(loads, sessions)
        merged_df, blocks = _merge_loads_into_sessions(base, backlog.signed())
        sessions.commit(base, merged_df, blocks, backlog.receipt)

    def read(self) -> DataFrame:
        return self.table("sessions", _WEEK_RANGE_PARTITION_EXPR).read()


def merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge each truck's partial sessions that overlap or are within the session gap.

    Sessions are hours apart, so the rows per truck are bounded by the time span, not the load count.
    """
    truck_window = Window.partitionBy("truck_id").orderBy("first_load", "last_load")
    prev_end = F.max("last_load").over(
        truck_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.withColumn(
            "after_pause", seconds_between(prev_end, "first_load") > SESSION_GAP_SECONDS
        )
        .withColumn("session", count_if("after_pause").over(truck_window))
        .groupBy("truck_id", "session")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            F.sum("loads").alias("loads"),
        )
        .drop("session")
    )


def _merge_loads_into_sessions(
    sessions: Snapshot, loads_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the merged sessions and the IDs of the existing partitions that they replace."""
    # Pre-aggregate into time buckets of one session gap; loads in a bucket always share a session.
    partial_sessions_df = (
        loads_df.groupBy(
            "truck_id", period_number("loaded_at", SESSION_GAP_SECONDS).alias("period")
        )
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
            F.sum("sign").alias("loads"),
        )
        .filter("loads > 0")
        .drop("period")
    )
    if not sessions.exists:
        return merge_sessions(partial_sessions_df), []
    partial_sessions_df = materialize(partial_sessions_df)
    incoming_blocks = sessions.blocks_of(partial_sessions_df)
    blocks = [
        block
        for block in sessions.folders
        if any(_week_ranges_overlap(block, other) for other in incoming_blocks)
    ]
    return (
        merge_sessions(sessions.read(blocks).unionByName(partial_sessions_df)),
        blocks,
    )


def _week_ranges_overlap(block: str, other: str) -> bool:
    first, last = map(int, block.split("_"))
    other_first, other_last = map(int, other.split("_"))
    return first <= other_last and other_first <= last


def stream_truck_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and return each truck's work sessions."""
    return WorkSessions(spark).catch_up(read_topic_stream(spark, data_dir))
