"""Detection of unfinished trips that stop receiving updates on the change topic."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from haulhouse.functions.times import HOUR, seconds_between
from haulhouse.functions.trips import is_completed, is_live
from haulhouse.operators.following import Backlog
from haulhouse.operators.merge import rewrite_groups
from haulhouse.operators.ordered import Grouping, next_row
from haulhouse.sources.inputs import read_topic_stream
from haulhouse.sources.schemas import TOPIC_ORDER
from haulhouse.streaming.runner import TopicJob

STALL_SECONDS = 2 * HOUR


class StalledTrips(TopicJob):
    """Reports every gap of more than two hours after a record that left its trip unfinished.

    Open gaps are measured against stream time (the latest arrival time seen), so a stall is reported
    as soon as other trips' records advance stream time past the threshold. A late record can split
    a gap, so each trip's full arrival timeline is retained.
    """

    def prepare(self, records_df: DataFrame) -> DataFrame:
        is_unfinished = (is_live().eqNullSafe(True) & ~is_completed()).alias(
            "unfinished"
        )
        return records_df.select(
            "trip_id", *TOPIC_ORDER, "arrived_at", "current_status", is_unfinished
        )

    def update(self, batch_df: DataFrame) -> None:
        def rebuild_timeline(existing_df: DataFrame | None) -> DataFrame:
            arrivals_df = (
                batch_df
                if existing_df is None
                else batch_df.union(existing_df.select(*batch_df.columns))
            )
            with_next_df = Grouping.measure(arrivals_df, "trip_id").scan_distinct(
                arrivals_df, ["arrived_at", *TOPIC_ORDER], later=next_row("arrived_at")
            )
            return with_next_df.select(
                *batch_df.columns, col("later.arrived_at").alias("resumed_at")
            )

        rewrite_groups(
            self.trip_table("timeline"), batch_df.select("trip_id"), rebuild_timeline
        )
        self._report()

    def read(self) -> DataFrame:
        return self.trip_table("stalls").read()

    def _report(self) -> None:
        """Recompute stalls in partitions that changed or had an open gap within the threshold."""
        table = self.trip_table("stalls")
        base = table.snapshot()
        backlog = Backlog(self.trip_table("timeline"), table)
        if not backlog:
            return

        timeline = backlog.latest
        blocks = {*backlog.blocks(), *base.properties.get("waiting", [])}
        arrivals_df = timeline.read(blocks)
        max_arrival = unix_micros(F.max("arrived_at"))
        stream_time = arrivals_df.select(
            greatest(max_arrival, lit(base.properties.get("clock")))
        ).first()[0]
        gap_end = coalesce(
            "resumed_at", timestamp_micros(lit(stream_time).cast("bigint"))
        )
        is_stall = seconds_between("arrived_at", gap_end) > STALL_SECONDS

        unfinished_df = arrivals_df.filter("unfinished")
        pending_blocks = timeline.blocks_of(
            unfinished_df.filter(isnull("resumed_at") & ~is_stall)
        )
        stalls_df = unfinished_df.filter(is_stall).select(
            "topic_partition",
            "record_offset",
            "trip_id",
            "current_status",
            col("arrived_at").alias("silent_since"),
            "resumed_at",
        )
        progress = {**backlog.receipt, "clock": stream_time, "waiting": pending_blocks}
        table.commit(
            replace(base, block_by=timeline.block_by), stalls_df, blocks, progress
        )


def stream_stalled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and return the stalls of unfinished trips with their resume times."""
    return StalledTrips(spark).catch_up(read_topic_stream(spark, data_dir))
