"""Tables with one row per trip, incrementally updated from the change topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from haulhouse import domain
from haulhouse.functions.times import seconds_between
from haulhouse.functions.trips import is_live
from haulhouse.operators.merge import rewrite_groups, upsert_trips
from haulhouse.sources.inputs import read_topic_stream
from haulhouse.sources.schemas import TOPIC_ORDER, TRIP_FIELDS
from haulhouse.sources.trips import with_timestamps
from haulhouse.streaming.runner import TopicJob


class CurrentTrips(TopicJob):
    """Maintains the current state of every non-deleted trip.

    Deletes and tombstones are stored as soft deletes and filtered out on read, so an older,
    late-arriving record cannot restore a deleted trip.
    """

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return with_timestamps(records_df)

    def update(self, batch_df: DataFrame) -> None:
        upsert_trips(self.trip_table("trips"), batch_df, TOPIC_ORDER)

    def read(self) -> DataFrame:
        latest_df = self.trip_table("trips").read()
        return latest_df.filter(is_live()).select(
            *TRIP_FIELDS, "record_offset", "arrived_at"
        )


class LoadDumpPairs(TopicJob):
    """Matches each trip's earliest LOADING and DUMPING records, which may arrive in any order."""

    def prepare(self, records_df: DataFrame) -> DataFrame:
        status = col("current_status")
        arrived_at = col("arrived_at")
        return records_df.filter(
            is_live() & status.isin(domain.LOADING, domain.DUMPING)
        ).select(
            "trip_id",
            when(status == domain.LOADING, arrived_at).alias("load_seen_at"),
            when(status == domain.DUMPING, arrived_at).alias("dump_seen_at"),
        )

    def update(self, batch_df: DataFrame) -> None:
        def match_events(existing_df: DataFrame | None) -> DataFrame:
            events_df = (
                batch_df
                if existing_df is None
                else batch_df.union(existing_df.select(*batch_df.columns))
            )
            outcome = (
                when(isnull("dump_seen_at"), "no_dump")
                .when(isnull("load_seen_at"), "no_load")
                .otherwise("matched")
            )
            return (
                events_df.groupBy("trip_id")
                .agg(
                    *[
                        F.min(name).alias(name)
                        for name in ("load_seen_at", "dump_seen_at")
                    ]
                )
                .withColumn(
                    "transit_seconds", seconds_between("load_seen_at", "dump_seen_at")
                )
                .withColumn("outcome", outcome)
            )

        rewrite_groups(
            self.trip_table("pairs"), batch_df.select("trip_id"), match_events
        )

    def read(self) -> DataFrame:
        return self.trip_table("pairs").read()


def stream_trip_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and return the current state of every trip."""
    return CurrentTrips(spark).catch_up(read_topic_stream(spark, data_dir))


def stream_load_dump_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and return observed transit times and unmatched events."""
    return LoadDumpPairs(spark).catch_up(read_topic_stream(spark, data_dir))
