"""Sliding-window traffic and data quality metrics for the change topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from haulhouse.functions.trips import is_delete, is_live, is_tombstone
from haulhouse.layers.quality import KNOWN_MATERIAL, KNOWN_STATUS
from haulhouse.operators.checks import NotNull
from haulhouse.operators.merge import rewrite_groups
from haulhouse.settings import with_settings
from haulhouse.sources.inputs import read_topic_stream
from haulhouse.storage.scratch import materialize
from haulhouse.streaming.runner import TopicJob

WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"

# Counts are partially aggregated before the shuffle and a year has only 35,040 windows, so a few
# state store partitions are enough.
STATE_PARTITIONS = 4

# Bronze checks that a live record can fail, keyed by the output column that counts the failures.
QUALITY_CHECKS = {
    "null_equipment": NotNull("equipment_id"),
    "null_status": NotNull("current_status"),
    "bad_status": KNOWN_STATUS,
    "bad_material": KNOWN_MATERIAL,
}


class QualityMonitor(TopicJob):
    """Counts records, deletes, tombstones and check failures in sliding one-hour windows.

    Windows slide every 15 minutes, and the counts are kept in Spark's state store. State is one
    small row per window, so no watermark is needed and late records are still counted.
    """

    output_mode = "update"

    def start(
        self,
        records_df: DataFrame,
        every: str | None = None,
        cache_batches: bool = False,
    ) -> StreamingQuery:
        records_df = with_settings(
            records_df, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
        )
        return super().start(records_df, every, cache_batches)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        failures = {
            name: is_live() & check.suspect() for name, check in QUALITY_CHECKS.items()
        }
        flags = {"deletes": is_delete(), "tombstones": is_tombstone(), **failures}
        failure_rate = try_divide(count_if(greatest(*QUALITY_CHECKS)), count_if("live"))
        return (
            records_df.withColumns({**flags, "live": is_live()})
            .groupBy(window("arrived_at", WINDOW_DURATION, SLIDE_DURATION))
            .agg(
                count("*").alias("records"),
                *[count_if(name).alias(name) for name in flags],
                failure_rate.alias("failing_share"),
            )
            .select(
                col("window.start").alias("period_start"),
                "records",
                *flags,
                "failing_share",
            )
        )

    def update(self, batch_df: DataFrame) -> None:
        # Materialize once, since each action on the batch would update the state store again.
        metrics_df = materialize(batch_df)
        rewrite_groups(
            self.table("periods"),
            metrics_df.select("period_start"),
            lambda _: metrics_df,
        )

    def read(self) -> DataFrame:
        return self.table("periods").read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and return traffic and quality metrics per sliding one-hour window."""
    return QualityMonitor(spark).catch_up(read_topic_stream(spark, data_dir))
