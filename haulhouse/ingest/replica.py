"""A replica of the source table, bootstrapped from an export and updated from the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulhouse.ingest.capture import read_trip_changes
from haulhouse.operators.merge import upsert_trips
from haulhouse.sources import inputs
from haulhouse.sources.schemas import TRIP_ATTRIBUTES
from haulhouse.sources.trips import with_timestamps
from haulhouse.storage.scratch import new_work_location
from haulhouse.storage.tables import Table, build_trip_block_expression


class Replica:
    """A replica of the source table, stored at `location`.

    Trips are soft-deleted and keep the log position of the delete. Changes can therefore be applied
    out of order or replayed without an older change restoring a deleted trip.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(spark, location, build_trip_block_expression(spark))

    def start_from(self, export_df: DataFrame) -> None:
        """Overwrite the replica with an export of the source table."""
        cdc_defaults = {
            "last_position": lit(None).cast("bigint"),
            "is_deleted": lit(False),
        }
        self.table.overwrite(export_df.withColumns(cdc_defaults))

    def apply(self, changes_df: DataFrame) -> None:
        """Upsert CDC envelopes, keeping the change with the highest log position for each trip."""
        updates_df = changes_df.select(
            "trip_id",
            *[f"after.{name}" for name in TRIP_ATTRIBUTES],
            col("log_position").alias("last_position"),
            (col("op") == "d").alias("is_deleted"),
        )
        upsert_trips(self.table, with_timestamps(updates_df), ["last_position"])

    def read(self) -> DataFrame:
        """Return the non-deleted trips, each with its last applied log position."""
        return self.table.read().filter("NOT is_deleted").drop("is_deleted")


def apply_changes_to_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a replica from the export and merge the change log into it."""
    replica = Replica(spark, new_work_location(spark, "replica"))
    replica.start_from(inputs.EXPORT.read(spark, data_dir))
    replica.apply(read_trip_changes(spark, data_dir))
    return replica.read()
