"""The end-to-end pipeline, from change data capture (CDC) envelopes to the gold tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulhouse.functions.times import utc
from haulhouse.ingest.capture import Capture
from haulhouse.ingest.landing import BULK_RECORDS_PER_FILE, LandingArea
from haulhouse.ingest.raw import SNAPSHOT_FILE, load_available, load_snapshot
from haulhouse.layers.bronze import AddedFields, build_bronze_changes, merge_bronze
from haulhouse.layers.silver import HISTORY_COLUMNS, merge_silver
from haulhouse.operators.following import Backlog
from haulhouse.plans import medallion
from haulhouse.sources import inputs
from haulhouse.sources.feeds import Feed
from haulhouse.storage.scratch import materialize, scratch_scope
from haulhouse.storage.warehouse import Warehouse

EXPORT_TIME = utc(2025, 4, 21)


def ingest(
    feed: Feed, capture: Capture, landing_area: LandingArea, warehouse: Warehouse
) -> None:
    """Land the changes available on `feed`, including undeclared fields, and load them into raw."""
    landing_area.start(
        capture.topic_records(feed.envelopes(warehouse.spark))
    ).awaitTermination()
    load_available(landing_area, warehouse.raw, load_time=col("arrived_at"))


def run_pipeline(
    feed: Feed,
    capture: Capture,
    landing_area: LandingArea,
    warehouse: Warehouse,
    added_fields: AddedFields | None = None,
) -> DataFrame:
    """Process the changes available on `feed` through landing, raw, bronze, silver and gold.

    Each stage checkpoints its progress, so rerunning resumes after an interruption at any stage.
    Raw rows carry the change's timestamp and log position, which makes the tables independent of
    run timing and batch boundaries. Returns the data quality check results.
    """
    ingest(feed, capture, landing_area, warehouse)
    _merge_new_loads(warehouse, added_fields)
    medallion.rebuild_gold(warehouse)
    return medallion.check_layers(warehouse)


def bootstrap(
    export: DataFrame,
    exported_at: datetime,
    feed: Feed,
    capture: Capture,
    landing_area: LandingArea,
    warehouse: Warehouse,
    added_fields: AddedFields | None = None,
) -> DataFrame:
    """Load an export of the source table into raw, bronze and silver, then run the pipeline.

    Every change on the feed is merged, including those before `exported_at`, so the feed may
    overlap the export but must not start after it. Rerunning resumes without loading the export
    twice.
    """
    load_snapshot(warehouse.raw, export, exported_at)
    _merge_new_loads(warehouse, added_fields)
    return run_pipeline(feed, capture, landing_area, warehouse, added_fields)


def _merge_new_loads(warehouse: Warehouse, added_fields: AddedFields | None) -> None:
    """Merge the raw rows added since silver's last checkpoint into bronze and silver.

    Change timestamps are not in log order, so a high-water mark on them would miss rows.
    """
    backlog = Backlog(warehouse.raw, warehouse.silver)
    if not backlog:
        return
    with scratch_scope(warehouse.spark):
        changes = materialize(build_bronze_changes(backlog.added(), added_fields))
        merge_bronze(warehouse.bronze, changes)
        merge_silver(warehouse.silver, changes, properties=backlog.receipt)


def _create_bulk_landing_area(warehouse: Warehouse) -> LandingArea:
    location = f"{warehouse.root}/landing"
    return LandingArea(
        warehouse.spark, location, records_per_file=BULK_RECORDS_PER_FILE
    )


def capture_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the change log and return the gold material-flow table."""
    warehouse = Warehouse.fresh(spark)
    run_pipeline(
        inputs.CHANGE_LOG.feed(data_dir),
        Capture(),
        _create_bulk_landing_area(warehouse),
        warehouse,
    )
    return warehouse.gold_material.read()


def medallion_snapshot_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from the export, apply the change log and return the silver history."""
    warehouse = Warehouse.fresh(spark)
    feed = inputs.CHANGE_LOG.feed(data_dir)
    export = inputs.EXPORT.read(spark, data_dir)
    bootstrap(
        export,
        EXPORT_TIME,
        feed,
        Capture(),
        _create_bulk_landing_area(warehouse),
        warehouse,
    )
    from_snapshot = (col("source_file") == SNAPSHOT_FILE).alias("from_snapshot")
    return warehouse.silver.read().select(*HISTORY_COLUMNS, from_snapshot)
