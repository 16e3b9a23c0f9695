"""Dry runs of maintenance operations, replayed over the raw table's load history.

Each replay loads point-in-time snapshots of the raw table into a new, unpublished warehouse. This
verifies on real data that weekly runs, a restart, a schema change or a repair give the same result
as a full rebuild, before the same steps are applied to the production tables.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulhouse import settings
from haulhouse.functions.times import utc
from haulhouse.layers import bronze, gold, silver
from haulhouse.operators.joins import join_on
from haulhouse.plans import medallion
from haulhouse.sources.inputs import read_raw
from haulhouse.storage.scratch import materialize
from haulhouse.storage.warehouse import BRONZE, SILVER, Warehouse

WEEKLY_RUN_TIMES = (utc(2025, 4, 14), utc(2025, 4, 21))
INTERRUPTED_RUN = 2
MODEL_CHANGE_TIME = utc(2025, 4, 14)
FIELDS_ADDED_BY_RUN = {
    2: {"payload_tonnes": "number"},
    3: {"payload_tonnes": "number", "dispatch_note": "string"},
}
MISSED_LOADS = (utc(2025, 4, 8), utc(2025, 4, 10))
LAST_GOLD_BUILD_TIME = utc(2025, 4, 25)


def loaded_by(cutoff: datetime) -> Column:
    """Match rows loaded at or before `cutoff`."""
    return col("ingested_at") <= cutoff


def iter_run_snapshots(
    raw: DataFrame, cutoffs: Sequence[datetime] = WEEKLY_RUN_TIMES
) -> Iterator[tuple[int, DataFrame]]:
    """Pair run numbers, starting at 1, with `raw` as of each cutoff and finally all of `raw`."""
    return enumerate(
        [*(raw.filter(loaded_by(cutoff)) for cutoff in cutoffs), raw], start=1
    )


def bronze_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay weekly bronze runs, recording the runs that inserted and last wrote each row."""
    warehouse = Warehouse.fresh(spark, published=False)
    for run_no, raw in iter_run_snapshots(read_raw(spark, data_dir, in_portions=True)):
        medallion.update(warehouse, raw, run_no, through=BRONZE)
    return warehouse.bronze.read()


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay weekly runs through silver, recording the run that last recomputed each trip."""
    warehouse = Warehouse.fresh(spark, published=False)
    for run_no, raw in iter_run_snapshots(read_raw(spark, data_dir, in_portions=True)):
        medallion.update(warehouse, raw, run_no, through=SILVER)
    return warehouse.silver.read().select(*silver.HISTORY_COLUMNS, "last_run")


def medallion_incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay weekly runs of all layers and return the table totals after each run.

    One run is interrupted after bronze and restarted.
    """
    warehouse = Warehouse.fresh(spark, published=False)
    totals = []
    for run_no, raw in iter_run_snapshots(read_raw(spark, data_dir, in_portions=True)):
        if run_no == INTERRUPTED_RUN:
            medallion.update(warehouse, raw, run_no, through=BRONZE)
        medallion.update(warehouse, raw, run_no)
        totals.append(
            medallion.compute_table_totals(warehouse).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return reduce(DataFrame.unionByName, totals).drop("layer")


def bronze_append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze schema evolution: the second batch adds `payload_tonnes`, omits `operator_id`."""
    table = Warehouse.fresh(spark, published=False).bronze
    raw = read_raw(spark, data_dir, in_portions=True)
    before_change = loaded_by(MODEL_CHANGE_TIME)
    bronze.merge_bronze(
        table, materialize(bronze.build_bronze_changes(raw.filter(before_change)))
    )

    added_fields = {"payload_tonnes": "number"}
    evolved = bronze.build_bronze_changes(
        raw.filter(~before_change), added_fields
    ).drop("operator_id")
    bronze.merge_bronze(table, materialize(evolved))
    output_cols = ("equipment_id", "operator_id", *added_fields, "ingested_at")
    return table.read().select(*bronze.CHANGE_KEY, *output_cols)


def medallion_model_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay weekly runs of all layers while the schema evolves to add two payload fields."""
    warehouse = Warehouse.fresh(spark, published=False)
    for run_no, raw in iter_run_snapshots(read_raw(spark, data_dir, in_portions=True)):
        added_fields = FIELDS_ADDED_BY_RUN.get(run_no, {})
        medallion.update(warehouse, raw, added=added_fields)
    return warehouse.silver.read().select(*silver.HISTORY_COLUMNS, *added_fields)


def silver_backfill_missed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two days of missed loads into the silver history and flag the inserted rows."""
    table = Warehouse.fresh(spark, published=False).silver
    changes = materialize(bronze.read_bronze(spark, data_dir))
    was_skipped = medallion.loaded_within(*MISSED_LOADS)
    silver.merge_silver(table, changes.filter(~was_skipped))
    before_backfill = table.read()
    silver.merge_silver(table, changes.filter(was_skipped))

    backfilled_trips = materialize(
        changes.filter(was_skipped).select("trip_id").distinct()
    )
    existing_keys = join_on(
        before_backfill, backfilled_trips, ["trip_id"], "left_semi"
    ).select(*silver.HISTORY_KEY, lit(True).alias("was_known"))
    history = join_on(table.read(), backfilled_trips, ["trip_id"], "left_semi")
    flagged = join_on(history, existing_keys, silver.HISTORY_KEY, "left").select(
        *silver.HISTORY_COLUMNS, col("was_known").isNull().alias("was_missing")
    )
    return settings.scale_shuffle_partitions(flagged, changes.count())


def gold_truck_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stale gold truck table and return the inserted, updated and deleted rows."""
    table = Warehouse.fresh(spark, published=False).gold_truck
    changes = materialize(silver.completions(read_raw(spark, data_dir)))
    in_last_build = loaded_by(LAST_GOLD_BUILD_TIME)
    table.overwrite(
        gold.build_truck_performance(
            silver.build_status_rows(changes.filter(in_last_build))
        )
    )

    changed_trips = changes.filter(~in_last_build).select("trip_id").distinct()
    versions = silver.enrich_changes(
        join_on(changes, changed_trips, ["trip_id"], "left_semi")
    )
    return gold.refresh_truck_performance(
        table, silver.build_status_rows(changes), versions
    ).select(
        *gold.TRUCK_GRAIN,
        "change_type",
        "total_trips",
        "avg_cycle_time_minutes",
        "daily_truck_rank",
        "rolling_7d_truck_avg_minutes",
    )
