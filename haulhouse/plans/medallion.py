"""Full rebuilds, scheduled runs and repairs of a warehouse.

Each step reads the stored upstream layer and commits independently. To recover from an interruption
at any step, rerun the job.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from haulhouse import settings
from haulhouse.layers import gold
from haulhouse.layers.bronze import (
    AddedFields,
    build_bronze_changes,
    merge_bronze,
    rebuild_bronze,
)
from haulhouse.layers.quality import BRONZE_CHECKS, SILVER_CHECKS
from haulhouse.layers.silver import merge_silver, rebuild_silver
from haulhouse.operators.checks import run_checks
from haulhouse.operators.following import Backlog, build_checkpoint_properties
from haulhouse.operators.merge import past_high_water_mark
from haulhouse.sources.inputs import read_raw
from haulhouse.storage.scratch import materialize, scratch_scope
from haulhouse.storage.tables import Table
from haulhouse.storage.warehouse import BRONZE, GOLD, SILVER, Warehouse


def rebuild(
    warehouse: Warehouse, raw: DataFrame, added: AddedFields | None = None
) -> None:
    """Rebuild bronze, silver and both gold tables from the raw rows."""
    changes = rebuild_bronze(warehouse.bronze, raw, added)
    with scratch_scope(warehouse.spark):
        rebuild_silver(warehouse.silver, changes)
    rebuild_gold(warehouse)


def update(
    warehouse: Warehouse,
    raw: DataFrame,
    run_no: int | None = None,
    through: str = GOLD,
    added: AddedFields | None = None,
) -> None:
    """Merge bronze and silver, then rebuild gold, in an initial, incremental or restarted run.

    The run ends after the layer named by `through`. If given, `run_no` is recorded on merged rows.
    Payload fields named in `added` become columns of bronze and silver, and are null on rows
    processed by earlier runs.
    """
    if through not in (BRONZE, SILVER, GOLD):
        raise ValueError(f"A run cannot end at layer {through!r}")
    with scratch_scope(warehouse.spark):
        new_raw = raw.filter(past_high_water_mark(warehouse.bronze))
        merge_bronze(
            warehouse.bronze, materialize(build_bronze_changes(new_raw, added)), run_no
        )
        if through != BRONZE:
            # Rows past silver's high-water mark can only be in bronze folders it has not read yet.
            backlog = Backlog(warehouse.bronze, warehouse.silver)
            new_bronze = backlog.added().drop("first_run", "last_run")
            changes = new_bronze.filter(past_high_water_mark(warehouse.silver))
            merge_silver(warehouse.silver, changes, run_no, backlog.receipt)
    if through == GOLD:
        rebuild_gold(warehouse)


def rebuild_gold(warehouse: Warehouse) -> None:
    """Rebuild both gold tables from the stored silver history."""
    snapshot = warehouse.silver.snapshot()
    history = settings.scale_shuffle_partitions(snapshot.read(), snapshot.stored_rows())
    checkpoint = build_checkpoint_properties(warehouse.silver, snapshot)
    with scratch_scope(warehouse.spark):
        warehouse.gold_truck.overwrite(
            gold.build_truck_performance(history), checkpoint
        )
        warehouse.gold_material.overwrite(
            gold.build_material_performance(history), checkpoint
        )


def refresh_gold_truck(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the gold truck table from silver and return the row changes."""
    backlog = Backlog(warehouse.silver, warehouse.gold_truck)
    return gold.refresh_truck_performance(
        warehouse.gold_truck, backlog.latest.read(), backlog.signed(), backlog.receipt
    )


def refresh_gold_material(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the gold material table from silver and return the row changes."""
    backlog = Backlog(warehouse.silver, warehouse.gold_material)
    return gold.refresh_material_performance(
        warehouse.gold_material,
        backlog.latest.read(),
        backlog.signed(),
        backlog.receipt,
    )


def loaded_within(start: datetime, end: datetime) -> Column:
    """Match rows loaded between `start` (inclusive) and `end` (exclusive)."""
    return (col("ingested_at") >= start) & (col("ingested_at") < end)


def backfill(
    warehouse: Warehouse,
    raw: DataFrame,
    start: datetime,
    end: datetime,
    added: AddedFields | None = None,
) -> None:
    """Merge loads that the high-water marks skipped, without overwriting newer rows.

    Loads past a table's high-water mark are left to the next run, because advancing the mark here
    would skip other loads.
    """
    with scratch_scope(warehouse.spark):
        missed = materialize(
            build_bronze_changes(raw.filter(loaded_within(start, end)), added)
        )
        merge_bronze(
            warehouse.bronze, missed.filter(~past_high_water_mark(warehouse.bronze))
        )
        merge_silver(
            warehouse.silver, missed.filter(~past_high_water_mark(warehouse.silver))
        )
    rebuild_gold(warehouse)


def check_layers(warehouse: Warehouse) -> DataFrame:
    """Run the data quality checks on the stored bronze and silver tables, and store the results."""
    results = [
        run_checks(table.read(), checks).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, checks in (
            (warehouse.bronze, BRONZE_CHECKS),
            (warehouse.silver, SILVER_CHECKS),
        )
    ]
    return warehouse.check_results.overwrite(
        reduce(DataFrame.unionByName, results)
    ).read()


def get_table_measures(warehouse: Warehouse) -> list[tuple[Table, str, Column, Column]]:
    """Return (table, layer, trip count aggregate, cycle minutes aggregate) for all four tables."""
    distinct_trips = count_distinct("trip_id")
    summed_trips = zeroifnull(F.sum("total_trips"))
    return [
        (warehouse.bronze, BRONZE, distinct_trips, lit(None).cast("bigint")),
        (warehouse.silver, SILVER, distinct_trips, F.sum("cycle_time_minutes")),
        (warehouse.gold_truck, GOLD, summed_trips, F.sum("total_cycle_time_minutes")),
        (warehouse.gold_material, GOLD, summed_trips, F.sum("total_haulage_minutes")),
    ]


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's current row count, trip count and cycle minutes.

    The cycle minutes must reconcile across tables.
    """
    totals = [
        table.read().select(
            lit(table.name).alias("table_name"),
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            trip_count.alias("trips"),
            minutes.alias("cycle_minutes"),
        )
        for table, layer, trip_count, minutes in get_table_measures(warehouse)
    ]
    return reduce(DataFrame.unionByName, totals)


def build_health_report(warehouse: Warehouse) -> DataFrame:
    """Run the checks and return each table's totals with its counts of checks run and failed."""
    check_counts = (
        check_layers(warehouse)
        .groupBy("table_name")
        .agg(
            count("*").cast("int").alias("checks_run"),
            count_if(~col("passed")).cast("int").alias("checks_failed"),
        )
    )
    report = compute_table_totals(warehouse).join(check_counts, "table_name", "left")
    return report.fillna(0, ["checks_run", "checks_failed"])


def medallion_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and check all layers from the raw table, and return the health report."""
    warehouse = Warehouse.fresh(spark)
    rebuild(warehouse, read_raw(spark, data_dir))
    return build_health_report(warehouse)
