"""Propagate source deletes to the warehouse tables, which regular runs never do."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from haulhouse.audits.published import find_deleted_trips
from haulhouse.functions.times import utc_date
from haulhouse.operators.joins import join_on
from haulhouse.operators.merge import delete_groups
from haulhouse.plans import medallion
from haulhouse.sources.inputs import read_raw
from haulhouse.storage.scratch import materialize
from haulhouse.storage.tables import Table
from haulhouse.storage.warehouse import Warehouse


def purge_trips(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Delete all rows of the given `trip_id`s from bronze and silver, and refresh both gold tables.

    Gold checkpoints the silver version it has read, so rerunning completes an interrupted purge.
    Returns the remaining totals and the rows removed or changed, per table and pre-purge date.
    Earlier table versions retain the rows until their folders are superseded and removed.
    """
    measures = medallion.get_table_measures(warehouse)
    before_dfs = [table.read() for table, *_ in measures]
    trips = materialize(trips.select("trip_id"))
    delete_groups(warehouse.bronze, trips)
    delete_groups(warehouse.silver, trips)
    changes_by_table = {
        warehouse.gold_truck: medallion.refresh_gold_truck(warehouse),
        warehouse.gold_material: medallion.refresh_gold_material(warehouse),
    }
    reports = [
        _build_daily_report(
            table, before_df, changes_by_table.get(table), trip_count, minutes
        )
        for before_df, (table, _, trip_count, minutes) in zip(before_dfs, measures)
    ]
    return reduce(DataFrame.unionByName, reports)


def purge_deleted(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Purge the trips that the raw rows show as deleted at the source and not restored."""
    return purge_trips(warehouse, find_deleted_trips(raw).filter("NOT restored"))


def _build_daily_report(
    table: Table,
    before_df: DataFrame,
    changes: DataFrame | None,
    trip_count: Column,
    minutes: Column,
) -> DataFrame:
    date = (
        col("trip_date")
        if "trip_date" in before_df.columns
        else utc_date("load_timestamp")
    )
    date = date.alias("trip_date")
    row_count = count("*")
    aggs = (
        row_count.alias("row_count"),
        trip_count.alias("trips"),
        minutes.alias("minutes"),
    )
    counts_before = before_df.groupBy(date).agg(row_count.alias("rows_before"))
    report = join_on(
        counts_before, table.read().groupBy(date).agg(*aggs), ["trip_date"], "left"
    )
    if changes is None:
        report = report.withColumn("count", lit(0))
    else:
        update_counts = (
            changes.filter("change_type = 'update'").groupBy("trip_date").count()
        )
        report = join_on(report, update_counts, ["trip_date"], "left")
    return report.fillna(0, ["row_count", "trips", "count"]).select(
        lit(table.name).alias("table_name"),
        "trip_date",
        "row_count",
        (col("rows_before") - col("row_count")).alias("rows_removed"),
        col("count").cast("bigint").alias("rows_changed"),
        "trips",
        col("minutes").alias("cycle_minutes"),
    )


def medallion_purge_deleted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, purge the trips deleted at the source and report each table by date."""
    warehouse = Warehouse.fresh(spark, published=False)
    raw = read_raw(spark, data_dir)
    medallion.rebuild(warehouse, raw)
    return purge_deleted(warehouse, raw)
