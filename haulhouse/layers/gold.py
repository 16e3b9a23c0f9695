"""Gold layer: daily truck performance and material flow, aggregated from completed history rows.

A trip with two completion times counts once in trip counts and twice in cycle time metrics.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    expr,
    get,
    isnotnull,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from haulhouse import domain
from haulhouse.functions.numbers import (
    rounded_ratio,
    rounded_stddev,
    square,
    divide_and_round,
)
from haulhouse.functions.times import hours_between
from haulhouse.layers.silver import completions, build_status_rows
from haulhouse.operators.histograms import with_rank
from haulhouse.operators.joins import join_on
from haulhouse.operators.merge import apply_row_changes, compute_row_changes
from haulhouse.operators.ordered import Grouping, values_before
from haulhouse.sources.inputs import read_raw
from haulhouse.sources.trips import completed
from haulhouse.storage.scratch import materialize
from haulhouse.storage.tables import Table
from haulhouse.storage.warehouse import Warehouse

TRUCK_GRAIN = ("trip_date", "truck_id", "operator_id", "shift", "material_type")
MATERIAL_GRAIN = (
    "trip_date",
    "pit_location",
    "dump_location",
    "dump_type",
    "material_type",
)
ROLLING_ROWS = 7
_RANK_COLUMN = "daily_truck_rank"
_ROLLING_MEAN_COLUMN = "rolling_7d_truck_avg_minutes"


def _count_trips_with(column: str, value: str) -> Column:
    """Count distinct trips where `column` is `value`. FILTER lets these counts share one pass."""
    return expr(f"count(DISTINCT trip_id) FILTER (WHERE {column} = '{value}')")


def _aggregate_truck_metrics(history_df: DataFrame) -> DataFrame:
    """Aggregate the truck metrics that depend only on the rows within each group."""
    cycle_time = col("cycle_time_minutes")
    # Pre-aggregate per trip so that the distinct trip counts do not duplicate every input row.
    per_trip_df = (
        completed(history_df)
        .groupBy(*TRUCK_GRAIN, "trip_id")
        .agg(
            bool_or(col("dump_type") == domain.CRUSHER).alias("to_crusher"),
            bool_or(col("dump_type") == domain.STOCKPILE).alias("to_stockpile"),
            count(cycle_time).alias("cycles"),
            F.sum(cycle_time).alias("minutes"),
            F.sum(square(cycle_time)).alias("squares"),
            F.min(cycle_time).alias("shortest"),
            F.max(cycle_time).alias("longest"),
            F.min("load_timestamp").alias("first_load"),
            F.max("dump_timestamp").alias("last_dump"),
            count_if("is_anomalus_cycle_time").alias("anomalies"),
        )
    )
    trip_count = count("trip_id")
    cycle_count = F.sum("cycles")
    total_minutes = F.sum("minutes")
    stddev = rounded_stddev(cycle_count, total_minutes, F.sum("squares"))
    elapsed_hours = hours_between(F.min("first_load"), F.max("last_dump"))

    def count_material_trips(material: str) -> Column:
        return when(col("material_type") == material, trip_count).otherwise(0)

    return per_trip_df.groupBy(*TRUCK_GRAIN).agg(
        trip_count.alias("total_trips"),
        count_material_trips(domain.ORE).alias("ore_trips"),
        count_material_trips(domain.WASTE).alias("waste_trips"),
        count(when(col("to_crusher"), col("trip_id"))).alias("crusher_trips"),
        count(when(col("to_stockpile"), col("trip_id"))).alias("stockpile_trips"),
        rounded_ratio(total_minutes, cycle_count).alias("avg_cycle_time_minutes"),
        F.min("shortest").alias("min_cycle_time_minutes"),
        F.max("longest").alias("max_cycle_time_minutes"),
        stddev.alias("stddev_cycle_time_minutes"),
        rounded_ratio(trip_count, elapsed_hours).alias("trips_per_hour"),
        total_minutes.alias("total_cycle_time_minutes"),
        F.sum("anomalies").alias("total_anomalus_cycle_time"),
    )


def _with_rank(figures: DataFrame) -> DataFrame:
    return with_rank(
        figures.drop(_RANK_COLUMN), ["trip_date"], "total_trips", _RANK_COLUMN
    )


def _with_rolling_mean(figures: DataFrame, trucks: Grouping) -> DataFrame:
    mean_hundredths = F.round(col("avg_cycle_time_minutes") * 100).cast("bigint")
    windowed_df = trucks.scan(
        figures,
        [asc_nulls_last(name) for name in TRUCK_GRAIN if name != "truck_id"],
        means=values_before(mean_hundredths, ROLLING_ROWS - 1),
    )
    means = [
        mean_hundredths,
        *[get("means", offset) for offset in range(ROLLING_ROWS - 1)],
    ]
    total = sum(map(zeroifnull, means))
    non_null_count = sum(isnotnull(m).cast("int") for m in means)
    return (
        windowed_df.withColumns({"total": total, "known": non_null_count})
        .withColumn(
            _ROLLING_MEAN_COLUMN, divide_and_round(col("total"), col("known")) / 100
        )
        .drop("means", "total", "known")
    )


def build_truck_performance(history_df: DataFrame) -> DataFrame:
    """Aggregate trips, cycle times and hourly rate by day, truck, operator, shift and material.

    The daily rank compares these groups, not whole trucks. The rolling mean averages the rounded
    means of a truck's last seven groups, regardless of how many days they span.
    """
    metrics_df = materialize(_aggregate_truck_metrics(history_df))
    return _with_rolling_mean(
        _with_rank(metrics_df), Grouping.measure(metrics_df, "truck_id")
    )


def _build_date_filter(df: DataFrame) -> Column:
    """Build a predicate matching the trip dates in `df`, using literals to enable file skipping."""
    dates = [date for (date,) in df.select(unix_date("trip_date")).distinct().collect()]
    date_literals = [
        date_from_unix_date(lit(date)) for date in dates if date is not None
    ]
    matches_date = col("trip_date").isNotNull() & col("trip_date").isin(date_literals)
    return matches_date | col("trip_date").isNull() if None in dates else matches_date


def refresh_truck_performance(
    table: Table,
    history_df: DataFrame,
    history_changes_df: DataFrame,
    commit_metadata: Mapping[str, int] | None = None,
) -> DataFrame:
    """Incrementally refresh the truck table from `history_df` and return the applied row changes.

    `history_changes_df` holds the old and new versions of every history row changed since the table
    was built. Aggregates, ranks and rolling means are recomputed only for the affected groups,
    dates and trucks respectively, and only changed rows are written. `commit_metadata`, which
    identifies the history that was read, is saved in the same commit.
    """
    stale_keys_df = materialize(
        completed(history_changes_df).select(*TRUCK_GRAIN).distinct()
    )
    is_stale_date = _build_date_filter(stale_keys_df)
    is_stale_truck = isnotnull("is_stale")
    stale_trucks_df = stale_keys_df.select(
        "truck_id", lit(True).alias("is_stale")
    ).distinct()
    flagged_df = join_on(table.read(), stale_trucks_df, ["truck_id"], "left")
    existing_df = materialize(flagged_df.filter(is_stale_date | is_stale_truck))

    affected_history_df = history_df.filter(is_stale_date)
    recomputed_df = _aggregate_truck_metrics(
        join_on(affected_history_df, stale_keys_df, TRUCK_GRAIN, "left_semi")
    )
    unchanged_df = join_on(existing_df, stale_keys_df, TRUCK_GRAIN, "left_anti")
    metrics_df = materialize(
        unchanged_df.unionByName(
            recomputed_df.withColumn("is_stale", lit(True)), allowMissingColumns=True
        )
    )
    ranked_df = metrics_df.filter(~is_stale_date).unionByName(
        _with_rank(metrics_df.filter(is_stale_date))
    )
    grouping = Grouping.measure(metrics_df.filter(is_stale_truck), "truck_id")
    rolling_df = _with_rolling_mean(ranked_df.filter(is_stale_truck), grouping)
    refreshed_df = (
        ranked_df.filter(~is_stale_truck).unionByName(rolling_df).drop("is_stale")
    )
    changes_df = materialize(
        compute_row_changes(existing_df, refreshed_df, TRUCK_GRAIN)
    )
    apply_row_changes(table, changes_df, TRUCK_GRAIN, commit_metadata)
    return changes_df


def build_material_performance(history_df: DataFrame) -> DataFrame:
    """Aggregate trips, trucks, operators, minutes and daily share by day, route and material."""
    cycle_count = count("cycle_time_minutes")
    total_minutes = F.sum("cycle_time_minutes")
    flows_df = (
        completed(history_df)
        .groupBy(*MATERIAL_GRAIN)
        .agg(
            count_distinct("trip_id").alias("total_trips"),
            count_distinct("truck_id").alias("unique_trucks"),
            count_distinct("operator_id").alias("unique_operators"),
            rounded_ratio(total_minutes, cycle_count).alias("avg_cycle_time_minutes"),
            total_minutes.alias("total_haulage_minutes"),
            _count_trips_with("shift", domain.DAY_SHIFT).alias("day_shift_trips"),
            _count_trips_with("shift", domain.NIGHT_SHIFT).alias("night_shift_trips"),
        )
    )
    # Window partitions stay small: one row per route and material, regardless of trip volume.
    daily_trips = F.sum("total_trips").over(Window.partitionBy("trip_date"))
    daily_pct = rounded_ratio(col("total_trips") * 100, daily_trips)
    return flows_df.withColumn("pct_of_daily_trips", daily_pct)


def refresh_material_performance(
    table: Table,
    history_df: DataFrame,
    history_changes_df: DataFrame,
    commit_metadata: Mapping[str, int] | None = None,
) -> DataFrame:
    """As `refresh_truck_performance`, for the material table. A changed date is redone whole."""
    is_stale_date = _build_date_filter(completed(history_changes_df))
    refreshed_df = build_material_performance(history_df.filter(is_stale_date))
    changes_df = materialize(
        compute_row_changes(
            table.read().filter(is_stale_date), refreshed_df, MATERIAL_GRAIN
        )
    )
    apply_row_changes(table, changes_df, MATERIAL_GRAIN, commit_metadata)
    return changes_df


def _read_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_status_rows(completions(read_raw(spark, data_dir)))


def gold_truck_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the gold truck table."""
    performance_df = build_truck_performance(_read_completed(spark, data_dir))
    return Warehouse.fresh(spark).gold_truck.overwrite(performance_df).read()


def gold_material_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the gold material-flow table."""
    performance_df = build_material_performance(_read_completed(spark, data_dir))
    return Warehouse.fresh(spark).gold_material.overwrite(performance_df).read()
