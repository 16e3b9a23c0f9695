"""Reports over the silver status history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from haulhouse import domain
from haulhouse.functions.times import HOUR, minutes_between, next_tick, tick_time, utc
from haulhouse.functions.trips import SHIFT_SECONDS, is_completed
from haulhouse.layers.silver import history_order, read_history, read_status_rows
from haulhouse.operators.histograms import build_histogram, median
from haulhouse.operators.ordered import Grouping, last_before, previous_row
from haulhouse.storage.scratch import materialize

REPORTED_SHIFTS = (utc(2025, 4, 1, 6), utc(2025, 4, 27, 18))
REPORTED_HOURS = (utc(2025, 3, 31, 0), utc(2025, 4, 27, 23))
STALE_AFTER_MINUTES = 120
WORKING_STAGES = (domain.LOADING, domain.HAULING, domain.DUMPING)


def compute_milestones(history: DataFrame) -> DataFrame:
    """Return one row per trip with each stage's first timestamp and skipped-stage and ordering checks."""
    stage_by_column = {f"{stage.lower()}_at": stage for stage in domain.STAGES}
    trip_state = struct("truck_id", "current_status", "cycle_time_minutes")
    trips = history.groupBy("trip_id").agg(
        *[
            F.min(when(col("current_status") == stage, col("valid_from"))).alias(name)
            for name, stage in stage_by_column.items()
        ],
        max_by(trip_state, struct(*history_order())).alias("current"),
        count("*").alias("history_rows"),
        F.max("status_order").alias("furthest_stage"),
    )
    stage_times = array_compact(array(*stage_by_column))
    return trips.select(
        "trip_id",
        "current.truck_id",
        "current.current_status",
        *stage_by_column,
        "current.cycle_time_minutes",
        "history_rows",
        (col("furthest_stage") - size(stage_times)).alias("skipped_stages"),
        (stage_times == sort_array(stage_times)).alias("times_in_order"),
    )


def get_status_at_shift_starts(
    history: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each truck's trip and status as of each shift change from `start` to `end`, inclusive.

    Only a truck's latest row as of each shift change can appear, so the history is first reduced to
    those rows. Each is then forward-filled until the truck's next row.
    """
    num_shifts = _count_time_steps(start, end, SHIFT_SECONDS)
    shift_no = greatest(next_tick("valid_from", start, SHIFT_SECONDS), lit(0))
    status_row = struct("valid_from", "trip_id", "status_order", "current_status")
    truck_window = Window.partitionBy("truck_id").orderBy("shift_no")
    return (
        history.withColumn("shift_no", shift_no)
        .filter(isnotnull("truck_id") & (col("shift_no") < num_shifts))
        .groupBy("truck_id", "shift_no")
        .agg(F.max(status_row).alias("row"))
        .withColumn(
            "last_shown", lead("shift_no", 1, num_shifts).over(truck_window) - 1
        )
        .withColumn("shown", explode(sequence("shift_no", "last_shown")))
        .withColumn("shift_start", tick_time(col("shown"), start, SHIFT_SECONDS))
        .select(
            "shift_start",
            "truck_id",
            "row.trip_id",
            "row.current_status",
            "row.valid_from",
        )
        .withColumn("age_minutes", minutes_between("valid_from", "shift_start"))
    )


def compute_hourly_activity(
    history: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count active rows and trucks per working stage on each hour from `start` to `end`, inclusive.

    Each period emits a +1 delta at its first hour and a -1 after its last, so an open period costs
    no more than a short one. Running sums are then computed over hours rather than periods.
    """
    num_hours = _count_time_steps(start, end, HOUR)
    periods = (
        history.filter(col("current_status").isin(*WORKING_STAGES))
        .withColumns(
            {
                "enters": greatest(next_tick("valid_from", start, HOUR), lit(0)),
                "leaves": least(next_tick("valid_to", start, HOUR), lit(num_hours)),
            }
        )
        .filter("enters < leaves")
    )
    row_deltas = (
        periods.selectExpr("*", "stack(2, enters, 1, leaves, -1) AS (hour, step)")
        .groupBy("current_status", "truck_id", "hour")
        .agg(
            F.sum("step").alias("active_rows"),
            F.sum(when(isnull("valid_to"), col("step"))).alias("unfinished_rows"),
        )
    )
    truck_window = Window.partitionBy("current_status", "truck_id").orderBy("hour")
    active_count = F.sum("active_rows").over(truck_window)
    truck_delta = (active_count > 0).cast("int") - (
        active_count > col("active_rows")
    ).cast("int")
    deltas = row_deltas.withColumn("trucks", when(isnotnull("truck_id"), truck_delta))

    hourly_spine = history.sparkSession.range(0, num_hours, numPartitions=1).select(
        col("id").alias("hour"),
        explode(lit(list(WORKING_STAGES))).alias("current_status"),
    )
    count_cols = ("active_rows", "unfinished_rows", "trucks")
    status_window = Window.partitionBy("current_status").orderBy("hour")
    return (
        deltas.filter(col("hour") < num_hours)
        .unionByName(hourly_spine, allowMissingColumns=True)
        .groupBy("current_status", "hour")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_cols])
        .select(
            tick_time(col("hour"), start, HOUR).alias("at_time"),
            "current_status",
            *[F.sum(name).over(status_window).alias(name) for name in count_cols],
        )
    )


def compute_status_durations(history: DataFrame) -> DataFrame:
    """Summarise status durations per day and shift, counting open and negative periods separately."""
    group_cols = ("trip_date", "shift", "current_status")
    minutes = col("status_duration_minutes")
    excluded_counts = [
        count_if(minutes.isNull()).alias("open"),
        count_if(minutes < 0).alias("negative"),
    ]
    total_minutes = F.sum(col("value") * col("frequency"))
    return (
        build_histogram(
            history, group_cols, when(minutes >= 0, minutes), *excluded_counts
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("periods"),
            F.sum("open").alias("open_periods"),
            F.sum("negative").alias("negative_periods"),
            total_minutes.alias("total_minutes"),
            (total_minutes / F.max("population")).alias("avg_minutes"),
            median().alias("median_minutes"),
            F.max("value").alias("max_minutes"),
        )
    )


def find_stale_trips(
    history: DataFrame, stale_after_minutes: int = STALE_AFTER_MINUTES
) -> DataFrame:
    """Return open trips that are stale as of the latest ingestion, with their truck's next load time."""
    output_cols = ("trip_id", "truck_id", "current_status", "valid_from")
    history = materialize(
        history.select(*output_cols, "is_current", "load_timestamp", "ingested_at")
    )
    latest_ingested_at = history.select(F.max("ingested_at")).scalar()
    stale_trips = (
        history.filter(col("is_current") & ~is_completed())
        .select(
            *output_cols,
            minutes_between("valid_from", latest_ingested_at).alias("open_minutes"),
        )
        .filter(col("open_minutes") > stale_after_minutes)
    )
    return _with_next_load(stale_trips, history)


def _with_next_load(stale_trips: DataFrame, history: DataFrame) -> DataFrame:
    """Add the truck's first load after `valid_from` that belongs to another trip.

    Loads and stale trips are unioned and scanned per truck in descending time order. The nearest later
    load is used unless it belongs only to the same trip, in which case that run of loads is skipped.
    """
    loads = (
        history.dropna(subset=["truck_id", "load_timestamp"])
        .groupBy("truck_id", col("load_timestamp").alias("at"))
        .agg(
            when(F.min("trip_id") == F.max("trip_id"), F.min("trip_id")).alias(
                "only_trip"
            )
        )
    )
    truck_grouping = Grouping.measure(history, "truck_id")
    loads = truck_grouping.scan(
        loads, [desc("at")], later=previous_row("at", "only_trip")
    )
    timeline = loads.unionByName(
        stale_trips.withColumn("at", col("valid_from")), allowMissingColumns=True
    )
    is_load = isnull("trip_id")
    is_run_end = is_load & ~col("later.only_trip").eqNullSafe(col("only_trip"))
    scanned = truck_grouping.scan(
        timeline,
        [desc("at"), asc_nulls_last("trip_id")],
        nearest=last_before(when(is_load, struct("at", "only_trip"))),
        past_run=last_before(when(is_run_end, struct("later.at"))),
    )
    is_same_trip = col("nearest.only_trip") == col("trip_id")
    next_load = when(is_same_trip, col("past_run.at")).otherwise(col("nearest.at"))
    return scanned.filter(~is_load).select(
        *stale_trips.columns, next_load.alias("next_load")
    )


def _count_time_steps(start: datetime, end: datetime, step_seconds: int) -> int:
    return int((end - start).total_seconds()) // step_seconds + 1


def trip_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the status history into one row per trip."""
    return compute_milestones(read_status_rows(spark, data_dir))


def truck_status_at_shift_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each truck's last known trip and status at every shift change."""
    return get_status_at_shift_starts(
        read_status_rows(spark, data_dir), *REPORTED_SHIFTS
    )


def fleet_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips and trucks that were loading, hauling or dumping at every hour."""
    return compute_hourly_activity(read_history(spark, data_dir), *REPORTED_HOURS)


def status_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time that trips spend in each status."""
    return compute_status_durations(read_history(spark, data_dir))


def stale_open_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open trips with no status update for over two hours."""
    return find_stale_trips(read_history(spark, data_dir))
