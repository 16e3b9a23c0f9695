"""Operator duty periods and rest times for fatigue management."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lag, lit, when

from haulhouse import domain
from haulhouse.functions.times import MINUTE, minutes_between, period_number
from haulhouse.functions.trips import SHIFT_SECONDS, cycle_minutes, shift_start
from haulhouse.sources.trips import read_trips

# Shorter gaps are breaks or waits within a duty. Trip data does not capture other work between trips.
MIN_OFF_DUTY_MINUTES = 4 * 60
MIN_REST_MINUTES = 10 * 60


def derive_duty_periods(
    trips: DataFrame, min_off_duty_minutes: int = MIN_OFF_DUTY_MINUTES
) -> DataFrame:
    """Sessionise each operator's trips into duty periods, with preceding rest and shift overrun.

    Includes every trip with an operator and a timestamp, completed or not. A trip spans load to dump,
    or has zero duration if either timestamp is missing or the cycle time is implausible. Duties are
    split only on inactivity gaps, so working past a shift change is an overrun, not a new duty.
    """
    start_time = coalesce("load_timestamp", "dump_timestamp")
    is_plausible_cycle = cycle_minutes().between(*domain.PLAUSIBLE_CYCLE_MINUTES)
    intervals = trips.select(
        "operator_id",
        start_time.alias("duty_start"),
        when(is_plausible_cycle, col("dump_timestamp"))
        .otherwise(start_time)
        .alias("duty_end"),
        lit(1).alias("trips"),
    )
    duty_aggs = (
        F.min("duty_start").alias("duty_start"),
        F.max("duty_end").alias("duty_end"),
        F.sum("trips").alias("trips"),
    )
    # Pre-aggregate into time buckets as wide as the gap threshold. Trips starting in the same bucket
    # always share a duty, and the number of buckets bounds the row count per operator.
    time_bucket = period_number("duty_start", min_off_duty_minutes * MINUTE).alias(
        "period"
    )
    bucketed_intervals = (
        intervals.dropna().groupBy("operator_id", time_bucket).agg(*duty_aggs)
    )

    operator_window = Window.partitionBy("operator_id").orderBy("duty_start")
    max_previous_end = F.max("duty_end").over(
        operator_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = minutes_between(max_previous_end, "duty_start")
    overrun = (
        minutes_between(shift_start("duty_start"), "duty_end") - SHIFT_SECONDS // MINUTE
    )
    return (
        bucketed_intervals.withColumn("begins_duty", gap >= min_off_duty_minutes)
        .withColumn("duty", count_if("begins_duty").over(operator_window))
        .groupBy("operator_id", "duty")
        .agg(*duty_aggs)
        .withColumns(
            {"overrun_minutes": greatest(overrun, lit(0)), "rest_minutes": gap}
        )
        .drop("duty")
    )


def find_short_rests(
    trips: DataFrame, min_rest_minutes: int = MIN_REST_MINUTES
) -> DataFrame:
    """Return duties that start after insufficient rest and in a later shift than the previous duty did.

    Resuming work within the same shift is a split duty, not a rest violation.
    """
    shift = shift_start("duty_start")
    operator_window = Window.partitionBy("operator_id").orderBy("duty_start")
    duties = derive_duty_periods(trips).withColumn(
        "in_later_shift", shift > lag(shift).over(operator_window)
    )
    is_short_rest = col("in_later_shift") & (col("rest_minutes") < min_rest_minutes)
    return duties.filter(is_short_rest).drop("in_later_shift")


def operator_duty_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each operator's duty periods, with preceding rest and shift overrun."""
    return derive_duty_periods(read_trips(spark, data_dir))


def operator_short_rests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duties that started after less than ten hours of rest, for fatigue management."""
    return find_short_rests(read_trips(spark, data_dir))
