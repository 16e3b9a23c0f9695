"""Truck and operator reports built from standardised trips.

Contractor trucks share one code, which heavily skews `truck_id`. Ordered scans over a truck's trips
therefore use `Grouping`; plain window functions are only applied to daily aggregates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    rank,
    sequence,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from haulhouse import domain
from haulhouse.functions.times import DAY, MICROS_PER_SECOND, minutes_between, utc_date
from haulhouse.functions.trips import is_long_cycle
from haulhouse.operators.joins import join_summary
from haulhouse.operators.ordered import (
    Grouping,
    Scanner,
    max_before,
    next_row,
    previous_row,
    sum_before,
)
from haulhouse.sources.schemas import TIME_FIELDS
from haulhouse.sources.trips import (
    ROUTE_COLUMNS,
    completed,
    filter_plausible_trips,
    read_trips,
    read_trucks,
    filter_timed_trips,
)

REPORTED_DAYS = (date(2025, 3, 3), date(2025, 4, 20))
TOP_TRUCKS = 5
_LOAD_ORDER = ("load_timestamp", "trip_id")


def compute_turnaround_gaps(trips: DataFrame) -> DataFrame:
    """Compute each completed trip's gap since its truck's previous dump; flag overlaps with earlier trips."""
    trips = (
        filter_timed_trips(trips)
        .dropna(subset="truck_id")
        .select("trip_id", "truck_id", *TIME_FIELDS)
    )
    scanned = Grouping.measure(trips, "truck_id").scan(
        trips,
        _LOAD_ORDER,
        previous=previous_row("trip_id", "dump_timestamp"),
        busy_until=max_before(col("dump_timestamp")),
    )
    return scanned.select(
        "trip_id",
        "truck_id",
        "load_timestamp",
        col("previous.trip_id").alias("previous_trip_id"),
        minutes_between("previous.dump_timestamp", "load_timestamp").alias(
            "gap_minutes"
        ),
        expr("(load_timestamp < busy_until) IS TRUE").alias("overlaps_earlier"),
    )


def utilisation(
    trips: DataFrame, trucks: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute the fraction of each day that each registered truck spent on trips; overlaps count once."""
    day_micros = DAY * MICROS_PER_SECOND
    day_start_micros = unix_date("work_date").cast("bigint") * day_micros
    truck_day_keys = ["truck_id", "work_date"]
    work_dates = array_distinct(array("trip_date", utc_date("dump_timestamp")))
    intervals = (
        filter_plausible_trips(trips)
        .withColumn("work_date", explode(work_dates))
        .filter(isnotnull("truck_id") & col("work_date").between(start, end))
        .select(
            *truck_day_keys,
            "trip_id",
            (col("work_date") == col("trip_date")).alias("is_load_day"),
            greatest(unix_micros("load_timestamp"), day_start_micros).alias("begins"),
            least(unix_micros("dump_timestamp"), day_start_micros + day_micros).alias(
                "ends"
            ),
        )
    )
    non_overlapping_micros = greatest(
        col("ends") - greatest("begins", "covered_until"), lit(0)
    )
    daily_activity = (
        Grouping.measure(intervals, *truck_day_keys)
        .scan(intervals, ["begins", "trip_id"], covered_until=max_before(col("ends")))
        .groupBy(*truck_day_keys)
        .agg(
            count_if("is_load_day").alias("trips"),
            (F.sum(non_overlapping_micros) / MICROS_PER_SECOND).alias("busy_seconds"),
        )
    )
    date_spine = explode(sequence(lit(start), lit(end)))
    return (
        trucks.select("truck_id", date_spine.alias("work_date"))
        .join(daily_activity, truck_day_keys, "left")
        .fillna(0)
        .withColumn("utilisation", col("busy_seconds") / DAY)
    )


def derive_stints(trips: DataFrame) -> DataFrame:
    """Group each truck's consecutive trips by the same operator into stints, with handover times."""
    trips = trips.select("truck_id", "operator_id", *_LOAD_ORDER).dropna(
        subset=["truck_id", "load_timestamp"]
    )
    return Grouping.measure(trips, "truck_id").apply(trips, _aggregate_stints)


def _aggregate_stints(trips: DataFrame, scan: Scanner) -> DataFrame:
    new_stint_flag = expr(
        "int(earlier IS NULL OR NOT earlier.operator_id <=> operator_id)"
    )
    with_lag_lead = scan(
        trips,
        _LOAD_ORDER,
        earlier=previous_row("operator_id"),
        later=next_row("load_timestamp"),
    )
    has_next_stint = count("later") == count("*")
    return (
        scan(with_lag_lead, _LOAD_ORDER, earlier_stints=sum_before(new_stint_flag))
        .groupBy(
            "truck_id",
            (col("earlier_stints") + new_stint_flag).alias("stint_no"),
            "operator_id",
        )
        .agg(
            max_by("trip_id", new_stint_flag).alias("first_trip_id"),
            F.min("load_timestamp").alias("valid_from"),
            F.max("load_timestamp").alias("last_load"),
            when(has_next_stint, F.max("later.load_timestamp")).alias("valid_to"),
            count("*").alias("trips"),
        )
    )


def compute_rolling_week_stats(trips: DataFrame) -> DataFrame:
    """Compute trip counts and mean cycle time over the last seven calendar days per truck and active day."""
    daily_stats = (
        completed(trips)
        .dropna(subset=["truck_id", "load_timestamp"])
        .groupBy("truck_id", "trip_date")
        .agg(
            count("*").alias("trips"),
            count_if(is_long_cycle()).alias("long_cycles"),
            count("cycle_time_minutes").alias("cycles"),
            F.sum("cycle_time_minutes").alias("minutes"),
        )
    )
    rolling_window = Window.partitionBy("truck_id").orderBy("day").rangeBetween(-6, 0)
    return daily_stats.withColumn("day", unix_date("trip_date")).select(
        "truck_id",
        "trip_date",
        "trips",
        F.sum("trips").over(rolling_window).alias("trips_7d"),
        count("*").over(rolling_window).alias("active_days_7d"),
        F.sum("long_cycles").over(rolling_window).alias("long_cycles_7d"),
        try_divide(
            F.sum("minutes").over(rolling_window), F.sum("cycles").over(rolling_window)
        ).alias("avg_cycle_7d"),
    )


def get_top_trucks(trips: DataFrame, top_n: int = TOP_TRUCKS) -> DataFrame:
    """Return each day's `top_n` trucks by completed trip count, including ties.

    Spark keeps only the `top_n` ranks per day within each task before the shuffle.
    """
    trips = completed(trips).dropna(subset=["truck_id", "load_timestamp"])
    rank_window = Window.partitionBy("trip_date").orderBy(desc("trips"))
    top_trucks = (
        trips.groupBy("trip_date", "truck_id")
        .agg(
            count("*").alias("trips"),
            count_if(col("material_type") == domain.ORE).alias("ore_trips"),
        )
        .withColumn("truck_rank", rank().over(rank_window))
        .filter(col("truck_rank") <= top_n)
    )
    return (
        top_trucks.join(trips.groupBy("trip_date").count(), "trip_date")
        .withColumn("truck_rank", col("truck_rank").cast("bigint"))
        .withColumn("pct_of_daily_trips", 100 * col("trips") / col("count"))
        .drop("count")
    )


def score_operators(trips: DataFrame) -> DataFrame:
    """Compute each operator's workload and pace relative to the mean cycle times of their routes."""
    trips = filter_plausible_trips(trips)
    route_means = trips.groupBy(*ROUTE_COLUMNS).agg(
        avg("cycle_time_minutes").alias("route_mean")
    )
    return (
        join_summary(trips.dropna(subset="operator_id"), route_means, ROUTE_COLUMNS)
        .groupBy("operator_id")
        .agg(
            count("*").alias("trips"),
            count_distinct("truck_id").alias("trucks"),
            count_distinct("trip_date").alias("work_days"),
            count_if(is_long_cycle()).alias("long_cycles"),
            avg("cycle_time_minutes").alias("avg_cycle_minutes"),
            (F.sum("cycle_time_minutes") / F.sum("route_mean")).alias("pace_index"),
        )
    )


def truck_turnaround_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each truck's time from one dump to its next load."""
    return compute_turnaround_gaps(read_trips(spark, data_dir))


def truck_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily utilisation for every registered truck, including idle days."""
    return utilisation(
        read_trips(spark, data_dir), read_trucks(spark, data_dir), *REPORTED_DAYS
    )


def operator_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the operator assignment history for each truck."""
    return derive_stints(read_trips(spark, data_dir))


def truck_rolling_seven_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each truck's rolling seven-day metrics, weighted by trip."""
    return compute_rolling_week_stats(read_trips(spark, data_dir))


def daily_top_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trucks by total completed trips and keep each day's top five."""
    return get_top_trucks(read_trips(spark, data_dir))


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare operator performance, adjusted for assigned routes."""
    return score_operators(read_trips(spark, data_dir))
