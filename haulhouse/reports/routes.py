"""Route and dump location reports built from standardised trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct

from haulhouse.functions.times import utc_date
from haulhouse.functions.trips import is_long_cycle
from haulhouse.operators.histograms import build_histogram, median, percentile
from haulhouse.operators.joins import join_summary
from haulhouse.operators.ordered import Grouping, sum_before
from haulhouse.sources.trips import (
    ROUTE_COLUMNS,
    filter_plausible_trips,
    read_trips,
    filter_timed_trips,
)

REPORTED_PERCENTILES = (10, 50, 90, 99)


def long_cycles(trips: DataFrame) -> DataFrame:
    """Return anomalously long cycles with their route's exact median cycle time."""
    trips = filter_timed_trips(trips).select(
        "trip_id", *ROUTE_COLUMNS, "cycle_time_minutes"
    )
    route_stats = (
        build_histogram(trips, ROUTE_COLUMNS, col("cycle_time_minutes"))
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("frequency").alias("route_trips"),
            median().alias("route_median_minutes"),
        )
    )
    return join_summary(
        trips.filter(is_long_cycle()), route_stats, ROUTE_COLUMNS
    ).withColumn(
        "excess_minutes", col("cycle_time_minutes") - col("route_median_minutes")
    )


def compute_cycle_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact cycle-time percentiles and the share of anomalous cycles per route and shift."""
    group_cols = (*ROUTE_COLUMNS, "shift")
    long_cycle_count = count_if(is_long_cycle()).alias("anomalous")
    return (
        build_histogram(
            filter_timed_trips(trips),
            group_cols,
            col("cycle_time_minutes"),
            long_cycle_count,
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("trips"),
            *[
                percentile(percent).alias(f"p{percent}_minutes")
                for percent in REPORTED_PERCENTILES
            ],
            (F.sum("anomalous") / F.sum("frequency")).alias("long_share"),
        )
    )


def peak_inbound(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent inbound trip count and its timestamp per dump location and load date.

    Each trip emits a +1 delta at load time and a -1 at dump time; the running sum is the inbound count.
    """
    trips = filter_plausible_trips(trips).dropna(subset="dump_location")
    dump_grouping = Grouping.measure(trips, "dump_location")
    deltas = trips.selectExpr(
        "dump_location", "stack(2, load_timestamp, 1, dump_timestamp, -1) AS (at, step)"
    )
    net_deltas = deltas.groupBy("dump_location", "at").agg(
        F.sum("step").alias("step"), count_if(col("step") > 0).alias("loads")
    )
    inbound_count = col("under_way") + col("step")
    return (
        dump_grouping.scan(net_deltas, ["at"], under_way=sum_before(col("step")))
        .filter("loads > 0")
        .groupBy("dump_location", utc_date("at").alias("trip_date"))
        .agg(
            F.sum("loads").alias("trips"),
            F.max(inbound_count).alias("peak_inbound"),
            min_by("at", struct(-inbound_count, "at")).alias("peak_at"),
        )
    )


def long_cycles_vs_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cycles longer than two hours with their route's median cycle time."""
    return long_cycles(read_trips(spark, data_dir))


def route_cycle_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact cycle-time percentiles for each route and shift."""
    return compute_cycle_percentiles(read_trips(spark, data_dir))


def dump_peak_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily peak of inbound trucks per dump location, for sizing crushers and queues."""
    return peak_inbound(read_trips(spark, data_dir))
