"""Iteratively fitted cycle-time baselines for routes and trucks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    expr,
    forall,
    lit,
    struct,
    when,
)

from haulhouse.functions.numbers import sample_stddev, scaled_squared_deviations
from haulhouse.settings import get_shuffle_partitions
from haulhouse.sources.trips import ROUTE_COLUMNS, filter_plausible_trips, read_trips
from haulhouse.storage.scratch import materialize

OUTLIER_DEVIATIONS = 3
PACE_ITERATIONS = 10
_MOMENTS = ("size", "total", "squares")


def compute_clipped_baselines(
    trips: DataFrame, max_stddevs: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Compute each route's cycle-time statistics after sigma clipping to convergence.

    Plausible cycles take at most 1,440 distinct values, so any route's histogram fits in one small
    array. Clipping runs on that array and needs at most one iteration per element.
    """
    route_histograms = (
        filter_plausible_trips(trips)
        .groupBy(*ROUTE_COLUMNS, col("cycle_time_minutes").alias("minutes"))
        .count()
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("count").alias("trips"),
            collect_list(struct("minutes", "count")).alias("counts"),
        )
    )
    initial_state = _build_clipping_state(col("counts"), passes=lit(0))
    final_state = aggregate(
        "counts", initial_state, lambda state, _: _clip_outliers(state, max_stddevs)
    )
    count, total, sum_squares = (col(f"final.{name}") for name in _MOMENTS)
    return route_histograms.withColumn("final", final_state).select(
        *ROUTE_COLUMNS,
        "trips",
        count.alias("kept_trips"),
        col("final.passes").alias("rounds"),
        (total / count).alias("mean_minutes"),
        sample_stddev(count, total, sum_squares).alias("stddev_minutes"),
        array_max("final.counts.minutes").alias("max_kept_minutes"),
    )


def _build_clipping_state(counts: Column, passes: Column) -> Column:
    """Build the clipping state: remaining counts, their moments, pass count and convergence flag."""

    def compute_moment(power: int) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            return acc + entry["count"] * F.pow(entry["minutes"], power).cast("bigint")

        return aggregate(counts, lit(0).cast("bigint"), accumulate)

    return struct(
        counts.alias("counts"),
        *[compute_moment(power).alias(name) for power, name in enumerate(_MOMENTS)],
        passes.alias("passes"),
        lit(False).alias("settled"),
    )


def _clip_outliers(state: Column, max_stddevs: int) -> Column:
    """Run one clipping pass, avoiding roots and division so a value at the threshold is kept."""
    count, total, sum_squares = (state[name] for name in _MOMENTS)
    threshold = (
        scaled_squared_deviations(count, total, sum_squares) * count * max_stddevs**2
    )

    def is_inlier(entry: Column) -> Column:
        distance = (entry["minutes"] * count - total).cast("double")
        return distance * distance * (count - 1) <= threshold

    return (
        when(state["settled"], state)
        .when(forall(state["counts"], is_inlier), state.withField("settled", lit(True)))
        .otherwise(
            _build_clipping_state(
                F.filter(state["counts"], is_inlier), state["passes"] + 1
            )
        )
    )


def fit_pace_factors(trips: DataFrame, passes: int = PACE_ITERATIONS) -> DataFrame:
    """Fit each truck's pace factor, modelling cycle time as route base time * pace factor.

    Base times and factors are fitted alternately. Both depend only on the trip count and total
    minutes per (truck, route) pair, so the trips are read once. The pairs are partitioned by truck
    and cached, and each iteration shuffles only per-route aggregates.
    """
    truck_routes = materialize(
        filter_plausible_trips(trips)
        .dropna(subset=["truck_id", *ROUTE_COLUMNS])
        .groupBy("truck_id", *ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"), F.sum("cycle_time_minutes").alias("minutes"))
    )
    by_truck = truck_routes.repartition(
        get_shuffle_partitions(trips.sparkSession), "truck_id"
    ).persist()
    base_times = None
    try:
        for _ in range(passes):
            by_route = _with_pace(by_truck, base_times).groupBy(*ROUTE_COLUMNS)
            base_times = materialize(
                by_route.agg(expr("sum(minutes) / sum(trips * pace) AS base"))
            )
    finally:
        by_truck.unpersist()
    return (
        _with_pace(truck_routes, base_times)
        .groupBy("truck_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.count("*").alias("routes"),
            (F.sum("minutes") / F.sum("trips")).alias("avg_cycle_minutes"),
            F.max("pace").alias("pace_factor"),
        )
    )


def _with_pace(truck_routes: DataFrame, base_times: DataFrame | None) -> DataFrame:
    """Add each truck's `pace` relative to the base times. A truck has at most one row per route."""
    if base_times is None:
        return truck_routes.withColumn("pace", lit(1.0))
    truck_window = Window.partitionBy("truck_id")
    pace = F.sum("minutes").over(truck_window) / F.sum(expr("trips * base")).over(
        truck_window
    )
    return truck_routes.join(base_times, list(ROUTE_COLUMNS), "left").withColumn(
        "pace", pace
    )


def route_clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's baseline cycle time, as an alternative to one global threshold."""
    return compute_clipped_baselines(read_trips(spark, data_dir))


def truck_route_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each truck's pace factor, controlling for the routes it drives."""
    return fit_pace_factors(read_trips(spark, data_dir))
