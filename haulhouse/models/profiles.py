"""Operating profiles of trucks, for maintenance planning."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    when,
)

from haulhouse import domain
from haulhouse.functions.trips import is_long_cycle
from haulhouse.sources.trips import filter_plausible_trips, read_trips
from haulhouse.storage.scratch import materialize

NUM_PROFILES = 4
MIN_TRIPS = 20
FEATURES = ("avg_cycle_minutes", "long_share", "night_share")


def build_truck_features(trips: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Compute mean cycle time and long-cycle and night-shift shares for trucks with enough trips."""
    return (
        filter_plausible_trips(trips)
        .dropna(subset="truck_id")
        .groupBy("truck_id")
        .agg(
            count("*").alias("trips"),
            avg("cycle_time_minutes").alias("avg_cycle_minutes"),
            avg(is_long_cycle().cast("int")).alias("long_share"),
            avg((col("shift") == domain.NIGHT_SHIFT).cast("int")).alias("night_share"),
        )
        .filter(col("trips") >= min_trips)
        .drop("trips")
    )


def with_profiles(trucks: DataFrame, num_profiles: int = NUM_PROFILES) -> DataFrame:
    """Cluster trucks on their standardised features; profile 0 has the shortest cycles."""
    trucks = materialize(trucks)
    stddev_exprs = [
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES
    ]
    means, stddevs = trucks.select(
        array(*map(avg, FEATURES)), array(*stddev_exprs)
    ).first()
    if not any(stddevs):
        return trucks.withColumn("profile", lit(0))

    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]
    points = trucks.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(k=num_profiles, seed=0).fit(points)
    centroids = model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    profile = array_position(lit(sorted_clusters), col("prediction")) - 1
    return model.transform(points).select(
        *trucks.columns, profile.cast("int").alias("profile")
    )


def truck_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trucks into four profiles by cycle time, anomaly rate and night-shift share."""
    return with_profiles(build_truck_features(read_trips(spark, data_dir)))
