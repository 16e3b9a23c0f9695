"""Spark session settings read by this library, and recommended defaults."""

from collections.abc import Mapping
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

MIN_SKEWED_ROWS = "spark.haulhouse.minCrowdedRows"
ROWS_PER_TASK = "spark.haulhouse.rowsPerTask"
TRIPS_PER_BLOCK = "spark.haulhouse.tripsPerBlock"
WORK_ROOT = "spark.haulhouse.workRoot"
SINGLE_WRITER = "spark.haulhouse.singleWriter"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One run through all layers exceeds the default 100 entries, and streams rerun the same plans.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the default INT96, this type has statistics, so high-water marks skip old row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Results do not depend on the session time zone; this only displays timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_LARGE_JOB_SETTINGS = {
    # Shuffled rows expand to several times their compressed size in each downstream sort.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_session_builder(app_name: str = "haulhouse") -> SparkSession.Builder:
    """Return a session builder preconfigured with the recommended settings."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Clone `spark` and apply config overrides without affecting other jobs."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def with_settings(
    df: DataFrame, overrides: Mapping[str, str | int | bool]
) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a cloned session with config overrides."""
    spark = df.sparkSession
    view = f"moving_{uuid4().hex}"
    df.createTempView(view)
    try:
        return clone_session(spark, overrides).table(view)
    finally:
        spark.catalog.dropTempView(view)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Estimate the tasks needed to sort `row_count` rows; return None if Spark's default suffices.

    Adaptive execution never adds partitions for a window, and may coalesce them to one per core.
    """
    parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    num_waves = ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK, "250000")) / parallelism
    )
    return num_waves * parallelism if num_waves > 1 else None


def scale_shuffle_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Return `df` bound to a session with enough shuffle partitions for `row_count` rows."""
    num_tasks = estimate_task_count(df.sparkSession, row_count)
    if num_tasks is None:
        return df
    overrides = {
        "spark.sql.shuffle.partitions": max(
            num_tasks, get_shuffle_partitions(df.sparkSession)
        )
    }
    return with_settings(df, overrides | _LARGE_JOB_SETTINGS)


def get_min_skewed_rows(spark: SparkSession) -> int:
    """Return the row count a group must exceed to be considered for splitting across tasks."""
    return int(spark.conf.get(MIN_SKEWED_ROWS, "200000"))


def get_trips_per_block(spark: SparkSession) -> int:
    """Return the number of consecutive trip IDs per block for newly created tables."""
    return int(spark.conf.get(TRIPS_PER_BLOCK, "1000000"))
