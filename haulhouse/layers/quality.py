"""Data quality checks for bronze and silver, and queries for the rows that fail them.

Checks only report failures. They never modify or filter out the rows they validate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    when,
)

from haulhouse import domain
from haulhouse.layers.bronze import read_bronze
from haulhouse.layers.silver import (
    HISTORY_KEY,
    read_history,
    read_status_rows,
    build_status_rows,
)
from haulhouse.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Unique,
    run_checks,
    find_candidate_failures,
)
from haulhouse.storage.scratch import materialize
from haulhouse.storage.warehouse import BRONZE, SILVER

KNOWN_STATUS = AcceptedValues("current_status", domain.STAGES)
KNOWN_MATERIAL = AcceptedValues("material_type", domain.MATERIALS)

BRONZE_CHECKS = (
    NotNull("trip_id"),
    NotNull("equipment_id"),
    NotNull("current_status"),
    KNOWN_STATUS,
    KNOWN_MATERIAL,
)
SILVER_CHECKS = (
    NotNull("surrogate_key"),
    NotNull("trip_id"),
    NotNull("current_status"),
    NotNull("truck_id"),
    NotNull("operator_id"),
    NotNull("pit_location"),
    NotNull("dump_location"),
    KNOWN_STATUS,
    KNOWN_MATERIAL,
    Unique("surrogate_key"),
)


def find_incomplete_rows(
    history_df: DataFrame, checks: Sequence[Check] = SILVER_CHECKS
) -> DataFrame:
    """Return history rows that fail a not-null check, with the names of their null columns."""
    not_null_checks = [check for check in checks if isinstance(check, NotNull)]
    null_columns = [when(check.suspect(), check.column) for check in not_null_checks]
    return history_df.filter(coalesce(*null_columns).isNotNull()).select(
        *HISTORY_KEY,
        "ingested_at",
        concat_ws(",", *null_columns).alias("null_columns"),
        size(array_compact(array(*null_columns))).alias("null_count"),
    )


def find_unaccepted_values(
    df: DataFrame, checks: Sequence[Check], layer: str
) -> DataFrame:
    """Summarize accepted-values failures by value: row count, trip count and ingestion range."""
    accepted_values_checks = [
        check for check in checks if isinstance(check, AcceptedValues)
    ]
    return (
        find_candidate_failures(df, accepted_values_checks, "trip_id", "ingested_at")
        .groupBy(
            lit(layer).alias("layer"), "column_name", col("value").alias("bad_value")
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("trip_id").alias("trips"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def find_key_collisions(history_df: DataFrame) -> DataFrame:
    """Return duplicate surrogate keys, caused by a trip having one status at multiple times."""
    return (
        history_df.filter("current_status IS NOT NULL")
        .groupBy("surrogate_key", "trip_id", "current_status")
        .agg(
            count("*").alias("row_count"),
            F.min("valid_from").alias("first_valid_from"),
            F.max("valid_from").alias("last_valid_from"),
            count_if("is_current").alias("current_rows"),
        )
        .filter("row_count > 1")
    )


def bronze_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of each bronze data quality check."""
    return run_checks(read_bronze(spark, data_dir), BRONZE_CHECKS)


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of each silver data quality check."""
    return run_checks(read_status_rows(spark, data_dir), SILVER_CHECKS)


def not_null_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver rows with missing values so they can be fixed at the source."""
    return find_incomplete_rows(read_status_rows(spark, data_dir))


def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown statuses and materials, before and after silver's cleaning."""
    changes_df = materialize(read_bronze(spark, data_dir))
    return find_unaccepted_values(changes_df, BRONZE_CHECKS, BRONZE).unionByName(
        find_unaccepted_values(build_status_rows(changes_df), SILVER_CHECKS, SILVER)
    )


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the surrogate keys that fail the silver uniqueness check."""
    return find_key_collisions(read_history(spark, data_dir))
