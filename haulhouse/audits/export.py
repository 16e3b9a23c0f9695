"""Audits of the source table export: code quality, duplicate trips and manual review sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    when,
)

from haulhouse.functions.trips import (
    CLEANED_FIELDS,
    cleaned_codes,
    is_completed,
    surrogate_key,
)
from haulhouse.operators.joins import join_on, join_summary
from haulhouse.sources.inputs import EXPORT, OPERATORS, SITES, TRUCKS
from haulhouse.sources.trips import completed, read_trips

MISSING_CODE = "n/a"
SAMPLE_SIZE = 10


def audit_code_cleaning(export: DataFrame, default: str = MISSING_CODE) -> DataFrame:
    """Return each trip's standardised codes, with counts of cleaned and defaulted fields."""
    codes = cleaned_codes(default)
    changed_flags = [
        col(field) != codes[name] for name, field in CLEANED_FIELDS.items()
    ]
    null_flags = [isnull(field) for field in CLEANED_FIELDS.values()]
    return export.select(
        "trip_id",
        *[code.alias(name) for name, code in codes.items()],
        sum(when(flag, 1).otherwise(0) for flag in changed_flags).alias(
            "cleaned_fields"
        ),
        sum(flag.cast("int") for flag in null_flags).alias("defaulted_fields"),
    )


def find_unknown_codes(
    trips: DataFrame, trucks: DataFrame, operators: DataFrame, sites: DataFrame
) -> DataFrame:
    """Find standardised trip codes missing from the master data, with their first and last use."""
    used_codes = trips.selectExpr(
        """stack(4, 'equipment_id', truck_id, 'operator_id', operator_id,
                    'source_location_id', pit_location, 'destination_location_id', dump_location)
           AS (field_name, code)""",
        "load_timestamp",
    )
    known_codes = (
        trucks.selectExpr("'equipment_id' AS field_name", "equipment_id AS code")
        .union(operators.selectExpr("'operator_id'", "operator_id"))
        .union(sites.selectExpr("'source_location_id'", "location_id"))
        .union(sites.selectExpr("'destination_location_id'", "location_id"))
    )
    return (
        used_codes.dropna(subset="code")
        .groupBy("field_name", "code")
        .agg(
            count("*").alias("trips"),
            F.min("load_timestamp").alias("first_load"),
            F.max("load_timestamp").alias("last_load"),
        )
        .join(known_codes, ["field_name", "code"], "left_anti")
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Find trips with the same truck, operator and load time as a trip with a lower id."""
    natural_key = ["truck_id", "operator_id", "load_timestamp"]
    candidates = trips.dropna(subset=natural_key).select(
        "trip_id", *natural_key, is_completed().alias("completed")
    )
    duplicate_groups = (
        candidates.groupBy(*natural_key)
        .agg(
            F.min("trip_id").alias("kept_trip_id"),
            min_by("completed", "trip_id").alias("kept_completed"),
            count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        join_summary(candidates, duplicate_groups, natural_key)
        .filter("trip_id != kept_trip_id")
        .withColumn("both_completed", expr("completed AND kept_completed"))
        .select("trip_id", "kept_trip_id", *natural_key, "group_size", "both_completed")
    )


def stratified_sample(trips: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample up to `size` completed trips per day and shift, and add sampling weights.

    Trips are selected in surrogate key order, so the sample is deterministic. Spark keeps only
    the first `size` trips per stratum in each task before the shuffle.
    """
    stratum_keys = ["trip_date", "shift"]
    sort_key = surrogate_key(col("trip_id"), col("current_status"))
    population = completed(trips).select(
        "trip_id", *stratum_keys, sort_key.alias("surrogate_key")
    )
    stratum_window = Window.partitionBy(*stratum_keys).orderBy(
        "surrogate_key", "trip_id"
    )
    ranked = population.withColumn("draw_no", row_number().over(stratum_window))
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_trips")
    )
    return join_on(
        ranked.filter(col("draw_no") <= size), stratum_sizes, stratum_keys
    ).withColumn("weight", col("stratum_trips") / least("stratum_trips", lit(size)))


def clean_codes_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the codes of every exported trip and count the affected fields."""
    return audit_code_cleaning(EXPORT.read(spark, data_dir))


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truck, operator and location codes that are missing from the master data."""
    master_tables = [
        table.read(spark, data_dir) for table in (TRUCKS, OPERATORS, SITES)
    ]
    return find_unknown_codes(read_trips(spark, data_dir), *master_tables)


def double_entered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips duplicated under a different id, which inflate the gold trip counts."""
    return find_duplicate_trips(read_trips(spark, data_dir))


def trip_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ten completed trips per day and shift for manual review."""
    return stratified_sample(read_trips(spark, data_dir))
