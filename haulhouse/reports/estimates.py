"""Approximate dashboard metrics from sketches whose size is independent of the row count."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from haulhouse.functions.times import utc_date
from haulhouse.functions.trips import clean_code, is_live
from haulhouse.sources import inputs
from haulhouse.sources.trips import completed, read_trips, filter_timed_trips
from haulhouse.storage.warehouse import GOLD, Warehouse

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations.
REGISTER_BITS = 14

# The quantile rank error is at most 0.1% of the group size.
QUANTILE_ACCURACY = 1000
REPORTED_PERCENTILES = (50, 90, 99)

# This many counters keep a code's count error below 0.2% of the rows. A 1.5% threshold therefore
# includes every code with at least 2% of the rows and none with less than 1%.
TRACKED_CODES = 2000
HOT_CODE_MIN_SHARE = 0.015
CODE_FIELDS = (
    "equipment_id",
    "operator_id",
    "source_location_id",
    "destination_location_id",
)
_MERGE_GROUPS = 256


def _distinct_sketch(column: Column | str) -> Column:
    # Hash first because the sketch skips empty strings, which must count as a distinct code.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), REGISTER_BITS)


def estimate_daily_distinct_counts(records: DataFrame) -> DataFrame:
    """Count live records and estimate their distinct trips, trucks and operators per arrival date."""
    distinct_cols = {
        "trips": "trip_id",
        "trucks": clean_code("equipment_id"),
        "operators": "operator_id",
    }
    return (
        records.filter(is_live())
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("records"),
            *[
                hll_sketch_estimate(_distinct_sketch(column)).alias(f"approx_{name}")
                for name, column in distinct_cols.items()
            ],
        )
    )


def pit_day_sketches(trips: DataFrame) -> DataFrame:
    """Count completed trips and build HLL sketches of trucks and operators per pit and day."""
    return (
        completed(trips)
        .dropna(subset=["pit_location", "load_timestamp"])
        .groupBy("pit_location", "trip_date")
        .agg(
            count("*").alias("trips"),
            _distinct_sketch("truck_id").alias("trucks"),
            _distinct_sketch("operator_id").alias("operators"),
        )
    )


def estimate_rolling_pit_fleet(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into rolling seven-day trip counts and truck and operator estimates per pit."""
    rolling_window = (
        Window.partitionBy("pit_location").orderBy("day").rangeBetween(-6, 0)
    )
    return sketches.withColumn("day", unix_date("trip_date")).select(
        "pit_location",
        "trip_date",
        F.sum("trips").over(rolling_window).alias("trips_7d"),
        *[
            hll_sketch_estimate(hll_union_agg(name).over(rolling_window)).alias(
                f"approx_{name}_7d"
            )
            for name in ("trucks", "operators")
        ],
    )


def estimate_cycle_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate cycle-time percentiles per day, shift and dump type."""
    probabilities = [percent / 100 for percent in REPORTED_PERCENTILES]
    quantiles = percentile_approx(
        "cycle_time_minutes", probabilities, QUANTILE_ACCURACY
    )
    return (
        filter_timed_trips(trips)
        .groupBy("trip_date", "shift", "dump_type")
        .agg(
            count("*").alias("trips"),
            *[
                quantiles[index].alias(f"p{percent}_minutes")
                for index, percent in enumerate(REPORTED_PERCENTILES)
            ],
        )
    )


def find_hot_codes(
    records: DataFrame, min_share: float = HOT_CODE_MIN_SHARE
) -> DataFrame:
    """Return the raw codes estimated to account for at least `min_share` of a field's rows.

    Only sketches are shuffled, and they are merged in two stages so no single task receives them all.
    """
    stack_args = ", ".join(f"'{field}', {field}" for field in CODE_FIELDS)
    top_k = int(1 / min_share) + 1
    return (
        records.selectExpr(
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
            f"stack({len(CODE_FIELDS)}, {stack_args}) AS (field_name, code)",
        )
        .groupBy("field_name", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(code, {TRACKED_CODES})").alias("sketch"),
            count("*").alias("records"),
        )
        .groupBy("field_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {TRACKED_CODES})").alias("sketch"),
            F.sum("records").alias("total_records"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .selectExpr(
            "field_name", "item AS code", "count AS approx_records", "total_records"
        )
        .filter(
            isnotnull("code")
            & (col("approx_records") >= col("total_records") * min_share)
        )
    )


def approx_daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct trips, trucks and operators seen on the topic each day."""
    return estimate_daily_distinct_counts(inputs.TOPIC.read(spark, data_dir))


def approx_pit_fleet_seven_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per pit and day, then estimate each pit's seven-day fleet from that table alone."""
    table = Warehouse.fresh(spark).table(GOLD, "pit_day_sketches")
    return estimate_rolling_pit_fleet(
        table.overwrite(pit_day_sketches(read_trips(spark, data_dir))).read()
    )


def approx_cycle_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of cycle time."""
    return estimate_cycle_quantiles(read_trips(spark, data_dir))


def approx_hot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent codes on the topic to detect shared codes and data skew early."""
    return find_hot_codes(inputs.TOPIC.read(spark, data_dir))
