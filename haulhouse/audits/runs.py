"""Read and rewrite volumes of daily incremental runs, computed for all days in one pass.

Window functions here run over daily aggregates, so window size is bounded by the number of days
regardless of the input row count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when, zeroifnull

from haulhouse.functions.times import utc_date
from haulhouse.layers.bronze import CHANGE_KEY, read_bronze
from haulhouse.operators.joins import join_summary
from haulhouse.sources import inputs


def _run_date() -> Column:
    return utc_date("ingested_at").alias("run_date")


def _daily_change_keys(changes: DataFrame) -> DataFrame:
    """Return one row per change key and ingestion date, flagging each key's first date."""
    first_run_date = F.min("run_date").over(Window.partitionBy(*CHANGE_KEY))
    return (
        changes.groupBy(*CHANGE_KEY, _run_date())
        .agg(count("*").alias("copies"), F.max("ingested_at").alias("last_load"))
        .withColumn("is_new", col("run_date") == first_run_date)
    )


def build_bronze_run_log(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the high-water mark, rows read and keys inserted or updated for each daily run.

    `changes` holds the bronze rows built from `raw`. Only these advance the high-water mark, so
    rejected rows ingested after a day's last valid row are read again by the next run.
    """
    merge_stats = (
        _daily_change_keys(changes)
        .groupBy("run_date")
        .agg(
            F.max("last_load").alias("mark"),
            F.sum("copies").alias("bronze_rows"),
            count_if("is_new").alias("keys_inserted"),
            count_if(~col("is_new")).alias("keys_updated"),
        )
    )
    daily_stats = (
        join_summary(
            raw.select(_run_date(), "ingested_at"), merge_stats, ["run_date"], "left"
        )
        .groupBy(*merge_stats.columns)
        .agg(
            count("*").alias("raw_rows"),
            count_if(col("ingested_at") > col("mark")).alias("rows_past_mark"),
        )
        .fillna(0)
    )
    cumulative_window = Window.orderBy("run_date")
    prior_runs_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    rows_up_to_mark = when(isnotnull("mark"), col("rows_seen") - col("rows_past_mark"))
    rows_skipped = zeroifnull(F.max(rows_up_to_mark).over(prior_runs_window))
    return daily_stats.withColumn(
        "rows_seen", F.sum("raw_rows").over(cumulative_window)
    ).select(
        "run_date",
        F.max("mark").over(prior_runs_window).alias("mark_before"),
        (col("rows_seen") - rows_skipped).alias("raw_rows_read"),
        "bronze_rows",
        "keys_inserted",
        "keys_updated",
        F.sum("keys_inserted").over(cumulative_window).alias("table_rows"),
    )


def build_silver_reprocessing_log(changes: DataFrame) -> DataFrame:
    """Count the affected trips and the history rows read and rewritten by each daily run."""
    trip_window = Window.partitionBy("trip_id").orderBy("run_date")
    is_reprocessed = col("first_day") < col("run_date")
    return (
        _daily_change_keys(changes)
        .groupBy("trip_id", "run_date")
        .agg(count_if("is_new").alias("new_keys"))
        .withColumns(
            {
                "keys": F.sum("new_keys").over(trip_window),
                "first_day": F.min("run_date").over(trip_window),
            }
        )
        .groupBy("run_date")
        .agg(
            count("*").alias("affected_trips"),
            count_if(is_reprocessed).alias("reopened_trips"),
            F.sum(col("keys") - col("new_keys")).alias("history_rows_read"),
            F.sum("keys").alias("rows_written"),
            F.min(when(is_reprocessed, col("first_day"))).alias("oldest_reopened"),
        )
    )


def high_water_mark_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each daily bronze run would have read and merged."""
    return build_bronze_run_log(
        inputs.RAW.read(spark, data_dir), read_bronze(spark, data_dir)
    )


def silver_rewritten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reprocessing caused by late and duplicate changes in each daily silver run."""
    return build_silver_reprocessing_log(read_bronze(spark, data_dir))
