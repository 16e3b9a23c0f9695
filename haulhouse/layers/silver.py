"""Silver layer: trip status history as a type 2 slowly changing dimension (SCD2).

A trip has one row per status and status start time. Rows are ordered by stage rather than
chronologically, and each is valid until the next one starts.
"""

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulhouse import domain, settings
from haulhouse.functions import trips as rules
from haulhouse.functions.payloads import might_contain
from haulhouse.functions.times import minutes_between
from haulhouse.layers.bronze import (
    CHANGE_KEY,
    extract_approx_trip_ids,
    build_bronze_changes,
    read_bronze,
    get_recency_columns,
)
from haulhouse.operators.merge import (
    get_latest_per_key,
    union_versions,
    rewrite_groups,
    resolve_versions,
)
from haulhouse.operators.ordered import Grouping, Scanner, next_row
from haulhouse.sources.inputs import RAW
from haulhouse.sources.trips import trip_facts, with_clean_codes
from haulhouse.storage.tables import Table
from haulhouse.storage.warehouse import Warehouse

HISTORY_KEY = ("trip_id", "current_status", "valid_from")
HISTORY_COLUMNS = (
    "surrogate_key",
    "trip_id",
    "current_status",
    "status_order",
    "truck_id",
    "operator_id",
    "pit_location",
    "dump_location",
    "dump_type",
    "material_type",
    "load_timestamp",
    "dump_timestamp",
    "trip_date",
    "shift",
    "valid_from",
    "valid_to",
    "is_current",
    "status_duration_minutes",
    "cycle_time_minutes",
    "is_anomalus_cycle_time",
    "ingested_at",
)
RUN_TIME_COLUMN = "dbt_timestamp"
_PERIOD_COLUMNS = ("valid_to", "is_current", "status_duration_minutes")


def history_order() -> list[Column]:
    """Return the sort keys for a trip's rows: stage, start time, then status with nulls last."""
    status = col("current_status")
    return [col("status_order"), col("valid_from"), status.isNull(), status]


@cache
def _derived_columns() -> Mapping[str, Column]:
    status = col("current_status")
    return {
        "surrogate_key": rules.surrogate_key(col("trip_id"), status),
        "status_order": rules.status_order(status),
        "is_anomalus_cycle_time": rules.is_long_cycle().eqNullSafe(True),
    }


def _clean_changes(changes_df: DataFrame) -> DataFrame:
    renamed_df = changes_df.withColumnRenamed("event_timestamp", "valid_from")
    return with_clean_codes(renamed_df).drop("is_deleted")


def _with_derived_columns(cleaned_df: DataFrame) -> DataFrame:
    return cleaned_df.withColumns(trip_facts()).withColumns(_derived_columns())


def enrich_changes(changes_df: DataFrame) -> DataFrame:
    """Clean bronze rows and add the silver columns that can be derived from a single row."""
    return _with_derived_columns(_clean_changes(changes_df))


def build_status_rows(changes_df: DataFrame) -> DataFrame:
    """Build deduplicated history rows without end-dating them, for uses that need no ordering."""
    return enrich_changes(
        get_latest_per_key(changes_df, CHANGE_KEY, get_recency_columns(changes_df))
    )


def completions(raw_df: DataFrame) -> DataFrame:
    """Return the bronze rows with status IDLE, prefiltering payloads to avoid needless parsing."""
    candidates_df = raw_df.filter(might_contain(col("raw_payload"), domain.IDLE))
    return build_bronze_changes(candidates_df).filter(rules.is_completed())


def build_status_history(
    changes_df: DataFrame,
    existing_df: DataFrame | None = None,
    run_time: datetime | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Build the status history from bronze rows, merged with any existing history of those trips.

    The most recently ingested version of a row is kept regardless of processing order, so rows
    retain their load lineage. New rows are timestamped with `run_time`, and existing rows keep
    their timestamp. An initial pass detects skewed trips; if `changes_df` is expensive to read,
    pass a cheaper DataFrame with approximately the same trip IDs as `sized_by`.
    """
    incoming_df = _clean_changes(changes_df).withColumn(
        RUN_TIME_COLUMN, lit(run_time or datetime.now(timezone.utc))
    )
    trip_ids_df = (sized_by or changes_df).select("trip_id")
    if existing_df is not None:
        existing_df = existing_df.drop(
            *trip_facts(), *_derived_columns(), *_PERIOD_COLUMNS
        )
        trip_ids_df = trip_ids_df.union(existing_df.select("trip_id"))
    recency_columns = get_recency_columns(changes_df)
    return Grouping.measure(trip_ids_df, "trip_id").apply(
        union_versions(existing_df, incoming_df, HISTORY_KEY, recency_columns),
        lambda versions_df, scan: _with_periods(
            resolve_versions(versions_df, HISTORY_KEY, recency_columns), scan
        ),
    )


def _with_periods(latest_df: DataFrame, scan: Scanner) -> DataFrame:
    enriched_df = _with_derived_columns(latest_df)
    valid_to = col("successor.valid_from")
    periods_df = scan(
        enriched_df, history_order(), successor=next_row("valid_from")
    ).withColumns(
        {
            "valid_to": valid_to,
            "is_current": valid_to.isNull(),
            "status_duration_minutes": minutes_between("valid_from", valid_to),
        }
    )
    extra_columns = [
        name for name in enriched_df.columns if name not in HISTORY_COLUMNS
    ]
    return periods_df.select(*HISTORY_COLUMNS, *extra_columns)


def rebuild_silver(
    table: Table, changes_df: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Overwrite the table with the history built from `changes_df` and read it back."""
    spans_blocks = (sized_by or changes_df).count() > settings.get_trips_per_block(
        table.spark
    )
    return table.overwrite(
        build_status_history(changes_df, sized_by=sized_by), regroup=spans_blocks
    ).read()


def merge_silver(
    table: Table,
    changes_df: DataFrame,
    run_number: int | None = None,
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Merge `changes_df` into the stored history, recomputing only the affected trips.

    If `run_number` is given, it is recorded in `last_run` on all rows of those trips.
    """
    audit_columns = {} if run_number is None else {"last_run": lit(run_number)}

    def recompute_history(existing_df: DataFrame | None) -> DataFrame:
        return build_status_history(
            changes_df, existing_df and existing_df.drop(*audit_columns)
        ).withColumns(audit_columns)

    rewrite_groups(table, changes_df.select("trip_id"), recompute_history, properties)


def read_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build status rows from the raw table in `data_dir`. See `build_status_rows`."""
    return build_status_rows(read_bronze(spark, data_dir))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history from the raw table in `data_dir` without writing it."""
    trip_ids_df = extract_approx_trip_ids(RAW.read(spark, data_dir))
    return build_status_history(read_bronze(spark, data_dir), sized_by=trip_ids_df)


def silver_haulage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the status history."""
    trip_ids_df = extract_approx_trip_ids(RAW.read(spark, data_dir))
    history_df = rebuild_silver(
        Warehouse.fresh(spark).silver, read_bronze(spark, data_dir), trip_ids_df
    )
    return history_df.select(*HISTORY_COLUMNS)
