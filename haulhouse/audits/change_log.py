"""Audits of the database change log. All expect CDC envelopes with tombstones removed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    struct,
    timestamp_millis,
    unix_micros,
    when,
)

from haulhouse import domain
from haulhouse.ingest.capture import read_trip_changes
from haulhouse.operators.merge import get_latest_per_key
from haulhouse.operators.ordered import (
    Grouping,
    Scanner,
    max_before,
    next_row,
    previous_row,
)
from haulhouse.sources import inputs
from haulhouse.sources.schemas import TIME_FIELDS, TRIP_ATTRIBUTES

_COMPARED_FIELDS = sorted(TRIP_ATTRIBUTES)
_LOG_ORDER = ("log_position",)


def _differing_fields(left: str, right: str) -> Column:
    """List the fields that differ between two trip structs, sorted; null if either is null."""
    diff_exprs = [
        f"if({left}.{name} <=> {right}.{name}, NULL, '{name}')"
        for name in _COMPARED_FIELDS
    ]
    has_both = isnotnull(left) & isnotnull(right)
    return when(has_both, concat_ws(",", *map(expr, diff_exprs)))


def find_export_conflicts(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Find trips whose first logged change conflicts with the export, suggesting lost changes."""
    first_changes = get_latest_per_key(
        changes.select("trip_id", "log_position", "op", "before"),
        ["trip_id"],
        recency=[-col("log_position")],
    )
    exported = export.withColumns(
        {name: unix_micros(name) for name in TIME_FIELDS}
    ).select("trip_id", struct(*TRIP_ATTRIBUTES).alias("exported"))
    differing_fields = when(col("op") == "u", _differing_fields("before", "exported"))
    conflict_type = expr(
        """CASE WHEN op = 'c' AND exported IS NOT NULL THEN 'already_exported'
                WHEN op IN ('u', 'd') AND exported IS NULL THEN 'not_exported'
                WHEN differing_fields != '' THEN 'differs' END"""
    )
    return (
        first_changes.join(exported, "trip_id", "left")
        .withColumn("differing_fields", differing_fields)
        .select(
            "trip_id",
            "log_position",
            "op",
            conflict_type.alias("problem"),
            "differing_fields",
        )
        .dropna(subset="problem")
    )


def find_change_log_gaps(changes: DataFrame) -> DataFrame:
    """Find changes that conflict with the trip's previous change, suggesting lost changes."""
    records = changes.select("trip_id", "log_position", "op", "before", "after")
    differing_fields = when(
        col("op") == "u", _differing_fields("before", "earlier.after")
    )
    conflict_type = expr(
        """CASE WHEN op = 'c' AND earlier.op != 'd' THEN 'inserted_again'
                WHEN op IN ('u', 'd') AND earlier.op = 'd' THEN 'changed_after_delete'
                WHEN differing_fields != '' THEN 'differs' END"""
    )
    return (
        Grouping.measure(records, "trip_id")
        .scan_distinct(
            records, _LOG_ORDER, earlier=previous_row("log_position", "op", "after")
        )
        .withColumn("differing_fields", differing_fields)
        .withColumns(
            {"previous_position": col("earlier.log_position"), "problem": conflict_type}
        )
        .select(
            "trip_id",
            "log_position",
            "previous_position",
            "op",
            "problem",
            "differing_fields",
        )
        .dropna(subset="problem")
    )


def extract_field_changes(changes: DataFrame) -> DataFrame:
    """Return one row per update and changed field, with the old and new values as strings."""
    field_structs = [
        expr(
            f"struct('{name}' AS field_name, "
            f"string(before.{name}) AS old_value, string(after.{name}) AS new_value)"
        )
        for name in TRIP_ATTRIBUTES
    ]
    was_completed = col("before.current_status").eqNullSafe(domain.IDLE)
    return (
        changes.filter("op = 'u' AND before IS NOT NULL AND after IS NOT NULL")
        .select("*", inline(array(*field_structs)))
        .filter("NOT old_value <=> new_value")
        .select(
            "log_position",
            "field_name",
            "trip_id",
            timestamp_millis("ts_ms").alias("changed_at"),
            "old_value",
            "new_value",
            was_completed.alias("after_completion"),
        )
        .distinct()
    )


def build_observed_status_periods(changes: DataFrame) -> DataFrame:
    """Collapse consecutive changes with the same status into one period, for each trip.

    Periods use change log timestamps, and a delete closes the current period.
    """
    records = changes.selectExpr(
        "trip_id",
        "log_position",
        "ts_ms",
        "after.current_status",
        "op = 'd' AS is_delete",
    )
    return Grouping.measure(records, "trip_id").apply(records, _build_status_periods)


def _build_status_periods(records: DataFrame, scan: Scanner) -> DataFrame:
    def is_same_period(adjacent_row: str) -> Column:
        same_status = col(f"{adjacent_row}.current_status").eqNullSafe(
            col("current_status")
        )
        return col(f"{adjacent_row}.is_delete").eqNullSafe(False) & same_status

    with_adjacent_rows = scan(
        records.distinct(),
        _LOG_ORDER,
        earlier=previous_row("is_delete", "current_status"),
        later=next_row("is_delete", "current_status", "ts_ms"),
    )
    states = with_adjacent_rows.filter("NOT is_delete").withColumns(
        {"starts": ~is_same_period("earlier"), "ends": ~is_same_period("later")}
    )
    start_position = when(col("starts"), col("log_position"))
    start_ms = F.max(when(col("starts"), col("ts_ms")))
    end_ms = F.max(when(col("ends"), col("later.ts_ms")))
    return (
        scan(states, _LOG_ORDER, earlier_start=max_before(start_position))
        .withColumn("start_position", coalesce(start_position, "earlier_start"))
        .groupBy("start_position", "trip_id", "current_status")
        .agg(
            timestamp_millis(start_ms).alias("valid_from"),
            timestamp_millis(end_ms).alias("valid_to"),
            (end_ms - start_ms).alias("duration_ms"),
            count("*").alias("records"),
            F.max(col("later.is_delete").eqNullSafe(True)).alias("ended_by_delete"),
        )
    )


def export_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export against each trip's first change in the change log."""
    return find_export_conflicts(
        inputs.EXPORT.read(spark, data_dir), read_trip_changes(spark, data_dir)
    )


def change_log_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the change log where a trip's changes are missing."""
    return find_change_log_gaps(read_trip_changes(spark, data_dir))


def changed_fields_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit trail of updates, flagging edits made after trip completion."""
    return extract_field_changes(read_trip_changes(spark, data_dir))


def observed_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a status history from change log timestamps rather than silver's derived ones."""
    return build_observed_status_periods(read_trip_changes(spark, data_dir))
