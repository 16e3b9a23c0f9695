"""Bronze layer: the typed change log.

Each raw payload with a non-deleted trip state becomes one row, with unmodified string values, load
lineage and the status start time. Deletes and tombstones are not propagated, so a deleted trip's
earlier rows remain in all downstream layers.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    timestamp_micros,
    when,
)

from haulhouse import domain
from haulhouse.functions import payloads
from haulhouse.functions.trips import is_delete, is_live
from haulhouse.operators.merge import rewrite_groups, upsert
from haulhouse.sources.inputs import read_raw
from haulhouse.sources.schemas import CHANGE_FIELDS, TIME_FIELDS
from haulhouse.storage.tables import Table
from haulhouse.storage.warehouse import Warehouse

CHANGE_KEY = ("trip_id", "current_status", "event_timestamp")

# Payload fields added to the models' base schema, mapped to their JSON types.
AddedFields = Mapping[str, str]

# Stage -> (timestamp field, offset in seconds). The source has no timestamp for HAULING or IDLE.
_STAGE_STARTS = {
    domain.LOADING: ("load_timestamp", 0),
    domain.HAULING: ("load_timestamp", 1),
    domain.DUMPING: ("dump_timestamp", 0),
    domain.IDLE: ("dump_timestamp", 1),
}
_READERS = {
    "number": payloads.as_number,
    "string": payloads.as_string,
    "boolean": payloads.as_boolean,
}
_RECENCY_COLUMNS = ("ingested_at", "record_offset", "source_file", "source_row_number")


def get_recency_columns(changes_df: DataFrame) -> list[str]:
    """Return the columns that determine the latest version of a change, in order of precedence.

    `record_offset` is included only if the DataFrame has that column.
    """
    return [name for name in _RECENCY_COLUMNS if name in changes_df.columns]


@cache
def _typed_fields() -> Mapping[str, Column]:
    fields = {name: col("_value")[name] for name in CHANGE_FIELDS}
    fields["trip_id"] = payloads.parse_bigint(fields["trip_id"])
    for name in TIME_FIELDS:
        fields[name] = timestamp_micros(payloads.parse_bigint(fields[name]))
    return {name: field.alias(name) for name, field in fields.items()}


def parse_payloads(
    raw_df: DataFrame, fields: Sequence[str] = CHANGE_FIELDS
) -> DataFrame:
    """Add payload fields to each raw row as typed columns. Unparseable values become null."""
    parsed_df = payloads.with_value_struct(raw_df, "_value", "raw_payload", fields)
    return parsed_df.select("*", *[_typed_fields()[name] for name in fields]).drop(
        "_value"
    )


def extract_approx_trip_ids(raw_df: DataFrame) -> DataFrame:
    """Extract each payload's trip ID with a regex, without parsing the JSON.

    The result is approximate and is only used to estimate rows per trip during planning.
    """
    digits = regexp_extract("raw_payload", r'"trip_id"\s*:\s*"?(-?\d+)', 1)
    return raw_df.select(nullif(digits, lit("")).try_cast("bigint").alias("trip_id"))


def is_bronze_eligible() -> Column:
    """Return whether a parsed row has a trip ID and is marked as not deleted. Never null."""
    return col("trip_id").isNotNull() & is_live().eqNullSafe(True)


def stage_start() -> Column:
    """Return the status start time, or null if its timestamp is missing or the status is unknown."""
    when_clauses = " ".join(
        f"WHEN '{stage}' THEN try_add({field}, INTERVAL {seconds} SECOND)"
        for stage, (field, seconds) in _STAGE_STARTS.items()
    )
    return expr(f"CASE current_status {when_clauses} END")


def added_columns(added_fields: AddedFields) -> dict[str, Column]:
    """Extract each added field from a valid `raw_payload`. A JSON type mismatch yields null."""
    if unsupported_types := set(added_fields.values()) - set(_READERS):
        raise ValueError(
            f"Fields can be {', '.join(_READERS)}, not {', '.join(unsupported_types)}"
        )
    return {
        name: _READERS[json_type](
            payloads.typed_field("raw_payload", name, list(added_fields))
        )
        for name, json_type in added_fields.items()
    }


def build_bronze_changes(
    raw_df: DataFrame, added_fields: AddedFields | None = None
) -> DataFrame:
    """Convert raw rows to bronze rows, keeping duplicates and including any `added_fields`.

    Raw rows ingested by this library carry their topic `record_offset`, which is passed through.
    """
    offset_columns = [name for name in raw_df.columns if name == "record_offset"]
    return (
        parse_payloads(raw_df)
        .filter(is_bronze_eligible())
        .select(
            "trip_id",
            "equipment_id",
            "operator_id",
            "source_location_id",
            "destination_location_id",
            "material_type",
            "current_status",
            *TIME_FIELDS,
            lit(False).alias("is_deleted"),
            col("file_name").alias("source_file"),
            col("row_number").alias("source_row_number"),
            "ingested_at",
            coalesce(stage_start(), "ingested_at").alias("event_timestamp"),
            *offset_columns,
            *[
                column.alias(name)
                for name, column in added_columns(added_fields or {}).items()
            ],
        )
    )


def rebuild_bronze(
    table: Table, raw_df: DataFrame, added_fields: AddedFields | None = None
) -> DataFrame:
    """Overwrite the table with the bronze rows of `raw_df`, keeping duplicates, and read it back.

    Raw rows are stored in arrival order, which is close to trip order, so no shuffle is needed.
    """
    return table.overwrite(
        build_bronze_changes(raw_df, added_fields), regroup=False
    ).read()


def merge_bronze(
    table: Table, changes_df: DataFrame, run_number: int | None = None
) -> None:
    """Upsert bronze rows into the table, keeping the latest version of each change.

    If `run_number` is given, rows record the runs that inserted and last updated them. `changes_df`
    is evaluated more than once, so materialize it if it is parsed directly from JSON.
    """
    if run_number is not None:
        changes_df = changes_df.withColumns(
            {"first_run": lit(run_number), "last_run": lit(run_number)}
        )
    rewrite_groups(
        table,
        changes_df.select("trip_id"),
        lambda existing_df: upsert(
            existing_df,
            changes_df,
            CHANGE_KEY,
            get_recency_columns(changes_df),
            ["first_run"],
        ),
    )


def find_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows excluded from bronze, each with the first matching rejection reason."""
    has_trip_id = col("trip_id").isNotNull()
    reason = (
        when(has_trip_id & is_delete(), "deleted")
        .when(has_trip_id, "no_marker")
        .when(~payloads.is_valid_json("raw_payload"), "malformed")
        .when(payloads.typed_value(col("members")) == "null", "tombstone")
        .otherwise("no_trip_id")
    )
    return (
        parse_payloads(raw_df)
        .filter(~is_bronze_eligible())
        .withColumn("members", payloads.parse_members("raw_payload"))
        .select(
            "file_name",
            "row_number",
            "ingested_at",
            reason.alias("reason"),
            "raw_payload",
        )
    )


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze rows from the raw table in `data_dir` without writing them."""
    return build_bronze_changes(read_raw(spark, data_dir))


def bronze_haulage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the bronze change log."""
    return rebuild_bronze(Warehouse.fresh(spark).bronze, read_raw(spark, data_dir))


def raw_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw row excluded from bronze so that none is silently dropped."""
    rejected_df = find_rejected_rows(read_raw(spark, data_dir))
    return Warehouse.fresh(spark).quarantine.overwrite(rejected_df).read()
