"""Audits of drift between the published tables and the source: restatements and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lead,
    max_by,
    struct,
    unix_date,
    when,
)

from haulhouse.functions.payloads import might_contain
from haulhouse.functions.times import DAY, next_tick, utc
from haulhouse.functions.trips import is_completed, is_delete
from haulhouse.layers.bronze import (
    CHANGE_KEY,
    build_bronze_changes,
    parse_payloads,
    get_recency_columns,
)
from haulhouse.layers.gold import MATERIAL_GRAIN
from haulhouse.layers.silver import HISTORY_KEY, completions, enrich_changes
from haulhouse.operators.joins import join_summary
from haulhouse.operators.merge import get_latest_per_key
from haulhouse.sources.inputs import read_raw

PUBLICATION_HOUR = 6


def find_restatements(
    changes: DataFrame, publication_hour: int = PUBLICATION_HOUR
) -> DataFrame:
    """Find material table rows that differ from those published the morning after the trip date.

    `changes` holds completed bronze rows. To avoid rebuilding gold for every day, each version of
    a change is assigned the range of daily snapshots (`edition`) in which it was the latest.
    Snapshot n is the first to publish day n. A change has at most one version per snapshot.
    """
    snapshot_number = next_tick("ingested_at", utc(1970, 1, 2, publication_hour), DAY)
    versions = get_latest_per_key(
        changes.withColumn("edition", snapshot_number),
        [*CHANGE_KEY, "edition"],
        get_recency_columns(changes),
    )
    replaced_in = lead("edition").over(
        Window.partitionBy(*CHANGE_KEY).orderBy("edition")
    )
    trip_day = unix_date("trip_date")
    is_current = isnull("replaced_in")
    was_published = (col("edition") <= trip_day) & (
        is_current | (col("replaced_in") > trip_day)
    )

    def build_aggregates(prefix: str) -> list[Column]:
        return [
            expr(
                f"count(DISTINCT trip_id) FILTER (WHERE in_{prefix}) AS {prefix}_trips"
            ),
            expr(
                f"sum(cycle_time_minutes) FILTER (WHERE in_{prefix}) AS {prefix}_minutes"
            ),
        ]

    change_type = (
        when(col("old_trips") == 0, "added")
        .when(col("new_trips") == 0, "removed")
        .otherwise("changed")
    )
    return (
        enrich_changes(versions.withColumn("replaced_in", replaced_in))
        .dropna(subset="trip_date")
        .withColumns({"in_old": was_published, "in_new": is_current})
        .groupBy(*MATERIAL_GRAIN)
        .agg(*build_aggregates("old"), *build_aggregates("new"))
        .filter("old_trips != new_trips OR NOT old_minutes <=> new_minutes")
        .select(
            *MATERIAL_GRAIN,
            change_type.alias("change_type"),
            "old_trips",
            "new_trips",
            "old_minutes",
            "new_minutes",
        )
    )


def find_deleted_trips(raw: DataFrame) -> DataFrame:
    """Find deleted trips that remain in the history, flagging those restored at the source.

    Files may be loaded out of order, so changes are compared in source order: by topic offset if
    available, then by file name and row number.
    """
    offset_columns = [name for name in raw.columns if name == "record_offset"]
    last_deletes = (
        parse_payloads(raw.filter(might_contain(col("raw_payload"), "true")))
        .filter(is_delete() & isnotnull("trip_id"))
        .groupBy("trip_id")
        .agg(F.max(struct(*offset_columns, "file_name", "row_number")).alias("last"))
        .selectExpr(
            "*", "last.file_name delete_file", "last.row_number delete_row_number"
        )
    )
    delete_columns = ("delete_file", "delete_row_number")
    changes = join_summary(
        enrich_changes(build_bronze_changes(raw)), last_deletes, ["trip_id"]
    )
    is_after_delete = struct(*offset_columns, "source_file", "source_row_number") > col(
        "last"
    )
    return (
        changes.groupBy(*HISTORY_KEY, *delete_columns)
        .agg(
            F.max(is_after_delete).alias("restored"),
            max_by("cycle_time_minutes", struct(*get_recency_columns(changes))).alias(
                "cycle_minutes"
            ),
        )
        .groupBy("trip_id", *delete_columns)
        .agg(
            F.max("restored").alias("restored"),
            count("*").alias("silver_rows"),
            count_if(is_completed()).alias("idle_rows"),
            F.sum("cycle_minutes").alias("cycle_minutes"),
        )
    )


def gold_late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report published days of the material table that were restated by late-arriving changes."""
    return find_restatements(completions(read_raw(spark, data_dir)))


def deleted_trips_in_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips deleted at the source that are still counted in silver and gold."""
    return find_deleted_trips(read_raw(spark, data_dir))
