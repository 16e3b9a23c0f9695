"""Audits of the raw table: file loads, payload schema and ingestion lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    posexplode_outer,
    when,
    zeroifnull,
)

from haulhouse.functions import payloads
from haulhouse.functions.times import minutes_between, utc_date
from haulhouse.ingest.named_landing import parse_file_name
from haulhouse.layers.bronze import CHANGE_KEY, read_bronze, stage_start
from haulhouse.operators.histograms import build_histogram, percentile
from haulhouse.sources import inputs
from haulhouse.sources.schemas import CHANGE_FIELDS
from haulhouse.storage.scratch import materialize


def audit_file_loads(raw: DataFrame, extension: str = "avro") -> DataFrame:
    """Return each landing file's load count and delay, plus metadata from its name if valid."""
    file_metadata = parse_file_name("file_name", extension)
    has_valid_name = expr(" AND ".join(f"{name} IS NOT NULL" for name in file_metadata))
    file_stats = raw.groupBy("file_name").agg(
        count("*").alias("raw_rows"),
        count_distinct("row_number").alias("records"),
        count_distinct("ingested_at").alias("loads"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return (
        file_stats.withColumns(file_metadata)
        .withColumns({name: when(has_valid_name, col(name)) for name in file_metadata})
        .select("file_name", *file_metadata, *file_stats.columns[1:])
        .withColumn(
            "delay_minutes", minutes_between("landing_hour", "first_ingested_at")
        )
    )


def profile_payload_fields(raw: DataFrame) -> DataFrame:
    """Profile each field and JSON type under "value": frequency, first seen and last seen."""
    fields = payloads.typed_fields(col("value"))
    exploded_fields = posexplode_outer(payloads.deduplicate_fields(col("fields")))
    # An empty object yields one row with a null field, so it still counts in the payload total.
    profile = materialize(
        raw.withColumn(
            "members", payloads.evaluate_once(payloads.parse_members("raw_payload"))
        )
        .withColumn("value", payloads.typed_value(col("members")))
        .select("ingested_at", payloads.evaluate_once(fields).alias("fields"))
        .filter("fields IS NOT NULL")
        .select("ingested_at", exploded_fields.alias("place", "field"))
        .groupBy(
            payloads.as_string(col("field.key")).alias("field_name"),
            payloads.json_type(col("field.value")).alias("json_type"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if(zeroifnull("place") == 0).alias("payloads"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    return profile.dropna(subset="field_name").select(
        "field_name",
        "json_type",
        "row_count",
        (col("row_count") / profile.select(F.sum("payloads")).scalar()).alias("share"),
        "first_ingested_at",
        "last_ingested_at",
        col("field_name").isin(*CHANGE_FIELDS).alias("is_declared"),
    )


def compute_ingest_lag(changes: DataFrame) -> DataFrame:
    """Compute ingestion lag in minutes by day and status, for changes with their own event time."""
    first_loads = (
        changes.filter(stage_start().isNotNull())
        .groupBy(*CHANGE_KEY)
        .agg(F.min("ingested_at").alias("ingested_at"))
        .withColumn("ingest_date", utc_date("ingested_at"))
    )
    group_keys = ("ingest_date", "current_status")
    lag = minutes_between("event_timestamp", "ingested_at")
    is_earlier_day = utc_date("event_timestamp") < col("ingest_date")
    return (
        build_histogram(
            first_loads, group_keys, lag, count_if(is_earlier_day).alias("earlier_day")
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("changes"),
            percentile(50).alias("p50_lag_minutes"),
            percentile(95).alias("p95_lag_minutes"),
            F.max("value").alias("max_lag_minutes"),
            F.sum("earlier_day").alias("earlier_day_changes"),
        )
    )


def raw_file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every landing file in the raw table for late and duplicate loads."""
    return audit_file_loads(inputs.RAW.read(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of the raw payloads to detect schema drift."""
    return profile_payload_fields(inputs.read_raw(spark, data_dir))


def ingest_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily lag between event time and ingestion time."""
    return compute_ingest_lag(read_bronze(spark, data_dir))
