"""Load landing files into the raw table and compact it."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from haulhouse import settings
from haulhouse.functions.payloads import merge_json_objects
from haulhouse.functions.times import utc_date
from haulhouse.functions.trips import is_tombstone
from haulhouse.ingest.landing import BULK_RECORDS_PER_FILE, LandingArea, land_available
from haulhouse.ingest.named_landing import NamedLandingArea, parse_file_name
from haulhouse.layers.bronze import parse_payloads
from haulhouse.operators.merge import append, get_latest_per_key
from haulhouse.sources import inputs, schemas
from haulhouse.storage.scratch import materialize, new_work_location
from haulhouse.storage.tables import Table
from haulhouse.storage.warehouse import Warehouse
from haulhouse.streaming import runner

SNAPSHOT_FILE = "snapshot"

_RECORD_KEY = ("file_name", "row_number")
_LAST_LOAD = "last_load"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _build_payload(undeclared_json: Column) -> Column:
    declared_json = to_json(
        struct(*schemas.CHANGE_FIELDS), {"ignoreNullFields": "false"}
    )
    value = when(is_tombstone(), "null").otherwise(
        merge_json_objects(declared_json, undeclared_json)
    )
    return concat(lit('{"value":'), value, lit("}")).alias("raw_payload")


def _with_row_number(landed_df: DataFrame) -> DataFrame:
    if "row_number" in landed_df.columns:
        return landed_df
    # The sink caps the records per file, so numbering them in one task is safe. The same shuffle
    # compacts thousands of small input files into a few large ones.
    file_window = Window.partitionBy("file_name").orderBy("split_start", "place")
    indexed_df = landed_df.withColumn("place", monotonically_increasing_id())
    return indexed_df.withColumn(
        "row_number", row_number().over(file_window).cast("bigint")
    )


def raw_rows(landed_df: DataFrame, load_time: Column) -> DataFrame:
    """Convert records read directly from landing files to JSON payloads with lineage columns."""
    return _with_row_number(landed_df).select(
        _build_payload(col(schemas.UNDECLARED)),
        *_RECORD_KEY,
        load_time.alias("ingested_at"),
        "topic_partition",
        "record_offset",
        "landing_hour",
    )


def load_snapshot(table: Table, export_df: DataFrame, snapshot_time: datetime) -> None:
    """Append each exported trip as a non-deleted raw row, unless a snapshot is already loaded.

    Snapshot rows have a null offset, so any change with the same load time counts as newer.
    """
    if SNAPSHOT_FILE in table.snapshot().properties:
        return
    epoch_micros_cols = {name: unix_micros(name) for name in schemas.TIME_FIELDS}
    raw_df = export_df.withColumns(
        {**epoch_micros_cols, "__deleted": lit("false")}
    ).select(
        _build_payload(lit("{}")),
        lit(SNAPSHOT_FILE).alias("file_name"),
        col("trip_id").alias("row_number"),
        lit(snapshot_time).alias("ingested_at"),
        lit(None).cast("bigint").alias("record_offset"),
    )
    append(table, raw_df, {SNAPSHOT_FILE: snapshot_time.isoformat()})


def start_loading(
    area: LandingArea,
    table: Table,
    load_time: Column | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each landing file to the raw table once, stamped with `load_time` (default: now).

    Each commit records its batch ID, so a batch replayed after a restart is skipped. A table must
    always be loaded from the same landing area.
    """
    load_time = current_timestamp() if load_time is None else load_time

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.snapshot().properties.get(_LAST_LOAD) != batch_id:
            append(table, raw_rows(batch_df, load_time), {_LAST_LOAD: batch_id})

    # Cap listing parallelism: Spark would run one task per file, which costs more than the load.
    listing_conf = {
        _LISTING_PARALLELISM_CONF: area.spark.sparkContext.defaultParallelism
    }
    stream_df = replace(
        area, spark=settings.clone_session(area.spark, listing_conf)
    ).stream()
    writer = runner.for_each_batch(stream_df, load_batch)
    return runner.start(writer, f"{table.location}/checkpoint", every)


def load_available(
    area: LandingArea, table: Table, load_time: Column | None = None
) -> None:
    """Load all available landing files, creating the table even if there are none."""
    start_loading(area, table, load_time).awaitTermination()
    if not table.snapshot().exists:
        table.overwrite(raw_rows(area.read().limit(0), current_timestamp()))


def compact_by_day(raw_df: DataFrame, location: str) -> DataFrame:
    """Compact the earliest load of each record into large files partitioned by ingest date.

    Overwrites only the affected dates in the table at `location`. Returns statistics for each date
    written, including the number of reloaded duplicates dropped.
    """
    duplicate_counts_df = materialize(
        raw_df.groupBy(*_RECORD_KEY)
        .agg(
            utc_date(F.min("ingested_at")).alias("ingest_date"),
            count("*").alias("loads"),
        )
        .groupBy("ingest_date")
        .agg(F.sum(col("loads") - 1).alias("copies_dropped"))
    )
    deduplicated_df = (
        get_latest_per_key(raw_df, _RECORD_KEY, [-unix_micros("ingested_at")])
        .withColumn("ingest_date", utc_date("ingested_at"))
        .hint("rebalance", "ingest_date")
    )
    table = Table(raw_df.sparkSession, location, block_by="ingest_date")
    snapshot = table.snapshot()
    blocks = snapshot.blocks_of(duplicate_counts_df)
    return (
        table.commit(snapshot, deduplicated_df, replacing=blocks, regroup=False)
        .read(blocks)
        .groupBy("ingest_date")
        .agg(
            count("*").alias("records"),
            count_distinct("file_name").alias("source_files"),
            F.sum(octet_length("raw_payload")).alias("payload_bytes"),
        )
        .join(duplicate_counts_df, "ingest_date")
    )


def load_raw_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic, load the files into the raw table and parse key fields from the JSON."""
    records_df = inputs.read_topic_stream(spark, data_dir)
    area = land_available(records_df, records_per_file=BULK_RECORDS_PER_FILE)
    table = Warehouse.fresh(spark).raw
    load_available(area, table)
    return parse_payloads(table.read()).select(
        "topic_partition",
        "record_offset",
        "landing_hour",
        "raw_payload",
        *_RECORD_KEY,
        col("trip_id").alias("payload_trip_id"),
        col("current_status").alias("payload_status"),
        col("__deleted").alias("payload_deleted"),
    )


def landing_offset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic in files named by offset, load them and return each raw row's lineage."""
    area = land_available(inputs.read_topic_stream(spark, data_dir), NamedLandingArea)
    table = Warehouse.fresh(spark).raw
    load_available(area, table)
    lineage = parse_file_name("file_name", area.format)
    return parse_payloads(table.read(), ["trip_id"]).select(
        "topic_partition",
        "record_offset",
        *_RECORD_KEY,
        lineage["landing_hour"].alias("landing_hour"),
        lineage["topic_partition"].alias("file_partition"),
        lineage["start_offset"].alias("start_offset"),
        col("trip_id").alias("payload_trip_id"),
    )


def raw_compaction_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table into deduplicated daily files and return reconciliation counts."""
    return compact_by_day(
        inputs.RAW.read(spark, data_dir), new_work_location(spark, "daily-raw")
    )
