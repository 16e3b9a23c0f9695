"""Streaming upserts of raw rows into bronze and silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulhouse.layers.bronze import AddedFields, build_bronze_changes, merge_bronze
from haulhouse.layers.silver import HISTORY_COLUMNS, merge_silver
from haulhouse.sources import inputs
from haulhouse.storage.scratch import materialize
from haulhouse.storage.warehouse import Warehouse
from haulhouse.streaming import runner


def start_merging(
    warehouse: Warehouse,
    raw_df: DataFrame,
    every: str | None = None,
    added_fields: AddedFields | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch of raw rows into bronze and then silver.

    No high-water mark or watermark is used. The latest version of a change is kept regardless of
    which batch contains it, so late, out-of-order and replayed batches are safe.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        changes_df = materialize(
            build_bronze_changes(inputs.repartition_for_parsing(batch_df), added_fields)
        )
        merge_bronze(warehouse.bronze, changes_df)
        merge_silver(warehouse.silver, changes_df)

    checkpoint = f"{warehouse.silver.location}/checkpoint"
    return runner.start(runner.for_each_batch(raw_df, merge_batch), checkpoint, every)


def medallion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table into bronze and silver, and return the status history."""
    warehouse = Warehouse.fresh(spark)
    start_merging(
        warehouse, inputs.RAW.feed(data_dir).raw_rows(spark)
    ).awaitTermination()
    return warehouse.silver.read().select(*HISTORY_COLUMNS)
