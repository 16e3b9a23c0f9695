"""Audits of the change topic: offset gaps and unexpected status transitions."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, expr, lit, when

from haulhouse import domain
from haulhouse.functions.trips import is_live
from haulhouse.operators.ordered import Grouping, next_row
from haulhouse.sources import inputs
from haulhouse.sources.schemas import TOPIC_ORDER
from haulhouse.storage.scratch import materialize


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the arrival times before and after each gap.

    A partition is too large to sort. Instead, each record emits markers for its own offset and the
    next one. Offsets with only one kind of marker are gap boundaries, and only those are sorted.
    """
    offset_markers = records.selectExpr(
        "topic_partition",
        """stack(2, record_offset, arrived_at, NULL, record_offset + 1, NULL, arrived_at)
           AS (edge, arrived_here, arrived_before)""",
    )
    boundaries = materialize(
        offset_markers.groupBy("topic_partition", "edge")
        .agg(*[F.min(name).alias(name) for name in ("arrived_here", "arrived_before")])
        .filter("arrived_here IS NULL OR arrived_before IS NULL")
    )
    return (
        Grouping.measure(boundaries, "topic_partition")
        .scan(boundaries, ["edge"], resumed=next_row("edge", "arrived_here"))
        .filter("arrived_here IS NULL AND resumed IS NOT NULL")
        .selectExpr(
            "topic_partition",
            "edge AS first_missing",
            "resumed.edge - 1 AS last_missing",
            "resumed.edge - edge AS missing_records",
            "arrived_before",
            "resumed.arrived_here AS arrived_after",
        )
    )


def count_status_transitions(records: DataFrame) -> DataFrame:
    """Count the status transitions between consecutive live records of each trip."""
    live_records = records.filter(is_live()).select(
        "trip_id", *TOPIC_ORDER, "current_status"
    )
    transitions = (
        Grouping.measure(live_records, "trip_id")
        .scan_distinct(live_records, TOPIC_ORDER, later=next_row("current_status"))
        .filter("later IS NOT NULL")
        .selectExpr(
            "trip_id",
            "current_status AS from_status",
            "later.current_status AS to_status",
        )
    )
    expected_transitions = [lit(list(pair)) for pair in pairwise(domain.STAGES)]
    transition_type = (
        when(expr("from_status <=> to_status"), "repeat")
        .when(array("from_status", "to_status").isin(*expected_transitions), "expected")
        .otherwise("irregular")
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return (
        transitions.groupBy("from_status", "to_status")
        .agg(count("*").alias("transitions"), count_distinct("trip_id").alias("trips"))
        .withColumns(
            {"share": col("transitions") / outgoing_total, "kind": transition_type}
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the change topic for missing records."""
    return find_offset_gaps(inputs.TOPIC.read(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions on the topic to detect skipped, repeated and reversed stages."""
    return count_status_transitions(inputs.TOPIC.read(spark, data_dir))
