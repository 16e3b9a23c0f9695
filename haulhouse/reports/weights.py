"""Compliance of measured payloads with each truck's rated capacity."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from haulhouse import domain
from haulhouse.functions.trips import clean_code
from haulhouse.layers.bronze import build_bronze_changes, get_recency_columns
from haulhouse.sources.inputs import read_raw
from haulhouse.sources.trips import read_trucks

# The 10/10/20 payload policy: at most 10% of loads over 110% of rated capacity, and none over 120%.
HEAVY_PERCENT = 110
MAX_HEAVY_SHARE_PERCENT = 10
OVERLOAD_PERCENT = 120


def check_payload_compliance(
    changes: DataFrame,
    trucks: DataFrame,
    shared_codes: Collection[str] = domain.SHARED_TRUCK_CODES,
) -> DataFrame:
    """Count weighed and overweight loads per truck and check compliance with the payload policy.

    `changes` are bronze rows with `payload_tonnes`. Each trip takes its truck from its latest version
    and its weight from the latest version with a positive payload. `complies` is null for trucks
    without a rated capacity and for codes shared by multiple trucks.
    """
    recency_cols = get_recency_columns(changes)
    tonnes = col("payload_tonnes")
    loads = changes.groupBy("trip_id").agg(
        clean_code(F.max(struct(*recency_cols, "equipment_id"))["equipment_id"]).alias(
            "truck_id"
        ),
        F.max(when(tonnes > 0, struct(*recency_cols, tonnes)))["payload_tonnes"].alias(
            "tonnes"
        ),
    )
    # Scale readings have low cardinality, so pre-aggregating avoids join skew from shared truck codes.
    weight_counts = loads.dropna(subset="tonnes").groupBy("truck_id", "tonnes").count()
    is_shared = col("truck_id").isin(*shared_codes).eqNullSafe(True)
    rated_capacity = when(~is_shared & (col("rated_tonnes") > 0), col("rated_tonnes"))

    def count_loads_over(percent: int):
        return F.sum(
            (col("tonnes") * 100 > rated_capacity * percent).cast("int") * col("count")
        )

    is_within_heavy_limit = (
        col("heavy_loads") * 100 <= col("weighed_loads") * MAX_HEAVY_SHARE_PERCENT
    )
    return (
        weight_counts.join(trucks, "truck_id", "left")
        .groupBy("truck_id", "rated_tonnes", is_shared.alias("is_shared"))
        .agg(
            F.sum("count").alias("weighed_loads"),
            (F.sum(col("tonnes") * col("count")) / F.sum("count")).alias("avg_tonnes"),
            F.max("tonnes").alias("max_tonnes"),
            count_loads_over(HEAVY_PERCENT).alias("heavy_loads"),
            count_loads_over(OVERLOAD_PERCENT).alias("overloads"),
        )
        .withColumn("complies", is_within_heavy_limit & (col("overloads") == 0))
    )


def truck_payload_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each truck's measured payloads against its rated capacity, since overloading increases wear."""
    changes = build_bronze_changes(
        read_raw(spark, data_dir), {"payload_tonnes": "number"}
    )
    return check_payload_compliance(changes, read_trucks(spark, data_dir))
