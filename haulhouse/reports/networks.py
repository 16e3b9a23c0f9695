"""Graph reports over trips: material reachability between locations and truck-operator components."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from haulhouse.functions.times import utc
from haulhouse.operators.components import find_component_roots
from haulhouse.operators.joins import join_on
from haulhouse.sources import inputs
from haulhouse.sources.schemas import TIME_FIELDS
from haulhouse.sources.trips import completed, read_trips, read_trucks
from haulhouse.storage.scratch import materialize

TRACE_START_TIME = utc(2025, 3, 17)


def find_earliest_arrivals(
    trips: DataFrame, sites: DataFrame, start_time: datetime
) -> DataFrame:
    """Compute the earliest arrival and minimum leg count from each pit to every other reachable location.

    A path is valid if each trip loads at or after the previous trip's dump. Paths are never
    enumerated: an earlier arrival can only allow more onward trips, so each iteration expands only
    the arrivals improved by the previous one, until convergence.
    """
    legs = (
        completed(trips)
        .filter(
            (col("load_timestamp") >= start_time)
            & expr("dump_timestamp > load_timestamp")
        )
        .selectExpr("pit_location AS origin", "dump_location AS target", *TIME_FIELDS)
    )
    for endpoint in ("origin", "target"):
        legs = legs.join(
            sites.select(col("location_id").alias(endpoint)), endpoint, "left_semi"
        )
    departures = legs.groupBy("origin", "target", "load_timestamp")
    legs = materialize(departures.agg(F.min("dump_timestamp").alias("dump_timestamp")))

    reached = sites.filter("location_role = 'PIT'").select(
        col("location_id").alias("pit_location"),
        col("location_id").alias("reached_location"),
        lit(start_time).alias("earliest_arrival"),
        lit(0).alias("fewest_legs"),
        lit(True).alias("improved"),
    )
    leg_count = 0
    while not reached.filter("improved").isEmpty():
        leg_count += 1
        reached = materialize(_expand_frontier(reached, legs, leg_count))
    return reached.filter("fewest_legs > 0").drop("improved")


def _expand_frontier(reached: DataFrame, legs: DataFrame, leg_count: int) -> DataFrame:
    join_condition = expr(
        "origin = reached_location AND load_timestamp >= earliest_arrival"
    )
    arrivals = legs.join(reached.filter("improved"), join_condition).selectExpr(
        "pit_location",
        "target AS reached_location",
        "dump_timestamp AS earliest_arrival",
        f"{leg_count} AS fewest_legs",
    )
    earliest = F.min("earliest_arrival")
    previous_earliest = F.min(
        when(col("fewest_legs") < leg_count, col("earliest_arrival"))
    )
    return (
        arrivals.unionByName(reached.drop("improved"))
        .groupBy("pit_location", "reached_location")
        .agg(
            earliest.alias("earliest_arrival"),
            F.min("fewest_legs").alias("fewest_legs"),
            (~earliest.eqNullSafe(previous_earliest)).alias("improved"),
        )
    )


def find_crews(trips: DataFrame, trucks: DataFrame, operators: DataFrame) -> DataFrame:
    """Find connected components of registered trucks and operators linked by completed trips.

    Components are labelled by their minimum truck ID. Each operator is contracted into their
    lowest-ID truck, giving a truck-only graph with no more edges than the bipartite graph.
    """
    edges = materialize(
        completed(trips)
        .select("truck_id", "operator_id")
        .distinct()
        .join(trucks, "truck_id", "left_semi")
        .join(operators, "operator_id", "left_semi")
    )
    operator_nodes = edges.groupBy("operator_id").agg(F.min("truck_id").alias("node"))
    roots = find_component_roots(
        join_on(edges, operator_nodes, ["operator_id"]).select("truck_id", "node")
    )
    members = materialize(
        edges.selectExpr(
            "'truck' AS member_type", "truck_id AS member_id", "truck_id AS node"
        )
        .distinct()
        .union(operator_nodes.selectExpr("'operator'", "operator_id", "node"))
        .join(roots, "node", "left")
        .select("member_type", "member_id", coalesce("root", "node").alias("group_id"))
    )
    component_sizes = members.groupBy("group_id").agg(
        count_if(col("member_type") == "truck").alias("group_trucks"),
        count_if(col("member_type") == "operator").alias("group_operators"),
    )
    return join_on(members, component_sizes, ["group_id"])


def material_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace material from each pit, including rehandling through stockpiles."""
    sites = inputs.SITES.read(spark, data_dir)
    return find_earliest_arrivals(read_trips(spark, data_dir), sites, TRACE_START_TIME)


def truck_operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of trucks and operators within which performance can be compared."""
    operators = inputs.OPERATORS.read(spark, data_dir)
    return find_crews(
        read_trips(spark, data_dir), read_trucks(spark, data_dir), operators
    )
