"""Production reports on material movement by time and destination, built from standardised trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    count,
    count_if,
    expr,
    grouping,
    grouping_id,
    isnotnull,
    try_divide,
    when,
    zeroifnull,
)

from haulhouse import domain
from haulhouse.functions.times import utc_date
from haulhouse.functions.trips import shift_start
from haulhouse.sources import inputs
from haulhouse.sources.trips import completed, read_trips, read_trucks

FLOW_LEVELS = ("mine_area", "pit_location", "dump_type", "material_type")


def compute_shift_production(trips: DataFrame, trucks: DataFrame) -> DataFrame:
    """Aggregate trips and nominal tonnes per shift, pit and material; night shifts span midnight.

    Trips are pre-aggregated per truck before the roster join to avoid skew from shared truck codes.
    """
    group_cols = ("shift_start", "pit_location", "material_type", "shift")
    return (
        completed(trips)
        .dropna(subset="load_timestamp")
        .withColumn("shift_start", shift_start("load_timestamp"))
        .groupBy(*group_cols, "truck_id")
        .agg(count("*").alias("loads"))
        .join(trucks, "truck_id", "left")
        .groupBy(*group_cols)
        .agg(
            F.sum("loads").alias("trips"),
            count("truck_id").alias("trucks"),
            F.sum(col("loads") * zeroifnull("rated_tonnes")).alias("nominal_tonnes"),
            F.sum(expr("if(rated_tonnes IS NULL, loads, 0)")).alias("unrated_trips"),
        )
    )


def roll_up_material_flow(trips: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up material flow into a mine-wide total and subtotals for each of the `FLOW_LEVELS`.

    `depth` is the number of grouping levels, which distinguishes subtotals from null keys. Trips are
    pre-aggregated by truck and by operator at the finest grain, because a rollup duplicates every
    input row once per level.
    """
    grain_cols = FLOW_LEVELS[1:]
    distinct_cols = ("truck_id", "operator_id")
    is_truck_group = grouping("truck_id") == 0
    pre_aggregated = (
        completed(trips)
        .groupingSets(
            [(*grain_cols, name) for name in distinct_cols], *grain_cols, *distinct_cols
        )
        .agg(
            when(is_truck_group, count("*")).alias("trips"),
            when(is_truck_group, F.sum("cycle_time_minutes")).alias("minutes"),
        )
    )
    areas = sites.select(col("location_id").alias("pit_location"), "mine_area")
    grouping_sets = [
        (*FLOW_LEVELS[:depth], *distinct_cols) for depth in range(len(FLOW_LEVELS) + 1)
    ]
    return (
        pre_aggregated.join(areas, "pit_location", "left")
        .groupingSets(grouping_sets, *FLOW_LEVELS, *distinct_cols)
        .agg(
            (len(FLOW_LEVELS) - bit_count(grouping_id())).alias("depth"),
            F.sum("trips").alias("trips"),
            F.sum("minutes").alias("minutes"),
        )
        .groupBy("depth", *FLOW_LEVELS)
        .agg(
            F.sum("trips").alias("trips"),
            count("truck_id").alias("trucks"),
            count("operator_id").alias("operators"),
            F.sum("minutes").alias("haulage_minutes"),
        )
    )


def compute_strip_ratios(trips: DataFrame) -> DataFrame:
    """Compute daily and cumulative waste-to-ore trip ratios per pit; null if there are no ore trips."""
    material = col("material_type")
    cumulative_window = Window.partitionBy("pit_location").orderBy("trip_date")
    return (
        completed(trips)
        .dropna(subset=["pit_location", "load_timestamp"])
        .filter(material.isin(*domain.MATERIALS))
        .groupBy("pit_location", "trip_date")
        .agg(
            count_if(material == domain.ORE).alias("ore_trips"),
            count_if(material == domain.WASTE).alias("waste_trips"),
        )
        .withColumns(
            {
                "ore_to_date": F.sum("ore_trips").over(cumulative_window),
                "waste_to_date": F.sum("waste_trips").over(cumulative_window),
                "daily_ratio": try_divide("waste_trips", "ore_trips"),
            }
        )
        .withColumn("ratio_to_date", try_divide("waste_to_date", "ore_to_date"))
    )


def compute_stockpile_movements(
    trips: DataFrame, trucks: DataFrame, sites: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Compute daily loads and nominal tonnes in and out, cumulative net and balance per stockpile.

    Any code containing STOCKPILE is a stockpile, and `is_listed` flags those present in `sites`.
    Outflows are recorded at load time regardless of trip outcome, and inflows at dump time. Movements
    without a timestamp sort last with a null date; known stockpiles with no movements also get a null date.
    Unrated trucks add loads but no tonnes, and the balance is null without a surveyed opening balance.
    """
    has_dumped = isnotnull("dump_timestamp") | col("current_status").isin(
        domain.DUMPING, domain.IDLE
    )
    actual_dump_location = when(has_dumped, col("dump_location"))
    movements = trips.withColumn("dumped_on", actual_dump_location).selectExpr(
        "truck_id",
        """stack(2, dumped_on, dump_timestamp, 1, 0, pit_location, load_timestamp, 0, 1)
           AS (stockpile, moved_at, loads_in, loads_out)""",
    )
    is_stockpile = col("stockpile").contains(domain.STOCKPILE)
    load_aggs = [F.sum(name).alias(name) for name in ("loads_in", "loads_out")]
    rated_tonnes = zeroifnull("rated_tonnes")
    daily_movements = (
        movements.filter(is_stockpile)
        .groupBy("stockpile", utc_date("moved_at").alias("stock_date"), "truck_id")
        .agg(*load_aggs)
        .join(trucks, "truck_id", "left")
        .groupBy("stockpile", "stock_date")
        .agg(
            *load_aggs,
            expr(
                "sum(if(rated_tonnes IS NULL, loads_in + loads_out, 0)) AS unrated_loads"
            ),
            F.sum(col("loads_in") * rated_tonnes).alias("tonnes_in"),
            F.sum(col("loads_out") * rated_tonnes).alias("tonnes_out"),
        )
    )
    listed_sites = sites.selectExpr("location_id AS stockpile", "true AS is_listed")
    known_sites = listed_sites.join(
        opening_balances.withColumnRenamed("location_id", "stockpile"),
        "stockpile",
        "full",
    )
    cumulative_window = Window.partitionBy("stockpile").orderBy(
        asc_nulls_last("stock_date")
    )
    return (
        daily_movements.join(known_sites.filter(is_stockpile), "stockpile", "full")
        .fillna({"is_listed": False, **dict.fromkeys(daily_movements.columns[2:], 0)})
        .withColumn(
            "net_tonnes", F.sum(expr("tonnes_in - tonnes_out")).over(cumulative_window)
        )
        .withColumn("balance_tonnes", expr("opening_tonnes + net_tonnes"))
    )


def shift_production_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and nominal tonnes per shift, pit and material."""
    return compute_shift_production(
        read_trips(spark, data_dir), read_trucks(spark, data_dir)
    )


def material_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up material flow by area, pit, dump type and material, with a mine-wide total."""
    return roll_up_material_flow(
        read_trips(spark, data_dir), inputs.SITES.read(spark, data_dir)
    )


def pit_strip_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pit's waste-to-ore ratio over time."""
    return compute_strip_ratios(read_trips(spark, data_dir))


def stockpile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stockpile's daily inflows, outflows and running balance."""
    reference_tables = [
        table.read(spark, data_dir) for table in (inputs.SITES, inputs.OPENINGS)
    ]
    return compute_stockpile_movements(
        read_trips(spark, data_dir), read_trucks(spark, data_dir), *reference_tables
    )
