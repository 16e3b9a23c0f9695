"""Anomaly scores for unusual trips that the fixed cycle-time threshold does not detect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, grouping, least, lit, log2

from haulhouse.operators.joins import join_on, join_summary
from haulhouse.sources.trips import ROUTE_COLUMNS, read_trips
from haulhouse.storage.scratch import materialize

# Each aspect scores one trip column conditional on another: (conditioning column, target column).
PAIRINGS = {
    "operator": ("truck_id", "operator_id"),
    "pit": ("truck_id", "pit_location"),
    "route": ("pit_location", "dump_location"),
    "material": ("dump_location", "material_type"),
    "shift": ("operator_id", "shift"),
}

# Every aspect can be computed from the counts of one of these two grouping sets.
_CREW_COLUMNS = ("truck_id", "operator_id", "pit_location", "shift")
_HAUL_COLUMNS = (*ROUTE_COLUMNS, "material_type", "cycle_time_minutes")


def _compute_pairing_surprisal(
    counts: DataFrame, given_col: str, target_col: str, output_col: str
) -> DataFrame:
    """Compute each value pair's surprisal, in bits, above the mean for its `given_col` value.

    Subtracting the mean prevents a shared truck code, for which every operator is rare, from making
    all its trips look anomalous.
    """
    pair_counts = counts.groupBy(given_col, target_col).agg(
        F.sum("count").alias("count")
    )
    count, log_count = col("count"), log2("count")
    baselines = pair_counts.groupBy(given_col).agg(
        (F.sum(count * log_count) / F.sum(count)).alias("usual_bits")
    )
    surprisal = greatest(col("usual_bits") - log_count, lit(0.0))
    return join_on(pair_counts, baselines, [given_col]).select(
        given_col, target_col, surprisal.alias(output_col)
    )


def _compute_cycle_surprisal(counts: DataFrame) -> DataFrame:
    """Compute each cycle time's surprisal, in bits, from its tail probability on its route.

    Using rank rather than distance prevents a clock error from dominating every other aspect.
    Cycles within the route's interquartile range score zero.
    """
    cycle_col = "cycle_time_minutes"
    trip_count = F.sum("count")
    cycle_counts = (
        counts.dropna(subset=cycle_col)
        .groupBy(*ROUTE_COLUMNS, cycle_col)
        .agg(trip_count.alias("count"))
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    cumulative_count = trip_count.over(route_window.orderBy(cycle_col))
    route_total = trip_count.over(route_window)
    tail_probability = (
        least(cumulative_count, route_total - cumulative_count + col("count"))
        / route_total
    )
    surprisal = greatest(log2(0.25 / tail_probability), lit(0.0))
    return cycle_counts.select(*ROUTE_COLUMNS, cycle_col, surprisal.alias("cycle_bits"))


def _with_pairing_surprisal(counts: DataFrame) -> DataFrame:
    """Replace `count` with a surprisal column for each pairing whose columns are in `counts`."""
    scored = counts.drop("count")
    for aspect, pair in PAIRINGS.items():
        if set(pair) <= set(counts.columns):
            scored = join_on(
                scored,
                _compute_pairing_surprisal(counts, *pair, f"{aspect}_bits"),
                pair,
            )
    return scored


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Score every trip in bits of surprisal and report the aspect that contributes most.

    The score sums the surprisal of the `PAIRINGS` and, if present, of the cycle time on its route.
    Combinations are counted in one pass, and trips are joined only on full composite keys, which
    reduces skew by spreading a shared truck code across its operators.
    """
    columns = dict.fromkeys((*_CREW_COLUMNS, *_HAUL_COLUMNS))
    counts = materialize(
        trips.groupingSets([_CREW_COLUMNS, _HAUL_COLUMNS], *columns).agg(
            F.count("*").alias("count"), (grouping("truck_id") == 0).alias("is_crew")
        )
    )
    crew_scores = _with_pairing_surprisal(
        counts.filter("is_crew").select(*_CREW_COLUMNS, "count")
    )
    haul_counts = counts.filter("NOT is_crew").select(*_HAUL_COLUMNS, "count")
    cycle_scores = _compute_cycle_surprisal(haul_counts)
    haul_scores = join_on(
        _with_pairing_surprisal(haul_counts),
        cycle_scores,
        cycle_scores.columns[:-1],
        "left",
    )

    score_columns = {aspect: f"{aspect}_bits" for aspect in (*PAIRINGS, "cycle")}
    contributions = [
        expr(f"struct({name} AS bits, '{aspect}' AS aspect)")
        for aspect, name in score_columns.items()
    ]
    return join_summary(
        join_summary(trips, crew_scores, _CREW_COLUMNS),
        haul_scores.fillna(0.0, "cycle_bits"),
        _HAUL_COLUMNS,
    ).select(
        "trip_id",
        "truck_id",
        "operator_id",
        *ROUTE_COLUMNS,
        "material_type",
        "shift",
        "cycle_time_minutes",
        expr(" + ".join(score_columns.values())).alias("anomaly_score"),
        greatest(*contributions)["aspect"].alias("main_aspect"),
        *score_columns.values(),
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trips for unusual combinations of truck, operator, route, material and timing."""
    return score_anomalies(read_trips(spark, data_dir))
