"""Tests for the physical plan properties that performance at scale depends on."""

import pytest
from pyspark.sql.functions import spark_partition_id

from haulhouse import settings
from haulhouse.layers import bronze, gold, silver
from haulhouse.operators.joins import join_summary
from haulhouse.plans.replays import silver_backfill_missed_loads
from haulhouse.reports.production import pit_strip_ratio
from haulhouse.sources import inputs
from haulhouse.sources.trips import read_trips
from tests.builders import at, change, create_raw_df, raw_row, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain_plan(df):
        df.explain("formatted")
        tree, _, details = capsys.readouterr().out.partition("\n\n")
        return tree, details

    return explain_plan


def test_bronze_parses_each_payload_once_and_never_shuffles(spark, small_dir, plan_of):
    tree, details = plan_of(
        bronze.build_bronze_changes(inputs.RAW.read(spark, small_dir))
    )
    assert "Exchange" not in tree and "Python" not in tree
    assert details.count("from_json") == 1


def test_silver_uses_single_shuffle(spark, small_dir, plan_of):
    changes = bronze.build_bronze_changes(inputs.RAW.read(spark, small_dir))
    tree, _ = plan_of(silver.build_status_history(changes))
    assert tree.count("Exchange") == 1


@pytest.mark.parametrize("trips", [100, 400])
def test_partition_size_stays_bounded_as_history_grows(spark, configure, trips):
    configure(settings.ROWS_PER_TASK, 20)
    changes = bronze.build_bronze_changes(
        create_raw_df(spark, *map(change, range(trips)))
    )
    partition_counts = (
        silver.build_status_history(changes).groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == trips and max(sizes) <= 40


def test_backfill_scales_shuffle_partitions_with_input_size(spark, tmp_path, configure):
    configure(settings.ROWS_PER_TASK, 5)
    raw_rows = [
        raw_row(change(n % 40), at("12:00", 7 + n % 3), row=n) for n in range(60)
    ]
    backfilled_df = silver_backfill_missed_loads(
        spark, write_tables(tmp_path, {inputs.RAW: raw_rows})
    )
    assert settings.get_shuffle_partitions(backfilled_df.sparkSession) == 12
    existing_ids = {n % 40 for n in range(0, 60, 3)}
    missed_ids = {n % 40 for n in range(60) if n % 3}
    expected = [
        (trip_id, trip_id not in existing_ids) for trip_id in sorted(missed_ids)
    ]
    assert (
        sorted(collect_sorted_rows(backfilled_df, "trip_id", "was_missing")) == expected
    )


def test_skewed_trip_adds_no_shuffle_for_unskewed_trips(
    spark, messy_dir, configure, plan_of
):
    configure(settings.MIN_SKEWED_ROWS, 5)
    changes = bronze.build_bronze_changes(inputs.RAW.read(spark, messy_dir))
    tree, _ = plan_of(silver.build_status_history(changes))
    unskewed_branch = [line for line in tree.splitlines() if line.startswith("   :")]
    assert "Union" in tree and "".join(unskewed_branch).count("Exchange") == 1


def test_changes_are_partially_deduplicated_before_shuffle(spark, small_dir, plan_of):
    tree, _ = plan_of(
        silver.build_status_rows(
            bronze.build_bronze_changes(inputs.RAW.read(spark, small_dir))
        )
    )
    assert "WindowGroupLimit" in tree.partition("Exchange")[2]


def test_truck_performance_avoids_expand_and_collect_list(spark, plan_of):
    history = silver.build_status_rows(
        bronze.build_bronze_changes(create_raw_df(spark, change(1), change(2)))
    )
    assert "Expand" not in plan_of(gold._aggregate_truck_metrics(history))[0]
    _, details = plan_of(gold.build_truck_performance(history))
    assert "collect_list" not in details and "lambdafunction" not in details


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    _, details = plan_of(pit_strip_ratio(spark, small_dir))
    assert (
        "(current_status,IDLE)" in details.partition("PushedFilters")[2].splitlines()[0]
    )
    assert "operator_id" not in details


@pytest.mark.parametrize(("limit", "fits"), [("10MB", True), ("10b", False)])
def test_only_small_summaries_are_broadcast(
    spark, small_dir, configure, plan_of, limit, fits
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    trips = read_trips(spark, small_dir)
    tree, _ = plan_of(
        join_summary(trips, trips.groupBy("truck_id").count(), ["truck_id"])
    )
    assert ("BroadcastHashJoin" in tree) == fits
