"""Test sketch-based estimates against exact results."""

from haulhouse.jobs import load_reference_sql
from haulhouse.reports import estimates
from tests.comparing import query, collect_sorted_rows


def assert_estimates_within_tolerance(actual, expected, exact_columns):
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    assert [row[:exact_columns] for row in actual] == [
        row[:exact_columns] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        for estimate, exact_value in zip(
            actual_row[exact_columns:], expected_row[exact_columns:], strict=True
        ):
            assert abs(estimate - exact_value) <= (
                max(0.05 * exact_value, 2) if exact_value else 0
            )


def test_daily_distinct_counts(spark, large_dir):
    exact_sql = f"""
        SELECT arrived_at::DATE, count(*),
               count(DISTINCT trip_id), count(DISTINCT truck_id), count(DISTINCT operator_id)
        FROM ({load_reference_sql("live_records")}) GROUP BY 1"""
    estimated = estimates.approx_daily_distinct_counts(spark, large_dir)
    assert_estimates_within_tolerance(
        estimated, query(large_dir, exact_sql), exact_columns=2
    )


def test_rolling_seven_day_fleet_counts(spark, large_dir, messy_dir):
    exact_sql = f"""
        WITH trips AS ({load_reference_sql("completed_trips")})
        SELECT d.*, count(*), count(DISTINCT truck_id), count(DISTINCT operator_id)
        FROM (SELECT DISTINCT pit_location, trip_date FROM trips) d
        JOIN trips t ON t.pit_location = d.pit_location
            AND t.trip_date BETWEEN d.trip_date - 6 AND d.trip_date
        GROUP BY 1, 2"""
    for data_dir in (large_dir, messy_dir):
        estimated = estimates.approx_pit_fleet_seven_days(spark, data_dir)
        assert_estimates_within_tolerance(
            estimated, query(data_dir, exact_sql), exact_columns=3
        )


def test_quantiles_are_observed_cycle_times_within_rank_error(spark, large_dir):
    cycles_sql = f"""
        SELECT trip_date, shift, dump_type, list(minutes)
        FROM ({load_reference_sql("completed_trips")}) WHERE minutes IS NOT NULL GROUP BY ALL"""
    estimated = collect_sorted_rows(estimates.approx_cycle_quantiles(spark, large_dir))
    for row, (*group_key, minutes) in zip(
        estimated, collect_sorted_rows(query(large_dir, cycles_sql)), strict=True
    ):
        assert row[:4] == (*group_key, len(minutes))
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert value in minutes
            assert sum(duration < value for duration in minutes) <= (
                quantile + 0.01
            ) * len(minutes)
            assert sum(duration <= value for duration in minutes) >= (
                quantile - 0.01
            ) * len(minutes)


def test_finds_hot_codes_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_count = 200_000
    code_expr = "CASE WHEN id % 50 = 0 THEN 'hot' WHEN id % 125 = 1 THEN 'warm' ELSE string(id) END"
    records = spark.range(0, row_count, numPartitions=6).selectExpr(
        f"{code_expr} AS equipment_id",
        "string(NULL) AS operator_id",
        "if(id % 3 = 0, NULL, '') AS source_location_id",
        "string(id % 50) AS destination_location_id",
    )
    actual = collect_sorted_rows(estimates.find_hot_codes(records))
    expected = {("destination_location_id", str(n)): row_count / 50 for n in range(50)}
    expected |= {
        ("equipment_id", "hot"): row_count / 50,
        ("source_location_id", ""): row_count * 2 / 3,
    }

    assert [row[:2] for row in actual] == sorted(expected)
    for field, value, estimate, total in actual:
        assert (
            abs(estimate - expected[field, value]) <= 0.005 * row_count
            and total == row_count
        )
