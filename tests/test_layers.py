"""Tests for the bronze, silver and gold layers against hand-computed results."""

import hashlib
import json

import pytest

from haulhouse.audits.loads import profile_payload_fields
from haulhouse.layers import bronze, gold, quality, silver
from tests.builders import at, change, aware_datetime, create_raw_df, raw_row
from tests.comparing import assert_results_equal, collect_sorted_rows

VALID_PAYLOAD = json.dumps({"value": change()})

# Synthetic, deliberately corrupted payloads mapped to their expected rejection reasons.
REJECT_REASON_BY_PAYLOAD = {
    VALID_PAYLOAD[:-1]: "malformed",
    VALID_PAYLOAD + " trailing": "malformed",
    VALID_PAYLOAD + VALID_PAYLOAD: "malformed",
    VALID_PAYLOAD.replace('"', "'"): "malformed",
    "": "malformed",
    VALID_PAYLOAD + ',"x":1': "malformed",
    VALID_PAYLOAD + ',"closed":true} junk': "malformed",
    VALID_PAYLOAD + ",{}": "malformed",
    VALID_PAYLOAD + ",{}]} junk": "malformed",
    VALID_PAYLOAD + '],"x":[1': "malformed",
    VALID_PAYLOAD[:-2] + ',"x":[1,}}': "malformed",
    '{"value":null},"x":1': "malformed",
    '{"value": null, "x": 1, "x": 2}': "tombstone",
    '{"value": "null"}': "no_trip_id",
    '{"value": null}': "tombstone",
    "null": "no_trip_id",
    f"[{VALID_PAYLOAD}]": "no_trip_id",
    '{"value": "text"}': "no_trip_id",
    json.dumps({"VALUE": change()}): "no_trip_id",
    json.dumps({"value": change(1.0)}): "no_trip_id",
    json.dumps({"value": change(" 1")}): "no_trip_id",
    json.dumps({"value": change(2**63, __deleted="true")}): "no_trip_id",
    json.dumps({"value": change(__deleted="true")}): "deleted",
    json.dumps({"value": change(__deleted=True)}): "deleted",
    json.dumps({"value": change(__deleted=None)}): "no_marker",
    '{"value": {"trip_id": 1}}': "no_marker",
}


@pytest.fixture
def changes_of(spark):
    return lambda *rows: bronze.build_bronze_changes(create_raw_df(spark, *rows))


@pytest.fixture
def history_of(changes_of):
    return lambda *rows: silver.build_status_history(changes_of(*rows))


def test_raw_rows_are_loaded_to_bronze_or_rejected_with_reason(spark):
    raw_df = create_raw_df(
        spark, *map(raw_row, [VALID_PAYLOAD, *REJECT_REASON_BY_PAYLOAD])
    )
    assert bronze.build_bronze_changes(raw_df).count() == 1
    assert (
        dict(
            collect_sorted_rows(
                bronze.find_rejected_rows(raw_df), "raw_payload", "reason"
            )
        )
        == REJECT_REASON_BY_PAYLOAD
    )


def test_field_profile_excludes_malformed_payloads(spark):
    malformed_rows = [
        raw_row(payload)
        for payload, reason in REJECT_REASON_BY_PAYLOAD.items()
        if reason == "malformed"
    ]
    assert profile_payload_fields(create_raw_df(spark, *malformed_rows)).isEmpty()


def test_all_readers_use_last_value_of_duplicate_json_key(spark):
    raw_df = create_raw_df(
        spark,
        raw_row(VALID_PAYLOAD[:-2] + ', "tonnes": "x", "tonnes": 200, "trip_id": 2}}'),
    )
    changes = bronze.build_bronze_changes(raw_df, {"tonnes": "number"})
    assert collect_sorted_rows(changes, "trip_id", "tonnes") == [(2, 200)]
    assert bronze.find_rejected_rows(raw_df).isEmpty()
    profile = profile_payload_fields(raw_df).filter(
        "field_name IN ('tonnes', 'trip_id')"
    )
    assert (
        collect_sorted_rows(profile, "json_type", "row_count", "share")
        == [("number", 1, 1)] * 2
    )


def test_added_field_is_null_on_type_mismatch(spark):
    values = [1.5, "1.5", True, "true", None, ["a"], 'a "b" \\ é']
    raw_df = create_raw_df(
        spark, *[change(n, n=v, s=v, b=v) for n, v in enumerate(values)]
    )
    changes = bronze.build_bronze_changes(
        raw_df, {"n": "number", "s": "string", "b": "boolean"}
    )
    assert [
        row[1:] for row in collect_sorted_rows(changes, "trip_id", "n", "s", "b")
    ] == [
        tuple(
            value if type(value) is expected_type else None
            for expected_type in (float, str, bool)
        )
        for value in values
    ]
    with pytest.raises(ValueError, match="not double"):
        bronze.build_bronze_changes(raw_df, {"n": "double"})


def test_trip_id_uses_strict_integer_parsing(changes_of):
    invalid_ids = [
        "+1",
        "1 ",
        "\t1",
        "1\n",
        "1.0",
        ".1",
        "1e3",
        "1L",
        "-",
        "--1",
        "1 2",
        "١",
        "",
    ]
    rows = [change(trip_id) for trip_id in ("-5", "007", *invalid_ids)]
    assert collect_sorted_rows(changes_of(*rows), "trip_id") == [(-5,), (7,)]


def test_fields_are_cast_leniently_and_strings_are_preserved(changes_of):
    dirty_change = change(
        "7", equipment_id=" t1", operator_id=42, material_type=True, __deleted="True"
    )
    dirty_change |= {
        "load_timestamp": str(dirty_change["load_timestamp"]),
        "dump_timestamp": "not set",
    }
    columns = ("trip_id", "equipment_id", "operator_id", "material_type")
    assert collect_sorted_rows(changes_of(dirty_change), *columns) == [
        (7, " t1", "42", "true")
    ]
    assert collect_sorted_rows(
        changes_of(dirty_change), "load_timestamp", "dump_timestamp"
    ) == [(at("08:00"), None)]


def test_event_time_depends_on_status_and_falls_back_to_ingestion_time(changes_of):
    statuses = ["LOADING", "HAULING", "DUMPING", "IDLE", "idle", None]
    rows = [change(n, status) for n, status in enumerate(statuses)] + [
        change(9, dump=None)
    ]
    expected = [
        "08:00:00",
        "08:00:01",
        "08:30:00",
        "08:30:01",
        "12:00",
        "12:00",
        "12:00",
    ]
    event_times = [
        time
        for _, time in collect_sorted_rows(
            changes_of(*rows), "trip_id", "event_timestamp"
        )
    ]
    assert event_times == [at(time_str) for time_str in expected]


def test_layers_handle_extreme_timestamps(history_of):
    extreme_timestamps = {"load_timestamp": -(2**63), "dump_timestamp": 2**63 - 1}
    history = history_of(
        change(1, **extreme_timestamps), change(2, **extreme_timestamps)
    )
    assert collect_sorted_rows(
        gold.build_truck_performance(history), "stddev_cycle_time_minutes"
    ) == [(0,)]


def test_validity_periods_follow_status_order_not_event_time(history_of):
    history = history_of(
        change(status="DUMPING", dump="09:00:00"),
        change(status="LOADING"),
        change(status="PARKED"),
    )
    columns = ("status_order", "valid_to", "status_duration_minutes", "is_current")
    assert collect_sorted_rows(history, *columns) == [
        (0, at("08:00"), -240, False),
        (1, at("09:00"), 60, False),
        (3, None, None, True),
    ]


def test_only_completed_cycles_over_120_minutes_are_anomalous(history_of):
    history = history_of(
        change(1, load="06:00:00", dump="08:00:59"),
        change(2, load="06:00:59", dump="08:01:00"),
        change(3, "DUMPING", load="06:00:00", dump="09:00:00"),
        change(4, load=None),
    )
    cycles = collect_sorted_rows(
        history, "trip_id", "cycle_time_minutes", "is_anomalus_cycle_time"
    )
    assert cycles == [
        (1, 120, False),
        (2, 121, True),
        (3, None, False),
        (4, None, False),
    ]


def test_deduplication_keeps_latest_by_ingestion_time_then_file_then_row(history_of):
    history = history_of(
        raw_row(change(operator_id="earlier load"), at("11:00"), "z", 9),
        raw_row(change(operator_id="lesser file"), at("12:00"), "B", 9),
        raw_row(change(operator_id="lesser row"), at("12:00"), "a", 1),
        raw_row(change(operator_id="winner"), at("12:00"), "a", 2),
    )
    assert collect_sorted_rows(history, "operator_id") == [("winner",)]


def test_same_status_at_different_times_keeps_both_rows_and_reports_key_collision(
    history_of,
):
    history = history_of(change(dump="08:30:00"), change(dump="08:40:00"))
    collisions = collect_sorted_rows(
        quality.find_key_collisions(history), "surrogate_key", "row_count"
    )
    assert collisions == [(hashlib.md5(b"1-IDLE").hexdigest(), 2)]


def test_new_row_closes_existing_period_and_preserves_its_run_time(changes_of):
    dumping_change = change(status="DUMPING")
    existing_history = silver.build_status_history(
        changes_of(dumping_change), run_time=aware_datetime("13:00")
    )
    history = silver.build_status_history(
        changes_of(dumping_change, change()), existing_history, aware_datetime("14:00")
    )
    assert collect_sorted_rows(
        history, "current_status", "valid_to", silver.RUN_TIME_COLUMN
    ) == [
        ("DUMPING", at("08:30:01"), at("13:00")),
        ("IDLE", None, at("14:00")),
    ]


def test_single_trip_has_null_stddev_and_rate_requires_crossing_hour_boundary(
    history_of,
):
    history = history_of(
        change(1), change(2, load="08:59:00", dump="09:01:00", equipment_id="T2")
    )
    columns = ("truck_id", "stddev_cycle_time_minutes", "trips_per_hour")
    assert collect_sorted_rows(gold.build_truck_performance(history), *columns) == [
        ("T1", None, None),
        ("T2", None, 1),
    ]


def test_ties_share_a_rank_and_leave_a_gap(history_of):
    history = history_of(
        *[change(n, equipment_id=truck_id) for n, truck_id in enumerate("AABBC")]
    )
    assert collect_sorted_rows(
        gold.build_truck_performance(history), "daily_truck_rank"
    ) == [(1,), (1,), (3,)]


def test_rolling_mean_uses_seven_row_window_regardless_of_date_gaps(history_of):
    trips = [
        change(n, load=at("08:00", 3 * n), dump=at(f"08:0{n}", 3 * n))
        for n in range(1, 9)
    ]
    means = collect_sorted_rows(
        gold.build_truck_performance(history_of(*trips)), "rolling_7d_truck_avg_minutes"
    )
    assert [mean for (mean,) in means] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_trip_completed_twice_counts_once_but_sums_both_durations(history_of):
    history = history_of(
        change(1),
        change(1, dump="08:40:00"),
        change(2),
        change(3, material_type="waste"),
    )
    columns = (
        "material_type",
        "total_trips",
        "total_haulage_minutes",
        "pct_of_daily_trips",
    )
    expected = [("ORE", 2, 100, 66.67), ("WASTE", 1, 30, 33.33)]
    assert (
        collect_sorted_rows(gold.build_material_performance(history), *columns)
        == expected
    )


def test_incremental_refresh_matches_full_rebuild(warehouse, history_of):
    unchanged_trips = [change(1), change(2, load=at("08:00", 20), dump=at("09:00", 20))]
    before = change(3, dump="08:50:00", operator_id="O2")
    after = change(3, dump="08:50:00")
    warehouse.gold_truck.overwrite(
        gold.build_truck_performance(history_of(*unchanged_trips, before))
    )

    history = history_of(*unchanged_trips, after)
    changed_df = history_of(before).union(history_of(after))
    applied_changes = gold.refresh_truck_performance(
        warehouse.gold_truck, history, changed_df
    )

    assert collect_sorted_rows(applied_changes, "change_type") == [
        ("delete",),
        ("update",),
        ("update",),
    ]
    assert_results_equal(
        warehouse.gold_truck.read(), gold.build_truck_performance(history)
    )
