"""Test audits against hand-computed results, covering ties, nulls and exact boundaries."""

from datetime import date

from haulhouse.audits import change_log, published, runs
from haulhouse.layers import bronze, silver
from haulhouse.sources import schemas
from tests.builders import (
    at,
    change,
    create_df,
    to_epoch_micros,
    create_raw_df,
    raw_row,
)
from tests.comparing import collect_sorted_rows


def create_change_log(spark, *events):
    """Build CDC envelopes from (position, trip, op, before, after), timestamped `position` minutes after 08:00."""
    rows = [
        (
            *event,
            "dispatch",
            "haulage_trips",
            to_epoch_micros("08:00") // 1000 + 60_000 * event[0],
        )
        for event in events
    ]
    return create_df(spark, schemas.ENVELOPE, rows)


def test_rows_loaded_after_6am_next_day_cause_restatements(spark):
    cutoff = at("06:00:00", 2)
    after_cutoff = at("06:00:00.000001", 2)

    def create_trip_row(trip_id, pit, loaded_at, row=1, **fields):
        return raw_row(
            change(trip_id, source_location_id=pit, **fields), loaded_at, row=row
        )

    raw_df = create_raw_df(
        spark,
        create_trip_row(1, "STEADY", cutoff),
        create_trip_row(1, "STEADY", after_cutoff),
        create_trip_row(2, "OUTRUN", cutoff, row=1),
        create_trip_row(2, "WRONG", cutoff, row=2),
        create_trip_row(2, "RIGHT", after_cutoff),
        create_trip_row(3, None, cutoff),
        create_trip_row(4, None, after_cutoff, dump="08:45:00"),
        create_trip_row(5, "UNDATED", after_cutoff, load=None),
    )
    columns = (
        "pit_location",
        "change_type",
        "old_trips",
        "new_trips",
        "old_minutes",
        "new_minutes",
    )
    assert collect_sorted_rows(
        published.find_restatements(silver.completions(raw_df)), *columns
    ) == [
        (None, "changed", 1, 2, 30, 75),
        ("RIGHT", "added", 0, 1, None, 30),
        ("WRONG", "removed", 1, 0, 30, None),
    ]


def test_run_reads_strictly_after_high_watermark_and_rereads_rejected_rows(spark):
    high_watermark = at("12:00")
    raw_df = create_raw_df(
        spark,
        *[raw_row(change(1), high_watermark)] * 2,
        raw_row(change(2, None), high_watermark),
        raw_row(None, high_watermark),
        raw_row(None, at("23:59:59")),
        raw_row(None, at("00:00", 2)),
        raw_row(change(1), at("12:00", 3)),
        raw_row(change(2, None), at("12:00", 3)),
    )
    assert collect_sorted_rows(
        runs.build_bronze_run_log(raw_df, bronze.build_bronze_changes(raw_df))
    ) == [
        (date(2025, 4, 1), None, 5, 3, 2, 0, 2),
        (date(2025, 4, 2), high_watermark, 2, 0, 0, 0, 2),
        (date(2025, 4, 3), high_watermark, 4, 2, 1, 1, 3),
    ]


def test_status_period_ends_on_status_change_or_delete(spark):
    null_status_state = change(status=None)
    idle_state = change()
    changes_df = create_change_log(
        spark,
        *[(1, 1, "c", None, null_status_state)] * 2,
        (2, 1, "u", None, null_status_state),
        (4, 1, "u", None, idle_state),
        (7, 1, "d", idle_state, None),
        (8, 1, "d", None, None),
        (9, 1, "c", None, idle_state),
    )
    assert collect_sorted_rows(
        change_log.build_observed_status_periods(changes_df)
    ) == [
        (1, 1, None, at("08:01"), at("08:04"), 180_000, 2, False),
        (4, 1, "IDLE", at("08:04"), at("08:07"), 180_000, 1, True),
        (9, 1, "IDLE", at("08:09"), None, None, 1, False),
    ]


def test_detects_changes_inconsistent_with_previous_event(spark):
    state = change()
    null_operator_state = change(operator_id=None)
    changes_df = create_change_log(
        spark,
        *[(1, 1, "c", None, null_operator_state)] * 2,
        (2, 1, "u", null_operator_state, state),
        (3, 1, "u", null_operator_state, state),
        (4, 1, "u", None, state),
        (5, 1, "c", None, state),
        (6, 1, "d", state, None),
        (7, 1, "u", state, state),
        (8, 2, "d", state, None),
        (9, 2, "c", None, state),
    )
    gaps_df = change_log.find_change_log_gaps(changes_df)
    assert collect_sorted_rows(
        gaps_df, "log_position", "previous_position", "problem"
    ) == [
        (3, 2, "differs"),
        (5, 4, "inserted_again"),
        (7, 6, "changed_after_delete"),
    ]
    assert collect_sorted_rows(
        gaps_df.filter("problem = 'differs'"), "differing_fields"
    ) == [("operator_id",)]
