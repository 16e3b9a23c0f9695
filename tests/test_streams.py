"""Test streaming jobs with late, replayed and interrupted micro-batches."""

import pytest

from haulhouse import settings
from haulhouse.layers.silver import HISTORY_COLUMNS
from haulhouse.sources import inputs, schemas
from haulhouse.sources.feeds import FileFeed
from haulhouse.sources.trips import read_trucks
from haulhouse.streaming.first_seen import DistinctChanges, LongCycleAlerts
from haulhouse.streaming.merging import start_merging
from haulhouse.streaming.monitor import STATE_PARTITIONS, QualityMonitor
from haulhouse.streaming.sessions import WorkSessions
from haulhouse.streaming.stalls import StalledTrips
from haulhouse.streaming.totals import HourlyDumps, MaterialTotals
from haulhouse.streaming.trip_state import CurrentTrips, LoadDumpPairs
from tests.builders import (
    arrow,
    at,
    change,
    write_stream_file,
    remove_last_commit,
    create_df,
    split_round_robin,
    record,
)
from tests.comparing import assert_matches_sql_definition, collect_sorted_rows

# Maps each SQL definition name to its job class and the table that the job writes last.
JOBS = {
    "stream_dedup_records": (DistinctChanges, "output"),
    "stream_long_cycle_alerts": (LongCycleAlerts, "output"),
    "stream_trip_current_state": (CurrentTrips, "trips"),
    "stream_load_dump_match": (LoadDumpPairs, "pairs"),
    "stream_material_running_totals": (MaterialTotals, "daily"),
    "stream_hourly_dump_counts": (HourlyDumps, "hourly"),
    "stream_stalled_trips": (StalledTrips, "stalls"),
    "stream_truck_work_sessions": (WorkSessions, "sessions"),
    "stream_quality_monitor": (QualityMonitor, "periods"),
}


@pytest.fixture
def feed(spark, tmp_path, configure):
    """Provide a function that processes one micro-batch and returns the job's current result."""
    configure(settings.TRIPS_PER_BLOCK, 1)

    def process_batch(job, *records):
        write_stream_file(
            tmp_path / "inbox", arrow(schemas.TOPIC_RECORD, list(records))
        )
        return job.catch_up(FileFeed(str(tmp_path / "inbox")).records(spark))

    return process_batch


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_batching_replays_and_restarts(
    spark, tmp_path, messy_dir, configure, stopped_before, name
):
    configure(settings.TRIPS_PER_BLOCK, 30)
    (job_class, last_table), input_dir = JOBS[name], tmp_path / "inbox"
    extra_args = [read_trucks(spark, messy_dir)] if job_class is HourlyDumps else []

    def restart():
        job = job_class(spark, *extra_args, str(tmp_path / "job"))
        return job.catch_up(FileFeed(str(input_dir), files_per_batch=1).records(spark))

    first_batch, second_batch, third_batch = split_round_robin(
        inputs.TOPIC, messy_dir, 3
    )
    write_stream_file(input_dir, first_batch)
    restart()
    write_stream_file(input_dir, second_batch)
    with stopped_before(last_table):
        restart()
    write_stream_file(input_dir, third_batch)
    restart()
    remove_last_commit(tmp_path / "job")
    assert_matches_sql_definition(restart(), name, messy_dir)


def test_streaming_merge_runs_continuously_and_is_idempotent(
    spark, tmp_path, warehouse, messy_dir
):
    input_dir = tmp_path / "inbox"
    first_batch, second_batch, third_batch = split_round_robin(inputs.RAW, messy_dir, 3)
    write_stream_file(input_dir, first_batch)
    query = start_merging(
        warehouse, FileFeed(str(input_dir)).raw_rows(spark), every="1 second"
    )
    try:
        query.processAllAvailable()
        write_stream_file(input_dir, second_batch)
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.silver.snapshot().version == 2

    write_stream_file(input_dir, third_batch)
    write_stream_file(input_dir, first_batch)
    stream_df = FileFeed(str(input_dir), files_per_batch=1).raw_rows(spark)
    start_merging(warehouse, stream_df).awaitTermination()
    history_df = warehouse.silver.read().select(*HISTORY_COLUMNS)
    assert_matches_sql_definition(history_df, "silver_haulage_trips", messy_dir)
    assert warehouse.bronze.read().count() == history_df.count()


def test_monitor_limits_state_partitions_in_isolated_session(
    spark, tmp_path, feed, monkeypatch
):
    monkeypatch.setattr(
        spark.conf, "set", lambda key, _: pytest.fail(f"{key} was changed")
    )
    feed(QualityMonitor(spark, str(tmp_path / "job")), record(1, change()))
    state_store_dirs = (tmp_path / "job" / "checkpoint" / "state" / "0").glob("[0-9]*")
    assert len(list(state_store_dirs)) == STATE_PARTITIONS


def test_deleted_trip_is_restored_only_by_newer_record(spark, feed):
    job = CurrentTrips(spark)
    assert feed(job, record(5, {"trip_id": 1})).isEmpty()
    assert feed(job, record(3, change())).isEmpty()
    assert collect_sorted_rows(feed(job, record(6, change())), "record_offset") == [
        (6,)
    ]


def test_correction_moves_dump_to_new_hour_and_removes_empty_window(spark, feed):
    job = HourlyDumps(
        spark, create_df(spark, "truck_id string, rated_tonnes int", [("T1", 200)])
    )
    feed(job, record(1, change()))
    counts_df = feed(job, record(2, change(dump="09:10:00")))
    assert collect_sorted_rows(counts_df) == [(at("09:00"), "CRUSHER-1", 1, 1, 200)]


def test_stall_is_detected_when_other_trips_advance_time_and_retracted_by_late_record(
    spark, feed
):
    job = StalledTrips(spark)
    columns = ("trip_id", "silent_since", "resumed_at")
    loading_record = record(1, change(1, "LOADING"), arrived="08:00:00")
    assert feed(job, loading_record, record(3, change(2), arrived="10:00:00")).isEmpty()
    stalls_df = feed(job, record(4, change(3), arrived="10:00:01"))
    assert collect_sorted_rows(stalls_df, *columns) == [(1, at("08:00"), None)]
    assert feed(job, record(2, change(1), arrived="09:00:00")).isEmpty()


def test_late_load_merges_sessions_across_week_boundary(spark, feed):
    def build_record(trip_id, load_time):
        return record(trip_id, change(trip_id, load=load_time))

    job = WorkSessions(spark)
    late_night = at("21:30", 2)
    early_morning = at("01:30", 3)
    weeks_later = at("12:00", 20)
    assert (
        feed(
            job,
            build_record(1, late_night),
            build_record(2, early_morning),
            build_record(3, weeks_later),
        ).count()
        == 3
    )
    assert collect_sorted_rows(feed(job, build_record(4, at("23:30", 2)))) == [
        ("T1", late_night, early_morning, 3),
        ("T1", weeks_later, weeks_later, 1),
    ]
