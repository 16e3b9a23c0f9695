"""Tests for CDC capture, landing, loading, compaction and replication across batches and restarts."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collect_list, current_timestamp

from haulhouse.audits.loads import audit_file_loads
from haulhouse.audits.published import find_deleted_trips
from haulhouse.ingest.capture import Capture, read_captured, read_trip_changes
from haulhouse.ingest.landing import LandingArea, summarize_folders
from haulhouse.ingest.named_landing import NamedLandingArea
from haulhouse.ingest.raw import (
    compact_by_day,
    landing_offset_lineage,
    load_available,
    load_raw_from_landing,
    raw_rows,
)
from haulhouse.ingest.replica import Replica
from haulhouse.sources import inputs, schemas
from haulhouse.sources.feeds import FileFeed, KafkaFeed
from haulhouse.storage.tables import Table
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
from tests.comparing import (
    assert_matches_sql_definition,
    assert_results_equal,
    collect_sorted_rows,
)


def test_capture_resumes_without_data_loss_or_duplicates(spark, tmp_path, messy_dir):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for batch in split_round_robin(inputs.CHANGE_LOG, messy_dir, 2):
        write_stream_file(input_dir, batch)
        Capture().start(
            FileFeed(str(input_dir)).envelopes(spark), str(output_dir)
        ).awaitTermination()
        remove_last_commit(output_dir)
    assert_matches_sql_definition(
        read_captured(spark, str(output_dir)), "capture_unwrap_changes", messy_dir
    )


def test_captured_tables_and_topic_prefix_are_configurable(spark, messy_dir):
    capture = Capture(["dispatch.other", "x.haulage_trips"], "site")
    topics = (
        capture.unwrap(inputs.CHANGE_LOG.read(spark, messy_dir))
        .select("topic")
        .distinct()
    )
    assert collect_sorted_rows(topics) == [
        ("site.dispatch.other",),
        ("site.x.haulage_trips",),
    ]


@pytest.mark.parametrize("file_format", [None, "orc"])
def test_records_are_landed_and_loaded_exactly_once(
    spark, tmp_path, warehouse, messy_dir, file_format
):
    input_dir = tmp_path / "inbox"
    landing = LandingArea(
        spark, str(tmp_path / "landing"), file_format, records_per_file=20
    )
    for batch in split_round_robin(inputs.TOPIC, messy_dir, 2):
        write_stream_file(input_dir, batch)
        landing.start(FileFeed(str(input_dir)).records(spark)).awaitTermination()
        load_available(landing, warehouse.raw)
        remove_last_commit(landing.location)
        remove_last_commit(warehouse.raw.location)
    load_available(landing, warehouse.raw)

    topic_df = inputs.TOPIC.read(spark, messy_dir)
    assert_results_equal(landing.read().select(*topic_df.columns), topic_df)
    assert_matches_sql_definition(
        summarize_folders(landing.read()), "land_hourly_files", messy_dir
    )
    raw_df = warehouse.raw.read()
    assert collect_sorted_rows(raw_df, *schemas.TOPIC_ORDER) == collect_sorted_rows(
        topic_df, *schemas.TOPIC_ORDER
    )
    for _, row_numbers in (
        raw_df.groupBy("file_name").agg(collect_list("row_number")).collect()
    ):
        assert (
            sorted(row_numbers) == list(range(1, len(row_numbers) + 1))
            and len(row_numbers) <= 20
        )


def test_lineage_identifies_source_file_and_row(spark, tmp_path, warehouse):
    records = [record(offset, change(offset)) for offset in (5, 3, 9, 1, 7)]
    write_stream_file(tmp_path / "inbox", arrow(schemas.TOPIC_RECORD, records))
    landing = LandingArea(
        spark, str(tmp_path / "landing"), "parquet", records_per_file=3
    )
    landing.start(FileFeed(str(tmp_path / "inbox")).records(spark)).awaitTermination()
    load_available(landing, warehouse.raw)

    lineage = collect_sorted_rows(
        warehouse.raw.read(), "file_name", "row_number", "record_offset"
    )
    assert len(lineage) == len(records)
    for file_name, row_number, offset in lineage:
        file_table = pq.ParquetFile(Path(landing.location, "files", file_name)).read()
        assert file_table["record_offset"][row_number - 1].as_py() == offset


def ingest_files(spark, base_dir, *batches, kind=LandingArea, **options):
    """Write one input file per batch of topic records, land them and return the landing area."""
    for records in batches:
        write_stream_file(base_dir / "inbox", arrow(schemas.TOPIC_RECORD, records))
    landing = kind(spark, str(base_dir / "a landing"), "parquet", **options)
    landing.start(FileFeed(str(base_dir / "inbox")).records(spark)).awaitTermination()
    return landing


def test_file_count_depends_on_data_volume_not_input_splits(spark, tmp_path, configure):
    def count_landed_files(name, *batches):
        landing = ingest_files(spark, tmp_path / name, *batches, records_per_file=10**6)
        return len(landing.read().inputFiles())

    records = [record(offset, change(), partition=offset % 3) for offset in range(60)]
    assert (
        count_landed_files("whole", records)
        == count_landed_files("dealt", *(records[n::4] for n in range(4)))
        == 3
    )
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    assert count_landed_files("flood", *[records[:1] * 5_000] * 4) > 1


def test_small_files_reach_record_limit_and_uncommitted_files_are_ignored(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    records = [
        record(offset, change(offset), partition=offset % 2) for offset in range(62)
    ]
    landing = ingest_files(spark, tmp_path, records, records_per_file=3)
    files = list(Path(landing.files).rglob("*.parquet"))
    assert (
        sorted(pq.read_metadata(file).num_rows for file in files) == [1] * 2 + [3] * 20
    )
    assert len(landing.read().inputFiles()) <= 2

    files[0].with_name("part-of-a-failed-attempt.parquet").write_bytes(
        files[0].read_bytes()
    )
    expected_df = create_df(spark, schemas.TOPIC_RECORD, records)
    assert_results_equal(landing.read().select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("sizes", [(2, 10**6), (10**6, 2)])
def test_changing_records_per_file_preserves_all_records(spark, tmp_path, sizes):
    for offset, size in enumerate(sizes):
        landing = ingest_files(
            spark, tmp_path, [record(offset, change())], records_per_file=size
        )
    assert collect_sorted_rows(landing.read(), "record_offset") == [(0,), (1,)]


def test_backlog_is_loaded_in_bounded_batches(spark, tmp_path, warehouse):
    records = [record(offset, change()) for offset in range(10)]
    landing = ingest_files(
        spark, tmp_path, records, records_per_file=2, files_per_load=2
    )
    load_available(landing, warehouse.raw)
    assert warehouse.raw.snapshot().version == 3
    assert collect_sorted_rows(warehouse.raw.read(), "record_offset") == [
        (offset,) for offset in range(10)
    ]


def test_named_landing_recovers_from_interruption_and_supports_audits(
    spark, tmp_path, warehouse, stopped_before
):
    def land_and_load(*batches):
        landing = ingest_files(
            spark, tmp_path, *batches, kind=NamedLandingArea, records_per_file=3
        )
        load_available(landing, warehouse.raw)
        return landing

    delete_flags = {8: "false", 9: "false", 10: "true", 11: "false", 12: "false"}
    records = [
        record(offset, change(__deleted=delete_flag))
        for offset, delete_flag in delete_flags.items()
    ]
    land_and_load(records[2::-1] + records[:1])
    with stopped_before("offsets"):
        land_and_load(records[1:])
    landing = land_and_load()

    hour_dir = Path(landing.files, "minecdc.dispatch.haulage_trips/2025/04/01/12")
    start_offsets = (8, 9, 11, 12)
    assert sorted(file.name for file in hour_dir.iterdir()) == [
        f"0-{n:020d}.parquet" for n in start_offsets
    ]
    raw_df = warehouse.raw.read()
    assert collect_sorted_rows(raw_df, "record_offset", "row_number") == list(
        zip(delete_flags, (1, 1, 2, 1, 1))
    )
    lineage = collect_sorted_rows(
        audit_file_loads(raw_df, "parquet"),
        "landing_hour",
        "topic_partition",
        "start_offset",
    )
    assert lineage == [(at("12:00"), 0, start_offset) for start_offset in start_offsets]
    assert collect_sorted_rows(
        find_deleted_trips(raw_df), "delete_row_number", "restored"
    ) == [(2, True)]


def test_named_files_load_without_file_scan_or_shuffle(
    spark, tmp_path, configure, capsys
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    records = [record(offset, change(offset)) for offset in range(90)]
    landing = ingest_files(
        spark, tmp_path, records[::-1] * 2, kind=NamedLandingArea, records_per_file=3
    )
    raw_df = raw_rows(landing.read(), current_timestamp())
    format_file_name = (
        "minecdc.dispatch.haulage_trips/2025/04/01/12/0-{:020d}.parquet".format
    )
    expected = [
        (offset, format_file_name(offset // 3 * 3), offset % 3 + 1)
        for offset in range(90)
    ]
    assert (
        sorted(collect_sorted_rows(raw_df, "record_offset", "file_name", "row_number"))
        == expected
    )
    raw_df.explain()
    assert "Exchange" not in capsys.readouterr().out and len(raw_df.inputFiles()) <= 2


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_named_files_are_readable_by_standard_readers(spark, tmp_path, file_format):
    records = [
        record(offset, change(offset), f"1{offset % 2}:00") for offset in range(8)
    ]
    write_stream_file(tmp_path / "inbox", arrow(schemas.TOPIC_RECORD, records * 2))
    landing = NamedLandingArea(
        spark, str(tmp_path / "landing"), file_format, records_per_file=4
    )
    landing.start(FileFeed(str(tmp_path / "inbox")).records(spark)).awaitTermination()
    landed_df = spark.read.load(landing.files, file_format, recursiveFileLookup=True)
    assert_results_equal(
        landed_df.select(*schemas.TOPIC_FIELDS),
        create_df(spark, schemas.TOPIC_RECORD, records),
    )
    assert len(landed_df.inputFiles()) == 4


def test_lineage_maps_raw_rows_to_topic_partition_and_offset(spark, messy_dir):
    topic_df = inputs.TOPIC.read(spark, messy_dir).distinct()
    source_rows = collect_sorted_rows(
        topic_df,
        "topic_partition",
        "record_offset",
        "arrived_at",
        "trip_id",
        "__deleted",
    )
    lineage = landing_offset_lineage(spark, messy_dir).toArrow()
    columns = ("file_partition", "record_offset", "landing_hour", "payload_trip_id")
    assert collect_sorted_rows(lineage, *columns) == [
        (
            partition,
            offset,
            arrived_at.replace(minute=0, second=0, microsecond=0),
            delete_flag and trip_id,
        )
        for partition, offset, arrived_at, trip_id, delete_flag in source_rows
    ]
    sort_columns = ["landing_hour", "file_partition", "start_offset", "row_number"]
    for _, partition_rows in (
        lineage.to_pandas().sort_values(sort_columns).groupby(sort_columns[:2])
    ):
        assert partition_rows.record_offset.is_monotonic_increasing
        for start_offset, file_rows in partition_rows.groupby("start_offset"):
            assert (
                file_rows.row_number.tolist() == list(range(1, len(file_rows) + 1))
                and len(file_rows) <= 100
            )
            assert file_rows.record_offset.min() == start_offset


def test_running_stream_propagates_new_source_columns(spark, tmp_path, warehouse):
    def send_change(log_position, **new_fields):
        after = {
            name: value
            for name, value in change(**new_fields).items()
            if name != "__deleted"
        }
        envelope = {
            "log_position": log_position,
            "trip_id": 1,
            "op": "u",
            "after": after,
            "ts_ms": 5,
        }
        source_metadata = {"source_schema": "dispatch", "source_table": "haulage_trips"}
        (tmp_path / "draft").write_text(json.dumps(envelope | source_metadata))
        (tmp_path / "draft").rename(input_dir / f"{log_position}.json")
        query.processAllAvailable()

    (input_dir := tmp_path / "inbox").mkdir()
    landing = LandingArea(spark, str(tmp_path / "landing"), flush_seconds=1)
    records = Capture().topic_records(FileFeed(str(input_dir), "json").envelopes(spark))
    query = landing.start(records, continuous=True)
    new_fields = {"t": 7, "note": "7", "x": [{"y": None}]}
    try:
        send_change(1)
        send_change(2, **new_fields)
    finally:
        query.stop()
    load_available(landing, warehouse.raw)
    loaded_rows = collect_sorted_rows(
        warehouse.raw.read(), "record_offset", "raw_payload"
    )
    assert [json.loads(payload)["value"] for _, payload in loaded_rows] == [
        change(),
        change(**new_fields),
    ]


def test_landing_preserves_columns_from_extended_schema(spark, tmp_path, warehouse):
    extended_schema = f"{schemas.TOPIC_RECORD}, tonnes double"
    write_stream_file(
        tmp_path / "inbox",
        arrow(extended_schema, [record(1, change(tonnes=9.5)), record(2, change())]),
    )
    landing = LandingArea(spark, str(tmp_path / "landing"))
    landing.start(
        FileFeed(str(tmp_path / "inbox")).stream(spark, extended_schema)
    ).awaitTermination()
    load_available(landing, warehouse.raw)
    loaded_rows = collect_sorted_rows(
        warehouse.raw.read(), "record_offset", "raw_payload"
    )
    assert [json.loads(payload)["value"] for _, payload in loaded_rows] == [
        change(tonnes=9.5),
        change(),
    ]


def test_raw_payloads_match_source_records(spark, messy_dir):
    source_rows = inputs.TOPIC.read(spark, messy_dir).collect()
    source_by_key = {
        (row.record_offset, row.topic_partition): row for row in source_rows
    }
    loaded_rows = load_raw_from_landing(spark, messy_dir).collect()

    assert (
        len(loaded_rows)
        == len({(row.file_name, row.row_number) for row in loaded_rows})
        == len(source_rows)
    )
    for row in loaded_rows:
        source_row = source_by_key[row.record_offset, row.topic_partition]
        value = {
            name: source_row[name]
            for name in schemas.CHANGE_FIELDS
            if source_row["__deleted"]
        }
        assert json.loads(row.raw_payload) == {"value": value or None}
        assert row.payload_trip_id == value.get("trip_id")
        assert row.payload_status == value.get("current_status")
        assert row.payload_deleted == value.get("__deleted")
        assert (
            row.landing_hour.timestamp()
            == source_row.arrived_at.timestamp() // 3600 * 3600
        )


def test_recompaction_overwrites_only_days_in_input(spark, tmp_path, messy_dir):
    raw_df = inputs.RAW.read(spark, messy_dir)
    location = str(tmp_path / "daily")
    compact_by_day(raw_df, location)
    initial_rows = collect_sorted_rows(Table(spark, location).read())
    report = compact_by_day(raw_df.filter("file_name = 'rejects'"), location)
    assert collect_sorted_rows(report, "records", "copies_dropped") == [(1, 2)]
    assert collect_sorted_rows(Table(spark, location).read()) == initial_rows


def test_replica_handles_out_of_order_and_replayed_changes(spark, tmp_path, messy_dir):
    replica = Replica(spark, str(tmp_path))
    changes = read_trip_changes(spark, messy_dir)
    replica.start_from(inputs.EXPORT.read(spark, messy_dir))
    for predicate in (
        "log_position >= 500",
        "log_position < 700",
        "log_position < 300",
    ):
        replica.apply(changes.filter(predicate))
    assert_matches_sql_definition(replica.read(), "apply_changes_to_trips", messy_dir)


def create_kafka_df(spark, *values):
    """Create a DataFrame of synthetic messages in the format of Spark's Kafka source."""
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    rows = [
        (
            b'{"trip_id": 1}',
            value and json.dumps(value).encode(),
            "a.b.s.t",
            2,
            offset,
            at("09:00"),
        )
        for offset, value in enumerate(values)
    ]
    return create_df(spark, schema, rows)


def test_kafka_records_match_declared_schema(spark):
    decoded_df = KafkaFeed("unused", "a.b.s.t").decode_records(
        create_kafka_df(spark, change(), None)
    )
    expected = [record(0, change(), "09:00", 2), record(1, {"trip_id": 1}, "09:00", 2)]
    assert_results_equal(
        decoded_df.drop(schemas.UNDECLARED),
        create_df(spark, schemas.TOPIC_RECORD, expected),
    )


def test_kafka_schema_payload_envelope_is_unwrapped(spark):
    wrapped_messages = [
        {"schema": {}, "payload": change(tonnes=9)},
        {"schema": None, "payload": None},
    ]
    decoded_df = KafkaFeed("unused", "a.b.s.t").decode_records(
        create_kafka_df(spark, *wrapped_messages)
    )
    actual = collect_sorted_rows(
        decoded_df, "record_offset", "trip_id", "__deleted", schemas.UNDECLARED
    )
    assert actual == [(0, 1, "false", '{"tonnes":9}'), (1, 1, None, None)]


@pytest.mark.parametrize(
    "decode", [KafkaFeed.decode_records, KafkaFeed.decode_envelopes]
)
def test_kafka_message_with_unexpected_schema_raises(spark, decode):
    decoded_df = decode(
        KafkaFeed("unused", "a.b.s.t"), create_kafka_df(spark, {"row": change()})
    )
    with pytest.raises(Exception, match="Message 0 of a.b.s.t/2 lacks"):
        decoded_df.count()


def test_kafka_tombstone_retains_source_table_and_follows_delete_event(spark):
    messages = create_kafka_df(spark, {"op": "d", "before": change(), "ts_ms": 5}, None)
    envelopes = KafkaFeed("unused", "a.b.s.t").decode_envelopes(messages)
    declared_columns = {
        name: col(name).dropFields(schemas.UNDECLARED) for name in ("before", "after")
    }
    assert (
        envelopes.withColumns(declared_columns).dtypes
        == create_df(spark, schemas.ENVELOPE, []).dtypes
    )
    unwrapped_rows = collect_sorted_rows(
        Capture(["s.t"]).unwrap(envelopes), "log_position", "operator_id", "__deleted"
    )
    assert [row[1:] for row in unwrapped_rows] == [("O1", "true"), (None, None)]
