"""Test table storage, merges, catalog registration and scratch space."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, input_file_name, raise_error, when

from haulhouse import settings
from haulhouse.operators import merge
from haulhouse.operators.following import Backlog, sync_totals
from haulhouse.storage.files import Folder
from haulhouse.storage.scratch import materialize, scratch_scope, get_shared_root
from haulhouse.storage.tables import (
    ConcurrentWriteError,
    Table,
    build_trip_block_expression,
)
from haulhouse.storage.warehouse import BRONZE, GOLD, SILVER, Warehouse
from tests.builders import at, create_df
from tests.comparing import collect_sorted_rows

SCHEMA = "trip_id bigint, version int, note string"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "a place" / "trips"), "trip_id div 10", namespace="yard"
    )
    table.overwrite(create_df(spark, SCHEMA, [(1, 5, "a"), (2, 5, "b"), (11, 5, "c")]))
    return table


def upsert(table, *rows, schema=SCHEMA):
    merge.upsert_trips(table, create_df(table.spark, schema, list(rows)), ["version"])


def test_upsert_replaces_rows_only_with_strictly_newer_versions(table):
    upsert(
        table,
        (1, 6, "newer"),
        (1, 7, "newest"),
        (2, 5, "tie"),
        (11, 4, "old"),
        (30, 1, "new"),
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 7, "newest"),
        (2, 5, "b"),
        (11, 5, "c"),
        (30, 1, "new"),
    ]


def test_merge_adds_one_folder_per_affected_block(table):
    before = table.snapshot()
    upsert(table, (2, 6, "d"))
    after = table.snapshot()
    assert after.paths(["1"]) == before.paths(["1"])
    *existing_paths, new_path = after.paths(["0"])
    assert existing_paths == before.paths(["0"])
    assert collect_sorted_rows(after.read_stacks([[new_path]])) == [(2, 6, "d")]


def test_inserting_new_groups_adds_no_masks_or_shuffle_on_read(
    table, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100b")
    upsert(table, (2, 6, "changed"), *[(trip_id, 1, "new") for trip_id in range(3, 10)])
    snapshot = table.snapshot()
    assert collect_sorted_rows(
        snapshot.scan(snapshot.paths()).filter("_is_mask"), "trip_id"
    ) == [(2,)]
    assert sorted(collect_sorted_rows(snapshot.read(), "trip_id")) == [
        (n,) for n in (*range(1, 10), 11)
    ]
    snapshot.read().explain()
    assert "hashpartitioning" not in capsys.readouterr().out

    configure("spark.sql.autoBroadcastJoinThreshold", "10b")
    snapshot.read().explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_merge_scales_task_count_with_input_size(spark, tmp_path, configure):
    configure(settings.ROWS_PER_TASK, 25)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Table(spark, str(tmp_path / "large"))
    upsert(table, *[(trip_id, 1, "a") for trip_id in range(500)])
    rows_per_file = [
        count for _, count in table.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 500 and max(rows_per_file) <= 50
    assert settings.get_shuffle_partitions(spark) == 8


def test_block_is_compacted_after_repeated_merges(table):
    initial_paths = table.snapshot().paths(["0"])
    for version in range(6, 10):
        upsert(table, (2, version, "d"))
    assert len(table.snapshot().paths(["0"])) <= 3
    assert set(initial_paths) <= set(table.superseded_paths(versions_kept=1))
    assert table.superseded_paths(versions_kept=99) == []
    assert collect_sorted_rows(table.read()) == [(1, 5, "a"), (2, 9, "d"), (11, 5, "c")]


def test_delete_groups_is_idempotent_and_allows_reinsertion(spark, table):
    for _ in range(2):
        merge.delete_groups(
            table, create_df(spark, "trip_id bigint", [(1,), (11,), (77,)])
        )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table("yard.trips"))
        == [(2, 5, "b")]
    )
    assert table.snapshot().version == 2
    upsert(table, (11, 1, "back"))
    assert collect_sorted_rows(table.read()) == [(2, 5, "b"), (11, 1, "back")]


def test_backlog_contains_only_changed_rows(spark, tmp_path, table):
    downstream_table = Table(spark, str(tmp_path / "follower"))
    downstream_table.overwrite(spark.range(0), Backlog(table, downstream_table).receipt)
    upsert(table, (2, 6, "new"))
    assert collect_sorted_rows(Backlog(table, downstream_table).signed()) == [
        (2, 5, "b", -1),
        (2, 6, "new", 1),
    ]


def test_rejects_merge_key_change(spark, table):
    upsert(table, (2, 6, "new"))
    with pytest.raises(ValueError, match="is merged on"):
        merge.delete_groups(
            table, create_df(spark, "trip_id bigint, note string", [(1, "a")])
        )


def test_partitioning_is_independent_of_shuffle_partitions(spark, configure):
    block_expression = build_trip_block_expression(spark)
    configure("spark.sql.shuffle.partitions", 2000)
    assert build_trip_block_expression(spark) == block_expression


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        futures = [pool.submit(folder.create_text, "1.json", str(n)) for n in range(8)]
    (successful_index,) = [
        n for n, future in enumerate(futures) if not future.exception()
    ]
    assert folder.names() == ["1.json"] and folder.read_text("1.json") == str(
        successful_index
    )


def test_empty_merge_does_not_commit(table):
    upsert(table)
    assert table.snapshot().version == 1


def test_table_preserves_original_partitioning(spark, table):
    upsert(Table(spark, table.location, "trip_id div 1000"), (11, 6, "x"))
    assert collect_sorted_rows(table.read(), "note") == [("a",), ("b",), ("x",)]


def test_schema_evolution_adds_new_columns_and_preserves_existing_ones(table):
    upsert(
        table,
        (1, 6, 9.5),
        (3, 1, 1.5),
        schema="trip_id bigint, version int, tonnes double",
    )
    expected = [
        (1, 6, "a", 9.5),
        (2, 5, "b", None),
        (3, 1, None, 1.5),
        (11, 5, "c", None),
    ]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.spark.table("yard.trips")) == expected


def test_rejects_column_type_change(spark, table):
    with pytest.raises(TypeError, match="note"):
        merge.append(table, create_df(spark, "trip_id bigint, note int", [(1, 1)]))


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = collect_sorted_rows(table.read())
    note_col = (
        when(col("id") == 7, raise_error("disk on fire")).otherwise("x").alias("note")
    )
    failing_df = spark.range(0, 8, numPartitions=8).select(
        col("id").alias("trip_id"), note_col
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(failing_df, regroup=False)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table("yard.trips"))
        == original_rows
    )


def test_reads_use_snapshot_isolation(spark, table):
    path_df = table.read()
    catalog_df = spark.table("yard.trips")
    table.overwrite(create_df(spark, SCHEMA, []))
    assert (path_df.count(), catalog_df.count()) == (3, 3)
    assert (table.read().count(), spark.table("yard.trips").count()) == (0, 0)


def test_commit_from_stale_snapshot_raises_concurrent_write_error(spark, table):
    base_snapshot = table.snapshot()
    upsert(table, (1, 6, "first"))
    with pytest.raises(ConcurrentWriteError):
        table.commit(
            base_snapshot, create_df(spark, SCHEMA, [(1, 6, "second")]), replacing=["0"]
        )
    assert collect_sorted_rows(table.read())[0] == (1, 6, "first")


def test_relative_location_is_registered_as_absolute_path(spark, tmp_path):
    Table(spark, os.path.relpath(tmp_path / "nearby"), namespace="yard").overwrite(
        spark.range(3)
    )
    assert spark.table("yard.nearby").count() == 3


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "nothing")).read()


def test_totals_stay_in_sync_across_appends_and_compaction(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_FOLDERS_PER_BLOCK", 2)
    totals_table = Table(spark, str(tmp_path / "totals"))
    for trip_id in (3, 4, 4, 5):
        merge.append_new_rows(table, create_df(spark, SCHEMA, [(trip_id, 1, None)] * 2))
        sync_totals(table, totals_table, ["version"], "trips", ["trip_id"])
    assert len(table.snapshot().folders["0"]) == 2
    assert collect_sorted_rows(totals_table.read()) == [(1, 3, 12), (5, 3, 14)]


def test_compaction_skips_large_appends(spark, table, monkeypatch):
    monkeypatch.setattr(merge, "MAX_FOLDERS_PER_BLOCK", 2)
    monkeypatch.setattr(merge, "LARGE_FOLDER_BYTES", 100)
    for trip_id in (3, 4, 5):
        merge.append(table, create_df(spark, SCHEMA, [(trip_id, 1, None)]))
    assert table.superseded_paths(versions_kept=1) == [] and table.read().count() == 6


def test_high_water_mark_is_exclusive_and_unbounded_for_empty_table(spark, tmp_path):
    loads_df = create_df(
        spark, "ingested_at timestamp", [(at("08:00"),), (at("08:00:00.000001"),)]
    )
    table = Table(spark, str(tmp_path / "loads"))
    assert loads_df.filter(merge.past_high_water_mark(table)).count() == 2
    table.overwrite(loads_df.limit(0))
    assert loads_df.filter(merge.past_high_water_mark(table)).count() == 2
    table.overwrite(loads_df.orderBy("ingested_at").limit(1))
    assert collect_sorted_rows(loads_df.filter(merge.past_high_water_mark(table))) == [
        (at("08:00:00.000001"),)
    ]


def test_applying_row_changes_produces_target_rows(spark, table):
    target_df = create_df(spark, SCHEMA, [(1, 5, "a"), (2, 5, None), (25, 1, "z")])
    changes_df = merge.compute_row_changes(table.read(), target_df, ["trip_id"])
    expected = [("delete", 11), ("insert", 25), ("update", 2)]
    assert collect_sorted_rows(changes_df, "change_type", "trip_id") == expected
    merge.apply_row_changes(table, changes_df, ["trip_id"])
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(target_df)


def test_namespace_uses_trimmed_configured_name_or_default(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), {GOLD: " marts ", SILVER: None}, "analytics"
    )
    assert [warehouse.namespace(layer) for layer in (BRONZE, SILVER)] == [
        "analytics"
    ] * 2
    warehouse.gold_material.overwrite(spark.range(3))
    assert spark.table("marts.gold_material_performance").count() == 3


def test_trial_warehouse_replaces_only_trial_catalog_entries(spark, tmp_path):
    def publish_and_count(row_count, is_trial):
        warehouse = Warehouse(
            spark, str(tmp_path / str(row_count)), {GOLD: "contested"}, trial=is_trial
        )
        warehouse.gold_material.overwrite(spark.range(row_count))
        return spark.table("contested.gold_material_performance").count()

    steps = [(1, True), (2, True), (3, False), (4, True)]
    assert [publish_and_count(*step) for step in steps] == [1, 2, 3, 3]
    assert spark.sql("SHOW TABLES IN contested").filter("NOT isTemporary").count() == 2


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_child_session_inherits_settings_and_isolates_overrides(spark, configure):
    configure(settings.TRIPS_PER_BLOCK, 7)
    isolated_df = settings.with_settings(
        spark.range(3), {"spark.sql.shuffle.partitions": 1}
    )
    assert (
        isolated_df.count() == 3
        and settings.get_trips_per_block(isolated_df.sparkSession) == 7
    )
    assert settings.get_shuffle_partitions(isolated_df.sparkSession) == 1
    assert settings.get_shuffle_partitions(SparkSession.active()) == 8


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
