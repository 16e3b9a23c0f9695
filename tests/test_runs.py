"""Runs over a whole warehouse, stopped at awkward moments and started again."""

import json
from itertools import product

from pyspark.sql.functions import col
from haulhouse.functions.times import utc
from haulhouse.ingest.capture import Capture
from haulhouse.ingest.landing import LandingArea
from haulhouse.layers import gold
from haulhouse.layers.silver import HISTORY_COLUMNS
from haulhouse.operators.merge import past_high_water_mark
from haulhouse.plans import medallion
from haulhouse.plans.end_to_end import bootstrap, ingest, run_pipeline
from haulhouse.plans.purge import purge_deleted
from haulhouse.sources import inputs, schemas
from haulhouse.sources.feeds import FileFeed
from haulhouse.storage.tables import Snapshot
from haulhouse.storage.warehouse import SILVER, Warehouse
from tests.builders import (
    at,
    change,
    write_stream_file,
    create_df,
    to_epoch_micros,
    split_round_robin,
    create_raw_df,
    raw_row,
)
from tests.comparing import (
    assert_matches_sql_definition,
    assert_results_equal,
    collect_sorted_rows,
)


def assert_up_to_date(spark, data_dir):
    history = spark.table("SILVER.silver_haulage_trips").select(*HISTORY_COLUMNS)
    assert_matches_sql_definition(history, "silver_haulage_trips", data_dir)
    for name in ("gold_truck_performance", "gold_material_performance"):
        assert_matches_sql_definition(spark.table(f"GOLD.{name}"), name, data_dir)


def test_the_chain_resumes_at_every_stage(
    spark, tmp_path, warehouse, messy_dir, stopped_before
):
    def run():
        area = LandingArea(spark, str(tmp_path / "landing"))
        return run_pipeline(
            FileFeed(str(inbox)), Capture(), area, Warehouse(spark, warehouse.root)
        )

    inbox = tmp_path / "inbox"
    stages = (warehouse.gold_truck, warehouse.raw, warehouse.bronze, warehouse.silver)
    for table, portion in zip(
        stages, split_round_robin(inputs.CHANGE_LOG, messy_dir, len(stages))
    ):
        write_stream_file(inbox, portion)
        with stopped_before(table.name):
            run()

    assert run().count() == 15
    assert_matches_sql_definition(
        warehouse.gold_material.read(), "capture_to_gold", messy_dir
    )
    captured = Capture().unwrap(inputs.CHANGE_LOG.read(spark, messy_dir))
    assert warehouse.raw.read().count() == captured.count()


def test_a_one_trip_batch_writes_that_trip_only(
    spark, warehouse, small_dir, monkeypatch
):
    medallion.update(warehouse, inputs.RAW.read(spark, small_dir), through=SILVER)
    trip_id = warehouse.silver.read().first().trip_id
    before = {table: table.snapshot() for table in (warehouse.bronze, warehouse.silver)}
    late = create_raw_df(
        spark, raw_row(change(trip_id, "PARKED"), loaded=at("12:00", 30))
    )
    medallion.update(warehouse, late, through=SILVER)

    for table, old in before.items():
        written = table.snapshot().scan(
            set(table.snapshot().paths()) - set(old.paths())
        )
        rows_and_mask = table.read().filter(col("trip_id") == trip_id).count() + 1
        assert collect_sorted_rows(written, "trip_id") == [(trip_id,)] * rows_and_mask
        assert table.read().count() == old.read().count() + 1
    monkeypatch.delattr(Snapshot, "scan")
    assert late.filter(past_high_water_mark(warehouse.silver)).isEmpty()


def test_a_refresh_ranks_and_rolls_only_what_changed(spark, warehouse, monkeypatch):
    def haul(trip_id, truck, day):
        times = {"load": at("08:00", day), "dump": at(f"08:{trip_id}", day)}
        return change(trip_id, equipment_id=truck, **times)

    def watch(step, column):
        def watched(figures, *more):
            seen[column] = {value for (value,) in collect_sorted_rows(figures, column)}
            return step(figures, *more)

        monkeypatch.setattr(gold, step.__name__, watched)

    hauls = [
        haul(n, *work) for n, work in enumerate(product("ABC", (1, 2, 3)), start=10)
    ]
    medallion.rebuild(warehouse, create_raw_df(spark, *hauls))
    late = create_raw_df(spark, raw_row(haul(50, "B", 2), loaded=at("12:00", 9)))
    medallion.update(warehouse, late, through=SILVER)
    rebuilt = gold.build_truck_performance(warehouse.silver.read())
    seen = {}
    watch(gold._with_rank, "trip_date")
    watch(gold._with_rolling_mean, "truck_id")

    changed = collect_sorted_rows(
        medallion.refresh_gold_truck(warehouse), "truck_id", "trip_date"
    )
    assert seen == {"trip_date": {at("08:00", 2).date()}, "truck_id": {"B"}}
    assert [f"{truck}{date.day}" for truck, date in changed] == ["A2", "B2", "B3", "C2"]
    assert_results_equal(warehouse.gold_truck.read(), rebuilt)


def test_a_stopped_purge_is_finished_by_the_next(spark, warehouse, stopped_before):
    deletes = [change(trip_id, __deleted="true") for trip_id in (1, 2)]
    raw = create_raw_df(spark, change(1), change(2), change(3), *deletes, change(2))
    medallion.rebuild(warehouse, raw)
    for table in (warehouse.silver, warehouse.gold_material):
        with stopped_before(table.name):
            purge_deleted(warehouse, raw)
    purge_deleted(warehouse, raw)
    assert collect_sorted_rows(
        spark.table("BRONZE.bronze_haulage_trips"), "trip_id"
    ) == [(2,), (2,), (3,)]
    assert set(
        collect_sorted_rows(medallion.compute_table_totals(warehouse), "trips")
    ) == {(2,)}

    assert set(
        collect_sorted_rows(
            purge_deleted(warehouse, raw), "rows_removed", "rows_changed"
        )
    ) == {(0, 0)}
    assert {
        table.snapshot().version
        for table, *_ in medallion.get_table_measures(warehouse)
    } == {2}
    medallion.update(warehouse, raw, through=SILVER)
    assert collect_sorted_rows(warehouse.silver.read(), "trip_id") == [(2,), (3,)]


def append_to_json_feed(folder, position, time, after):
    """A feed of JSON files after one more change has arrived."""
    envelope = {
        "log_position": position,
        "trip_id": after["trip_id"],
        "op": "u",
        "after": after,
    }
    envelope |= {"source_schema": "dispatch", "source_table": "haulage_trips"}
    folder.mkdir(exist_ok=True)
    (folder / f"{position}.json").write_text(
        json.dumps(envelope | {"ts_ms": to_epoch_micros(time) // 1000})
    )
    return FileFeed(str(folder), "json")


def test_a_new_field_gets_from_the_feed_into_stored_silver(spark, tmp_path, warehouse):
    area = LandingArea(spark, str(tmp_path / "landing"))
    for trip_id, added in ((1, None), (2, {"tonnes": "number"})):
        weighed = change(trip_id, tonnes=9)
        feed = append_to_json_feed(
            tmp_path / "inbox", trip_id, at("09:00", trip_id), weighed
        )
        ingest(feed, Capture(), area, warehouse)
        medallion.update(warehouse, warehouse.recent_raw(), added=added)
    for name in ("BRONZE.bronze_haulage_trips", "SILVER.silver_haulage_trips"):
        assert collect_sorted_rows(spark.table(name), "trip_id", "tonnes") == [
            (1, None),
            (2, 9),
        ]
    assert warehouse.recent_raw().count() == 1


def test_the_snapshot_loads_once_and_loses_only_to_changes_as_new(
    spark, tmp_path, warehouse, stopped_before
):
    export = create_df(spark, schemas.EXPORTED_TRIP, [change(1), change(2)])
    for trip_id, time in ((1, "11:59:59"), (2, "12:00:00"), (3, "11:00:00")):
        feed = append_to_json_feed(
            tmp_path / "inbox", trip_id, time, change(trip_id, operator_id="O2")
        )
    chain = (feed, Capture(), LandingArea(spark, str(tmp_path / "landing")), warehouse)
    for table in (warehouse.silver, warehouse.gold_truck):
        with stopped_before(table.name):
            bootstrap(export, utc(2025, 4, 1, 12), *chain)
    bootstrap(export, utc(2025, 4, 1, 12), *chain)

    operators = collect_sorted_rows(warehouse.silver.read(), "trip_id", "operator_id")
    assert operators == [(1, "O1"), (2, "O2"), (3, "O2")]
    assert warehouse.raw.read().count() == 5
