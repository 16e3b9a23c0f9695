"""Test reports against hand-calculated results, covering ties, nulls and boundary values."""

from datetime import date

import pytest

from haulhouse import domain
from haulhouse.layers import bronze, silver
from haulhouse.reports import duties, history, production, routes, trucks, weights
from haulhouse.sources import schemas
from tests.builders import (
    at,
    change,
    create_df,
    aware_datetime,
    create_raw_df,
    raw_row,
    create_trips_df,
)
from tests.comparing import collect_sorted_rows

(POOL,) = domain.SHARED_TRUCK_CODES
FIRST, SECOND, THIRD = (date(2025, 4, day) for day in (1, 2, 3))


@pytest.fixture
def roster(spark):
    ratings = [("T1", 100), ("T2", 300), (POOL, 150)]
    return create_df(spark, "truck_id string, rated_tonnes int", ratings)


def history_of(spark, *rows):
    return silver.build_status_history(
        bronze.build_bronze_changes(create_raw_df(spark, *rows))
    )


def test_balances_include_all_stockpiles_and_movements(spark, roster):
    def build_trip_change(trip_id, source, destination, *args, **fields):
        locations = {
            "source_location_id": source,
            "destination_location_id": destination,
        }
        return change(trip_id, *args, **locations, **fields)

    crusher_feed = "STOCKPILE-CRUSHER-FEED"
    trips_df = create_trips_df(
        spark,
        build_trip_change(1, "PIT", crusher_feed, "IDLE", "08:00:00", "08:00:10"),
        build_trip_change(2, "PIT", crusher_feed, "IDLE", "08:00:00", at("09:00", 3)),
        build_trip_change(
            3, "PIT", crusher_feed, "DUMPING", None, "23:59:59", equipment_id=None
        ),
        build_trip_change(
            4,
            crusher_feed,
            "STOCKPILE-A",
            "HAULING",
            at("00:00", 2),
            None,
            equipment_id="T2",
        ),
        build_trip_change(5, crusher_feed, "stockpile-a\t", "IDLE", None, "09:00:00"),
    )
    sites_df = create_df(
        spark, schemas.SITE_LOCATIONS, [(crusher_feed,), ("STOCKPILE-A",), ("PIT",)]
    )
    openings_df = create_df(
        spark, schemas.STOCKPILE_OPENINGS, [(crusher_feed, 1000), ("STOCKPILE-OLD", 70)]
    )
    columns = (
        "stockpile",
        "stock_date",
        "loads_in",
        "loads_out",
        "unrated_loads",
        "is_listed",
    )
    balances_df = production.compute_stockpile_movements(
        trips_df, roster, sites_df, openings_df
    )
    assert collect_sorted_rows(
        balances_df, *columns, "net_tonnes", "balance_tonnes"
    ) == [
        ("STOCKPILE-A", None, 0, 0, 0, True, 0, None),
        ("STOCKPILE-A\t", FIRST, 1, 0, 0, False, 100, None),
        (crusher_feed, None, 0, 1, 0, True, -200, 800),
        (crusher_feed, FIRST, 2, 0, 1, True, 100, 1100),
        (crusher_feed, SECOND, 0, 1, 0, True, -200, 800),
        (crusher_feed, THIRD, 1, 0, 0, True, -100, 900),
        ("STOCKPILE-OLD", None, 0, 0, 0, False, 0, 70),
    ]


def test_payload_compliance_uses_corrected_truck_and_is_null_for_shared_trucks(
    spark, roster
):
    raw_df = create_raw_df(
        spark,
        change(1, payload_tonnes=300),
        raw_row(change(1, equipment_id="T2", payload_tonnes=None), loaded=at("13:00")),
        *[change(trip_id, payload_tonnes=110) for trip_id in range(10, 19)],
        change(19, "HAULING", payload_tonnes=120),
        change(2, equipment_id="T2", payload_tonnes=360.5),
        change(3, equipment_id=POOL, payload_tonnes=400),
        change(4, equipment_id="T7", payload_tonnes=400),
    )
    changes_df = bronze.build_bronze_changes(raw_df, {"payload_tonnes": "number"})
    report_df = weights.check_payload_compliance(changes_df, roster)
    columns = (
        "truck_id",
        "is_shared",
        "weighed_loads",
        "heavy_loads",
        "overloads",
        "complies",
    )
    assert collect_sorted_rows(report_df, *columns) == [
        (POOL, True, 1, None, None, None),
        ("T1", False, 10, 1, 0, True),
        ("T2", False, 2, 1, 1, False),
        ("T7", False, 1, None, None, None),
    ]


def test_duty_spanning_shift_change_is_overrun_not_short_rest(spark):
    trips_df = create_trips_df(
        spark,
        change(1, load="17:20:00", dump="17:55:00"),
        change(2, load="18:05:00", dump="18:40:00"),
        change(3, load=at("04:40", 2), dump=at("05:00", 2)),
    )
    assert collect_sorted_rows(duties.derive_duty_periods(trips_df)) == [
        ("O1", at("17:20"), at("18:40"), 2, 40, None),
        ("O1", at("04:40", 2), at("05:00", 2), 1, 0, 600),
    ]
    assert duties.find_short_rests(trips_df).isEmpty()


def test_detects_short_rest_when_duty_starts_with_incomplete_trip(spark):
    trips_df = create_trips_df(
        spark,
        change(1, load="06:00:00", dump="06:30:00"),
        change(2, load="14:00:00", dump="15:00:00"),
        change(3, "LOADING", load=at("00:59", 2), dump=None),
        change(4, load="20:00:00", dump="20:30:00", operator_id=None),
    )
    short_rests_df = duties.find_short_rests(trips_df)
    assert collect_sorted_rows(short_rests_df, "duty_start", "rest_minutes") == [
        (at("00:59", 2), 599)
    ]


def test_trip_is_stale_after_more_than_two_hours(spark):
    history_df = history_of(
        spark,
        change(1, "LOADING", load="10:00:00", equipment_id="T9"),
        change(2, "LOADING", load="09:59:59"),
        change(3, "IDLE", load="09:59:59", dump="09:59:59"),
        change(4, "IDLE", load="11:00:00", dump="05:00:00"),
        change(5, "LOADING", load="07:00:00", equipment_id=None),
        change(6, "IDLE", load="08:00:00", equipment_id=None),
        raw_row(change(7, None, load="09:30:00"), loaded=at("09:00")),
    )
    assert collect_sorted_rows(
        history.find_stale_trips(history_df), "trip_id", "open_minutes", "next_load"
    ) == [
        (2, 121, at("11:00")),
        (5, 300, None),
        (7, 180, at("09:59:59")),
    ]


def test_status_period_is_start_inclusive_and_end_exclusive(spark):
    history_df = history_of(
        spark,
        *[
            change(1, status, "08:00:00", "09:00:00")
            for status in ("LOADING", "DUMPING")
        ],
        change(2, "LOADING", "08:00:00"),
        change(3, "LOADING", "08:00:01", equipment_id=None),
        *[change(4, status, "09:00:00", "07:00:00") for status in ("LOADING", "IDLE")],
    )
    assert collect_sorted_rows(
        history.compute_hourly_activity(
            history_df, aware_datetime("08:00"), aware_datetime("09:00")
        )
    ) == [
        (at("08:00"), "DUMPING", 0, 0, 0),
        (at("08:00"), "HAULING", 0, 0, 0),
        (at("08:00"), "LOADING", 2, 1, 1),
        (at("09:00"), "DUMPING", 1, 1, 1),
        (at("09:00"), "HAULING", 0, 0, 0),
        (at("09:00"), "LOADING", 2, 2, 1),
    ]


def test_utilisation_counts_overlaps_once_and_splits_at_midnight(spark, roster):
    trips_df = create_trips_df(
        spark,
        change(1, load="08:00:00", dump="09:00:00"),
        change(2, load="08:00:00", dump="09:30:00", equipment_id=" t1 "),
        change(3, load="23:50:00", dump=at("00:20", 2)),
        change(4, load="12:00:00", dump="12:00:59"),
        change(5, "DUMPING", load="14:00:00", dump="15:00:00"),
        change(6, equipment_id=None),
        change(7, load=at("23:00", 2), dump=at("00:00", 3)),
    )
    utilisation_df = trucks.utilisation(
        trips_df, roster.filter("truck_id = 'T1'"), FIRST, THIRD
    )
    assert collect_sorted_rows(utilisation_df) == [
        ("T1", FIRST, 3, 6000, 6000 / 86400),
        ("T1", SECOND, 1, 4800, 4800 / 86400),
        ("T1", THIRD, 0, 0, 0),
    ]


def test_inbound_interval_includes_load_time_and_excludes_dump_time(spark):
    trips_df = create_trips_df(
        spark,
        change(1, load="08:00:00", dump="09:00:00"),
        change(2, load="08:00:00", dump="08:30:00"),
        change(3, load="08:30:00", dump="09:30:00"),
        change(4, load="08:10:00", dump="08:40:00", destination_location_id=None),
        change(5, load="23:50:00", dump=at("00:20", 2)),
        change(6, load=at("00:10", 2), dump=at("00:40", 2)),
    )
    assert collect_sorted_rows(routes.peak_inbound(trips_df)) == [
        ("CRUSHER-1", FIRST, 4, 2, at("08:00")),
        ("CRUSHER-1", SECOND, 1, 2, at("00:10", 2)),
    ]
