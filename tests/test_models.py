"""Tests for fitted models: baseline comparisons on a time-based holdout, plus synthetic cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from haulhouse import settings
from haulhouse.functions.times import utc
from haulhouse.jobs import load_reference_sql
from haulhouse.models import anomalies, baselines, forecast, predictions, profiles
from haulhouse.models.effects import EffectsModel
from haulhouse.reports.networks import find_earliest_arrivals
from haulhouse.sources import schemas
from haulhouse.sources.trips import read_trips
from tests.builders import at, change, create_df, create_trips_df
from tests.comparing import (
    to_arrow_table,
    assert_results_equal,
    query,
    collect_sorted_rows,
)

CUTOFF_DATE = pd.Timestamp("2025-04-07")


@pytest.fixture(params=["medium_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_trips(data_dir, query_name):
    trips = query(data_dir, load_reference_sql(query_name)).to_pandas()
    return trips.assign(
        route=trips.pit_location.fillna("?") + trips.dump_location.fillna("?")
    )


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_cycle_time_model_outperforms_route_median_baseline(spark, data_dir):
    trips = load_trips(data_dir, "plausible_trips")
    train_df = trips[trips.load_timestamp < CUTOFF_DATE]
    scored_df = (
        predictions.cycle_time_prediction(spark, data_dir).toPandas().merge(trips)
    )
    route_medians = train_df.groupby("route").minutes.median()
    baseline_minutes = scored_df.route.map(route_medians).fillna(
        train_df.minutes.median()
    )

    assert len(scored_df) == len(trips) - len(
        train_df
    ) and scored_df.actual_minutes.equals(scored_df.minutes)
    mae = (scored_df.predicted_minutes - scored_df.minutes).abs().mean()
    assert mae < 0.9 * (baseline_minutes - scored_df.minutes).abs().mean()


def test_long_cycle_risk_auc_exceeds_pit_baseline(spark, data_dir):
    trips = load_trips(data_dir, "plausible_trips").eval("long = minutes > 120")
    train_df = trips[trips.load_timestamp < CUTOFF_DATE]
    scored_df = predictions.long_cycle_risk(spark, data_dir).toPandas().merge(trips)
    baseline_scores = scored_df.pit_location.map(
        train_df.groupby("pit_location").long.mean()
    )

    assert scored_df.risk.between(0, 1).all() and scored_df.is_long.equals(
        scored_df.long
    )
    baseline_auc = compute_roc_auc(
        baseline_scores.fillna(train_df.long.mean()), scored_df.long
    )
    assert compute_roc_auc(scored_df.risk, scored_df.long) > baseline_auc


def test_imputation_accuracy_meets_per_dump_majority_class_baseline(spark, data_dir):
    trips = load_trips(data_dir, "completed_trips").eval("ore = material_type == 'ORE'")
    train_df = trips[
        (trips.load_timestamp < CUTOFF_DATE)
        & trips.material_type.isin(["ORE", "WASTE"])
    ]
    scored_df = predictions.material_imputation(spark, data_dir).toPandas().merge(trips)
    assert len(scored_df) == len(trips) - len(train_df)
    assert (scored_df.predicted_material == "ORE").equals(
        scored_df.ore_probability >= 0.5
    )

    labeled_df = scored_df.dropna(subset="known_material")
    baseline_is_ore = (
        labeled_df.dump_location.map(
            train_df.groupby("dump_location").ore.mean()
        ).fillna(1)
        >= 0.5
    )
    accuracy = (labeled_df.predicted_material == labeled_df.known_material).mean()
    assert accuracy >= (baseline_is_ore == labeled_df.ore).mean() - 0.005


def test_saved_model_scores_unseen_and_missing_categories(spark, tmp_path):
    train_df = create_trips_df(spark, *[change(n) for n in range(20)])
    predictions.fit_cycle_time(train_df).save(spark, str(tmp_path))
    unseen_df = create_trips_df(
        spark, change(1, "LOADING", equipment_id="NEW"), {"trip_id": 2}
    )
    scored_df = predictions.predict_cycle_time(
        EffectsModel.load(spark, str(tmp_path)), unseen_df
    )
    assert (
        collect_sorted_rows(scored_df, "predicted_minutes")
        == [(pytest.approx(30),)] * 2
    )


def test_job_saves_model_under_work_root(spark, tmp_path, small_dir, configure):
    configure(settings.WORK_ROOT, str(tmp_path))
    scored_df = predictions.long_cycle_risk(spark, small_dir)
    model = EffectsModel.load(spark, str(tmp_path / "models" / "long-cycle-risk"))
    rescored_df = predictions.predict_long_cycle_risk(
        model, read_trips(spark, small_dir)
    )
    assert set(collect_sorted_rows(scored_df, "trip_id", "risk")) <= set(
        collect_sorted_rows(rescored_df, "trip_id", "risk")
    )


def test_profile_clusters_have_lower_inertia_than_cycle_time_quartiles(spark, data_dir):
    trucks = profiles.truck_profile_clusters(spark, data_dir)
    features_sql = f"""
        SELECT truck_id, avg(minutes) AS avg_cycle_minutes,
               avg((minutes > 120)::INT) AS long_share, avg((shift = 'NIGHT')::INT) AS night_share
        FROM ({load_reference_sql("plausible_trips")}) WHERE truck_id IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 20"""
    assert_results_equal(trucks.drop("profile"), query(data_dir, features_sql))

    trucks = trucks.toPandas().sort_values(["avg_cycle_minutes", "truck_id"])
    scaled_features = trucks[list(profiles.FEATURES)].apply(
        lambda values: values / values.std(ddof=0)
    )

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert set(trucks.profile) == {0, 1, 2, 3}
    assert compute_inertia(trucks.profile.to_numpy()) < compute_inertia(
        np.arange(len(trucks)) * 4 // len(trucks)
    )


def test_identical_trucks_share_a_profile(spark):
    trips = create_trips_df(spark, change(1), change(2, equipment_id="T2"))
    trucks = profiles.with_profiles(profiles.build_truck_features(trips, min_trips=1))
    assert collect_sorted_rows(trucks, "truck_id", "profile") == [("T1", 0), ("T2", 0)]


def test_forecast_meets_weekday_mean_baseline_without_data_leakage(spark, data_dir):
    volumes = forecast.compute_daily_volumes(read_trips(spark, data_dir))
    history = volumes.filter("trip_date BETWEEN '2025-03-03' AND '2025-04-13'")
    result = forecast.dump_volume_forecast(spark, data_dir)
    history_only_forecast = forecast.forecast_week(history, forecast.FORECAST_START)
    assert_results_equal(result.drop("actual_trips"), history_only_forecast)

    weekday = F.weekday("trip_date").alias("weekday")
    weekday_means = history.groupBy("dump_location", weekday).agg(
        (F.sum("trips") / 6).alias("usual")
    )
    eval_df = result.select("*", weekday).join(
        weekday_means, ["dump_location", "weekday"], "left"
    )
    eval_df = to_arrow_table(eval_df.fillna(0)).to_pandas()
    assert len(eval_df) == 7 * history.select("dump_location").distinct().count()
    total_abs_error = (eval_df.forecast_trips - eval_df.actual_trips).abs().sum()
    assert total_abs_error <= 1.02 * (eval_df.usual - eval_df.actual_trips).abs().sum()


def test_injected_anomalies_score_highest_and_report_main_aspect(spark):
    normal_trips = [
        change(
            n,
            dump=f"08:{29 + n % 3}:00",
            equipment_id=f"T{n % 2}",
            operator_id=f"O{n % 2}",
        )
        for n in range(10, 110)
    ]
    shared_truck_trips = [
        change(n, equipment_id="POOL", operator_id=f"P{n}") for n in range(200, 260)
    ]
    anomalous_trips = [
        change(1, operator_id="O0"),
        change(2, material_type="WASTE"),
        change(3, destination_location_id="TIP"),
        change(4, dump="08:01:00"),
        change(5, load="22:00:00", dump="22:30:00"),
    ]
    scores = anomalies.score_anomalies(
        create_trips_df(spark, *normal_trips, *shared_truck_trips, *anomalous_trips)
    )
    top_scores = scores.orderBy(desc("anomaly_score")).limit(len(anomalous_trips))
    expected_aspects = ["operator", "material", "route", "cycle", "shift"]
    assert collect_sorted_rows(top_scores, "trip_id", "main_aspect") == list(
        enumerate(expected_aspects, 1)
    )


def test_every_trip_has_finite_anomaly_score(spark, messy_dir):
    scores = anomalies.trip_anomaly_scores(spark, messy_dir).toPandas()
    assert sorted(scores.trip_id) == sorted(
        load_trips(messy_dir, "standardised_trips").trip_id
    )
    assert (scores.cycle_bits[scores.cycle_time_minutes.isna()] == 0).all()
    assert np.isfinite(scores.anomaly_score).all() and (scores.anomaly_score >= 0).all()


@pytest.mark.parametrize(
    ("minutes", "kept", "passes"),
    [([30] * 17 + [27, 33], 19, 0), ([30] * 20 + [32, 40, 59], 20, 3), ([45], 1, 0)],
)
def test_sigma_clipping_iterates_and_keeps_cycles_at_threshold(
    spark, minutes, kept, passes
):
    trips = create_trips_df(
        spark, *[change(n, dump=f"08:{m}:00") for n, m in enumerate(minutes)]
    )
    assert collect_sorted_rows(
        baselines.compute_clipped_baselines(trips), "kept_trips", "rounds"
    ) == [(kept, passes)]


def test_earliest_arrival_path_can_differ_from_shortest_path(spark):
    legs = [
        ("P", "C", "10:00", "11:00"),
        ("P", "A", "08:00", "08:30"),
        ("A", "C", "08:30", "09:00"),
        ("A", "B", "08:29", "08:40"),
        ("C", "D", "09:30", "09:45"),
        ("D", "P", "09:50", "09:55"),
    ]
    trips = [
        change(
            n,
            "IDLE",
            load_time,
            dump_time,
            source_location_id=origin,
            destination_location_id=destination,
        )
        for n, (origin, destination, load_time, dump_time) in enumerate(legs)
    ]
    sites = [(code, None, "PIT" if code == "P" else "DUMP") for code in "PABCD"]
    arrivals = find_earliest_arrivals(
        create_trips_df(spark, *trips),
        create_df(spark, schemas.SITE_LOCATIONS, sites),
        utc(2025, 4, 1),
    )
    expected = [("A", "08:30", 1), ("C", "09:00", 1), ("D", "09:45", 3)]
    assert collect_sorted_rows(arrivals) == [
        ("P", location, at(time_str), hops) for location, time_str, hops in expected
    ]
