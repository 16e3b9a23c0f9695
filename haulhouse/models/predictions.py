"""Trip predictions from the features available at load time: its codes and load timestamp."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, isnotnull, log, when

from haulhouse import domain
from haulhouse.functions.times import utc
from haulhouse.functions.trips import is_long_cycle
from haulhouse.models.effects import (
    EffectsModel,
    Factor,
    clipped_mean_shift,
    mean_shift,
    median_shift,
    odds_shift,
    sigmoid,
)
from haulhouse.sources.trips import completed, filter_plausible_trips, read_trips
from haulhouse.storage.scratch import get_work_root

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = utc(2025, 4, 7)

_OVERALL_ODDS = odds_shift(prior_cases=1)
_ROUTE = "concat(ifnull(pit_location, '?'), ' > ', ifnull(dump_location, '?'))"
_LOAD_HOUR = "pmod(unix_seconds(load_timestamp), 86400) div 3600"

# Fitted on log cycle time, so effects are multiplicative. Clipping prevents a rare breakdown from
# inflating the predictions for all of a truck's trips.
CYCLE_TIME_FACTORS = (
    Factor("route", _ROUTE, median_shift(prior_rows=0.5)),
    Factor("hour", _LOAD_HOUR, clipped_mean_shift(prior_rows=20, limit=0.3)),
    Factor("truck", "truck_id", clipped_mean_shift(prior_rows=3, limit=0.3)),
    Factor("operator", "operator_id", clipped_mean_shift(prior_rows=8, limit=0.25)),
)

# Long cycles are rare, so a truck needs several of them to outweigh the prior.
LONG_CYCLE_FACTORS = (
    Factor("pit", "pit_location", odds_shift(prior_cases=3)),
    Factor("shift", "shift", odds_shift(prior_cases=10)),
    Factor("truck", "truck_id", odds_shift(prior_cases=3)),
)

MATERIAL_FACTORS = (
    Factor("dump", "dump_location", odds_shift(prior_cases=1)),
    Factor("route", _ROUTE, odds_shift(prior_cases=2)),
)


def fit_cycle_time(trips: DataFrame) -> EffectsModel:
    """Fit a cycle-time model on completed standardised trips."""
    log_cycle = log("cycle_time_minutes")
    return EffectsModel.fit(
        filter_plausible_trips(trips), log_cycle, mean_shift, CYCLE_TIME_FACTORS
    )


def predict_cycle_time(model: EffectsModel, trips: DataFrame) -> DataFrame:
    """Add `predicted_minutes` to standardised trips of any status."""
    return (
        model.score(trips).withColumn("predicted_minutes", exp("score")).drop("score")
    )


def fit_long_cycle_risk(trips: DataFrame) -> EffectsModel:
    """Fit a long-cycle risk model on completed standardised trips."""
    return EffectsModel.fit(
        filter_plausible_trips(trips),
        is_long_cycle(),
        _OVERALL_ODDS,
        LONG_CYCLE_FACTORS,
    )


def predict_long_cycle_risk(model: EffectsModel, trips: DataFrame) -> DataFrame:
    """Add `risk`, the probability of an anomalous cycle, to standardised trips of any status."""
    return model.score(trips).withColumn("risk", sigmoid("score")).drop("score")


def fit_material(trips: DataFrame) -> EffectsModel:
    """Fit a route-based ore/waste classifier on standardised trips with a known material."""
    labelled = trips.filter(_known_material().isNotNull())
    is_ore = col("material_type") == domain.ORE
    return EffectsModel.fit(labelled, is_ore, _OVERALL_ODDS, MATERIAL_FACTORS)


def predict_material(model: EffectsModel, trips: DataFrame) -> DataFrame:
    """Add `ore_probability` and `predicted_material`, leaving the recorded material unchanged."""
    prediction = when(col("ore_probability") >= 0.5, domain.ORE).otherwise(domain.WASTE)
    return (
        model.score(trips)
        .withColumn("ore_probability", sigmoid("score"))
        .withColumn("predicted_material", prediction)
        .drop("score")
    )


def _known_material() -> Column:
    return when(col("material_type").isin(*domain.MATERIALS), col("material_type"))


def _is_before_cutoff() -> Column:
    return col("load_timestamp") < TRAINING_CUTOFF


def get_model_location(spark: SparkSession, name: str) -> str:
    """Return the path where the built-in jobs save a model, in `models` under the work root."""
    return f"{get_work_root(spark)}/models/{name}"


def _save_and_reload(
    model: EffectsModel, spark: SparkSession, name: str
) -> EffectsModel:
    """Save the model to shared storage and reload it as a downstream job would."""
    location = get_model_location(spark, name)
    model.save(spark, location)
    logger.info("Saved the %s model at %s", name, location)
    return EffectsModel.load(spark, location)


def cycle_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a cycle-time model on trips before the cutoff, and score later trips."""
    trips = filter_plausible_trips(read_trips(spark, data_dir))
    model = _save_and_reload(
        fit_cycle_time(trips.filter(_is_before_cutoff())), spark, "cycle-time"
    )
    return predict_cycle_time(model, trips.filter(~_is_before_cutoff())).select(
        "trip_id",
        col("cycle_time_minutes").alias("actual_minutes"),
        "predicted_minutes",
    )


def long_cycle_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a long-cycle risk model on trips before the cutoff, and score later trips."""
    trips = filter_plausible_trips(read_trips(spark, data_dir))
    model = _save_and_reload(
        fit_long_cycle_risk(trips.filter(_is_before_cutoff())), spark, "long-cycle-risk"
    )
    return predict_long_cycle_risk(model, trips.filter(~_is_before_cutoff())).select(
        "trip_id", is_long_cycle().alias("is_long"), "risk"
    )


def material_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the material of unlabelled trips, and score later labelled trips for evaluation."""
    trips = completed(read_trips(spark, data_dir)).withColumn(
        "known_material", _known_material()
    )
    is_training = (_is_before_cutoff() & isnotnull("known_material")).eqNullSafe(True)
    return predict_material(
        fit_material(trips.filter(is_training)), trips.filter(~is_training)
    ).select("trip_id", "known_material", "predicted_material", "ore_probability")
