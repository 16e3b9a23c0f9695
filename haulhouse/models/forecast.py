"""A forecast of the daily trips to each dump."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from haulhouse.sources.trips import completed, read_trips
from haulhouse.storage.scratch import materialize

FORECAST_START = date(2025, 4, 14)
HISTORY_WEEKS = 6

# Trip count at which a dump's own weekly seasonality has the same weight as the mine-wide prior.
SEASONALITY_PRIOR_TRIPS = 5000

_DUMP_DAY_KEY = ["dump_location", "trip_date"]


def compute_daily_volumes(trips: DataFrame) -> DataFrame:
    """Count completed trips per dump and load date, omitting dates with no trips."""
    valid_trips = completed(trips).dropna(subset=_DUMP_DAY_KEY)
    return valid_trips.groupBy(*_DUMP_DAY_KEY).agg(count("*").alias("trips"))


def forecast_week(
    volumes: DataFrame, start: date, history_weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Forecast the seven days from `start` for every dump used in the preceding `history_weeks`.

    A dump's mean weekly volume is allocated by day of week. Day-of-week counts are noisy for
    low-volume dumps, so they are shrunk towards the mine-wide weekly seasonality.
    """
    history_start = start - timedelta(weeks=history_weeks)
    history_end = start - timedelta(days=1)
    history = volumes.filter(col("trip_date").between(history_start, history_end))
    by_weekday = array(
        *[expr(f"sum(if(weekday(trip_date) = {day}, trips, 0))") for day in range(7)]
    )
    counts = struct(by_weekday.alias("by_weekday"), F.sum("trips").alias("trips"))
    weekday = F.weekday("trip_date")
    mine_share = get("mine.by_weekday", weekday) / col("mine.trips")
    smoothed_count = (
        get("dump.by_weekday", weekday) + SEASONALITY_PRIOR_TRIPS * mine_share
    )
    weekday_share = smoothed_count / (col("dump.trips") + SEASONALITY_PRIOR_TRIPS)
    forecast_dates = sequence(lit(start), lit(start + timedelta(days=6)))
    return (
        history.groupBy("dump_location")
        .agg(counts.alias("dump"))
        .withColumn("mine", history.select(counts).scalar())
        .withColumn("trip_date", explode(forecast_dates))
        .select(
            *_DUMP_DAY_KEY,
            (col("dump.trips") / history_weeks * weekday_share).alias("forecast_trips"),
        )
    )


def dump_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of trips to each dump from the previous six weeks, alongside the actuals."""
    volumes = materialize(compute_daily_volumes(read_trips(spark, data_dir)))
    return (
        forecast_week(volumes, FORECAST_START)
        .join(volumes, _DUMP_DAY_KEY, "left")
        .select(
            *_DUMP_DAY_KEY, zeroifnull("trips").alias("actual_trips"), "forecast_trips"
        )
    )
