"""Read and standardise exported trips for downstream reports and models."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, when

from haulhouse import domain
from haulhouse.functions.times import utc_date
from haulhouse.functions.trips import (
    CLEANED_FIELDS,
    cleaned_codes,
    cycle_minutes,
    dump_type,
    is_completed,
    shift_of,
)
from haulhouse.sources import inputs
from haulhouse.sources.schemas import TIME_FIELDS

ROUTE_COLUMNS = ("pit_location", "dump_location")


def with_timestamps(changes_df: DataFrame) -> DataFrame:
    """Convert a change feed's load and dump times from epoch microseconds to timestamps."""
    return changes_df.withColumns(
        {name: timestamp_micros(name) for name in TIME_FIELDS}
    )


def with_clean_codes(trips_df: DataFrame) -> DataFrame:
    """Replace the truck, location and material fields with their standardised codes."""
    cols_to_drop = [
        source for target, source in CLEANED_FIELDS.items() if source != target
    ]
    return trips_df.withColumns(cleaned_codes()).drop(*cols_to_drop)


@cache
def trip_facts() -> Mapping[str, Column]:
    """Return columns derived from cleaned codes and times. Cycle time is null until completion."""
    return {
        "dump_type": dump_type(col("dump_location")),
        "trip_date": utc_date("load_timestamp"),
        "shift": shift_of("load_timestamp"),
        "cycle_time_minutes": when(is_completed(), cycle_minutes()),
    }


def standardise(trips_df: DataFrame) -> DataFrame:
    """Clean the trip codes and add the derived columns from `trip_facts`."""
    return with_clean_codes(trips_df).withColumns(trip_facts())


def completed(trips_df: DataFrame) -> DataFrame:
    """Return trips that reached the IDLE status."""
    return trips_df.filter(is_completed())


def filter_timed_trips(trips_df: DataFrame) -> DataFrame:
    """Filter standardised trips to completed ones with a cycle time, including outliers."""
    return completed(trips_df).dropna(subset=TIME_FIELDS)


def filter_plausible_trips(trips_df: DataFrame) -> DataFrame:
    """Filter standardised trips to completed ones with a cycle time of one minute to one day."""
    return filter_timed_trips(trips_df).filter(
        col("cycle_time_minutes").between(*domain.PLAUSIBLE_CYCLE_MINUTES)
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardise all exported trips."""
    return standardise(inputs.EXPORT.read(spark, data_dir))


def read_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the truck roster, renaming its key to `truck_id` to match standardised trips."""
    return inputs.TRUCKS.read(spark, data_dir).withColumnRenamed(
        "equipment_id", "truck_id"
    )
