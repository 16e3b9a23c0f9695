"""Row-level business rules for trips and change events."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, md5, trim, upper, when

from haulhouse import domain
from haulhouse.functions.times import HOUR, minutes_between, period_start, utc_hour

SHIFT_SECONDS = 12 * HOUR

# Maps each standardised code column to its source field. Operator codes are left unchanged.
CLEANED_FIELDS = {
    "truck_id": "equipment_id",
    "pit_location": "source_location_id",
    "dump_location": "destination_location_id",
    "material_type": "material_type",
}


def clean_code(code: Column | str, default: str | None = None) -> Column:
    """Trim spaces (but not tabs) from a code and convert it to upper case.

    Nulls are replaced with `default`, which is not cleaned. An empty default is ignored.
    """
    cleaned = upper(trim(code))
    return coalesce(cleaned, lit(default)) if default else cleaned


@cache
def cleaned_codes(default: str | None = None) -> Mapping[str, Column]:
    """Return expressions for the four standardised trip codes, keyed by column name."""
    return {name: clean_code(field, default) for name, field in CLEANED_FIELDS.items()}


def dump_type(dump_location: Column) -> Column:
    """Classify a cleaned destination code as CRUSHER, STOCKPILE or UNKNOWN."""
    cases = [
        when(dump_location.contains(type_name), type_name)
        for type_name in domain.DUMP_TYPES
    ]
    return coalesce(*cases, lit(domain.UNKNOWN_DUMP))


def shift_of(timestamp: Column | str) -> Column:
    """Return the shift, DAY or NIGHT, for a timestamp. A null timestamp maps to NIGHT."""
    is_day_shift = utc_hour(timestamp).between(*domain.DAY_SHIFT_HOURS)
    return when(is_day_shift, domain.DAY_SHIFT).otherwise(domain.NIGHT_SHIFT)


def shift_start(timestamp: Column | str) -> Column:
    """Return the latest shift start at or before `timestamp`."""
    return period_start(
        timestamp, SHIFT_SECONDS, offset=domain.DAY_SHIFT_HOURS[0] * HOUR
    )


def status_order(status: Column) -> Column:
    """Return the stage ordinal (1 to 4) for an exact status match, or 0 otherwise."""
    cases = [
        when(status == stage, ordinal) for ordinal, stage in enumerate(domain.STAGES, 1)
    ]
    return coalesce(*cases, lit(0))


def surrogate_key(trip_id: Column, status: Column) -> Column:
    """Return the MD5 hex digest of a trip ID and status, or null if either is null."""
    return md5(concat(trip_id.cast("string"), lit("-"), status))


def cycle_minutes() -> Column:
    """Return the minutes from `load_timestamp` to `dump_timestamp`."""
    return minutes_between("load_timestamp", "dump_timestamp")


def is_long_cycle() -> Column:
    """Return whether `cycle_time_minutes` exceeds the anomaly threshold, or null if it is null."""
    return col("cycle_time_minutes") > domain.LONG_CYCLE_MINUTES


def is_completed() -> Column:
    """Return whether `current_status` is exactly IDLE. The result is never null."""
    return col("current_status").eqNullSafe(domain.IDLE)


def is_live() -> Column:
    """Return whether a change is not a delete. Null for tombstones, so filters drop those too."""
    return col("__deleted") != "true"


def is_delete() -> Column:
    """Return whether a change is a delete event."""
    return col("__deleted") == "true"


def is_tombstone() -> Column:
    """Return whether a topic record is a tombstone, the empty record that follows a delete."""
    return col("__deleted").isNull()
