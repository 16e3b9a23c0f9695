"""Test data builders. All codes and payloads are synthetic."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulhouse.sources import schemas
from haulhouse.sources.inputs import InputTable
from haulhouse.sources.trips import standardise


def at(time_of_day: str, day: int = 1) -> datetime:
    """Return a naive UTC datetime in April 2025, comparable with `collect_sorted_rows` output."""
    return datetime.fromisoformat(f"2025-04-{day:02d} {time_of_day}")


def aware_datetime(time_of_day: str, day: int = 1) -> datetime:
    """Return the timezone-aware equivalent of `at`, as the library expects."""
    return at(time_of_day, day).replace(tzinfo=timezone.utc)


def to_epoch_micros(time: datetime | str | None) -> int | None:
    """Convert to epoch microseconds. A string is parsed as a time of day on 2025-04-01."""
    time = at(time) if isinstance(time, str) else time
    return time and (time - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def change(
    trip_id=1, status="IDLE", load="08:00:00", dump="08:30:00", **fields
) -> dict:
    """Build a non-deleted change event for a trip."""
    return {
        "trip_id": trip_id,
        "equipment_id": "T1",
        "operator_id": "O1",
        "source_location_id": "PIT-1",
        "destination_location_id": "CRUSHER-1",
        "load_timestamp": to_epoch_micros(load),
        "dump_timestamp": to_epoch_micros(dump),
        "material_type": "ORE",
        "current_status": status,
        "__deleted": "false",
        **fields,
    }


def raw_row(value: dict | str | None, loaded=at("12:00:00"), file="a", row=1) -> dict:
    """Build a raw row with `value` in a JSON envelope. A string is used as the payload verbatim."""
    payload = value if isinstance(value, str) else json.dumps({"value": value})
    return {
        "raw_payload": payload,
        "file_name": file,
        "row_number": row,
        "ingested_at": loaded,
    }


def record(offset: int, value: dict, arrived="12:00:00", partition=0) -> dict:
    """Build a topic record."""
    metadata = {
        "record_offset": offset,
        "topic_partition": partition,
        "arrived_at": at(arrived),
    }
    return metadata | value


def arrow(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and tuples or dicts. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema), timestamp_utc=False)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, interpreting timestamps as UTC."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        arrow(schema, rows).cast(to_arrow_schema(spark_schema)), spark_schema
    )


def create_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of raw rows, wrapping plain change events with `raw_row`."""
    raw_rows = [
        row if "raw_payload" in row else raw_row(row, row=n)
        for n, row in enumerate(rows)
    ]
    return create_df(spark, schemas.RAW_ROW, raw_rows)


def create_trips_df(spark: SparkSession, *changes: dict) -> DataFrame:
    """Create a DataFrame of standardised trips."""
    return standardise(create_df(spark, schemas.EXPORTED_TRIP, list(changes)))


def write_tables(folder: Path, tables: dict[InputTable, list]) -> str:
    """Write the input tables to `folder` as Parquet and return its path."""
    for table, rows in tables.items():
        pq.write_table(arrow(table.schema, rows), table.location(str(folder)))
    return str(folder)


def write_stream_file(folder: Path, rows: pa.Table) -> None:
    """Add a Parquet file to a streaming source directory."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")


def split_round_robin(
    table: InputTable, data_dir: str, num_batches: int
) -> list[pa.Table]:
    """Split a stored table into batches round-robin to simulate out-of-order arrival."""
    rows = pq.read_table(table.location(data_dir))
    return [
        rows.take(list(range(i, rows.num_rows, num_batches)))
        for i in range(num_batches)
    ]


@contextmanager
def overridden(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def remove_last_commit(location: Path | str) -> None:
    """Delete the latest checkpoint commit to simulate a crash before the last batch committed."""
    commits_dir = Path(location, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
