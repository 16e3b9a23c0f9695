"""Declared input schemas. Schema inference is never used.

Stored timestamps without a time zone are declared as `timestamp`, so they are read as UTC instants.
"""

# Trip fields as they appear in the change feeds, with timestamps in epoch microseconds.
TRIP_FIELD_TYPES = {
    "trip_id": "bigint",
    "equipment_id": "string",
    "operator_id": "string",
    "source_location_id": "string",
    "destination_location_id": "string",
    "load_timestamp": "bigint",
    "dump_timestamp": "bigint",
    "material_type": "string",
    "current_status": "string",
}
TRIP_FIELDS = tuple(TRIP_FIELD_TYPES)
TRIP_ATTRIBUTES = TRIP_FIELDS[1:]
TIME_FIELDS = ("load_timestamp", "dump_timestamp")
CHANGE_FIELDS = (*TRIP_FIELDS, "__deleted")

# Sort key for a trip's topic records.
TOPIC_ORDER = ("record_offset", "topic_partition")
TOPIC_FIELDS = (*TOPIC_ORDER, "arrived_at", *CHANGE_FIELDS)

# Column that stores a change record's undeclared fields as a JSON object.
UNDECLARED = "undeclared"


def _to_ddl(field_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())


TRIP = _to_ddl(TRIP_FIELD_TYPES)
CHANGE = f"{TRIP}, __deleted string"

EXPORTED_TRIP = _to_ddl(TRIP_FIELD_TYPES | dict.fromkeys(TIME_FIELDS, "timestamp"))
ENVELOPE = (
    f"log_position bigint, trip_id bigint, op string, before struct<{TRIP}>, "
    f"after struct<{TRIP}>, source_schema string, source_table string, ts_ms bigint"
)
TOPIC_RECORD = (
    f"record_offset bigint, topic_partition bigint, arrived_at timestamp, {CHANGE}"
)
RAW_ROW = (
    "raw_payload string, file_name string, row_number bigint, ingested_at timestamp"
)

TRUCK_ROSTER = "equipment_id string, truck_model string, rated_tonnes int"
OPERATOR_ROSTER = "operator_id string, hired_on date"
SITE_LOCATIONS = "location_id string, mine_area string, location_role string"
STOCKPILE_OPENINGS = "location_id string, opening_tonnes bigint"
