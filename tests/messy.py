"""Generate small random tables covering the edge cases that the inputs allow.

All data is synthetic, including the deliberately corrupted payloads and file names.
Values come from short lists, so ties, duplicates and exact boundaries are common. Keys are skewed:
one trip and one truck each account for about a third of the rows.
"""

import json
from datetime import datetime, timedelta
from random import Random

from haulhouse import domain
from haulhouse.sources import inputs
from haulhouse.sources.schemas import TRIP_FIELDS
from tests.builders import to_epoch_micros

TRUCKS = ["POOL"] * 5 + [
    " pool ",
    "T1",
    "t1",
    "T2",
    "T2\t",
    "T3",
    "T4",
    "TÅ",
    "tå",
    "X",
    "",
    None,
]
OPERATORS = ["O1", "O1", "O2", "O3", "o3", " O3", "T1", "", None]
STOCKPILES = ["STOCKPILE-1", "Stockpile-2", "STOCKPILE-CRUSHER"]
PLACES = ["PIT-1", "pit-1 ", "PIT-2", *STOCKPILES, "TIP", None]
MATERIALS = ["ORE", "ORE", "WASTE", "WASTE", " ore", "WASTE\t", "stérile", "", None]
STATUSES = [*domain.STAGES] * 3 + ["IDLE"] * 4 + ["idle", "IDLE ", "PARKED", "", None]
TONNES = [95.5, 110, 120.0, 181.25, "99", None, [1], {"a": 1}]
NOTES = ['say "hi" \\', "", "'tis\nnew", "å" * 20_000, 12, None, ["a"], True]
DAYS = [datetime(2025, 4, day) for day in (1, 7, 8, 9, 13, 14, 20, 24, 27)]
CYCLE_SECONDS = [-600, 0, 1, 59, 1800, 1800, 1860, 3600, 7200, 7259, 7260, 86400, 90000]


def tables(seed: int) -> dict[inputs.InputTable, list]:
    """Generate rows for all eight input tables."""
    rng = Random(seed)
    export = [_generate_trip_state(rng, trip_id) for trip_id in range(1, 900, 2)]
    for trip in rng.sample(export, 300):
        trip["current_status"] = domain.IDLE
    return {
        inputs.EXPORT: export,
        inputs.CHANGE_LOG: _add_duplicates(rng, _generate_envelopes(rng, export)),
        inputs.TOPIC: _add_duplicates(rng, _generate_records(rng)),
        inputs.RAW: _add_duplicates(rng, _generate_raw_rows(rng)),
        inputs.TRUCKS: [
            ("POOL", None, 150),
            ("T1", "Q", 100),
            ("T2", "Q", None),
            ("T9", "R", 300),
        ],
        inputs.OPERATORS: [(code, None) for code in ("O1", "O2", "O3", "O9", "T1")],
        inputs.SITES: [
            ("PIT-1", "NORTH", "PIT"),
            ("PIT-2", None, "PIT"),
            ("PIT-9", "SOUTH", "PIT"),
            ("STOCKPILE-1", "NORTH", "DUMP"),
            ("STOCKPILE-2", "SOUTH", None),
            ("TIP", "SOUTH", "DUMP"),
        ],
        inputs.OPENINGS: [
            ("STOCKPILE-1", 500),
            ("STOCKPILE-2", None),
            ("STOCKPILE-9", 70),
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    hours = rng.choice([0, 2, 4, 5, 6, 8, 17, 18, 23, 24, 30])
    seconds = rng.choice([0, 0, 0, 0.000001, 1, 59.5, 1800, 3599])
    return rng.choice(DAYS) + timedelta(hours=hours, seconds=seconds)


def _generate_trip_state(rng: Random, trip_id: int) -> dict:
    """Generate a trip state whose timestamps are usually consistent across states of that trip."""
    time_rng = Random(trip_id) if rng.random() < 0.6 else rng
    load_time = (
        _random_timestamp(time_rng)
        if time_rng.random() < 0.95
        else datetime(2000, 1, 1)
    )
    dump_time = load_time + timedelta(seconds=time_rng.choice(CYCLE_SECONDS))
    timestamps = [
        to_epoch_micros(time) if rng.random() < 0.93 else None
        for time in (load_time, dump_time)
    ]
    codes = [rng.choice(values) for values in (TRUCKS, OPERATORS, PLACES, PLACES)]
    state = [trip_id, *codes, *timestamps, rng.choice(MATERIALS), rng.choice(STATUSES)]
    return dict(zip(TRIP_FIELDS, state))


def _random_trip_id(rng: Random) -> int:
    return 7 if rng.random() < 1 / 3 else rng.randrange(100)


def _add_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=40) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _generate_envelopes(rng: Random, export: list[dict]) -> list[dict]:
    latest_states = {trip["trip_id"]: trip for trip in export}
    sources = [("dispatch", "haulage_trips")] * 12 + [
        ("dispatch", "other"),
        ("x", "haulage_trips"),
    ]
    envelopes = []
    for position in range(0, 1200, 3):
        trip_id = _random_trip_id(rng)
        schema, table = rng.choice(sources)
        before = rng.choice(
            [latest_states.get(trip_id)] * 2
            + [_generate_trip_state(rng, trip_id), None]
        )
        after_trip_id = rng.choice([trip_id] * 20 + [trip_id + 1])
        latest_states[trip_id] = (
            _generate_trip_state(rng, after_trip_id) if rng.random() < 0.9 else None
        )
        envelopes.append(
            {
                "log_position": position,
                "trip_id": trip_id,
                "op": rng.choice(["c", "u", "u", "u", "u", "r", "d", None]),
                "before": before,
                "after": latest_states[trip_id],
                "source_schema": schema,
                "source_table": table,
                "ts_ms": to_epoch_micros(DAYS[-1]) // 1000
                + rng.randrange(6) * 1_800_001,
            }
        )
    return envelopes


def _generate_records(rng: Random) -> list[dict]:
    records = []
    for partition in (0, 1):
        for offset in sorted(rng.sample(range(330), 280)):
            trip_id = _random_trip_id(rng)
            delete_flag = rng.choice(["false"] * 10 + ["False", "true", None])
            delay_seconds = rng.choice(
                [0] * 6 + [299.999, 300, 3600, 7200, 7200.001, 14400, 86400]
            )
            records.append(
                {
                    "record_offset": offset,
                    "topic_partition": partition,
                    "arrived_at": DAYS[5] + timedelta(hours=22, seconds=delay_seconds),
                    **(
                        _generate_trip_state(rng, trip_id)
                        if delete_flag
                        else {"trip_id": trip_id}
                    ),
                    "__deleted": delete_flag,
                }
            )
    resent_records = rng.sample(records, 30)
    return records + [
        {**record, "record_offset": 1000 + n} for n, record in enumerate(resent_records)
    ]


def _generate_payload(rng: Random) -> str:
    delete_flag = rng.choice(["false"] * 16 + ["true", True, False, "False", None])
    value = {
        **_generate_trip_state(rng, _random_trip_id(rng)),
        "__deleted": delete_flag,
    }
    if rng.random() < 0.6:
        value["payload_tonnes"] = rng.choice(TONNES)
    if rng.random() < 0.15:
        field = rng.choice(["trip_id", "load_timestamp", "dump_timestamp"])
        value[field] = rng.choice(
            [str(value[field])] * 3 + ["soon", "", 1.5, 2**63, True]
        )
    if rng.random() < 0.1:
        del value[rng.choice(list(value))]
    if "payload_tonnes" in value:
        value["dispatch_note"] = NOTES[TONNES.index(value["payload_tonnes"])]
    text = json.dumps(
        {"value": value}, indent=rng.choice([None, 1]), ensure_ascii=False
    )
    malformed = [
        text[:-1],
        text[:40],
        text + "}",
        json.dumps(value),
        '{"value": null}',
        "[]",
        "",
    ]
    escaped = text.replace("IDLE", "IDL\\u0045").replace('"true"', '"tru\\u0065"')
    return rng.choice([text] * 60 + malformed + [escaped, '{"value": {}}'] * 3)


def _generate_raw_rows(rng: Random) -> list[tuple]:
    file_names = [
        f"topic/2025/04/01/{n % 24:02d}/{n % 2}-{n:020d}.avro" for n in range(60)
    ]
    file_names += ["x.avro", "t/2025/02/30/00/0-1.avro", "t/2025/04/01/24/0-1.avro"]
    file_names += [f"t/2025/04/01/00/0-{'9' * 20}.avro", "a/t/2025/04/01/00/0-1.avro"]
    rows = []
    for file_name in file_names:
        payloads = [_generate_payload(rng) for _ in range(rng.randint(1, 16))]
        for loaded_at in sorted(
            {_random_timestamp(rng) for _ in range(rng.choice([1, 1, 1, 2]))}
        ):
            rows += [
                (payload, file_name, n, loaded_at)
                for n, payload in enumerate(payloads, 1)
            ]
    # Add days with only rejected rows, and a rejected row after the last valid row of its day.
    reject_times = [
        datetime(2025, 3, 30),
        datetime(2025, 4, 3),
        datetime(2025, 4, 7, 23, 59, 59, 9),
    ]
    return rows + [("{", "rejects", 1, loaded_at) for loaded_at in reject_times]
