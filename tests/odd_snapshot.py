"""Generate a small snapshot dominated by edge cases. All data, including the corrupt records, is synthetic.

Values are sampled from small pools so that ties, duplicates and boundary values are common. The data is
skewed: one key, one route and one partition each account for at least a third of the rows.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelake.schemas import (
    DATED_TRIP_SCHEMA,
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    REQUEST_SCHEMA,
    SAVED_OFFSET_SCHEMA,
    TRIP_FIELDS,
)
from tests.builders import make_arrow_table, message

EDGE_CASE_KEYS = [
    None,
    "",
    " k1",
    "K1",
    "0",
    "true",
    "None",
    'q"\\',
    "café",
    "café",
    "\U0001f695",
    "～",
]
FARES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -3.0,
    0.0,
    -0.0,
    1.25,
    5.0,
    5.0,
    7.5,
    10.0,
    20.0,
    20.5,
    250.0,
    251.0,
]
EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (None, 1.0),
    (math.nan, 1.0),
    (181.0, 1.0),
    (180.0, -90.0),
    (0.0, 0.011),
]
POINTS = [
    (-0.005, 0.005),
    (0.005, -0.005),
    (0.015, 0.025),
    (-0.0151, 0.0052),
    (0.29, 0.3),
]
OFFSET_SECONDS = [
    0,
    0,
    1e-6,
    59,
    60,
    60.000001,
    120,
    300,
    300.000001,
    600,
    900,
    3599.999999,
    3600,
]
SILVER_DAYS = [
    "2025-01-21",
    "2025-02-11",
    "2025-02-12",
    "2025-02-18",
    "2025-02-25",
    "2025-03-05",
    "2025-03-06",
]
RAW_DAYS = [
    "2025-03-03",
    "2025-03-05",
    "2025-03-06",
    "2025-03-10",
    "2025-03-11",
    "2025-03-17",
]
INVALID_PAYLOADS = [
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "prose",
    "{}",
    '{"key": "cut',
    '{"fare_amount": "8.5"}',
    '{"KEY": 1}',
]
INVALID_FIELD_OVERRIDES = [
    {"key": 7},
    {"key": True},
    {"fare_amount": "8.5"},
    {"fare_amount": "NaN"},
    {"fare_amount": {"key": "inner"}},
    {"passenger_count": 2.0},
    {"passenger_count": 2**31},
    {"pickup_datetime": "2025-02-30 10:00:00"},
    {"tip_amount": 1.5, "payment_type": "card"},
    {"tip_amount": "n/a", "payment_type": 3},
    {"note: NaN": ['"{', -math.inf]},
]


def write_edge_case_snapshot(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    trips = [_generate_trip(rng) for _ in range(240)] + [dict.fromkeys(TRIP_FIELDS)]
    resent_trips = trips[:25]
    messages = _messages(rng, trips, resent_trips)
    flat_rows = [
        {"json_line": _generate_payload(rng, trips), "date": rng.choice(RAW_DAYS)}
        for _ in range(120)
    ]
    tables = {
        "silver_trips": make_arrow_table(
            _generate_silver_rows(rng, trips), DATED_TRIP_SCHEMA
        ),
        "raw_payloads": make_arrow_table(
            _generate_raw_rows(rng, trips, messages), PAYLOAD_SCHEMA
        ),
        "flat_lines": pa.Table.from_pylist(flat_rows),
        "topic_messages": make_arrow_table(messages, MESSAGE_SCHEMA),
        "saved_offsets": make_arrow_table(
            _generate_saved_offsets(rng, messages), SAVED_OFFSET_SCHEMA
        ),
        "ingest_batches": make_arrow_table(
            _generate_requests(rng, resent_trips), REQUEST_SCHEMA
        ),
        "events": pa.Table.from_pylist([_generate_event(rng) for _ in range(80)] * 2),
    }
    tables["gold_trips"] = make_arrow_table(
        _generate_gold_rows(rng, trips, tables["silver_trips"].to_pylist()),
        DATED_TRIP_SCHEMA,
    )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_trip(rng: random.Random) -> dict:
    key = rng.choice(
        [
            "hot",
            "hot",
            rng.choice(EDGE_CASE_KEYS),
            f"k{rng.randrange(60)}",
            f"k{rng.randrange(60)}",
        ]
    )
    endpoints = [
        rng.choice(EDGE_CASE_POINTS if rng.random() < 0.2 else POINTS) for _ in range(2)
    ]
    pickup, dropoff = POINTS[:2] if rng.random() < 0.4 else endpoints
    day = datetime.fromisoformat(rng.choice([*SILVER_DAYS, "1969-12-31", "1509-05-15"]))
    pickup_time = (
        None
        if rng.random() < 0.04
        else day + timedelta(seconds=rng.choice(OFFSET_SECONDS) - 60)
    )
    passengers = rng.choice([None, -1, 0, 1, 1, 2, 2, 2**31 - 1])
    return dict(
        zip(
            TRIP_FIELDS,
            (key, rng.choice(FARES), pickup_time, *pickup, *dropoff, passengers),
            strict=True,
        )
    )


def _generate_payload_fields(rng: random.Random, trips: list[dict]) -> dict:
    fields = dict(rng.sample(sorted(rng.choice(trips).items()), len(TRIP_FIELDS)))
    if pickup_time := fields["pickup_datetime"]:
        formatted_times = [
            f"{pickup_time} UTC",
            f"{pickup_time.isoformat()}Z",
            str(pickup_time),
            f"{pickup_time - timedelta(hours=3)}-03:00",
        ]
        fields["pickup_datetime"] = rng.choice(
            [*formatted_times, math.floor(pickup_time.replace(tzinfo=UTC).timestamp())]
        )
    return {
        **fields,
        **(rng.choice(INVALID_FIELD_OVERRIDES) if rng.random() < 0.2 else {}),
    }


def _generate_payload(
    rng: random.Random, trips: list[dict], indent: int | None = None
) -> str:
    if rng.random() < 0.15:
        return rng.choice(INVALID_PAYLOADS)
    return rng.choice(["", " "]) + json.dumps(
        _generate_payload_fields(rng, trips), indent=indent, ensure_ascii=bool(indent)
    )


def _generate_time_near_midnight(rng: random.Random) -> datetime:
    start = rng.choice(
        [datetime(2025, 3, 26, 23, 55), datetime(2025, 3, 28, 23, 58, 30)]
    )
    return start + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _generate_silver_rows(rng: random.Random, trips: list[dict]) -> list[dict]:
    rows = [{**rng.choice(trips), "date": rng.choice(SILVER_DAYS)} for _ in range(420)]
    return list({tuple(row.values()): row for row in rows}.values())


def _generate_gold_rows(
    rng: random.Random, trips: list[dict], silver_rows: list[dict]
) -> list[dict]:
    """Copy silver with missing, duplicate and stale rows on all days but the first, and add a gold-only day."""
    rows = [{**trip, "date": "2025-01-19"} for trip in trips[:3]]
    for row in silver_rows:
        stale_row = {
            **row,
            "fare_amount": rng.choice(FARES),
            "passenger_count": rng.choice([None, 1, 2]),
        }
        rows += (
            [row]
            if row["date"] == SILVER_DAYS[0]
            else rng.choice([[row]] * 5 + [[], [row] * 3, [stale_row]])
        )
    return rows


def _messages(
    rng: random.Random, trips: list[dict], resent_trips: list[dict]
) -> list[dict]:
    offsets = {0: 2**32 - 40, 1: 5, 3: 2**16 - 3}
    rows = []
    for _ in range(360):
        partition = rng.choice([0, 0, 1, 3])
        offsets[partition] += rng.choice([1] * 12 + [2, 9, 70_000, 200_000])
        payload = _generate_payload(
            rng, rng.choice([trips, resent_trips]), rng.choice([None, 1])
        )
        value = rng.choice(
            [payload] * 12
            + [None, "\t\r\n", f"[{payload}]", b'{"key": "caf\xe9 \xf0\x9f"}']
        )
        key = rng.choice(["hot", rng.choice(EDGE_CASE_KEYS), f"k{rng.randrange(30)}"])
        rows.append(
            message(
                offsets[partition],
                value,
                key,
                _generate_time_near_midnight(rng),
                partition,
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_raw_rows(
    rng: random.Random, trips: list[dict], messages: list[dict]
) -> list[dict]:
    ingested_payloads = [
        row["value"].decode(errors="replace")
        for row in messages[::2]
        if row["value"] is not None
    ]
    values = [
        None,
        None,
        *ingested_payloads,
        *(_generate_payload(rng, trips) for _ in range(240)),
    ]
    return [{"value": value, "date": rng.choice(RAW_DAYS)} for value in values]


def _generate_saved_offsets(rng: random.Random, messages: list[dict]) -> list[dict]:
    """Generate saved offsets where partition 1 has no commits and partition 2 has no messages."""
    rows = []
    for partition in range(4):
        offsets = sorted(
            row["msg_offset"] for row in messages if row["partition_id"] == partition
        ) or [0]
        next_offsets = sorted(
            [rng.choice(offsets) + rng.randrange(2) for _ in range(5)] * 2
        )
        for i, next_offset in enumerate(next_offsets):
            saved_at = datetime(2025, 3, 17, 20) + timedelta(hours=5 * i)
            is_committed = partition != 1 and i not in (2, 8, 9)
            rows.append(
                dict(
                    zip(
                        SAVED_OFFSET_SCHEMA.names,
                        (i, partition, next_offset, saved_at, is_committed),
                        strict=True,
                    )
                )
            )
    return rows


def _generate_requests(rng: random.Random, resent_trips: list[dict]) -> list[dict]:
    malformed_elements = [
        None,
        3,
        "text",
        '{"key": "spelled"}',
        [{"key": 1}],
        {},
        {"KEY": 1},
        {"key": None},
        {"key": False},
    ]
    bodies = [None, "", "[]", " [\n] ", "7", '{"key": 1}', '[{"key": 1}', '"[]"']
    for _ in range(50):
        batch_size = rng.randrange(1, 6)
        elements = [
            (
                rng.choice(malformed_elements)
                if rng.random() < 0.2
                else _generate_payload_fields(rng, resent_trips)
            )
            for _ in range(batch_size)
        ]
        bodies.append(json.dumps(elements, indent=rng.choice([None, 1])))
    bodies_with_retries = [*bodies, *bodies[-5:]]
    return [
        {"batch_id": i, "body": body, "received_at": _generate_time_near_midnight(rng)}
        for i, body in enumerate(bodies_with_retries)
    ]


def _generate_event(rng: random.Random) -> dict:
    return {
        "event_id": rng.randrange(30),
        "ts": rng.choice(
            [None, _generate_time_near_midnight(rng), _generate_time_near_midnight(rng)]
        ),
        "user_id": rng.choice([None, 1, 2**62 + 1]),
        "event_type": rng.choice(EDGE_CASE_KEYS),
        "value": rng.choice([*FARES, 0.1 + 0.2, 1e-320]),
        "props": rng.choice(
            [None, '{"k": 1.50}', "two\nlines", '"NaN"', "NaN", *INVALID_PAYLOADS]
        ),
    }
