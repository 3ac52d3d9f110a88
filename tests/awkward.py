"""A small edge-case dataset for tests. All data, including the malformed text, is synthetic.

Timestamps fall on the boundaries that the operators split at: minutes, midnights, the epoch and
exact gap thresholds. The data is skewed, with a third of the readings on one device.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from motionlake.functions.times import DAY, MILLISECOND, MINUTE, SECOND
from motionlake.schema import ACTIVITIES, COLUMN_TO_JSON_KEY, READING_SCHEMA
from motionlake.sources.dataset import TABLE_SCHEMAS

MIDNIGHT = 19_780 * DAY
EDGE_CASE_LABELS = [
    "null",
    None,
    "",
    "Walk",
    " sit",
    "STAIRSUP",
    "upstairs",
    "vélo",
    "stairs " * 200,
]
USERS = ["ann", "bo", 'c "d"', "Ünal", "\U0001f600", "～", "", "band"]
MODELS = ["m1", "m1", "m2", "M2", None]
TYPICAL_SAMPLE_INTERVALS = [
    50 * MILLISECOND,
    100 * MILLISECOND,
    125 * MILLISECOND,
    100 * MILLISECOND + 1,
]
TIME_THRESHOLDS = [
    250 * MILLISECOND,
    SECOND,
    2 * SECOND,
    5 * SECOND,
    10 * SECOND,
    30 * SECOND,
    MINUTE,
]
LANDED_AT = datetime(2024, 3, 14, 23, 59, 58, tzinfo=UTC)

EDGE_CASE_TEXTS = [
    "",
    " \t",
    "{}",
    "null",
    "42",
    '"stairs"',
    '[{"gt":"walk"},{"gt":"sit"}]',
    "not json",
    '{"Device":"d1","Creation_Time":5,"gt":"wa',
    '{"Device":"d1","Creation_Time":5} trailing',
    "{'gt':'walk'}",
    '  {"Device":"d1","Creation_Time":7,"gt":"stairsup","Model":"m1","x":1} \t',
    '{"Device":"\\u0064\\u0031","Creation_Time":7,"gt":"stairsup","User":null}',
    '{"Device":7,"Creation_Time":8,"gt":["stairs"],"User":12,"Model":true}',
    '{"Device":"7","Creation_Time":"8","Index":1.5,"x":"2.5","y":"NaN","z":[1]}',
    '{"Device":"d2","Creation_Time":9223372036854775808,"Index":-9223372036854775808}',
    '{"Device":"d2","Creation_Time":9,"Arrival_Time":1e3,"User":{"first":"a"}}',
    '{"Device":"d3","Creation_Time":10,"Place":{"gt":"stairs"},"Tags":[],"On":false,"No":null}',
    '{"device":"d3","user":"lower","GT":"stairs","Battery":1}',
    '{"Device":"d3","Creation_Time":11,"Battery":0.5,"Note":"' + "long " * 3_000 + '"}',
]
EDGE_CASE_PAYLOADS = [
    None,
    b"\xff\xfe",
    b'{"Device":"d1","Creation_Time":5,"gt":"stairs v\xe9lo"}',
]


def make_reading(**values) -> dict:
    return dict.fromkeys(READING_SCHEMA.names) | values


def _generate_burst(
    rng: random.Random, device: str, start: int, num_readings: int
) -> list[dict]:
    rows, time, stuck_values = [], start, None
    user = rng.choice(USERS)
    model = rng.choice(MODELS)
    label = rng.choice(ACTIVITIES)
    for index in range(num_readings):
        if rng.random() < 0.03:
            time += rng.choice(TIME_THRESHOLDS) + rng.choice([0, 1])
        else:
            time += rng.choice(TYPICAL_SAMPLE_INTERVALS)
        if rng.random() < 0.04:
            label = rng.choice([*ACTIVITIES, *ACTIVITIES, *EDGE_CASE_LABELS])
        stddev = 0.25 if label in ("sit", "stand") else 3
        values = [round(mean + rng.gauss(0, stddev), 1) for mean in (1, 9.5, 2)]
        if rng.random() < 0.04:
            stuck_values = None if stuck_values else values
        rows.append(
            make_reading(
                arrival_time=time // MILLISECOND
                + rng.choice([5, 5, 40, 900, -20, 2_000_000]),
                creation_time=time,
                device=device,
                reading_index=index + index // 17,
                model=model,
                user_name=user,
                gt=label,
                **dict(zip("xyz", stuck_values or values)),
            )
        )
    return rows


def _corrupt_reading(rng: random.Random, row: dict) -> dict:
    return row | rng.choice(
        [
            {},
            {rng.choice(READING_SCHEMA.names): None},
            {"arrival_time": row["arrival_time"] + 10**8, "gt": rng.choice(ACTIVITIES)},
            {"gt": rng.choice([*ACTIVITIES, *EDGE_CASE_LABELS])},
            {"x": rng.choice([math.nan, 70.0, 0.0, -0.0])},
        ]
    )


def readings(seed: int) -> list[dict]:
    rng = random.Random(seed)
    start_times = [MIDNIGHT - 3 * SECOND, -4 * SECOND, MIDNIGHT + 7 * DAY + 57 * SECOND]
    rows = _generate_burst(rng, "busy", start_times[0] - 2 * MINUTE, 900)
    for device in ["band", "d1", "D1", "é", "", "a device with a very long name"]:
        for start in start_times:
            rows += _generate_burst(
                rng, device, start + rng.choice([0, 0, 30 * MILLISECOND]), 100
            )
    rows += [_corrupt_reading(rng, row) for row in rng.sample(rows, 400)]
    rows += [
        make_reading(),
        make_reading(),
        make_reading(gt="endless", x=math.inf, y=0.0, z=0.0),
    ]
    rng.shuffle(rows)
    return rows


def _generate_texts(rng: random.Random) -> list[str]:
    finite_rows = [row for row in readings(3)[:300] if math.isfinite(row["x"] or 0)]
    records = [
        {COLUMN_TO_JSON_KEY[name]: value for name, value in row.items()}
        for row in finite_rows
    ]
    texts = [json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records]
    return texts + texts[:20] + EDGE_CASE_TEXTS * 2


def tables() -> dict[str, list[dict]]:
    rng = random.Random(0)
    history = readings(1)
    texts = _generate_texts(rng)
    listed_files = [
        "part-1.json",
        "part-0.json",
        "extra +1%.json",
        "_hidden=1",
        ".part-2.json",
        "PART-3.JSON",
        "copy[1].json",
        "a{b}.json",
        "part-[1].json",
        "part-1.json.gz",
        "log 12:30.json",
        "part-1.json._COPYING_",
    ]
    file_names = [*listed_files, "part-unlisted.json"]
    listing = [
        {"file_name": name, "modified_at": LANDED_AT + timedelta(seconds=index // 2)}
        for index, name in enumerate(
            [*listed_files, "part-empty.json", "part-4.json.bak"]
        )
    ]
    payloads = [
        text.encode() for text in rng.sample(texts, 250) + EDGE_CASE_TEXTS
    ] + EDGE_CASE_PAYLOADS * 2
    rng.shuffle(payloads)
    partition_starts = [
        ("activity-data", 0, 60),
        ("activity-data", 1, 2**33 - 90),
        ("Activity-data", 0, 0),
    ]
    messages = [
        {
            "topic": partition_starts[index % 3][0],
            "partition_id": partition_starts[index % 3][1],
            "msg_offset": partition_starts[index % 3][2] + index // 3 + index // 40,
            "msg_value": payload,
            "msg_time": LANDED_AT
            + timedelta(seconds=index - 100 - rng.choice([0, 0, 500])),
            "time_type": 0,
        }
        for index, payload in enumerate(payloads)
    ]
    messages.append({**messages[0], "partition_id": 2, "msg_time": LANDED_AT})
    commits = [
        ("activity_consumer_group", "activity-data", 0, 140, 0),
        ("activity_consumer_group", "activity-data", 0, 100, 1),
        ("activity_consumer_group", "activity-data", 0, 101, 1),
        ("activity_consumer_group", "activity-data", 0, 101, 1),
        ("activity_consumer_group", "activity-data", 9, 5, 1),
        ("activity_consumer_group", "Activity-data", 0, 10**6, 1),
        ("slow", "activity-data", 1, 2**33 - 20, 0),
        ("slow", "activity-data", 2, 3, 0),
        ("slow", "gone", 0, 3, 0),
    ]
    manifests = [
        (
            "_committed_1",
            LANDED_AT,
            ["part-0.json", "part-1.json", "part-1.json", None, "lost"],
            None,
        ),
        ("_committed_2", LANDED_AT, ["both", "_hidden=1"], ["part-1.json", "both"]),
        ("_committed_0", LANDED_AT + timedelta(1), [], ["part-unlisted.json"]),
    ]
    return {
        "readings": history,
        "live_readings": readings(2) + rng.sample(history, 60),
        "landing_lines": [
            {
                "line_id": 3 * index,
                "file_name": rng.choice(file_names),
                "line_text": text,
            }
            for index, text in enumerate(texts)
        ],
        "landing_files": listing,
        "commit_manifests": [
            dict(zip(TABLE_SCHEMAS["commit_manifests"].names, row)) for row in manifests
        ],
        "topic_messages": messages,
        "group_commits": [
            dict(
                zip(
                    TABLE_SCHEMAS["group_commits"].names,
                    (*row, LANDED_AT + timedelta(hours=hours)),
                )
            )
            for *row, hours in commits
        ],
    }


def write_rows(rows: list[dict], table: str, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_dataset(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(rows_by_table.get(table, []), table, folder / f"{table}.parquet")
    return str(folder)
