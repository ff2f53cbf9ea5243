"""Small synthetic test tables in which nearly every row is an edge case.

Values have low cardinality, so ties and duplicates are common. Keys are skewed: one mission, one
drone and one zone each account for about a third of the events. Malformed text is also synthetic.
"""

import csv
import io
import math
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from skyfurrow.schema import (
    ZONE_CLAIMED,
    DRONE_DISABLED,
    ZONE_DISCOVERED,
    EVENT_COLUMNS,
    ZONE_PROCESSED,
    TABLE_SCHEMAS,
)
from tests.support import time_after_start, make_arrow_table, make_event

_NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
_BIG_ID = 2**62

_EDGE_CASE_TIMES = [*_NULL_AND_NON_FINITE_VALUES, -1.0, 86_400.0, 1.8e19, 0.0004]
_EDGE_CASE_EVENT_TYPES = [
    None,
    "",
    "zone_claimed ",
    "ZONE_PROCESSED",
    "зона",
    "\U0001f681",
    "\uff5e",
]
_EDGE_CASE_STATES = [
    None,
    "",
    " ",
    " PAD ",
    'a,"b"',
    "one\ntwo\r\nthree\r",
    "\\N",
    "Полёт",
    "x" * 5000,
]
_EDGE_CASE_TEXT_FIELDS = (
    [
        "",
        "\\N",
        "NaN",
        "Infinity",
        " 1",
        "1 ",
        "+7",
        "-0",
        "007",
        "1.",
        ".5",
        "1.5",
        "1e2",
        "1E-2",
    ]
    + [
        "1e999",
        "1d",
        "0x1F",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "н/д",
    ]
    + ["72.125", "999.995", '"5"']
)


def generate_edge_case_tables(seed: int = 7, size: int = 1500) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    events = [_generate_event(rng) for _ in range(size)]
    events += rng.choices(events, k=size // 20) + events[:1] * 60
    events += [
        row | {"received_at": time_after_start(900_000)}
        for row in rng.choices(events, k=size // 50)
    ]
    events.append(dict.fromkeys(events[0]) | {"received_at": time_after_start(0)})
    rng.shuffle(events)
    return {
        "drone_events": events,
        "missions": [
            _generate_mission(rng, mission_id)
            for mission_id in [*range(1, 12), 77, _BIG_ID]
        ],
        "drone_roster": [
            _generate_drone(rng, drone_id) for drone_id in [*range(-1, 60), 500, 501]
        ],
        "farm_fields": _generate_fields(),
        "event_files": [_generate_upload(rng, upload_id) for upload_id in range(40)],
        "dashboard_files": [
            _generate_dashboard_file(rng, file_id) for file_id in range(30)
        ],
    }


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as Parquet and return the directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases: list, share: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < share else value


def _generate_skewed_id(rng: random.Random, num_ids: int) -> int | None:
    skewed_id = 1 if rng.random() < 1 / 3 else int(num_ids * rng.random() ** 2)
    return _maybe_inject_edge_case(
        rng, skewed_id, [None, -1, -1, -5, _BIG_ID, _BIG_ID + 1]
    )


def _generate_event(rng: random.Random) -> dict:
    event_type = rng.choices(
        [ZONE_DISCOVERED, ZONE_CLAIMED, ZONE_PROCESSED, DRONE_DISABLED], [8, 7, 7, 1]
    )[0]
    x, y = rng.choice([(800, 350), (1000, 350), (400, 350), (200, 200), (640, 470)])
    spread = rng.choice([0, 2, 20])
    timestamp = _maybe_inject_edge_case(rng, rng.randrange(120) / 2, _EDGE_CASE_TIMES)
    row = make_event(
        event_type,
        timestamp=timestamp,
        drone_id=_generate_skewed_id(rng, 150),
        zone_id=_generate_skewed_id(rng, 400),
        mission_id=_generate_skewed_id(rng, 14),
        x=_maybe_inject_edge_case(
            rng,
            x + 5.0 * rng.randint(-spread, spread),
            [*_NULL_AND_NON_FINITE_VALUES, 0.0, -0.0, -3e7],
        ),
        y=_maybe_inject_edge_case(
            rng,
            y + 5.0 * rng.randint(-spread, spread),
            [*_NULL_AND_NON_FINITE_VALUES, 0.0, -15.0],
        ),
        battery=_maybe_inject_edge_case(
            rng,
            rng.choice(
                [0.0, 9.9, 29.9, 30.0, 50.0, 50.1, 70.0, 70.1, 72.25, 80.0, 100.0]
            ),
            [None, math.nan, math.inf, -1.0, 1.005, 255.0, 1000.0],
        ),
        mode=_maybe_inject_edge_case(rng, rng.randrange(2), [None, -1, 2, 10]),
        received_at=time_after_start(
            rng.choice([0, 0, 3600, 86_400, 2_000_000]) + 30 * rng.randrange(40)
        ),
    )
    return row | {
        "event_type": _maybe_inject_edge_case(rng, event_type, _EDGE_CASE_EVENT_TYPES),
        "state": _maybe_inject_edge_case(
            rng, row["state"], [*_EDGE_CASE_STATES, "PAINTED"]
        ),
        "mission_time": _maybe_inject_edge_case(
            rng, timestamp, [*_NULL_AND_NON_FINITE_VALUES, 1.0]
        ),
    }


def _generate_mission(rng: random.Random, mission_id: int) -> dict:
    return {
        "mission_id": mission_id,
        "field_id": None if mission_id == 9 else mission_id % 8,
        "swarm_id": rng.choice([None, 0, 1]),
        "started_at": (
            None
            if mission_id == 4
            else time_after_start(rng.choice([-30, 0, 570, 86_400]))
        ),
    }


def _generate_drone(rng: random.Random, drone_id: int) -> dict:
    return {
        "drone_id": drone_id,
        "swarm_id": 9 if drone_id >= 500 else rng.choice([None, 1, 2, *[0] * 9]),
        "model": rng.choice([None, "QX-2", "HX-6"]),
        "commissioned_on": rng.choice([None, date(2021, 1, 1), date(2024, 6, 1)]),
    }


def _generate_fields() -> list[dict]:
    boundaries = {
        1: [(200, 200), (1000, 200), (1000, 500), (800, 350), (600, 500), (200, 500)],
        2: [(300, 350), (700, 550), (1100, 350), (700, 150), (700, 150), (300, 350)],
        3: [
            (800 + 90 * math.cos(i / 100), 350 + 90 * math.sin(i / 100))
            for i in range(628)
        ],
        4: [(0, 0), (900, 900)],
        5: [(0, 0), (900, None), (0, 900)],
        6: None,
    }
    centers = {1: (1000, 350), 2: (None, 300), 3: (math.nan, 300), 5: (math.inf, 0)}
    return [
        {
            "field_id": field_id,
            "boundary": boundary and [{"x": x, "y": y} for x, y in boundary],
            **dict(zip(["center_x", "center_y"], centers.get(field_id, (600, 400)))),
        }
        for field_id, boundary in boundaries.items()
    ]


def _generate_text_fields(rng: random.Random) -> dict[str, str]:
    row = make_event(
        rng.choice([ZONE_DISCOVERED, ZONE_CLAIMED, ZONE_PROCESSED, "зона"]),
        drone_id=rng.randrange(-1, 25),
        zone_id=rng.randrange(50),
        x=rng.uniform(500, 1100),
        battery=rng.randrange(1000) / 10,
    )
    return {
        name: _maybe_inject_edge_case(rng, str(row[name]), _EDGE_CASE_TEXT_FIELDS)
        for name in EVENT_COLUMNS
    }


def _generate_upload(rng: random.Random, upload_id: int) -> dict:
    header = ",".join(EVENT_COLUMNS)
    lines = [rng.choice([header, header, ""])]
    for _ in range(4500 if upload_id == 0 else rng.randrange(30)):
        fields = list(_generate_text_fields(rng).values())
        output_fields = _maybe_inject_edge_case(
            rng, fields, [[], [" "], [header], fields[:3], fields * 2], share=0.1
        )
        lines.append(",".join(output_fields))
    line_ending = rng.choice(["\n", "\r\n"])
    content = (line_ending.join(lines) + rng.choice(["", line_ending])).encode("cp1251")
    # Byte 0x98 is undefined in Windows-1251.
    content = content.replace(b"SCOUT", b"SC\x98UT", 1)
    stem = rng.choice(["log", "LOG", "вылет "]) if upload_id else "big"
    return {
        "upload_id": upload_id,
        "file_name": f"{stem}{upload_id % 5}",
        "uploaded_at": time_after_start(86_400 * rng.randrange(3)),
        "content": (
            _maybe_inject_edge_case(rng, content, [None, b""], share=0.2)
            if upload_id
            else content
        ),
    }


def _generate_dashboard_file(rng: random.Random, file_id: int) -> dict:
    column_names = [*EVENT_COLUMNS, "note", "Battery", " x", "drone_id", ""]
    header = rng.sample(column_names, rng.choice([2, 10, 14]))
    notes = [
        "",
        "plain",
        'say "hi", twice',
        "two\r\nlines\n\nmore",
        '"',
        "ветер",
        '""a,' * 3000,
    ]
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for _ in range(2500 if file_id == 0 else rng.choice([0, 2, 20])):
        values = _generate_text_fields(rng) | {
            "note": _maybe_inject_edge_case(rng, "", notes, share=0.2)
        }
        fields = [values.get(name, "1") for name in header]
        writer.writerow(
            _maybe_inject_edge_case(
                rng, fields, [[], [""], fields[:1], fields * 2], share=0.1
            )
        )
    content = rng.choice(["", "\ufeff", "\n", "\ufeff\r\n"]) + buffer.getvalue()
    empty_content_by_id = {1: None, 2: "", 3: "\ufeff", 4: "\r\n\n"}
    return {
        "file_id": file_id,
        "file_name": "a.csv",
        "content": empty_content_by_id.get(file_id, content),
    }
