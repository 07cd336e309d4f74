"""Generators for small input tables full of edge cases. All values are synthetic.

Columns have low cardinality, so ties, duplicates and boundary cases are common. The data is skewed:
one hot key holds a fifth of the rows, and many others cluster in one city block and one morning.
"""

import json
import math
import random
from collections.abc import Iterator, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_raw_arrow_table, request, make_fetch_timestamp
from wardlight.schema import SOURCE_COLUMNS
from wardlight.sources.tables import table_path

BLANK_VALUES = [None, "", " ", "\t", "\u00a0\u2003"]
INVALID_TIMESTAMPS = [
    *BLANK_VALUES,
    "soon",
    "2025-02-30T10:00:00.000",
    "2025-01-05T24:00:00.000",
    "2025-01-05 10:00:00",
    " 2025-01-05T10:00:00.000",
    "2025-01-05T10:00:00Z",
    "2025-01-05",
]
# Month and year boundaries, and daylight saving time transitions.
BASE_TIMESTAMPS = [
    datetime(2024, 11, 20, 12),
    datetime(2024, 12, 31, 23),
    datetime(2025, 1, 31, 23),
    datetime(2025, 2, 28, 23),
    datetime(2025, 3, 9, 1),
    datetime(2025, 6, 30, 22),
    datetime(2025, 9, 30, 23),
    datetime(2025, 11, 2, 0),
    datetime(2025, 12, 31, 22),
]
LABELS = {
    "agency": ["QHW", "TSB", "LPO", "UNKNOWN"],
    "agency_name": ["Wardens", "Tenant  Bureau", "Tenant Bureau"],
    # The last two values sort differently by code point than by UTF-16 code unit.
    "complaint_type": ["Noise", "Leak", "Rats", "\U0001f400", "\uff37"],
    "descriptor": ["Loud music", "Dripping pipe", "Rat in yard"],
    "location_type": ["Street", "Café"],
    "incident_zip": [
        "00101",
        "00102",
        "00103",
        "00104",
        "00105",
        "00106",
        "103",
        "００１０３",
    ],
    "city": ["WRENGARTH", "TARNWICKET"],
    "status": ["Open", "Closed", "Pending"],
    "resolution_description": [
        "Fixed it.",
        'Said "no",\nthen left \\ 修理',
        "No access.",
    ],
    "community_board": [f"{number:02} CORVANE" for number in range(1, 8)],
    "council_district": ["01", "02", "07", "7"],
    "police_precinct": ["P-001", "P-002"],
    "borough": ["ALDERWYCK", "CORVANE", "DUNMÈRE"],
    "open_data_channel_type": ["PHONE", "WEB FORM"],
}
VALID_LINES = ["", "\u00a0", " {} ", '{"unique_key": 12, "city": true, "status": "[]"}']
INVALID_LINES = [
    '{"unique_key": "1", "agency": "QH',
    "<html>busy</html>",
    "{'unique_key': '1'}",
    '{"unique_key": "1"}{"unique_key": "2"}',
    '[{"unique_key": "1"}]',
    "null",
    '{"zone": "1", "Agency": "QHW", "city": []}',
    '{"status": {"code": 1}, "city": ["x"]}',
]


def _random_label(rng: random.Random, labels: list[str]) -> str | None:
    (label,) = rng.choices(labels, [1 / rank for rank in range(1, len(labels) + 1)])
    variants = [
        label,
        label.lower(),
        f" {label}",
        f"{label}\u00a0",
        rng.choice(BLANK_VALUES),
    ]
    return rng.choices(variants, [20, 1, 1, 1, 2])[0]


def _random_timestamp(
    rng: random.Random, timestamp: datetime, invalid_rate: float
) -> str | None:
    if rng.random() < invalid_rate:
        return rng.choice(INVALID_TIMESTAMPS)
    return (
        timestamp.isoformat()
        + rng.choices([".000", "", ".5", ".0000019"], [12, 1, 1, 1])[0]
    )


def _random_coordinate(rng: random.Random, centre: float, spread: float) -> str | None:
    value = centre + rng.randint(-3, 3) * spread
    variants = [
        f"{value:.5f}",
        f"{value:.7f}",
        f"\t{value:.5f} ",
        f"{value / 10:.6f}e1",
    ]
    invalid_value = rng.choice(
        [*BLANK_VALUES, "0", "NaN", "n/a", "40.7d", "41.0", "-74.3"]
    )
    return rng.choices([*variants, invalid_value], [16, 1, 1, 1, 1])[0]


def _random_row(rng: random.Random) -> dict[str, str | None]:
    edge_case_key = rng.choice([*BLANK_VALUES, " 7", "é", "\U0001f400", "\uff37"])
    key = rng.choices([str(rng.randrange(1000) * 300), "7", edge_case_key], [15, 4, 1])[
        0
    ]
    in_hotspot = rng.random() < 0.4
    created = BASE_TIMESTAMPS[4] if in_hotspot else rng.choice(BASE_TIMESTAMPS)
    created += timedelta(
        days=rng.choice([0, 0, 0, 1, 30]), minutes=10 * rng.randrange(18)
    )
    closed, due = (
        created
        + timedelta(minutes=rng.choice([-61, 0, 1, 59, 60, 180, 1440, 4320, 43200]))
        for _ in range(2)
    )
    fetched = (
        f"{created.date() + timedelta(days=rng.choice([0, 1, 2, 31, 32]))}T00:00:00"
    )
    variants = [
        f"{fetched}+00:00",
        f"{fetched}.25+00:00",
        f"{fetched}Z",
        rng.choice(BLANK_VALUES),
    ]
    spread = 0.0004 if in_hotspot else rng.choice([0, 0.0031, 0.02])
    return request(
        key,
        created_date=_random_timestamp(rng, created, 0.08),
        closed_date=_random_timestamp(rng, closed, 0.1) if rng.random() < 0.7 else None,
        due_date=_random_timestamp(rng, due, 0.3),
        resolution_action_updated_date=_random_timestamp(rng, closed, 0.5),
        latitude=_random_coordinate(rng, 40.7031, spread),
        longitude=_random_coordinate(rng, -73.9063, spread),
        ingested_at=rng.choices(variants, [17, 1, 1, 1])[0],
        **{name: _random_label(rng, labels) for name, labels in LABELS.items()},
    )


def generate_raw_rows(count: int, seed: int) -> list[dict[str, str | None]]:
    """Generate about `count` raw rows, including duplicates and rows that differ in one column."""
    rng = random.Random(seed)
    rows = [_random_row(rng) for _ in range(count)]
    for row in rng.sample(rows, count // 5):
        column = rng.choice(SOURCE_COLUMNS[1:])
        rows.append({**row, column: rng.choice([row, _random_row(rng)])[column]})
    rng.shuffle(rows)
    return rows


def _make_extreme_rows(ingested_at: str) -> list[dict[str, str | None]]:
    """Build rows with boundary dates, extreme numeric values and oversized strings."""
    min_ts = "0001-01-01T00:00:00"
    max_ts = "9999-12-31T23:59:59.999999"
    extremes = [
        {"created_date": min_ts, "closed_date": max_ts, "due_date": min_ts},
        {"created_date": min_ts, "due_date": min_ts},
        {"created_date": max_ts, "closed_date": max_ts, "due_date": max_ts},
        {"created_date": "1582-10-10T12:00:00", "closed_date": "1970-01-01T00:00:00"},
        {"latitude": "1e999", "longitude": "-0.0"},
        {"complaint_type": "long " * 20_000, "agency": "\x00", "borough": "a/b=c%"},
    ]
    return [
        request(f"x{n}", ingested_at=ingested_at, **row)
        for n, row in enumerate(extremes)
    ]


def _generate_extract_lines(rng: random.Random) -> pa.Table:
    rows = iter(generate_raw_rows(200, rng.randrange(1000)))
    lines = []
    for file_no in range(12):
        file_name = f"requests {file_no}+[é]=50%.ndjson"
        texts = [
            json.dumps(next(rows), ensure_ascii=file_no % 2 == 0) for _ in range(15)
        ]
        texts += [texts[0], *VALID_LINES]
        texts += INVALID_LINES[2 * file_no : 2 * file_no + 2]
        rng.shuffle(texts)
        lines += [
            (file_name, line_no, text) for line_no, text in enumerate(texts, start=1)
        ]
    lines.append(("blank.ndjson", 1, " "))
    columns = [list(range(len(lines))), *map(list, zip(*lines))]
    return pa.table(columns, names=["line_id", "file_name", "line_no", "line"])


def _random_response(
    rng: random.Random, records: list[dict], limit: int
) -> tuple[int | None, str | None]:
    page_size = rng.choices([limit, limit + 1, limit - 1, 0], [12, 1, 3, 1])[0]
    page = json.dumps(rng.sample(records, page_size))
    invalid = rng.choice(
        [None, page[:-2], page + "[]", "<html>", '{"error": 1}', "[1]", "[null]"]
    )
    failure = rng.choice([None, 429, 500, 502, 503, 504])
    return rng.choices(
        [(200, page), (failure, page), (200, invalid), (404, "")], [24, 14, 1, 1]
    )[0]


def _generate_api_calls(rng: random.Random) -> Iterator[dict]:
    records = [
        {**row, "extra": [1]} for row in generate_raw_rows(20, rng.randrange(1000))
    ]
    for extract_id in range(60):
        limit = rng.choice([1, 2, 3])
        for offset in range(12):
            for attempt in (1, 2, 3):
                for _ in range(rng.choices([1, 2, 0], [30, 3, 1])[0]):
                    status, body = _random_response(rng, records, limit)
                    yield {
                        "extract_id": extract_id,
                        "start_date": date(2025, 1, 1) + timedelta(days=5 * extract_id),
                        "end_date": date(2025, 1, 9) + timedelta(days=5 * extract_id),
                        "page_offset": offset,
                        "page_limit": limit,
                        "attempt": attempt,
                        "http_status": status,
                        "fetched_at": datetime(
                            2025, 3, 9, 2, offset, attempt, 999_999, UTC
                        ),
                        "body": body,
                    }


def _cast_int_columns(table: pa.Table, *names: str) -> pa.Table:
    fields = (
        field.with_type(pa.int32()) if field.name in names else field
        for field in table.schema
    )
    return table.cast(pa.schema(fields))


def _generate_api_responses(rng: random.Random) -> pa.Table:
    calls = list(_generate_api_calls(rng))
    rng.shuffle(calls)
    rows = [
        {"response_id": response_id, **call} for response_id, call in enumerate(calls)
    ]
    return _cast_int_columns(
        pa.Table.from_pylist(rows), "page_limit", "attempt", "http_status"
    )


def _generate_area_profiles(rng: random.Random) -> pa.Table:
    profile_keys = [
        (area_type, code, year)
        for area_type in (
            "borough",
            "community_board",
            "council_district",
            "incident_zip",
        )
        for code in [*LABELS[area_type], "NOWHERE"]
        for year in (2019, 2023)
        if rng.random() < 0.8
    ]
    profiles = [
        {
            "profile_id": profile_id,
            "area_type": area_type,
            "area_code": code,
            "survey_year": year,
            "population": rng.choice([None, 0, *range(1000, 9000, 1000)]),
            "median_income": rng.choice([None, 30_000, 30_000, 45_000, 45_000, 80_000]),
            "poverty_share": rng.choices([rng.random(), None, 1.5], [10, 1, 1])[0],
            "renter_share": rng.random(),
        }
        for profile_id, (area_type, code, year) in enumerate(profile_keys)
    ]
    return _cast_int_columns(pa.Table.from_pylist(profiles), "survey_year")


def random_concave_ring(rng: random.Random) -> list[dict[str, float]]:
    """Generate a concave polygon ring near the hotspot, with a random winding order."""
    lon = -73.9 + rng.uniform(-0.04, 0.04)
    lat = 40.7 + rng.uniform(-0.04, 0.04)
    angle = rng.choice([-1, 1]) * math.tau / 11
    vertices = [
        {
            "lon": lon + radius * math.cos(i * angle),
            "lat": lat + radius * math.sin(i * angle),
        }
        for i, radius in enumerate(rng.uniform(0.01, 0.05) for _ in range(11))
    ]
    return [*vertices, vertices[0]]


def _generate_area_boundaries(rng: random.Random) -> pa.Table:
    rings = [
        {
            "area_type": area_type,
            "area_code": rng.choice(LABELS[area_type]),
            "ring": random_concave_ring(rng),
        }
        for area_type in ("community_board", "council_district") * 5
    ]
    rings[0]["ring"][3] = None
    rings[1]["ring"][3]["lat"] = None
    return pa.Table.from_pylist(
        [{"ring_id": i, **ring} for i, ring in enumerate(rings)]
    )


def generate_tables(seed: int = 1) -> dict[str, pa.Table]:
    """Generate all input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "service_requests": make_raw_arrow_table(
            generate_raw_rows(1200, seed) + _make_extreme_rows(make_fetch_timestamp(1))
        ),
        "request_updates": make_raw_arrow_table(
            generate_raw_rows(500, seed + 1000)
            + _make_extreme_rows(make_fetch_timestamp(2))
        ),
        "extract_lines": _generate_extract_lines(rng),
        "api_responses": _generate_api_responses(rng),
        "area_profiles": _generate_area_profiles(rng),
        "area_boundaries": _generate_area_boundaries(rng),
        "complaint_categories": pa.table(
            {
                "complaint_type": ["Noise", " noise", "LEAK", "Unused"],
                "category": ["Nuisance", "Din", "Water", "None"],
            }
        ),
    }


def write(tables: Mapping[str, pa.Table], data_dir: Path) -> str:
    """Write the tables to `data_dir` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)
