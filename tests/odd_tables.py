"""Input tables with edge-case rows. All values here are synthetic test data.

Each column is sampled from a small set, so ties, duplicates and gaps occur in all combinations.
"""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chequered.sources.schemas import TABLES
from chequered.sources.tables import table_path

NAN = float("nan")

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        " padded ",
        "NA",
        "null",
        "007",
        "#note",
        "a,b",
        "tab\there",
        "é",
        "e\u0301",
        "🏁",
    ],
    *['"', '""', '"quoted"', 'say "hi", ok', "back\\slash", "ends\\", '\\"', "\\N"],
    *["two\nlines", "two\r\nlines", "return\r", "\n", "\ufeffmark", "line\u2028break"],
]
NUMERIC_STRINGS = [
    "1",
    "2",
    "3.0",
    " 7 ",
    "+4",
    "1e1",
    "9.9",
    ".5",
    "5.",
    "-1",
    "19",
    "20",
    "22",
    "0",
]
INVALID_NUMERIC_STRINGS = [
    "",
    "NaN",
    "inf",
    "pit",
    "12,5",
    "1d",
    "0x1F",
    "1_0",
    "3\n",
    "\t3",
    "٣",
    "1e999",
    "3e9",
]

# The last two codes sort one way by code point and the other way in UTF-16.
_DRIVER_CODES = ["AAA", "aaa", "AAA ", "BBB", "", "UNK", "\uff21", "\U0001d49c"]
_TEAMS = [
    "Acme",
    "acme",
    "Old Name",
    "Older Name",
    "Loop A",
    "Into Loop",
    "Unknown",
    "",
]
_VENUES = ["Quay St. North", "Quay StX", "Fastring", "fastring", "Unknown", "", None]
_POSITIONS = [0, 1, 1, 2, 3, 4, 10, 11, 20, 22, None]
_ARRIVAL_TIMES = [
    datetime(2022, 12, 31, 23, 59, 59, 999999, UTC),
    datetime(2023, 1, 1, tzinfo=UTC),
    datetime(2023, 6, 30, 23, 30, tzinfo=UTC),
    datetime(2023, 7, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 12, tzinfo=UTC),
]

_VALUES_BY_COLUMN = {
    "series_id": [-7, -7, -7, 0, 2**40],
    "season": [2021, 2022, 2023, 2024, 2025, 2025, 2026],
    "round_no": [0, 1, 2, 3, 5, 10, 11, 2_000_000_000],
    "event_format": ["testing", "Testing", "conventional", "sprint", None],
    "event_date": [date(2022, 12, 24), date(2022, 12, 25), date(2024, 1, 1), None],
    "fetched_at": _ARRIVAL_TIMES,
    "status": ["Finished"] * 40
    + ["FINISHED", "+1 Lap", "Finished ", None, *EDGE_CASE_STRINGS],
    "dnf": [0, 0, 0, 1],
    "sprint": [True, False],
    "circuit_type": ["street", "high_speed", "traditional", "Street", None],
    "list_rank": [1, 1, 2, 3, 19, 25],
    "expected": [-1, 0, 1, 4, 7, 2**31 - 1],
    "team_offset": [-3.0, 0.25, 7.0, NAN, None],
    "circuit_offsets": [None, {"street": -0.5, "high_speed": NAN, "traditional": None}],
    **dict.fromkeys(["abbreviation", "driver"], [*_DRIVER_CODES, None]),
    **dict.fromkeys(["team", "team_name"], [*_TEAMS, None]),
    **dict.fromkeys(["circuit_id", "event_location"], _VENUES),
}
_VALUES_BY_TYPE = {
    "STRING": [*EDGE_CASE_STRINGS, None],
    "INT": _POSITIONS,
    "BIGINT": [1, 81_234_567, 90_000_001, None],
    "DOUBLE": [0.0, 0.0, 0.5, 1.0, 18.0, 25.0, -5.0, NAN, None],
}
_NUMBER_FIELDS = [
    "driver_number",
    "grid_position",
    "race_position",
    "quali_position",
    "points",
]
_STANDINGS_VALUES = {
    "driver": _DRIVER_CODES,
    "team": _TEAMS,
    "points": [0.0, 10.0, 10.0, 35.5, 300.0],
}

# Per table: number of rows to generate, unique key columns, and per-column value overrides.
_TABLE_SPECS = {
    "event_schedule": (250, ["src_ordinal"], {}),
    "race_results": (
        900,
        [],
        dict.fromkeys(
            _NUMBER_FIELDS, [*NUMERIC_STRINGS * 3, *INVALID_NUMERIC_STRINGS, None]
        ),
    ),
    "quali_results": (
        700,
        [],
        dict.fromkeys(
            _NUMBER_FIELDS, [*NUMERIC_STRINGS, *INVALID_NUMERIC_STRINGS, None]
        ),
    ),
    "manual_results": (
        300,
        ["entry_id"],
        {"driver": _DRIVER_CODES, "round_no": [1, 5, 11]},
    ),
    "expected_races": (20, ["series_id", "season"], {}),
    "results_history": (700, ["row_id"], {}),
    "driver_standings": (25, ["series_id", "driver"], _STANDINGS_VALUES),
    "team_standings": (20, ["series_id", "team"], _STANDINGS_VALUES),
    "remaining_events": (14, ["series_id", "round_no"], {"season": [2025, 2025, 2026]}),
}

_TEAM_ALIASES = {
    "Older Name": "Old Name",
    "Old Name": "Acme",
    "Acme": "Acme",
    "Loop A": "Loop B",
    "Loop B": "Loop A",
    "Into Loop": "Loop B",
    "Unknown": "Privateer",
}
_SINGLETON_SERIES_RESULT = {
    "row_id": -1,
    "series_id": 99,
    "season": 2025,
    "round_no": 1,
    "dnf": 0,
}
_FIXED_ROWS = {
    "team_aliases": [
        {"team_alias": alias, "team": team} for alias, team in _TEAM_ALIASES.items()
    ],
    "circuit_keywords": [
        {"keyword": "St.", "circuit_type": "street"},
        {"keyword": "St.", "circuit_type": "street"},
        {"keyword": "Fast", "circuit_type": "high_speed"},
        {"keyword": "North", "circuit_type": "high_speed"},
        {"keyword": "ring", "circuit_type": "oval"},
    ],
    "results_history": [_SINGLETON_SERIES_RESULT],
    "driver_standings": [
        {
            "series_id": 99,
            "driver": "AAA",
            "team": "Acme",
            "points": 1.0,
            "list_rank": 4,
        }
    ],
    "team_standings": [
        {"series_id": 98, "team": "Acme", "points": 1.0, "list_rank": 1}
    ],
}


def write_with_edge_case_rows(sample_dir: str, output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for name in TABLES:
        sample = pq.read_table(table_path(sample_dir, name))
        edge_cases = pa.Table.from_pylist(
            _generate_rows(name, rng) + _FIXED_ROWS.get(name, []), sample.schema
        )
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), table_path(str(output_dir), name)
        )
    return str(output_dir)


def _generate_rows(table_name: str, rng: random.Random) -> list[dict]:
    num_rows, key_columns, overrides = _TABLE_SPECS.get(table_name, (0, [], {}))
    rows_by_key = {}
    for i in range(num_rows):
        ids = dict.fromkeys(["src_ordinal", "entry_id", "row_id"], [2**60 + i])
        choices = _VALUES_BY_COLUMN | overrides | ids
        row = {
            column: rng.choice(choices.get(column) or _VALUES_BY_TYPE[data_type])
            for column, data_type in TABLES[table_name].items()
        }
        rows_by_key[tuple(row[column] for column in key_columns) or i] = row
    rows = list(rows_by_key.values())
    duplicates = [] if key_columns else rows[::9]
    return rows + duplicates
