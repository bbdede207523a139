"""Explicit schemas that map column names to SQL types. Schemas are never inferred from data."""

from collections.abc import Mapping

Schema = Mapping[str, str]

_RACE_KEY_SCHEMA = {"series_id": "BIGINT", "season": "INT", "round_no": "INT"}

EVENT_SCHEDULE = {
    "src_ordinal": "BIGINT",
    **_RACE_KEY_SCHEMA,
    "event_name": "STRING",
    "event_format": "STRING",
    "event_location": "STRING",
    "country": "STRING",
    "event_date": "DATE",
}

RACE_RESULTS = {
    "src_ordinal": "BIGINT",
    **_RACE_KEY_SCHEMA,
    "abbreviation": "STRING",
    "driver_number": "STRING",
    "full_name": "STRING",
    "team_name": "STRING",
    "team_color": "STRING",
    "grid_position": "STRING",
    "race_position": "STRING",
    "points": "STRING",
    "status": "STRING",
    "fastest_lap_us": "BIGINT",
    "fetched_at": "TIMESTAMP",
}

QUALI_RESULTS = {
    "src_ordinal": "BIGINT",
    **_RACE_KEY_SCHEMA,
    "abbreviation": "STRING",
    "quali_position": "STRING",
    "q1_us": "BIGINT",
    "q2_us": "BIGINT",
    "q3_us": "BIGINT",
    "fetched_at": "TIMESTAMP",
}

MANUAL_RESULTS = {
    "entry_id": "BIGINT",
    **_RACE_KEY_SCHEMA,
    "event_name": "STRING",
    "event_location": "STRING",
    "country": "STRING",
    "driver": "STRING",
    "driver_number": "INT",
    "full_name": "STRING",
    "team": "STRING",
    "grid": "INT",
    "quali": "INT",
    "finish": "INT",
    "points": "DOUBLE",
    "status": "STRING",
}

MASTER = {
    **_RACE_KEY_SCHEMA,
    "circuit": "STRING",
    "circuit_id": "STRING",
    "country": "STRING",
    "driver": "STRING",
    "driver_number": "INT",
    "full_name": "STRING",
    "team": "STRING",
    "team_color": "STRING",
    "grid_position": "INT",
    "quali_position": "INT",
    "finish_position": "INT",
    "points": "DOUBLE",
    "status": "STRING",
    "fastest_lap": "DOUBLE",
    "q1_time": "DOUBLE",
    "q2_time": "DOUBLE",
    "q3_time": "DOUBLE",
    "dnf": "INT",
}

RESULTS_HISTORY = {"row_id": "BIGINT", **MASTER}

# Results history columns required for feature engineering.
CORE_RESULT_COLUMNS = [
    "series_id",
    "row_id",
    "season",
    "round_no",
    "driver",
    "team",
    "circuit",
    "circuit_id",
    "grid_position",
    "quali_position",
    "finish_position",
    "points",
    "dnf",
]

DRIVER_STANDINGS = {
    "series_id": "BIGINT",
    "driver": "STRING",
    "full_name": "STRING",
    "team": "STRING",
    "points": "DOUBLE",
    "list_rank": "INT",
}

TEAM_STANDINGS = {
    "series_id": "BIGINT",
    "team": "STRING",
    "points": "DOUBLE",
    "list_rank": "INT",
}

REMAINING_EVENTS = {
    **_RACE_KEY_SCHEMA,
    "event_name": "STRING",
    "circuit_id": "STRING",
    "event_date": "DATE",
    "sprint": "BOOLEAN",
    "circuit_type": "STRING",
}

TEAM_OFFSETS = {
    "series_id": "BIGINT",
    "team": "STRING",
    "team_offset": "DOUBLE",
    "circuit_offsets": "STRUCT<street: DOUBLE, high_speed: DOUBLE, traditional: DOUBLE>",
}

TABLES: Mapping[str, Schema] = {
    "event_schedule": EVENT_SCHEDULE,
    "race_results": RACE_RESULTS,
    "quali_results": QUALI_RESULTS,
    "manual_results": MANUAL_RESULTS,
    "expected_races": {"series_id": "BIGINT", "season": "INT", "expected": "INT"},
    "team_aliases": {"team_alias": "STRING", "team": "STRING"},
    "results_history": RESULTS_HISTORY,
    "circuit_keywords": {"keyword": "STRING", "circuit_type": "STRING"},
    "driver_standings": DRIVER_STANDINGS,
    "team_standings": TEAM_STANDINGS,
    "remaining_events": REMAINING_EVENTS,
    "team_offsets": TEAM_OFFSETS,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )
