"""Builders for small, handwritten test tables. Unspecified columns use default values."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chequered.ingest.feed import Feed
from chequered.projection.championship import Championship
from chequered.sources.schemas import TABLES
from chequered.sources.tables import create_small_df

_DEFAULTS = {
    "series_id": 1,
    "season": 2023,
    "round_no": 1,
    "dnf": 0,
    "sprint": False,
    "fetched_at": datetime(2023, 6, 1, tzinfo=UTC),
}
_ORDINAL_COLUMNS = ["src_ordinal", "row_id", "entry_id", "list_rank"]


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def table(spark: SparkSession, name: str, rows=()) -> DataFrame:
    """Build an input table. Ids and list ranks default to the 1-based row number."""
    filled_rows = [
        _DEFAULTS | dict.fromkeys(_ORDINAL_COLUMNS, i) | row
        for i, row in enumerate(rows, 1)
    ]
    schema = TABLES[name]
    return create_small_df(
        spark, [[row.get(column) for column in schema] for row in filled_rows], schema
    )


def build_feed(
    spark, races, qualifying=(), schedule=None, aliases=(), expected=()
) -> Feed:
    """Build a feed. The schedule defaults to exactly the races that have results."""
    if schedule is None:
        keys = ("series_id", "season", "round_no")
        schedule = [{key: row[key] for key in keys if key in row} for row in races]
    return Feed(
        table(spark, "race_results", races),
        table(spark, "quali_results", qualifying),
        table(spark, "event_schedule", schedule),
        table(spark, "team_aliases", aliases),
        table(spark, "expected_races", expected),
    )


def build_full_race(n_cars: int = 19, **overrides) -> list[dict]:
    """Build the feed rows for a race with no data quality issues."""
    return [
        {
            "abbreviation": f"D{position:02}",
            "team_name": f"T{position // 2}",
            "race_position": str(position),
            "points": str(max(11 - position, 0)),
            "status": "Finished",
            **overrides,
        }
        for position in range(1, n_cars + 1)
    ]


def championship(spark, drivers, teams=(), events=(), offsets=()) -> Championship:
    return Championship(
        table(spark, "driver_standings", drivers),
        table(spark, "team_standings", teams),
        table(spark, "remaining_events", events),
        table(spark, "team_offsets", offsets),
    )


def values(df: DataFrame, columns: str, order_by: str | None = None) -> list:
    """Collect `columns` as tuples (scalars for one column), sorted by `order_by` or `columns`."""
    names = columns.split()
    rows = df.orderBy(*(order_by or columns).split()).select(*names).collect()
    return [tuple(row) if len(names) > 1 else row[0] for row in rows]
