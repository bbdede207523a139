"""Clean and deduplicate the raw feed to one row per driver and race."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequered.functions.numbers import text_to_double, text_to_int
from chequered.functions.times import micros_to_seconds
from chequered.ingest.feed import Feed
from chequered.keys import ENTRY_KEY, RACE_KEY, SEASON_KEY
from chequered.operators.dedup import keep_first
from chequered.operators.joins import attach
from chequered.operators.slicing import repartition_by_size
from chequered.session import max_group_rows
from chequered.sources.schemas import MASTER

UNKNOWN_DRIVER = "UNK"

# Default values for null string columns in the feed and the schedule.
TEXT_DEFAULTS = {
    "event_name": "Unknown",
    "event_location": "Unknown",
    "country": "Unknown",
    "full_name": "",
    "team_name": "Unknown",
    "team_color": "",
    "status": "Unknown",
}


@dataclass(frozen=True)
class CleaningRules:
    """Finish classification rules and defaults for unknown positions."""

    finished_statuses: tuple[str, ...] = ("finished", "+1 lap", "+2 laps")
    unclassified_place: int = 22
    unknown_start_place: int = 20
    dnf_from_place: int = 20


DEFAULT_RULES = CleaningRules()


def is_test_event() -> Column:
    """Return whether a schedule row is a testing event rather than a race."""
    return F.col("event_format").eqNullSafe("testing")


def build_race_calendar(schedule: DataFrame) -> DataFrame:
    """Return the first schedule row for each race, excluding testing events."""
    return keep_first(schedule.filter(~is_test_event()), RACE_KEY, "src_ordinal")


def add_driver_column(races: DataFrame) -> DataFrame:
    """Add `driver`, mapping all rows without a driver code to the same unknown driver."""
    return races.withColumn("driver", F.coalesce("abbreviation", F.lit(UNKNOWN_DRIVER)))


def filter_rows_with_driver(results: DataFrame) -> DataFrame:
    """Keep race or qualifying rows with a driver code, renaming that column to `driver`."""
    return results.filter(F.isnotnull("abbreviation")).withColumnRenamed(
        "abbreviation", "driver"
    )


def clean_results(feed: Feed, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the first fetched result per driver and scheduled race, in the master schema."""
    return clean_with_ordinal(feed, rules).select(*MASTER)


def clean_with_ordinal(feed: Feed, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the output of `clean_results` plus the `src_ordinal` of each source race row."""
    races = add_driver_column(feed.races)
    qualifying = filter_rows_with_driver(feed.qualifying).drop("fetched_at")
    return (
        _deduplicate_and_join(
            races, qualifying, build_race_calendar(feed.schedule).drop("src_ordinal")
        )
        .fillna(TEXT_DEFAULTS)
        .withColumnsRenamed({"event_name": "circuit", "event_location": "circuit_id"})
        .transform(unify_team_names, feed.aliases)
        .transform(read_numbers, rules)
        .transform(classify_finishes, rules)
        .select("src_ordinal", *MASTER)
    )


def unify_team_names(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `team` by looking up `team_name` in `aliases`, falling back to `team_name`."""
    joined = rows.join(
        aliases.withColumnRenamed("team_alias", "team_name"), "team_name", "left"
    )
    return joined.withColumn("team", F.coalesce("team", "team_name"))


def read_numbers(rows: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse numeric columns and convert lap times to seconds. Unparseable points become null."""
    default_position = F.lit(rules.unknown_start_place)
    return rows.withColumns(
        {
            "driver_number": F.coalesce(text_to_int("driver_number"), F.lit(0)),
            "grid_position": F.coalesce(text_to_int("grid_position"), default_position),
            "quali_position": F.coalesce(
                text_to_int("quali_position"), default_position
            ),
            "points": F.when(F.isnull("points"), 0.0).otherwise(
                text_to_double("points")
            ),
            "fastest_lap": micros_to_seconds("fastest_lap_us"),
            "q1_time": micros_to_seconds("q1_us"),
            "q2_time": micros_to_seconds("q2_us"),
            "q3_time": micros_to_seconds("q3_us"),
        }
    )


def classify_finishes(
    rows: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add `finish_position` and `dnf`; null and 0 for a finisher with an unparseable position."""
    is_classified = F.isnotnull("race_position") & F.lower("status").isin(
        *rules.finished_statuses
    )
    position = F.when(is_classified, text_to_int("race_position")).otherwise(
        rules.unclassified_place
    )
    dnf = F.when(F.col("finish_position") >= rules.dnf_from_place, 1).otherwise(0)
    return rows.withColumn("finish_position", position).withColumn("dnf", dnf)


def _deduplicate_and_join(
    races: DataFrame, qualifying: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join each scheduled entry's first race row to its first qualifying row and the calendar."""
    bucket_sizes = (
        races.select(*RACE_KEY)
        .unionByName(qualifying.select(*RACE_KEY))
        .groupBy(*_stretch())
        .count()
    )
    n_rows, max_bucket_size = bucket_sizes.agg(F.sum("count"), F.max("count")).first()
    if n_rows and max_bucket_size <= max_group_rows(races.sparkSession):
        return _join_by_round_bucket(races, qualifying, calendar, n_rows)
    return _join_by_entry(races, qualifying, calendar)


def _stretch() -> list[Column]:
    """Return the key columns for buckets of up to 32 consecutive rounds within a season."""
    return [*map(F.col, SEASON_KEY), F.shiftright("round_no", 5).alias("_part")]


def _join_by_round_bucket(
    races: DataFrame, qualifying: DataFrame, calendar: DataFrame, n_rows: int
) -> DataFrame:
    """Deduplicate and perform both joins with one shuffle. Each round bucket must fit in a task.

    This also co-locates a season's rows, which improves downstream compression and aggregation.
    """
    quali_cols = [
        name for name in qualifying.columns if name not in (*ENTRY_KEY, "src_ordinal")
    ]
    valid_quali = qualifying.dropna(subset=ENTRY_KEY)
    packed = valid_quali.select(
        *ENTRY_KEY, "src_ordinal", F.struct(*quali_cols).alias("_times")
    )
    bucketed_results, bucketed_calendar = (
        df.withColumn("_stretch", F.struct(*_stretch())).drop(*SEASON_KEY)
        for df in (races.unionByName(packed, allowMissingColumns=True), calendar)
    )
    # An entry's qualifying rows sort before its race rows.
    entry_window = Window.partitionBy("_stretch", "round_no", "driver").orderBy(
        "_is_race", "src_ordinal"
    )
    running_window = entry_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {
        "_first": F.first("_times").over(running_window),
        "_fetch": F.count_if("_is_race").over(running_window),
    }
    return (
        repartition_by_size(bucketed_results, n_rows, "_stretch")
        .withColumn("_is_race", F.isnull("_times"))
        .withColumns(window_cols)
        .filter("_is_race AND _fetch = 1")
        .join(bucketed_calendar.withColumnRenamed("round_no", "_listed"), "_stretch")
        # Using the round as a join key would add a shuffle. Null rounds have their own bucket.
        .filter("coalesce(round_no = _listed, true)")
        .select("_stretch.*", "_first.*", "*")
        .drop("_stretch", "_part", "_listed", "_times", "_is_race", *window_cols)
    )


def _join_by_entry(
    races: DataFrame, qualifying: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Deduplicate and join by entry key. Handles races of any size but needs a second shuffle."""
    # Deduplicate first so that both sides are already partitioned and sorted for the join.
    deduplicated_quali = keep_first(qualifying, ENTRY_KEY, "src_ordinal").drop(
        "src_ordinal"
    )
    entries = keep_first(races, ENTRY_KEY, "src_ordinal").join(
        deduplicated_quali, ENTRY_KEY, "left"
    )
    return attach(entries, calendar, RACE_KEY, "inner")
