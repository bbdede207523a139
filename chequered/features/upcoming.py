"""Driver features for upcoming races."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.features.definitions import DRIVER_FORM, SEASON_TO_DATE, VENUE_HISTORY
from chequered.functions.times import race_ordinal
from chequered.keys import DRIVER_KEY, SERIES_KEY
from chequered.operators.joins import attach, with_hash_join_hint
from chequered.operators.ranking import top_rows
from chequered.operators.slicing import repartition_by_size
from chequered.operators.timeline import RESULT_ORDER

PRE_WEEKEND_WINDOWS = [DRIVER_FORM, VENUE_HISTORY, SEASON_TO_DATE]
PRE_WEEKEND_FEATURES = [name for window in PRE_WEEKEND_WINDOWS for name in window.names]

_ROUNDS_PER_BUCKET = 1000


def get_next_races(events: DataFrame) -> DataFrame:
    """Return the earliest remaining race in each series."""
    return top_rows(events, SERIES_KEY, ["season", "round_no"], 1, "_next").drop(
        "_next"
    )


def build_upcoming_features(
    history: DataFrame, drivers: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute form, venue history and season totals for each listed driver and upcoming event.

    Only results before a series' first event are used. With a single cutoff per series, grouped
    aggregations replace the window functions used for historical results.
    """
    cutoffs = events.groupBy(*SERIES_KEY).agg(F.min(race_ordinal()).alias("_cutoff"))
    driver_cutoffs = attach(drivers.select(*DRIVER_KEY), cutoffs, SERIES_KEY, "inner")
    past_results = attach(
        history, with_hash_join_hint(driver_cutoffs), DRIVER_KEY, "inner"
    ).filter(race_ordinal() < F.col("_cutoff"))
    newest_first = RESULT_ORDER.columns(without=DRIVER_KEY, backwards=True)
    # Each task sorts its rows to take the top N, so split very long careers into round buckets.
    bucketed = past_results.withColumn(
        "_stretch", F.expr(f"round_no div {_ROUNDS_PER_BUCKET}")
    )
    repartitioned = repartition_by_size(
        bucketed, history.count(), *DRIVER_KEY, "_stretch"
    )
    recent_results = top_rows(
        repartitioned, DRIVER_KEY, newest_first, DRIVER_FORM.length, "_age"
    )

    entries = drivers.join(events, SERIES_KEY)
    for window in PRE_WEEKEND_WINDOWS:
        source = recent_results if window is DRIVER_FORM else past_results
        agg_exprs = [m.value().alias(m.name) for m in window.measures]
        defaults = {m.name: m.or_default(m.name) for m in window.measures}
        aggregated = source.groupBy(*window.keys).agg(*agg_exprs)
        entries = entries.join(aggregated, window.keys, "left").withColumns(defaults)
    return entries
