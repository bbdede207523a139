"""Column names of the 21 standard features, and window definitions for the historical ones.

The last argument to each `mean_of` is the default value used when there is no history.
"""

from dataclasses import replace

from chequered.functions.points import PODIUM_POSITIONS
from chequered.keys import (
    DRIVER_KEY,
    DRIVER_SEASON_KEY,
    DRIVER_VENUE_KEY,
    TEAM_SEASON_KEY,
)
from chequered.operators.measures import count_of, mean_of, sum_of
from chequered.operators.windows import (
    RunLengthWindow,
    CumulativeWindow,
    TrailingWindow,
)

FORM_WINDOW = 5

DRIVER_FORM = TrailingWindow(
    DRIVER_KEY,
    [
        mean_of("driver_avg_position_last5", "finish_position", 10),
        mean_of("driver_avg_points_last5", "points", 2),
        mean_of("driver_dnf_rate_last5", "dnf", 0.1),
    ],
    length=FORM_WINDOW,
)

TEAM_FORM = TrailingWindow(
    TEAM_SEASON_KEY,
    [
        mean_of("team_avg_position_last5", "finish_position", 10),
        mean_of("team_avg_points_last5", "points", 3),
        mean_of("team_dnf_rate_last5", "dnf", 0.1),
    ],
    length=FORM_WINDOW,
)

FINISH_STREAK = RunLengthWindow(DRIVER_KEY, breaks="dnf = 1", name="finishing_run")

VENUE_HISTORY = CumulativeWindow(
    DRIVER_VENUE_KEY,
    [
        mean_of("driver_circuit_avg_position", "finish_position", 10),
        mean_of("driver_circuit_avg_points", "points", 0),
        count_of("driver_circuit_appearances"),
    ],
)

SEASON_TO_DATE = CumulativeWindow(
    DRIVER_SEASON_KEY,
    [
        sum_of("season_points_total", "points"),
        mean_of("season_avg_position", "finish_position", 10),
        count_of("season_races_completed"),
        count_of("season_podiums", f"finish_position <= {PODIUM_POSITIONS}"),
        count_of("season_wins", "finish_position = 1"),
    ],
)

CIRCUIT_TYPES = [
    "circuit_type_street",
    "circuit_type_high_speed",
    "circuit_type_traditional",
]
QUALIFYING_COLUMNS = ["quali_delta_from_pole", "grid_penalty"]

# Maps each stage of the feature job to the columns it adds.
STAGES = {
    "momentum": [*DRIVER_FORM.names, "races_since_dnf"],
    "team": TEAM_FORM.names,
    "circuit": [*VENUE_HISTORY.names, *CIRCUIT_TYPES],
    "season": SEASON_TO_DATE.names,
    "qualifying": QUALIFYING_COLUMNS,
    "championship": ["championship_position"],
}

FEATURES = [name for names in STAGES.values() for name in names]

# Features other than window measures are flags, counts or positions, so they default to int.
FEATURE_TYPES = dict.fromkeys(FEATURES, "int") | {
    measure.name: measure.dtype
    for window in (DRIVER_FORM, TEAM_FORM, VENUE_HISTORY, SEASON_TO_DATE)
    for measure in window.measures
}

# Maps each standard feature that can leak a result from the current race to the name of its
# leak-free counterpart.
LEAK_FREE_NAMES = {
    "races_since_dnf": "streak_before",
    **{name: name.replace("_last5", "_before") for name in TEAM_FORM.names},
}


def form_windows(length: int) -> tuple[TrailingWindow, TrailingWindow]:
    """Return driver and team form windows over `length` preceding rows, keeping column names."""
    if length < 1:
        raise ValueError("a form window must hold at least one row")
    return replace(DRIVER_FORM, length=length), replace(TEAM_FORM, length=length)
