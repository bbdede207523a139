"""Estimate driver and team effects for a batch of small series within a single task."""

import numpy as np
import pandas as pd


def settle(pairings: pd.DataFrame, shrinkage: float, sweeps: int) -> pd.DataFrame:
    """Add `driver_effect` and `team_effect` to each pairing by backfitting all series at once."""
    n_rows = pairings["n_rows"].to_numpy()
    excess = pairings["excess"].to_numpy()
    driver_ids = pairings.groupby(["series_id", "driver"]).ngroup().to_numpy()
    team_ids = pairings.groupby(["series_id", "team", "season"]).ngroup().to_numpy()

    def estimate_effect(group_ids: np.ndarray, other_effect: np.ndarray) -> np.ndarray:
        residual_sums = np.bincount(group_ids, excess - n_rows * other_effect)
        return (shrinkage * residual_sums / np.bincount(group_ids, n_rows))[group_ids]

    driver_effect = team_effect = np.zeros(len(pairings))
    for _ in range(sweeps):
        driver_effect = estimate_effect(driver_ids, team_effect)
        team_effect = estimate_effect(team_ids, driver_effect)
    return pairings.assign(driver_effect=driver_effect, team_effect=team_effect)
