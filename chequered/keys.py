"""Key columns shared by all tables. A series is one independent competition."""

SERIES_KEY = ["series_id"]
SEASON_KEY = ["series_id", "season"]
RACE_KEY = ["series_id", "season", "round_no"]
ENTRY_KEY = ["series_id", "season", "round_no", "driver"]

DRIVER_KEY = ["series_id", "driver"]
DRIVER_SEASON_KEY = ["series_id", "driver", "season"]
DRIVER_VENUE_KEY = ["series_id", "driver", "circuit_id"]
TEAM_KEY = ["series_id", "team"]
TEAM_SEASON_KEY = ["series_id", "team", "season"]
