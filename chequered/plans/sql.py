"""DuckDB reference queries over the input tables, used to test the output of end-to-end jobs."""

from chequered.ingest.cleaning_sql import CLEAN_RESULTS
from chequered.ingest.sql import CONFORMED_MANUAL_RESULTS
from chequered.sources.schemas import MASTER

_CSV_ROUND_TRIP_COLUMNS = ", ".join(
    f"nullif({name}, '') AS {name}" if dtype == "STRING" else name
    for name, dtype in MASTER.items()
)

MASTER_TABLE = f"""
SELECT {_CSV_ROUND_TRIP_COLUMNS}
FROM (FROM ({CLEAN_RESULTS}) UNION ALL BY NAME FROM ({CONFORMED_MANUAL_RESULTS}))
"""

REFRESH_ROW_COUNTS = f"""
WITH master AS ({MASTER_TABLE})
SELECT 1 AS stage_no, 'ingest' AS stage, count(*) AS n_rows FROM master
UNION ALL SELECT 2, 'features', count(*) FROM master
UNION ALL SELECT 3, 'model', count(finish_position) FROM master WHERE season <= 2023
UNION ALL SELECT 4, 'projection',
    (SELECT count(*) FROM driver_standings) + (SELECT count(*) FROM team_standings)
"""
