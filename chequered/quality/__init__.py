"""Data quality rules and profiling for ingested seasons and the master table."""
