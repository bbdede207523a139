"""Configuration that changes feature semantics without changing column names."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from chequered.features.definitions import FORM_WINDOW
from chequered.sources import folders


@dataclass(frozen=True)
class Recipe:
    """Feature settings, stored with feature tables and models to avoid mixing incompatible ones."""

    leak_free: bool = False
    form_window: int = FORM_WINDOW

    def record(self, spark: SparkSession, path: str) -> None:
        for name, value in asdict(self).items():
            folders.write_marker(spark, f"{path}/_recipe/{name}={int(value)}")

    @classmethod
    def recorded_in(cls, spark: SparkSession, path: str) -> Self | None:
        """Read the config stored under `path`, or return None for an externally produced table."""
        leak_free_values, window_values = (
            folders.list_int_partition_values(spark, f"{path}/_recipe", name)
            for name in asdict(cls())
        )
        return (
            cls(bool(leak_free_values[0]), window_values[0]) if window_values else None
        )
