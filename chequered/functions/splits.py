"""Train, validation and test splits by season."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class SplitSeasons:
    """Training seasons through `last_train`, plus one validation season and one test season."""

    last_train: int = 2023
    validation: int = 2024
    test: int = 2025

    def __post_init__(self) -> None:
        if not self.last_train < self.validation < self.test:
            raise ValueError(
                "train, validation and test seasons must follow each other"
            )

    def column(self) -> Column:
        """Return the split label for each row's season, or null if it belongs to no split."""
        season = F.col("season")
        return (
            F.when(season <= self.last_train, TRAIN)
            .when(season == self.validation, VALIDATION)
            .when(season == self.test, TEST)
        )


DEFAULT_SPLIT = SplitSeasons()


def in_split(name: str) -> Column:
    return F.col("split") == name
