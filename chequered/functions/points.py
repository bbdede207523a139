"""The championship points scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points by finishing position, starting with first. All other positions score zero.
RACE_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
SPRINT_POINTS = (8, 7, 6, 5, 4, 3, 2, 1)

POINTS_POSITIONS = len(RACE_POINTS)
PODIUM_POSITIONS = 3


def race_points(position: Column) -> Column:
    return _lookup_points(RACE_POINTS, position)


def sprint_points(position: Column) -> Column:
    return _lookup_points(SPRINT_POINTS, position)


def _lookup_points(scale: tuple[int, ...], position: Column) -> Column:
    points = F.element_at(F.expr(f"array{scale}"), position).cast("double")
    return F.when(position.between(1, len(scale)), points).otherwise(0.0)
