"""Projections for in-progress championships: expected results, final standings and odds."""
