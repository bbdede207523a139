"""Serialization of the library's Python functions that run on executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def by_value(function: Callable) -> Callable:
    """Register `function`'s module for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
