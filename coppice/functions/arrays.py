"""Helpers for array column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is reused or referenced in a nested lambda."""
    return F.transform(F.array(value), body)[0]


def index_of(values: Column, value: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of ``value``, or null if not found."""
    return (F.nullif(F.array_position(values, value), F.lit(0)) - 1).cast("int")


def arg_max(values: Column) -> Column:
    """Return the 0-based index of the maximum element. Ties resolve to the first occurrence."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
