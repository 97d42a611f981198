"""Numeric parsing and validation. The predicates in this module never return null."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric formats. Spark's cast is more permissive: it also accepts "5d", "0x1p3" and surrounding tabs.
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY_PATTERN = r"\A[+-]?(?i:inf|infinity)\z"
_NAN_PATTERN = r"\A[+-]?(?i:nan)\z"
_INTEGER_PATTERN = r"[0-9]++"


def _matches_number_pattern(text: Column, unsigned_pattern: str) -> Column:
    return F.coalesce(text.rlike(rf"\A *+[+-]?{unsigned_pattern} *+\z"), F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_number(text: Column) -> Column:
    """Check whether a string is a decimal number, ignoring surrounding spaces."""
    return _matches_number_pattern(text, _DECIMAL_PATTERN)


def is_whole_number(text: Column) -> Column:
    """Check whether a string is a 64-bit integer with no decimal point or exponent."""
    return (
        _matches_number_pattern(text, _INTEGER_PATTERN)
        & text.try_cast("bigint").isNotNull()
    )


def is_number_or_infinity(text: Column) -> Column:
    """Check whether a string is a decimal number or exactly matches an infinity literal."""
    return is_number(text) | is_true(text.rlike(_INFINITY_PATTERN))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, or return null if it is invalid."""
    return F.when(is_number(text), text.try_cast("double"))


def parse_float(text: Column) -> Column:
    """Like :func:`parse_number`, but also accept NaN and infinity literals without surrounding spaces."""
    return F.when(is_number_or_infinity(text), text.try_cast("double")).when(
        text.rlike(_NAN_PATTERN), math.nan
    )


def cast_to_doubles(columns: Iterable[str]) -> list[Column]:
    """Cast the given columns to double, preserving their names."""
    return [F.expr(f"double(`{name}`) AS `{name}`") for name in columns]


def is_finite(value: Column) -> Column:
    """Check that a number is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def all_finite(columns: Iterable[str], minimum: float | None = None) -> Column:
    """Check whether all given columns are finite and at least ``minimum``. Supports Parquet predicate pushdown."""
    lower_bound = "> double('-inf')" if minimum is None else f">= double('{minimum}')"
    predicate_template = (
        "`{0}` IS NOT NULL AND double(`{0}`) {1} AND double(`{0}`) < double('inf')"
    )
    return F.expr(
        " AND ".join(predicate_template.format(name, lower_bound) for name in columns)
        or "true"
    )


def is_missing(value: Column) -> Column:
    """Check whether a number is null or NaN."""
    return value.isNull() | F.isnan(value)


def truncates_to(value: Column, expected: Column) -> Column:
    """Check whether a double truncated toward zero equals the expected integer."""
    return is_true(value.try_cast("bigint") == expected)
