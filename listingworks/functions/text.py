"""Helpers for building string column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    when,
)


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match; null if nothing matches or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def parse_digits(text: Column) -> Column:
    """Concatenate all ASCII digits in the text into a bigint; null if there are none or on overflow."""
    return when(
        text.rlike("[0-9]"), regexp_replace(text, "[^0-9]+", "").try_cast("bigint")
    )


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs. Supports chaining ``otherwise``."""
    (condition, value), *remaining_cases = cases
    result = when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once per row however often ``func`` references it."""
    return transform(array(value), func)[0]
