"""Helpers for arrays and the exports' delimited strings (categories, friends, visits)."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "


def split_list(packed: Column | str, separator: str = SEPARATOR) -> Column:
    """Split a delimited string without trimming, keeping empty and duplicate elements."""
    return F.split(packed, re.escape(separator))


def list_length(packed: Column | str) -> Column:
    """Count the elements: 1 for a string with no separator, even if empty, and null for null."""
    return F.array_size(split_list(packed))


def category_labels(categories: Column | str) -> Column:
    """Return the distinct, trimmed, non-empty labels of a comma-separated category list."""
    trimmed = F.transform(F.split(categories, ","), lambda label: F.trim(label))
    return F.array_remove(F.array_distinct(trimmed), "")


def array_of(template: str, numbers: Iterable[int]) -> Column:
    """Build an array by substituting each number for ``{}`` in the SQL expression `template`."""
    return F.expr(f"array({', '.join(map(template.format, numbers))})")


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)


def array_mean(numbers: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return evaluate_once(
        numbers, lambda values: F.try_divide(array_sum(values), F.size(values))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once per row however often `func` references it.

    Spark does not eliminate common subexpressions inside lambda functions. A lambda that indexed
    into an array of words would otherwise split the text again for every word.
    """
    return F.get(F.transform(F.array(value), func), 0)
