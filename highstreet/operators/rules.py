"""Declarative data quality rules, shared by the cleaning jobs and their audit to prevent drift."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered mapping from rejection reason to the condition that a valid row must satisfy.
Rules = Mapping[str, Column]

KEPT = "kept"


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def passes(rules: Rules) -> Column:
    """Check whether a row satisfies all rules."""
    return reduce(and_, rules.values())


def outcome(rules: Rules) -> Column:
    """Return the name of the first rule that a row fails, or "kept" if it passes them all."""
    failures = (
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in rules.items()
    )
    return F.coalesce(*failures, F.lit(KEPT))
