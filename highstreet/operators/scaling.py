"""Min-max scaling of numeric columns to the range [0, 1]."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def min_max_scale(
    population: DataFrame, measures: Mapping[str, str]
) -> dict[str, Column]:
    """Build `withColumns` expressions that scale measures by their range in `population`.

    `measures` maps each output column to its source column. The result is null for null values and
    constant columns. All ranges come from a single scalar subquery, so the rows themselves are
    neither shuffled nor evaluated before the caller's action.
    """
    ranges = population.agg(
        F.struct(
            *(
                F.struct(F.min(source).alias("low"), F.max(source).alias("high")).alias(
                    name
                )
                for name, source in measures.items()
            )
        )
    ).scalar()

    def scale_column(name: str, source: str) -> Column:
        min_value = ranges[name]["low"]
        max_value = ranges[name]["high"]
        return F.try_divide(F.col(source) - min_value, max_value - min_value).cast(
            "float"
        )

    return {name: scale_column(name, source) for name, source in measures.items()}
