"""Validation rules for measures. The warehouse stores values as delivered; reports apply these rules."""

import sys
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct, when

AQI_LEVELS = (1, 2, 3, 4, 5)
POOR_LEVELS = (4, 5)


def is_valid(measure: str) -> Column:
    """Return whether an AQI is from 1 to 5, or a concentration is finite and non-negative. Nulls propagate."""
    if measure == "aqi":
        return col(measure).between(AQI_LEVELS[0], AQI_LEVELS[-1])
    return col(measure).between(0.0, sys.float_info.max)


def all_valid(measures: Sequence[str]) -> Column:
    return reduce(and_, map(is_valid, measures))


def null_if_invalid(measure: str) -> Column:
    """Replace invalid values of a measure, such as the service's -9999 sentinel, with null."""
    return when(is_valid(measure), col(measure))


def is_poor_air() -> Column:
    return col("aqi").isin(*POOR_LEVELS)


def unpivot_by_name(
    label_col: str,
    names: Sequence[str],
    build_columns: Callable[[str], Mapping[str, Column]],
) -> Column:
    """Generate one row per name, with the name in `label_col` followed by the columns from `build_columns(name)`.

    Aggregating in wide format and unpivoting afterwards keeps the shuffle at one row per group.
    """
    structs = [
        struct(
            lit(name).alias(label_col),
            *(column.alias(alias) for alias, column in build_columns(name).items())
        )
        for name in names
    ]
    return inline(array(*structs))
