"""Detect skewed groups that are too large for one task, so that only those incur the cost of splitting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from airloom.operators.joins import null_safe_join
from airloom.workspace import materialize, materialize_as_table

ROWS_PER_TASK = 500_000

Transform = Callable[[DataFrame], DataFrame]


def find_large_groups(
    rows: DataFrame, key: Sequence[str], max_rows: int, **aggregations: Column
) -> DataFrame | None:
    """Return the keys with more than `max_rows` rows, with `_size` and any extra aggregates, or None if there are none."""
    group_sizes = rows.groupBy(*key).agg(
        count("*").alias("_size"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    large_groups = materialize_as_table(group_sizes.filter(col("_size") > max_rows))
    return None if large_groups.isEmpty() else large_groups


def transform_by_group_size(
    rows: DataFrame,
    key: Sequence[str],
    max_rows: int,
    transform_small: Transform,
    transform_large: Transform,
) -> DataFrame:
    """Apply `transform_small` to groups of at most `max_rows` rows and the equivalent `transform_large` to the rest."""
    large_groups = find_large_groups(rows, key, max_rows)
    if large_groups is None:
        return transform_small(rows)
    small_df, large_df = (
        null_safe_join(rows, large_groups, key, how)
        for how in ("left_anti", "left_semi")
    )
    # Materialize the large groups because their transforms make multiple passes.
    return transform_small(small_df).unionByName(
        transform_large(materialize(large_df.hint("rebalance")))
    )
