"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct


def keep_last(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the entire last row by `order_by` (including nulls) and adding any `aggregates`.

    Partial aggregation means that even a hot key is shuffled only once per task.
    """
    value_columns = [
        name for name in rows.columns if name not in key and name not in aggregates
    ]
    last_row = max_by(struct(*value_columns), struct(*order_by)).alias("_last")
    deduplicated = rows.groupBy(*key).agg(
        last_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    columns = [
        f"_last.{name}" if name in value_columns else name
        for name in rows.columns
        if name not in aggregates
    ]
    return deduplicated.select(*columns, *aggregates)


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key, ranked from 1 in `rank_column`. Spark also applies the limit pre-shuffle."""
    ranked = rows.withColumn(
        rank_column, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= n)
