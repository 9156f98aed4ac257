"""Add the exact per-group median and median absolute deviation (MAD) to each row."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from airloom.operators.joins import null_safe_join
from airloom.operators.percentiles import exact_percentiles
from airloom.operators.sizing import ROWS_PER_TASK, transform_by_group_size
from airloom.workspace import materialize_as_table


def _median_by_window(
    rows: DataFrame, key: Sequence[str], values: Mapping[str, Column], fewest: int
) -> DataFrame:
    window = Window.partitionBy(*key)

    def median(value: Column) -> Column:
        return when(count(value).over(window) >= fewest, F.median(value).over(window))

    return rows.withColumns({name: median(value) for name, value in values.items()})


def _median_by_percentile(
    rows: DataFrame, key: Sequence[str], values: Mapping[str, Column], fewest: int
) -> DataFrame:
    """Add medians by averaging the lower median (p50) and the upper median (from the p50 of the negated values)."""
    signed_columns = {
        f"_{name}_{side}": sign * value
        for name, value in values.items()
        for side, sign in enumerate((1, -1))
    }
    percentiles = exact_percentiles(
        rows.withColumns(signed_columns), key, list(signed_columns), [50]
    ).filter(col("readings") >= fewest)

    def get_p50(series: int) -> Column:
        return F.max(when(col("series") == series, col("p50")))

    medians = (
        ((get_p50(2 * index) - get_p50(2 * index + 1)) / 2).alias(name)
        for index, name in enumerate(values)
    )
    return null_safe_join(
        rows, materialize_as_table(percentiles.groupBy(*key).agg(*medians)), key, "left"
    )


def with_median_and_mad(
    rows: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    fewest: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `median_x` and `mad_x` for each column x. Both are null unless the group has at least `fewest` values."""

    def add_statistics(median_fn: Callable, df: DataFrame) -> DataFrame:
        with_medians = median_fn(
            df, key, {f"median_{name}": col(name) for name in columns}, fewest
        )
        deviations = {
            f"mad_{name}": F.abs(col(name) - col(f"median_{name}")) for name in columns
        }
        return median_fn(with_medians, key, deviations, fewest)

    return transform_by_group_size(
        rows,
        key,
        rows_per_task,
        partial(add_statistics, _median_by_window),
        partial(add_statistics, _median_by_percentile),
    )
