"""Forward and backward running aggregates for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, floor, lit

from airloom.operators.joins import null_safe_join
from airloom.operators.sizing import ROWS_PER_TASK, find_large_groups

# Maps a column to an aggregate function, such as F.sum or F.max, that can also merge its own partial results.
Aggregations = Mapping[str, Callable[[str], Column]]

SLICES_PER_TASK_LOAD = 8
_MAX_ORDER_SENTINEL = 2**62


def _with_window_totals(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    so_far: Aggregations,
    ahead: Aggregations,
    upto: int,
) -> DataFrame:
    group_window = Window.partitionBy(*key)
    forward = group_window.orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, upto
    )
    backward = group_window.orderBy(desc(order_col)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    columns = {name: agg_fn(name).over(forward) for name, agg_fn in so_far.items()}
    return df.withColumns(
        columns | {name: agg_fn(name).over(backward) for name, agg_fn in ahead.items()}
    )


def running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    so_far: Aggregations,
    ahead: Aggregations,
    rows_per_task: int | None = ROWS_PER_TASK,
    with_own: bool = True,
) -> DataFrame:
    """Replace columns with running aggregates per key: `so_far` up to the current row, `ahead` over following rows.

    `order_col` must be an integer column. A skewed key with too many rows for one task is split into range slices on
    it, and each slice gets two sentinel rows carrying the aggregates of all preceding and all following slices. Pass
    `rows_per_task=None` to skip skew detection when all groups are known to be small. `with_own` controls whether
    `so_far` includes the current row.
    """
    upto = 0 if with_own else -1
    large_groups = rows_per_task and find_large_groups(
        df, key, rows_per_task, _low=F.min(order_col), _high=F.max(order_col)
    )
    if large_groups is None:
        return _with_window_totals(df, key, order_col, so_far, ahead, upto)

    relative_position = (col(order_col) - col("_low")) / (
        col("_high") - col("_low") + 1
    )
    num_slices = col("_size") * SLICES_PER_TASK_LOAD / rows_per_task
    sliced = null_safe_join(df, large_groups, key, "left").select(
        *df.columns, floor(relative_position * num_slices).alias("_slice")
    )
    slice_key = [*key, "_slice"]
    agg_exprs = (
        agg_fn(name).alias(name) for name, agg_fn in {**so_far, **ahead}.items()
    )
    slice_totals = (
        sliced.filter(col("_slice").isNotNull()).groupBy(*slice_key).agg(*agg_exprs)
    )

    # The leading sentinel contributes only `so_far` to the data rows, and the trailing sentinel only `ahead`.
    other_slice_totals = _with_window_totals(
        slice_totals, key, "_slice", so_far, ahead, upto=-1
    )
    sentinel_rows = other_slice_totals.withColumn(
        order_col, explode(lit([-_MAX_ORDER_SENTINEL, _MAX_ORDER_SENTINEL]))
    )
    padded = sliced.unionByName(sentinel_rows, allowMissingColumns=True)
    return (
        _with_window_totals(padded, slice_key, order_col, so_far, ahead, upto)
        .filter(F.abs(order_col) < _MAX_ORDER_SENTINEL)
        .drop("_slice")
    )
