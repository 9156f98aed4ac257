"""Time-based trailing means, computed in linear time without a window over all rows of a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from airloom.operators.running import running_totals
from airloom.operators.sizing import ROWS_PER_TASK, find_large_groups


def infer_rows_per_task(
    df: DataFrame, key: Sequence[str], timestamp_col: str, max_window_us: int
) -> int | None:
    """Infer `rows_per_task` in one pass for all windows up to `max_window_us`.

    Return None if no block, including its shifted copies, can exceed the task limit.
    """
    bucketed = df.withColumn(
        "_stretch", floor(unix_micros(timestamp_col) / max_window_us)
    )
    # Two adjacent blocks span at most three time buckets.
    return (
        None
        if find_large_groups(bucketed, [*key, "_stretch"], ROWS_PER_TASK // 3) is None
        else ROWS_PER_TASK
    )


def with_trailing_mean(
    df: DataFrame,
    key: Sequence[str],
    timestamp_col: str,
    value_col: str,
    window_us: int,
    mean_col: str,
    count_col: str,
    rows_per_task: int | None = ROWS_PER_TASK,
) -> DataFrame:
    """Add the mean and count of each key's values in the window (t - `window_us`, t], where t is the row's timestamp.

    Time is split into blocks of `window_us`, so a row's window is the head of its own block plus the tail of the
    previous block. A copy of each row is shifted forward by `window_us`, which moves that tail into the same block.
    Two running sums then give the result, with no re-aggregation per row and no precision lost to subtraction.
    """
    is_shifted = col("_shift") > 0
    time_us = unix_micros(timestamp_col) + col("_shift")
    columns = {"_at": time_us, "_block": time_us - pmod(time_us, lit(window_us))}
    for prefix, condition in (("_head", ~is_shifted), ("_tail", is_shifted)):
        term = when(condition, col(value_col))
        columns |= {
            f"{prefix}_sum": term,
            f"{prefix}_count": term.isNotNull().cast("bigint"),
        }
    # Shifted copies don't need the other columns, so null them out to reduce the shuffle size.
    columns |= {
        name: when(~is_shifted, col(name)) for name in df.columns if name not in key
    }
    expanded = df.withColumn("_shift", explode(lit([0, window_us]))).withColumns(
        columns
    )

    head_aggs, tail_aggs = (
        {f"{prefix}_sum": F.sum, f"{prefix}_count": F.sum}
        for prefix in ("_head", "_tail")
    )
    summed = running_totals(
        expanded, [*key, "_block"], "_at", head_aggs, tail_aggs, rows_per_task
    ).filter(~is_shifted)
    window_sum, window_count = (
        zeroifnull(f"_head_{name}") + zeroifnull(f"_tail_{name}")
        for name in ("sum", "count")
    )
    return summed.select(
        *df.columns,
        try_divide(window_sum, window_count).alias(mean_col),
        window_count.alias(count_col),
    )
