"""Order-dependent operators that avoid sorting all rows of a key in a single task.

Each key's ordered rows are split into blocks that are processed independently. Only the first and last row or run of
each block go through a second, much smaller window that handles block boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from airloom.operators.running import Aggregations
from airloom.workspace import materialize

# Takes the previous point and the next one, and returns whether they belong to the same run.
ContinuityPredicate = Callable[[Column, Column], Column]


def with_next(
    df: DataFrame, key: Sequence[str], order_col: str, block_expr: Column, value: Column
) -> DataFrame:
    """Add `next`: the lead of the non-null `value` per key, ordered by `order_col`. It is null on a key's last row."""
    block_window = Window.partitionBy(*key, "_block").orderBy(order_col)
    with_lead = df.withColumn("_block", block_expr).withColumns(
        {
            "next": lead(value).over(block_window),
            "_opens": row_number().over(block_window) == 1,
        }
    )
    is_boundary = col("_opens") | col("next").isNull()
    cross_block_lead = lead(value).over(Window.partitionBy(*key).orderBy(order_col))
    boundary_rows = with_lead.filter(is_boundary).withColumn(
        "next", coalesce("next", cross_block_lead)
    )
    return (
        with_lead.filter(~is_boundary)
        .unionByName(boundary_rows)
        .drop("_block", "_opens")
    )


def merge_runs(
    intervals: DataFrame,
    key: Sequence[str],
    is_continuous: ContinuityPredicate,
    aggregations: Aggregations,
) -> DataFrame:
    """Merge each key's [`first`, `last`] intervals into runs wherever an interval continues the preceding ones.

    Intervals may overlap. All intervals of a key are sorted in one task, so the key should include a block column.
    """
    window = Window.partitionBy(*key).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "_opens", when(is_continuous(prev_max_end, col("first")), 0).otherwise(1)
    )
    runs = flagged.withColumn("_run", F.sum("_opens").over(window)).groupBy(
        *key, "_run"
    )
    agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    return runs.agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *agg_exprs
    ).drop("_run")


def _is_block_boundary(block_window: WindowSpec, block_col: str) -> Column:
    return (
        lag(block_col).over(block_window).isNull()
        | lead(block_col).over(block_window).isNull()
    )


def _merge_boundary_runs(
    runs: DataFrame,
    key: Sequence[str],
    block_col: str,
    is_continuous: ContinuityPredicate,
    aggregations: Aggregations,
) -> DataFrame:
    endpoints = ("first", "last")
    boundary_runs = runs.filter("_outer").withColumns(
        {name: struct(block_col, col(name).alias("point")) for name in endpoints}
    )
    merged = merge_runs(
        boundary_runs,
        key,
        lambda a, b: (a[block_col] != b[block_col])
        & is_continuous(a["point"], b["point"]),
        aggregations,
    )
    merged = merged.withColumns({name: col(name)["point"] for name in endpoints})
    return merged.union(runs.filter(~col("_outer")).select(*merged.columns))


def merge_runs_across_blocks(
    runs: DataFrame,
    key: Sequence[str],
    block_col: str,
    is_continuous: ContinuityPredicate,
    aggregations: Aggregations,
) -> DataFrame:
    """Merge runs that were computed per block. Only a block's first and last run can cross a boundary."""
    is_boundary = _is_block_boundary(
        Window.partitionBy(*key, block_col).orderBy("first"), block_col
    )
    return _merge_boundary_runs(
        runs.withColumn("_outer", is_boundary),
        key,
        block_col,
        is_continuous,
        aggregations,
    )


def find_runs(
    df: DataFrame,
    key: Sequence[str],
    point_cols: Sequence[str],
    is_continuous: ContinuityPredicate,
    aggregations: Aggregations,
    singles: bool = True,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows (gaps and islands).

    Each row has the run's `first` and `last` point and its aggregates. A point is a struct of `point_cols`, which
    define the row order. Pass `singles=False` to drop single-row runs early, except those at a block boundary.
    """
    # Range partitioning gives blocks of similar size regardless of skew across keys and time.
    partitioned = df.repartitionByRange(*key, *point_cols).withColumn(
        "_block", spark_partition_id()
    )
    block_window = Window.partitionBy(*key, "_block").orderBy(*point_cols)
    point = struct(*point_cols)
    prev_point, next_point = (
        struct(
            *(lag(name, offset).over(block_window).alias(name) for name in point_cols)
        )
        for offset in (1, -1)
    )
    is_start, is_end = (
        ~coalesce(is_continuous(a, b), lit(False))
        for a, b in ((prev_point, point), (point, next_point))
    )
    flagged = partitioned.withColumns(
        {
            "_opens": is_start,
            "_closes": is_end,
            "_outer": _is_block_boundary(block_window, "_block"),
        }
    )
    if not singles:
        flagged = flagged.filter(col("_outer") | ~(col("_opens") & col("_closes")))

    def get_endpoint(flag_col: str) -> Column:
        return struct(
            *(F.max(when(col(flag_col), col(name))).alias(name) for name in point_cols)
        )

    runs = (
        flagged.withColumn("_run", count_if("_opens").over(block_window))
        .groupBy(*key, "_block", "_run")
        .agg(
            get_endpoint("_opens").alias("first"),
            get_endpoint("_closes").alias("last"),
            bool_or("_outer").alias("_outer"),
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
        )
    )
    return _merge_boundary_runs(
        materialize(runs), key, "_block", is_continuous, aggregations
    )
