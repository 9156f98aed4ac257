"""Exact percentiles for groups of any size, without collecting a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    lit,
    log1p,
    posexplode,
    signum,
    size,
    sort_array,
    when,
)

from airloom.operators.joins import null_safe_join
from airloom.operators.sizing import transform_by_group_size
from airloom.workspace import materialize_as_table

BINS_PER_LOG_UNIT = 4
BINS_PER_REFINEMENT = 1024
MAX_VALUES_TO_SORT = 20_000


def _histogram(
    values: DataFrame, group_cols: Sequence[str], bin_expr: Column
) -> DataFrame:
    bins = values.groupBy(*group_cols, bin_expr.alias("bin"))
    return bins.agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ).drop("bin")


def _with_count_before(bins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return bins.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy(*group_cols).orderBy("low"))
        - col("size"),
    )


def _select_bins_containing_rank(bins: DataFrame) -> DataFrame:
    """Keep the bins that contain the target rank `place`, and make that rank relative to its bin."""
    rank_in_bin = col("place") - col("before")
    return (
        bins.filter(rank_in_bin.between(1, col("size")))
        .withColumn("place", rank_in_bin)
        .drop("before")
    )


def _log_bin(value_col: str) -> Column:
    return floor(signum(value_col) * log1p(F.abs(value_col)) * BINS_PER_LOG_UNIT)


def _nearest_rank(percentile: Column | int, value_count: Column) -> Column:
    return call_function("div", percentile * value_count + 99, lit(100))


def _percentiles_by_sorting(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    sorted_values = array(*(sort_array(collect_list(name)) for name in columns))
    # Repartition first: partial aggregation of collect_list does not reduce the shuffle size.
    collected = (
        df.repartition(*key)
        .groupBy(*key)
        .agg(posexplode(sorted_values).alias("series", "values"))
    )
    value_count = size("values").cast("bigint")
    percentile_cols = (
        element_at("values", _nearest_rank(p, value_count).cast("int")).alias(f"p{p}")
        for p in percentiles
    )
    return collected.filter(value_count > 0).select(
        *key,
        "series",
        value_count.alias("readings"),
        *percentile_cols,
        element_at("values", -1).alias("max_value"),
    )


def _percentiles_by_histogram(
    values: DataFrame, key: Sequence[str], percentiles: Sequence[int], sortable: int
) -> DataFrame:
    """Compute exact percentiles by locating each target rank in a log-scale histogram.

    A bin with too many values is subdivided unless they are all equal. Once it is small enough, only its values are sorted.
    """
    group_window = Window.partitionBy(*key)
    log_bins = _with_count_before(
        _histogram(values, key, _log_bin("value")), key
    ).withColumns(
        {
            "readings": F.sum("size").over(group_window),
            "max_value": F.max("high").over(group_window),
        }
    )
    candidate_bins = log_bins.withColumn("percent", explode(lit(list(percentiles))))
    target_bins = _select_bins_containing_rank(
        candidate_bins.withColumn(
            "place", _nearest_rank(col("percent"), col("readings"))
        )
    )

    target_key = [*key, "readings", "max_value", "percent", "place"]
    value = col("value")
    low = col("low")
    high = col("high")
    needs_split = (col("size") > sortable) & (low < high)
    refined_bin = when(
        needs_split, floor((value - low) / (high - low) * BINS_PER_REFINEMENT)
    ).otherwise(value)
    converged = False
    while not converged:
        target_bins = materialize_as_table(
            target_bins.withColumn("band", _log_bin("low"))
        )
        converged = target_bins.filter(needs_split).isEmpty()
        candidate_values = null_safe_join(
            values.withColumn("band", _log_bin("value")), target_bins, [*key, "band"]
        )
        bins = _histogram(
            candidate_values.filter(value.between(low, high)), target_key, refined_bin
        )
        target_bins = _select_bins_containing_rank(_with_count_before(bins, target_key))

    percentile_cols = (
        F.max(when(col("percent") == p, low)).alias(f"p{p}") for p in percentiles
    )
    return target_bins.groupBy(*key, "readings").agg(
        *percentile_cols, F.max("max_value").alias("max_value")
    )


def exact_percentiles(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
    sortable: int = MAX_VALUES_TO_SORT,
) -> DataFrame:
    """Return the non-null count (`readings`), percentiles (such as `p50`) and `max_value` per key and column.

    Values must be finite or null. `series` is the column's index in `columns`. Percentiles use the nearest-rank
    method: percentile p is the value at rank ceil(p * n / 100) in ascending order. Groups are counted first: those
    with at most `sortable` rows are sorted, and larger ones use iterative histogram refinement.
    """
    unpivot_expr = posexplode(array(*columns)).alias("series", "value")

    def compute_by_histogram(large_df: DataFrame) -> DataFrame:
        return _percentiles_by_histogram(
            large_df.select(*key, unpivot_expr).dropna(subset="value"),
            [*key, "series"],
            percentiles,
            sortable,
        )

    def compute_by_sorting(small_df: DataFrame) -> DataFrame:
        return _percentiles_by_sorting(small_df, key, columns, percentiles)

    return transform_by_group_size(
        df.select(*key, *columns),
        key,
        sortable,
        compute_by_sorting,
        compute_by_histogram,
    )
