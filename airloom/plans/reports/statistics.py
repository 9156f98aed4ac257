"""Exact statistics for each city: percentiles, correlations and robust trends."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    get,
    lit,
    pandas_udf,
    signum,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from airloom.functions.measures import null_if_invalid
from airloom.operators.percentiles import exact_percentiles
from airloom.plans.reports.series import compute_daily_means
from airloom.schemas import POLLUTANTS

REPORTED_PERCENTILES = (50, 90, 98)
MIN_CORRELATION_READINGS = 24
MIN_TREND_DAYS = 5
CHANGE_TOLERANCE = 1e-9
COMPARISON_BATCH_DAYS = 512


def compute_yearly_percentiles(timed_facts: DataFrame) -> DataFrame:
    """Compute the exact 50th, 90th and 98th percentiles and the maximum per city, year and pollutant."""
    cleaned = timed_facts.withColumns(
        {name: null_if_invalid(name) for name in POLLUTANTS}
    )
    percentiles = exact_percentiles(
        cleaned, ["ville_id", "annee"], POLLUTANTS, REPORTED_PERCENTILES
    )
    return percentiles.withColumn(
        "series", get(lit(list(POLLUTANTS)), "series")
    ).withColumnRenamed("series", "pollutant")


def compute_correlations(facts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per city and pollutant pair, or null if either pollutant is constant."""
    pairs = list(combinations(POLLUTANTS, 2))
    pair_structs_sql = ", ".join(f"struct({a} AS a, {b} AS b)" for a, b in pairs)
    values = (
        facts.select(
            "ville_id", *(null_if_invalid(name).alias(name) for name in POLLUTANTS)
        )
        .selectExpr(
            "ville_id", f"posexplode(array({pair_structs_sql})) AS (pair, values)"
        )
        .select("ville_id", "pair", "values.*")
        .dropna()
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # Spark's built-in corr raises on a constant column.
    ratio = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    pearson = when(has_variance, when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio))
    correlations = values.groupBy("ville_id", "pair").agg(
        count("*").alias("readings"), pearson.alias("correlation")
    )
    pollutant_a, pollutant_b = (get(lit(list(names)), "pair") for names in zip(*pairs))
    return correlations.where(col("readings") >= MIN_CORRELATION_READINGS).select(
        "ville_id",
        pollutant_a.alias("pollutant_a"),
        pollutant_b.alias("pollutant_b"),
        "readings",
        "correlation",
    )


def _count_inversions(series: np.ndarray, min_drop: float) -> int:
    """Count pairs whose later value is at least `min_drop` below the earlier one, using divide and conquer."""
    if len(series) <= COMPARISON_BATCH_DAYS // 4:
        return np.count_nonzero(np.triu(series[:, None] - series >= min_drop, 1))
    left, right = np.array_split(series, 2)
    return (
        _count_inversions(left, min_drop)
        + _count_inversions(right, min_drop)
        + int(np.searchsorted(np.sort(right), left - min_drop, "right").sum())
    )


def theil_sen(days: np.ndarray, means: np.ndarray) -> tuple[int, int, float]:
    """Return the rising pair count, falling pair count and median slope of a series sorted by day.

    For long series, the median is found by bisection without materializing the pairwise slopes: the number of
    slopes <= s equals the inversion count of the series after subtracting a line of slope s.
    """
    rising = _count_inversions(-means, CHANGE_TOLERANCE)
    falling = _count_inversions(means, CHANGE_TOLERANCE)
    if len(days) <= COMPARISON_BATCH_DAYS:
        earlier, later = np.triu_indices(len(days), 1)
        deltas = means[later] - means[earlier]
        deltas[abs(deltas) < CHANGE_TOLERANCE] = 0
        return rising, falling, np.median(deltas / (days[later] - days[earlier]))
    pair_count = len(days) * (len(days) - 1) // 2

    def slope_at_rank(rank: int) -> float:
        if falling < rank <= pair_count - rising:
            return 0.0
        low, high = -np.ptp(means), np.ptp(means)
        while low < (middle := (low + high) / 2) < high:
            low, high = (
                (low, middle)
                if _count_inversions(means - middle * (days - days[0]), 0) >= rank
                else (middle, high)
            )
        return high

    return (
        rising,
        falling,
        np.mean(
            [
                slope_at_rank(rank)
                for rank in {(pair_count + 1) // 2, pair_count // 2 + 1}
            ]
        ),
    )


def _theil_sen_batch(days: pd.Series, means: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(theil_sen, days, means),
        columns=["rising_pairs", "falling_pairs", "slope_per_day"],
    )


def compute_trends(timed_facts: DataFrame, pollutant: str = "pm2_5") -> DataFrame:
    """Compute each city's Theil-Sen trend of daily means: one value per day, regardless of polling frequency."""
    point = struct(unix_date("date").alias("day"), "mean")
    daily_means = compute_daily_means(timed_facts, pollutant)
    series = daily_means.groupBy("ville_id").agg(
        sort_array(collect_list(point)).alias("series")
    )
    trend_udf = pandas_udf(
        _theil_sen_batch,
        "rising_pairs BIGINT, falling_pairs BIGINT, slope_per_day DOUBLE",
    )
    return (
        series.where(size("series") >= MIN_TREND_DAYS)
        .select(
            "ville_id",
            size("series").alias("days"),
            trend_udf("series.day", "series.mean").alias("trend"),
        )
        .select("ville_id", "days", "trend.*")
    )
